"""File changes since a stopped run, and the classifier trained on frozen features."""

from __future__ import annotations

import datetime
import math

from kiln.plans import food, food_sql, models, training
from sql_comparison import assert_same_as_sql


def test_changes_match_sql(spark, tables):
    assert_same_as_sql(models.food_run_data_changes(spark, tables), tables, food_sql.FOOD_RUN_DATA_CHANGES)


def test_changes_since_a_planted_run(spark, tmp_path):
    def at(hour: int) -> datetime.datetime:
        return datetime.datetime(2026, 1, 1, hour)

    copies = [("r", 1, 0, at(5)), ("r", 1, 1, at(6)), ("r", 2, 0, at(9)), ("never", 1, 0, at(1)), ("never", 2, 1, at(2))]
    spark.createDataFrame(copies, "run_id string, epoch int, shard int, written_at timestamp").write.parquet(f"{tmp_path}/replica_weights.parquet")
    events = [(1, "same", at(1), at(2)), (2, "new", at(7), at(8)), (3, "changed", at(1), at(2)), (4, "changed", at(7), at(7)), (4, "changed", at(7), at(7)),
              (5, "late", at(3), at(4)), (6, "late", at(2), at(9)), (7, "edge", at(1), at(6))]
    spark.createDataFrame(events, "file_id bigint, path string, modified_at timestamp, listed_at timestamp").write.parquet(f"{tmp_path}/image_files.parquet")
    found = sorted(tuple(r) for r in models.food_run_data_changes(spark, str(tmp_path)).collect())
    assert found == [("r", "changed", "replaced", 4, 3), ("r", "new", "added", 2, None)]


def test_head_scores_the_test_split(spark, small_tables):
    rows = training.food_head_training_job(spark, small_tables).collect()
    assert len(rows) == models.food_network_evaluation_job(spark, small_tables).first().n_rows
    n_classes = food.class_dictionary(spark, small_tables).count()
    for r in rows:
        assert len(r.probs) == n_classes and math.isclose(sum(r.probs), 1, abs_tol=1e-5)
        assert r.predicted_ix == r.probs.index(max(r.probs))
