"""Feature importance, the comparison of classifiers and the scoring stream against plain versions and each other."""

from __future__ import annotations

import math
import os
import random
import statistics

import pytest

from kiln.operators import comparison, prepare
from kiln.plans import churn
from kiln.sources.tables import CHURN_SCHEMA
from kiln.streaming import accounts
from sql_comparison import data_root


def test_importance_finds_what_matters(spark):
    folder = os.path.join(data_root(), "sf0.1")
    assert max(r.auc_drop for r in churn.churn_feature_importance(spark, folder).collect()) > 0.02


def test_comparison(spark):
    rows = churn.churn_model_comparison_job(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert [r.model for r in rows] == ["tree", "forest", "boosted", "logistic"]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_auc == max(r.cv_auc for r in rows) and chosen[0].test_auc > 0.6
    tied = [comparison.Compared(name, auc, None, None) for name, auc in (("a", None), ("b", 0.7), ("c", 0.7))]
    assert comparison.best(tied).name == "b"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_scores_each_account_once(spark, folder, tmp_path):
    root = os.path.join(data_root(), folder)
    landing, scorer, scores, checkpoint = (str(tmp_path / p) for p in ("landing", "scorer", "scores", "checkpoint"))
    train, test = (spark.read.schema(CHURN_SCHEMA).parquet(f"{root}/churn_{name}.parquet") for name in ("train", "test"))
    accounts.save_scorer(train, scorer)
    for part in ("account_id % 3 = 0", "account_id % 3 < 2", "true"):  # later deliveries repeat earlier lines
        test.where(part).repartition(2).write.mode("append").parquet(landing)
        accounts.score_arrivals(spark.readStream.schema(CHURN_SCHEMA).parquet(landing), scorer, scores, checkpoint)
    found = {r.account_id: r for r in spark.read.parquet(scores).collect()}
    assert spark.read.parquet(scores).count() == len(found) == test.select("account_id").distinct().count()
    assert found == {r.account_id: r for r in churn.churn_scoring_stream(spark, root).collect()}

    tree = {r.account_id: r.prediction for r in churn.churn_tree_job(spark, root).collect()}
    assert all(found[i].prediction == p for i, p in tree.items() if not found[i].filled)
    usable = {r.account_id: r for r in prepare.clean(prepare.distinct_accounts(test)).collect()}
    fills = spark.read.parquet(f"{scorer}/fills").first()
    cleaned = prepare.clean(prepare.distinct_accounts(train)).collect()
    for name in prepare.FEATURES:
        values = [r[name] for r in cleaned if r[name] is not None and not math.isnan(r[name])]
        assert math.isclose(fills[name], statistics.median(values) if values else 0)
    for i, r in found.items():
        assert r.filled == [c for c in prepare.FEATURES if usable[i][c] is None or math.isnan(usable[i][c])]
