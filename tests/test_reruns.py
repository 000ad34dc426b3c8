"""Reruns over changed inputs, and rows or files that are easily lost: long names, empty files, short batches."""

from __future__ import annotations

import datetime

import numpy as np

from kiln import session
from kiln.functions import network
from kiln.operators import scoring
from kiln.plans import churn, food, training
from kiln.sources import folders
from kiln.sources.tables import IMAGE_FILES_SCHEMA


def test_changed_input_gets_a_new_folder(spark, tmp_path):
    table = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(table)
    first = session.job_dir(spark, "job", table)
    assert session.job_dir(spark, "job", table) == first
    spark.range(4).write.mode("append").parquet(table)
    assert session.job_dir(spark, "job", table) != first


def test_schema_report_names_stored_columns(spark, tmp_path):
    spark.range(2).selectExpr("id as account_id", "1.5D as renamed", "true as churn").write.parquet(str(tmp_path / "churn_train.parquet"))
    assert [tuple(r) for r in churn.churn_schema_report(spark, str(tmp_path)).orderBy("position").collect()] == [
        (1, "account_id", "bigint"), (2, "renamed", "double"), (3, "churn", "boolean")]


def test_ingest_shows_a_file_uploaded_again(spark, tmp_path):
    # Made-up landing events: the second upload of the path replaces the first.
    def land(file_id, day):
        at = datetime.datetime(2024, 1, day)
        row = {"file_id": file_id, "path": "food/pie/1.png", "modified_at": at, "listed_at": at, "content": b"", "length": 0}
        names = spark.createDataFrame([], IMAGE_FILES_SCHEMA).columns
        spark.createDataFrame([tuple(map(row.get, names))], IMAGE_FILES_SCHEMA).write.mode("append").parquet(str(tmp_path / "image_files.parquet"))
        food.food_image_ingest(spark, str(tmp_path))
        return [r.file_id for r in food.image_quarantine(spark, str(tmp_path)).collect()]

    assert land(1, 1) == [1]
    assert land(2, 2) == [2]


def test_long_names_are_stored_under_their_hash():
    assert folders.stored_name("a" * 255) == "a" * 255
    long = {folders.stored_name(c * 300) for c in "ab"}
    assert len(long) == 2 and all(len(n) == 64 for n in long)


def test_each_step_is_one_batch():
    rng = np.random.default_rng(0)
    layers = [{"type": "dense", "activation": "sigmoid", "kernel": np.zeros((2, 1)), "bias": np.zeros(1)}]
    x, y = rng.normal(size=(7, 2)), np.ones((7, 1))
    by_step, _, _ = network.train_batches(layers, x, y, 3, 1e-3, "binary", rng, steps=np.array([1, 1, 1, 2, 3, 3, 3]))
    by_size, _, _ = network.train_batches(layers, x, y, 3, 1e-3, "binary", rng)
    assert len(by_step) == 3 and len(by_size) == 3
    alone, _, _ = network.train_batches(layers, x, y, 3, 1e-3, "binary", rng, steps=np.arange(7))
    assert len(alone) == 7


def test_pixels_are_scaled_alike_in_training_and_scoring():
    for architecture in (training.FOOD_ARCHITECTURE, training.PET_ARCHITECTURE):
        assert scoring.input_scale(training.fresh_layers(architecture)) == training.PIXEL_SCALE
