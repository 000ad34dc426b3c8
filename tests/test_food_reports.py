"""Food network reports, merged runs and image stages against plain versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from kiln.functions import network, png
from kiln.operators import images, scoring
from kiln.plans import food, models


def test_class_report_adds_up_to_the_evaluation(spark, small_tables):
    whole = models.food_network_evaluation_job(spark, small_tables).first()
    rows = models.food_class_report(spark, small_tables).collect()
    assert len(rows) == len({r.class_ix for r in rows}) == food.class_dictionary(spark, small_tables).count()
    assert sum(r.n_rows for r in rows) == sum(r.n_predicted for r in rows) == whole.n_rows
    assert whole.n_rows == 0 or math.isclose(sum(r.n_correct for r in rows) / whole.n_rows, whole.accuracy, abs_tol=1e-12)


def test_split_scores_come_from_that_split_alone(spark, small_tables):
    scored = {r.file_id: r.predicted_ix for r in models.network_scores(spark, small_tables).collect()}
    test = {r.file_id for r in food.manifest_split(spark, small_tables).where("split = 'test'").collect()}
    found = {r.file_id: r.predicted_ix for r in models.food_scores(spark, small_tables, "test").collect()}
    assert found == {k: v for k, v in scored.items() if k in test}


def test_learning_curve(spark, small_tables, monkeypatch):
    monkeypatch.setattr(models, "PIECE", 100)
    curve = models.food_run_learning_curve(spark, small_tables).orderBy("run_id", "epoch").collect()
    merged = models.replica_weight_average(spark, small_tables).collect()
    assert [(r.run_id, r.epoch) for r in curve] == sorted({(r.run_id, r.epoch) for r in merged})
    assert {r.n_rows for r in curve} == {models.food_network_evaluation_job(spark, small_tables).first().n_rows}
    copies = pq.read_table(os.path.join(small_tables, "replica_weights.parquet")).to_pandas()
    copies = copies.drop_duplicates(["run_id", "epoch", "layer_name", "param_name", "shard"])
    for r in merged:
        own = copies[(copies.run_id == r.run_id) & (copies.epoch == r.epoch) & (copies.layer_name == r.layer_name) & (copies.param_name == r.param_name)]
        want = np.average(np.stack(own["values"]).astype(float), axis=0, weights=own.n_rows)
        assert (r.n_shards, r.n_rows) == (len(own), own.n_rows.sum()) and np.allclose(r["values"], want, atol=1e-6)


def test_feature_maps_equal_extracted_features(spark, small_tables):
    features = {(r.class_name, r.pet_id): r.features for r in models.pet_feature_extraction_job(spark, small_tables).collect()}
    rows = models.feature_map_reshape(spark, small_tables).collect()
    assert len(rows) == len(features) > 0
    for r in rows:
        assert r.features == features[r.class_name, r.pet_id] == np.array(r.feature_map).ravel().tolist()
        assert np.array(r.feature_map).shape == (8, 8, 8)


def test_decoding_hands_on_pixels_in_bounded_parts(monkeypatch):
    """However many images arrive at once, a part holds the byte limit and one image more at most."""
    monkeypatch.setattr(images, "OUTPUT_BYTES", 1000)
    made = []

    def arrays():
        for i in range(50):
            made.append(i)
            yield np.zeros((10, 10, 3), np.uint8) if i % 5 else None

    sizes = []
    for part, found in images._bounded(pd.DataFrame({"id": range(50)}), arrays(), lambda a: a):
        assert len(part) == len(found) and made[-1] == part["id"].iloc[-1]
        sizes.append(sum(a.nbytes for a in found if a is not None))
    assert max(sizes) <= 1300 and sum(sizes) == 40 * 300


def test_scoring_takes_few_images_at_a_time(spark, monkeypatch):
    """However many images arrive at once, only a few go through the network together."""
    together = []
    monkeypatch.setattr(network, "forward", lambda net, x, upto=None: together.append(len(x)) or x[:, 0, 0, :2])
    images_df = spark.createDataFrame([], "file_id bigint, height int, width int, channels int, pixels binary")
    monkeypatch.setattr(type(images_df), "mapInArrow", lambda self, run, schema: run)
    run = scoring.score_images(images_df, [{"type": "flatten", "config": {}}])
    rows = [{"file_id": i, "height": 32, "width": 32, "channels": 3, "pixels": bytes([i % 256]) * 3072} for i in range(1000)]
    scored = [row for part in run([pa.RecordBatch.from_pylist(rows)]) for row in part.to_pylist()]
    assert scored == [{"file_id": i, "output": [i % 256] * 2} for i in range(1000)]
    assert max(together) <= 128 and sum(together) == 1000


def test_decoding_works_on_arrow_batches_in_parts(spark, monkeypatch):
    """A batch of many images is handed on in small parts; nulls, empty and broken files keep their rows."""
    monkeypatch.setattr(images, "OUTPUT_BYTES", 1000)
    good = png.encode(np.arange(300).astype(np.uint8).reshape(10, 10, 3))
    files = spark.createDataFrame([], "file_id bigint, content binary")
    monkeypatch.setattr(type(files), "mapInArrow", lambda self, run, schema: run)
    contents = [(good, None, b"", b"no picture")[i % 4] for i in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(contents, pa.binary())], names=["file_id", "content"])
    parts = list(images.decode_images(files)([batch]))
    assert max(p.num_rows for p in parts) <= 16 and [r for p in parts for r in p["file_id"].to_pylist()] == list(range(40))
    assert [s for p in parts for s in p["status"].to_pylist()] == ["ok", "empty", "empty", "undecodable"] * 10


def test_image_tables_of_the_collection(spark, small_tables):
    """Decoded, resized, filtered and rescaled images agree with decoding each current file by itself."""
    current = {r.file_id for r in food.current_listing(spark, small_tables).collect()}
    files = pq.read_table(os.path.join(small_tables, "image_files.parquet"), columns=["file_id", "content"]).to_pydict()
    plain = {i: png.try_decode(c) for i, c in zip(files["file_id"], files["content"], strict=True) if i in current}
    good = {i: pixels for i, (status, pixels) in plain.items() if status == "ok"}
    assert {r.file_id: r.status for r in food.image_decode(spark, small_tables).collect()} == {i: status for i, (status, _) in plain.items()}
    for r in food.image_tensors(spark, small_tables).collect():
        assert r.values == good[r.file_id].ravel().tolist() and r.shape == list(good[r.file_id].shape)
    for r in food.rescaled_tensors(spark, small_tables).collect():
        assert np.allclose(r.values, good[r.file_id].ravel() / 255, atol=1e-6)
    rgb = {i for i, pixels in good.items() if pixels.shape[2] == 3}
    assert {r.file_id for r in food.image_shape_filter(spark, small_tables).collect()} == rgb
    assert {(r.height, r.width) for r in food.resize_images(spark, small_tables).collect()} == {(200, 200)}
    assert {r.file_id for r in food.image_tensors(spark, small_tables).select("file_id").collect()} == set(good)
