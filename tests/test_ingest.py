"""Image-table upserts and the write-once split jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from kiln.functions import pixels as px
from kiln.functions import png
from kiln.plans import food
from kiln.sources import folders
from kiln.sources.tables import read_table


def brute_current(folder):
    """Newest version per path by (modified_at, listed_at, file_id), repeated events once."""
    rows = pq.read_table(os.path.join(folder, "image_files.parquet")).to_pylist()
    best = {}
    for r in rows:
        key = (r["modified_at"], r["listed_at"], r["file_id"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return {p: r for p, (_, r) in best.items()}


def brute_images(folder):
    out = {}
    for path, r in brute_current(folder).items():
        status, pix = png.try_decode(r["content"])
        if pix is not None:
            parts = path.split("/")
            h, w, c = pix.shape
            out[r["file_id"]] = (path, parts[-2], parts[-1], h, w, c, px.checksum(pix))
    return out


def test_food_image_ingest(spark, tables):
    got = {r.file_id: (r.path, r.class_name, r.file_name, r.height, r.width, r.channels, r.checksum)
           for r in food.food_image_ingest(spark, tables).collect()}
    assert got == brute_images(tables)
    # A rerun over the same events rewrites the same batch and adds nothing.
    again = food.food_image_ingest(spark, tables).collect()
    assert len(again) == len(got)


def test_split_materialize_once(spark, small_tables):
    want = sorted(tuple(r) for r in food.manifest_split(spark, small_tables).collect())
    first = sorted(tuple(r) for r in food.split_materialize_once(spark, small_tables).collect())
    second = sorted(tuple(r) for r in food.split_materialize_once(spark, small_tables).collect())
    assert first == want and second == want


def test_incomplete_output_is_refused(tmp_path):
    target = str(tmp_path / "out")
    os.makedirs(target)
    with pytest.raises(folders.IncompleteOutput):
        folders.materialize_once(target, lambda _: None)
    done = str(tmp_path / "done")
    assert folders.materialize_once(done, lambda f: folders.write_bytes(folders.join(f, "x"), b"1"))
    assert not folders.materialize_once(done, lambda f: pytest.fail("must not write twice"))


def test_manifest_split_job_writes_bytes(spark, tables):
    rows = food.food_manifest_split_job(spark, tables).collect()
    split = {(r.split, r.file_id): r.unlisted for r in food.manifest_split(spark, tables).collect()}
    out = food.split_files_folder(spark, tables)
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    for r in rejected:
        assert r.file_name in (".", "..") or r.class_name in (".", "..")
    written = {(r.split, r.file_id): r.unlisted for r in rows}
    assert written.keys().isdisjoint((r.split, r.file_id) for r in rejected)
    assert {**written, **{(r.split, r.file_id): r.unlisted for r in rejected}} == split
    current = {r["file_id"]: r for r in brute_current(tables).values()}
    for r in rows:
        with open(os.path.join(out, "files", r.split, *map(folders.stored_name, (r.class_name, r.file_name))), "rb") as fh:
            assert fh.read() == current[r.file_id]["content"]
