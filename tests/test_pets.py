"""Pet jobs against brute-force restatements in plain Python over the same archives."""

from __future__ import annotations

import io
import math
import os
import re
import zipfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from kiln.functions import pixels as px
from kiln.functions import png
from kiln.operators import images
from kiln.plans import pets

PET = re.compile(r"^PetImages/(Cat|Dog)/([0-9]+)\.jpg$")


def archive_rows(folder):
    t = pq.read_table(os.path.join(folder, "pet_archives.parquet")).to_pylist()
    return [(r["archive_id"], r["path"], r["content"]) for r in t]


def brute_members(folder):
    out = []
    for aid, _, data in archive_rows(folder):
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            for info in zf.infolist():
                out.append((aid, info.filename, info.filename.endswith("/"), info.file_size, info.CRC))
    return out


def brute_images(folder):
    """(class, id) -> (member, archive_id, length, bytes) over all archives, lowest name then archive first."""
    found = {}
    for aid, _, data in sorted(archive_rows(folder)):
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            for info in zf.infolist():
                m = PET.match(info.filename)
                if not m:
                    continue
                key = ({"Cat": "cats", "Dog": "dogs"}[m.group(1)], int(m.group(2)))
                cand = (info.filename, aid, info.file_size, zf.read(info))
                if key not in found or cand[:2] < found[key][:2]:
                    found[key] = cand
    return found


def split_for(i):
    if 1000 <= i < 3000:
        return "train"
    if 3000 <= i < 3500:
        return "test"
    if 3500 <= i < 4000:
        return "validation"
    return None


def test_archive_members(spark, tables):
    got = sorted(tuple(r) for r in pets.archive_members(spark, tables).collect())
    assert got == sorted(brute_members(tables))


def test_member_crc_matches_bytes(tables):
    for _, _, data in archive_rows(tables):
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            for info in zf.infolist():
                if not info.filename.endswith("/"):
                    assert zipfile.crc32(zf.read(info)) == info.CRC


def test_archive_member_audit(spark, tables):
    members = brute_members(tables)
    holders = {}
    for aid, name, *_ in members:
        if PET.match(name):
            holders.setdefault(name, set()).add(aid)
    want = []
    for aid, path, _ in archive_rows(tables):
        mine = [m for m in members if m[0] == aid]
        kinds = []
        for _, name, is_dir, length, _ in mine:
            if is_dir:
                kinds.append("dir")
            elif ".." in name.split("/") or name.startswith("/"):
                kinds.append("unsafe")
            elif PET.match(name):
                kinds.append("image")
            else:
                kinds.append("other")
        imgs = [m for m, k in zip(mine, kinds) if k == "image"]
        want.append((aid, path, len(mine), kinds.count("dir"), kinds.count("unsafe"), kinds.count("image"),
                     kinds.count("other"), sum(1 for m in imgs if m[3] == 0),
                     sum(1 for m in imgs if len(holders[m[1]]) > 1)))
    got = sorted(tuple(r) for r in pets.archive_member_audit(spark, tables).collect())
    assert got == sorted(want)
    for r in got:
        assert r[3] + r[4] + r[5] + r[6] == r[2]


def test_union_index_split_paths(spark, tables):
    imgs = brute_images(tables)
    got = sorted(tuple(r) for r in pets.pet_union_labelled(spark, tables).collect())
    assert got == sorted((c, i, v[0], v[2]) for (c, i), v in imgs.items())
    classes = sorted({c for c, _ in imgs})
    got_ix = sorted(tuple(r) for r in pets.pet_class_index(spark, tables).collect())
    assert got_ix == [(c, k) for k, c in enumerate(classes)]
    want_split = sorted((c, i, split_for(i)) for c, i in imgs if split_for(i))
    assert sorted(tuple(r) for r in pets.pet_range_split(spark, tables).collect()) == want_split
    folder = {"train": "trainS", "test": "testS", "validation": "valS"}
    prefix = {"cats": "cat", "dogs": "dog"}
    want_paths = sorted((c, i, f"{folder[s]}/{c}/{prefix[c]}.{i}.jpg") for c, i, s in want_split)
    assert sorted(tuple(r) for r in pets.split_file_paths(spark, tables).collect()) == want_paths


def test_listed_selection(spark, tables):
    names = {m[1] for m in brute_members(tables)}
    got = {(r.class_name, r.pet_id): (r.split, r.found) for r in pets.pet_listed_selection(spark, tables).collect()}
    assert len(got) == 6000
    for c, folder in (("cats", "Cat"), ("dogs", "Dog")):
        for i in range(1000, 4000):
            assert got[(c, i)] == (split_for(i), f"PetImages/{folder}/{i}.jpg" in names)


def test_missing_files(spark, tables):
    names = {m[1] for m in brute_members(tables)}
    folder = {"train": "trainS", "test": "testS", "validation": "valS"}
    prefix = {"cats": "cat", "dogs": "dog"}
    want = sorted((split_for(i), c, i, f"{folder[split_for(i)]}/{c}/{prefix[c]}.{i}.jpg")
                  for c, d in (("cats", "Cat"), ("dogs", "Dog")) for i in range(1000, 4000)
                  if f"PetImages/{d}/{i}.jpg" not in names)
    assert sorted(tuple(r) for r in pets.missing_files(spark, tables).collect()) == want


def test_split_job_copies_bytes_unchanged_and_reruns(spark, tables):
    imgs = brute_images(tables)
    rows = pets.pet_archive_split_job(spark, tables).collect()
    prefix = {"cats": "cat", "dogs": "dog"}
    want = sorted((split_for(i), c, i, f"{prefix[c]}.{i}.jpg", v[2])
                  for (c, i), v in imgs.items() if split_for(i))
    assert sorted(tuple(r) for r in rows) == want
    out = pets.split_folder(spark, tables)
    folder = {"train": "trainS", "test": "testS", "validation": "valS"}
    for split, c, i, name, _ in want:
        with open(os.path.join(out, "files", folder[split], c, name), "rb") as fh:
            assert fh.read() == imgs[(c, i)][3]
    # A second run finds the completion mark and returns the same rows.
    again = pets.pet_archive_split_job(spark, tables).collect()
    assert sorted(tuple(r) for r in again) == want


def brute_sample_checksum(data):
    """Decode, convert to RGB and resize to 150 x 150 with explicit loops; None if it does not decode."""
    status, pix = png.try_decode(data)
    if pix is None:
        return None
    h, w, ch = pix.shape
    total = 0
    for y in range(150):
        sy = math.floor((y + 0.5) * h / 150)
        for x in range(150):
            sx = math.floor((x + 0.5) * w / 150)
            p = pix[sy, sx]
            rgb = (p[0], p[0], p[0]) if ch == 1 else (p[0], p[1], p[2])
            for c in range(3):
                total += ((y * 150 + x) * 3 + c + 1) * int(rgb[c])
    return total


def test_image_folder_dataset(spark, small_tables):
    imgs = brute_images(small_tables)
    want = []
    skipped = 0
    for (c, i), v in imgs.items():
        s = split_for(i)
        if not s:
            continue
        cs = brute_sample_checksum(v[3])
        if cs is None:
            skipped += 1
        else:
            want.append((s, c, i, {"cats": 0, "dogs": 1}[c], cs))
    got = sorted(tuple(r) for r in pets.pet_image_folder_dataset(spark, small_tables).collect())
    assert got == sorted(want)
    counted = sum(r.n_skipped for r in pets.skipped_files(spark, small_tables).collect())
    assert counted == skipped


def test_transform_laws(spark, small_tables):
    base = {(r.class_name, r.pet_id): r.checksum
            for r in pets.pet_image_folder_dataset(spark, small_tables).where("split = 'train'").collect()}
    assert base
    for df in (pets.rotate_images(spark, small_tables, 0.0), pets.shift_images(spark, small_tables, 0, 0),
               pets.zoom_images(spark, small_tables, 1.0, 1.0)):
        assert {(r.class_name, r.pet_id): r.checksum for r in df.collect()} == base
    zero_shear = pets.shear_images(spark, small_tables, (0.0,)).collect()
    assert {(r.class_name, r.pet_id): r.checksum for r in zero_shear} == base


def test_flip_twice_is_identity():
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    assert np.array_equal(px.flip_left_right(px.flip_left_right(img)), img)
    assert int(px.flip_left_right(img).astype(int).sum()) == int(img.astype(int).sum())


def brute_affine(img, rows):
    """Per-pixel loop over a 2x3 output-to-source map in centred coordinates with edge clamping."""
    h, w, _ = img.shape
    cy, cx = (h - 1) / 2, (w - 1) / 2
    out = np.empty_like(img)
    for y in range(h):
        for x in range(w):
            u, v = y - cy, x - cx
            sy = math.floor(cy + rows[0][0] * u + rows[0][1] * v + rows[0][2] + 0.5)
            sx = math.floor(cx + rows[1][0] * u + rows[1][1] * v + rows[1][2] + 0.5)
            out[y, x] = img[min(max(sy, 0), h - 1), min(max(sx, 0), w - 1)]
    return out


@pytest.mark.parametrize("theta", [40.0, -17.5, 90.0])
def test_rotation_matches_loop(theta):
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, size=(9, 12, 3), dtype=np.uint8)
    c = px.on_grid(math.cos(math.radians(theta)))
    s = px.on_grid(math.sin(math.radians(theta)))
    want = brute_affine(img, [[c, -s, 0], [s, c, 0]])
    assert np.array_equal(px.affine_sample(img, px.rotation(theta)), want)


def test_shift_shear_zoom_match_loop():
    rng = np.random.default_rng(2)
    img = rng.integers(0, 256, size=(10, 8, 3), dtype=np.uint8)
    assert np.array_equal(px.affine_sample(img, px.shift(-3, 4)), brute_affine(img, [[1, 0, -3], [0, 1, 4]]))
    c, s = px.on_grid(math.cos(math.radians(20))), px.on_grid(math.sin(math.radians(20)))
    assert np.array_equal(px.affine_sample(img, px.shear(20)), brute_affine(img, [[1, -s, 0], [0, c, 0]]))
    zy, zx = px.on_grid(0.8), px.on_grid(1.2)
    assert np.array_equal(px.affine_sample(img, px.zoom(0.8, 1.2)), brute_affine(img, [[zy, 0, 0], [0, zx, 0]]))


def test_augment_parameters_in_range(spark, small_tables):
    rows = pets.augment_training_images(spark, small_tables).collect()
    assert rows
    for r in rows:
        assert -40 <= r.theta <= 40 and -30 <= r.dy <= 30 and -30 <= r.dx <= 30
        assert -0.2 <= r.s <= 0.2 and 0.8 <= r.zy <= 1.2 and 0.8 <= r.zx <= 1.2


def test_augment_variants_repeatable(spark, small_tables):
    a = sorted(tuple(r) for r in pets.augment_variants(spark, small_tables).collect())
    b = sorted(tuple(r) for r in pets.augment_variants(spark, small_tables).repartition(3).collect())
    assert a == b
    n_train = pets.train_samples(spark, small_tables).count()
    assert len(a) == 4 * n_train


def test_preview_range(spark, small_tables):
    rows = pets.tensor_to_image_preview(spark, small_tables).collect()
    assert rows
    for r in rows:
        assert r.n_zero >= 1
    vals = np.array([0.2, 0.4, 0.4, 1.0], dtype=np.float32)
    assert px.range_scale(vals).tolist() == [0, 63, 63, 255]
    assert px.range_scale(np.full(4, 0.5, dtype=np.float32)).tolist() == [0, 0, 0, 0]


def test_minibatch_laws(spark, small_tables):
    n = pets.train_samples(spark, small_tables).count()
    rows = pets.minibatch_assignment(spark, small_tables).collect()
    per_pass = -(-n // 32)
    batches = {}
    for r in rows:
        k = (r.epoch - 1) * 100 + (r.step - 1)
        batches.setdefault(k, []).append(r)
    assert sorted(batches) == list(range(1000))
    passes = {}
    for k, rs in batches.items():
        assert len({r["pass"] for r in rs}) == 1
        p = rs[0]["pass"]
        assert p == k // per_pass + 1
        last = k % per_pass == per_pass - 1
        assert len(rs) == (n - 32 * (per_pass - 1) if last else 32)
        passes.setdefault(p, []).extend((r.class_name, r.pet_id) for r in rs)
    for p, members in passes.items():
        assert len(members) == len(set(members))
        if p < max(passes):
            assert len(members) == n


def test_exact_sample_size_and_repeatable(spark, small_tables):
    base = pets.train_samples(spark, small_tables).select("class_name", "pet_id", "label")
    n = base.count()
    for k in (1, max(1, n // 2), n + 5):
        a = pets.exact_sample(base, ["class_name", "pet_id"], k).collect()
        b = pets.exact_sample(base.repartition(5), ["class_name", "pet_id"], k).collect()
        assert len(a) == min(k, n)
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_preview_is_exact_for_every_level(spark):
    levels = list(range(52))
    row = images.range_preview(spark.createDataFrame([(1, bytearray(levels))], "pet_id bigint, pixels binary")).first()
    assert row.checksum == px.checksum(np.array([255 * v // 51 for v in levels])) and row.n_zero == 1
