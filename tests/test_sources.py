"""File sources: numbered lines, class-folder listings and JVM image decoding, against plain Python."""

from __future__ import annotations

import os

import numpy as np

from kiln.functions import pixels as px
from kiln.functions import png
from kiln.plans import pets
from kiln.sources import files


def test_line_scan(spark, tmp_path):
    # Made-up class list with blank and padded lines.
    text = "apple_pie\n  baby_back_ribs \r\n\nbaklava\n"
    f = tmp_path / "classes.txt"
    f.write_text(text)
    plain = sorted(r.line for r in files.line_scan(spark, str(f)).collect())
    assert plain == sorted(["apple_pie", "baby_back_ribs", "", "baklava"])


def test_listing_and_image_scan(spark, small_tables):
    out = pets.split_folder(spark, small_tables)
    listed = files.list_class_files(spark, os.path.join(out, "files"), "*.jpg").collect()
    on_disk = []
    for dirpath, _, names in os.walk(os.path.join(out, "files")):
        on_disk += [(os.path.basename(dirpath), n) for n in names if n.endswith(".jpg")]
    assert sorted((r.class_name, r.file_name) for r in listed) == sorted(on_disk)
    scanned = {os.path.basename(r.path): r for r in files.image_scan(spark, os.path.join(out, "files")).collect()}
    for dirpath, _, names in os.walk(os.path.join(out, "files")):
        for n in names:
            with open(os.path.join(dirpath, n), "rb") as fh:
                status, pix = png.try_decode(fh.read())
            if pix is not None and pix.shape[2] == 3 and n in scanned:
                r = scanned[n]
                got = np.frombuffer(r.pixels, dtype=np.uint8).reshape(r.height, r.width, r.channels)
                assert px.checksum(got) == px.checksum(pix)
