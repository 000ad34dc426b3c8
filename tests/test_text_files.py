"""Text and CSV files give back their lines and values, however they are split or quoted."""

from __future__ import annotations

import random
import re

import pytest

from kiln.sources import csv_files, files


@pytest.fixture
def tiny_parts(spark):
    """Read files in parts of a few bytes."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in old:
        spark.conf.set(key, "7")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def _lines(text: str) -> list[str]:
    parts = re.split("\r\n|\n|\r", text)
    return [p.strip(" \t\r\n") for p in (parts[:-1] if parts[-1] == "" else parts)]


def test_positions_in_files_read_in_parts(spark, tiny_parts, tmp_path):
    draw = random.Random(11)
    texts = ["".join(draw.choices(["a", "bc", " ", "\t", "é", "\n", "\r\n", "\r"], k=draw.randint(0, 60))) for _ in range(12)]
    texts += ["", "\n", "\r", "last line without end", "\r\n\r\n"]
    for i, text in enumerate(texts):
        (tmp_path / f"f{i}.txt").write_bytes(text.encode())
    found = files.numbered_lines(spark, str(tmp_path)).collect()
    for i, text in enumerate(texts):
        own = sorted((r.position, r.text) for r in found if r.file.endswith(f"/f{i}.txt"))
        assert own == list(enumerate(_lines(text)))


def test_positions_over_the_files_of_a_folder(spark, tmp_path):
    for name, lines in (("part-2", "c\nd\n"), ("part-1", "a\nb\n"), ("part-10", "e\n")):
        (tmp_path / "kind=x").mkdir(exist_ok=True)
        (tmp_path / "kind=x" / name).write_text(lines)
    found = files.numbered_lines(spark, str(tmp_path), by_folder=True).orderBy("position").collect()
    assert [(r.kind, r.position, r.text) for r in found] == [("x", i, t) for i, t in enumerate("abcde")]


def test_csv_gives_back_odd_text_and_numbers(spark, tmp_path):
    texts = ["", None, " a ", "a,b", 'q"x"', "l1\nl2", "l1\r\nl2", "cr\rx", "\\", '\\"', '"', '""', "é", "é", "007", "NULL", "#c", " ", "\t", "a\\", "x\r", "\n", "true"]
    numbers = [0.1, None, 1e-300, -0.0, float("inf"), 9999.0, 1 / 3]
    rows = [(t, numbers[i % len(numbers)], i if i % 3 else None, None if i % 4 else True) for i, t in enumerate(texts)]
    schema = "text string, d double, i int, b boolean"
    csv_files.write_csv(spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "c"))
    got = csv_files.read_csv(spark, str(tmp_path / "c"), schema).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows))
    other_order = csv_files.read_csv(spark, str(tmp_path / "c"), "i int, text string")
    assert sorted(map(repr, map(tuple, other_order.collect()))) == sorted(repr((r[2], r[0])) for r in rows)


def test_inferred_types_and_their_differences(spark, tmp_path):
    for name, sql in (("a", "SELECT 1 AS x, 'u' AS y"), ("b", "SELECT 1.5 AS x, 'v' AS y, true AS z")):
        csv_files.write_csv(spark.sql(sql), str(tmp_path / name))
    found = {name: csv_files.inferred_types(spark, str(tmp_path / name)) for name in "ab"}
    rows = {tuple(r) for r in csv_files.type_differences(spark, found).collect()}
    assert rows == {("x", "int", "double"), ("z", None, "boolean")}
