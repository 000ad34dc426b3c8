"""Running totals, curves, confusion tables, pair statistics and drift against plain versions."""

from __future__ import annotations

import math
import random
from bisect import bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.functions import tensors
from kiln.operators import profile


def test_drift_with_nan_and_nulls(spark):
    draw = random.Random(4)
    values = [None, float("nan"), -1.0, 0.0, 0.5, 2.0]
    rows = [(draw.choice(["a", "b"]), draw.choice(values), None, 1.0) for _ in range(300)]
    df = spark.createDataFrame(rows, "side string, x double, nothing double, same double")
    found = {r.column_name: r for r in profile.drift(df, ["x", "nothing", "same"], "side", ("a", "b")).collect()}
    sides = [sorted(math.inf if math.isnan(x) else x for s, x, *_ in rows if s == side and x is not None) for side in "ab"]
    want = max(abs(bisect_right(sides[0], v) / len(sides[0]) - bisect_right(sides[1], v) / len(sides[1])) for v in (-1.0, 0.0, 0.5, 2.0, math.inf))
    assert math.isclose(found["x"].distance, want)
    nulls = [sum(s == "a" and x is None for s, x, *_ in rows), sum(s == "a" for s, *_ in rows)]
    assert math.isclose(found["x"].null_share_a, nulls[0] / nulls[1])
    assert (found["nothing"].distance, found["nothing"].mean_a, found["nothing"].null_share_b) == (None, None, 1.0)
    assert found["same"].distance == 0.0


def test_drift_reads_its_rows_once(spark):
    """All figures come from stored counts, and an infinite value or NaN on one side leaves the other side's mean alone."""
    at, inf = F.col("id") + 1, float("inf")
    df = spark.range(6).select(F.element_at(F.array(*map(F.lit, "aaabbb")), at.cast("int")).alias("side"),
                               F.element_at(F.array(*map(F.lit, (1.0, 4.0, 4.0, inf, 4.0, None))), at.cast("int")).alias("x"),
                               F.element_at(F.array(*map(F.lit, (float("nan"), 0.0, None, 1.0, 2.0, 2.0))), at.cast("int")).alias("y"))
    report = profile.drift(df, ["x", "y"], "side", ("a", "b"))
    assert "Range" not in report._jdf.queryExecution().executedPlan().toString()
    x, y = sorted(report.collect())
    assert (x.null_share_a, x.null_share_b, x.mean_a, x.mean_b, x.distance) == (0.0, pytest.approx(1 / 3), 3.0, inf, 0.5)
    assert math.isnan(y.mean_a) and (y.null_share_a, y.mean_b, y.distance) == (pytest.approx(1 / 3), pytest.approx(5 / 3), 0.5)


def test_pairs_hand_on_few_rows(spark):
    """Pair statistics do not unpivot rows: each task hands on one small table."""
    df = spark.range(10_000).select(F.col("id").cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"),
                                    F.when(F.col("id") % 3 == 0, F.col("id").cast("double") * -2).alias("z"), F.lit(5.0).alias("c"))
    found = {(r.col_a, r.col_b): (r.n, r["corr"]) for r in profile.pairwise_correlation(df, ["x", "y", "z", "c"]).collect()}
    x = np.arange(10_000.0)
    assert found["x", "z"] == (3334, pytest.approx(-1.0)) and found["x", "c"] == (10_000, None)
    assert found["x", "y"] == (10_000, pytest.approx(np.corrcoef(x, x % 7)[0, 1], abs=1e-9))
    assert "Generate" not in profile.pairwise_correlation(df, ["x", "y"])._jdf.queryExecution().toString()
    cells = profile.pairwise_density(df, ["x", "y"], 10)
    assert cells.agg(F.sum("n")).first()[0] == 10_000


def test_reshape_keeps_every_value_or_fails(spark):
    df = spark.createDataFrame([([float(i) for i in range(24)],)], "v array<float>")
    row = df.select(tensors.reshaped(F.col("v"), (2, 3, 4)).alias("t")).select("t", tensors.flat(F.col("t"), 3).alias("v")).first()
    assert row.t == np.arange(24.0).reshape(2, 3, 4).tolist() and row.v == list(range(24))
    with pytest.raises(Exception, match="tensor of shape"):
        df.select(tensors.reshaped(F.col("v"), (5, 5))).collect()


def test_numbers_as_plain_digits(spark):
    values = {1.5e10: "15000000000.0", 1e7: "10000000.0", -12345678.25: "-12345678.25", 1e-4: "0.0001", -2.5e-7: "-0.00000025",
              242.9: "242.9", 9999.0: "9999.0", 0.0: "0.0", 1e22: "1" + "0" * 22 + ".0", None: None}
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(profile.to_text("x", "double")).collect()] == list(values.values())
