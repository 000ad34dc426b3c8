"""Profiling operators: schema listing, summary statistics, histograms, pair panels, previews.

Every statistic is one aggregation pass with map-side partial aggregation, so
a hot key or a skewed column costs nothing extra.  Per-column results are
turned into rows with ``inline`` over a one-row aggregate instead of being
assembled on the Spark driver; only bounded scalars (a column's minimum and
maximum) are ever fetched, to place histogram bin edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.keys import key_uniform
from kiln.operators.ranking import running_totals

NUMERIC_TYPES = ("int", "double")
SUMMARY_TYPES = ("int", "bigint", "double")


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def numeric_columns(df: DataFrame, types=NUMERIC_TYPES) -> list[str]:
    """Names of columns whose type name is exactly one of ``types``, in schema order."""
    return [name for name, t in df.dtypes if t in types]


def select_numeric(df: DataFrame, types=NUMERIC_TYPES) -> DataFrame:
    return df.select(*numeric_columns(df, types))


def _stack(agg_row: DataFrame, structs) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, cols=None, summary_types=SUMMARY_TYPES) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, in one pass.

    Columns of other types get only their non-null count.  Output columns:
    position, column_name, data_type, n_non_null, mean, stddev, min, max.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if f.dataType.simpleString() in summary_types:
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"a{i}"), F.stddev_samp(d).alias(f"s{i}"),
                     F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
    one = df.agg(*aggs)
    null = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(fields):
        numeric = f.dataType.simpleString() in summary_types
        structs.append(F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("n_non_null"),
            (F.col(f"a{i}") if numeric else null).alias("mean"),
            (F.col(f"s{i}") if numeric else null).alias("stddev"),
            (F.col(f"lo{i}") if numeric else null).alias("min"),
            (F.col(f"hi{i}") if numeric else null).alias("max"),
        ))
    return _stack(one, structs)


def column_ranges(df: DataFrame, cols) -> dict[str, tuple]:
    """Minimum and maximum of each column's non-null values (a bounded, one-row result)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def bin_column(col: str, lo, hi, bins: int = 10):
    """Equal-width bin in 1..bins; the maximum falls in the last bin; constant columns in bin 1."""
    v = F.col(col).cast("double")
    if lo is None:
        return F.lit(None).cast("int")
    if lo == hi:
        return F.when(v.isNotNull(), F.lit(1))
    width = F.lit((hi - lo) / bins)
    b = F.floor((v - F.lit(lo)) / width).cast("int") + 1
    return F.when(v.isNotNull(), F.least(b, F.lit(bins)))


def with_bins(df: DataFrame, cols, ranges, bins: int = 10) -> DataFrame:
    return df.select(*[bin_column(c, *ranges[c], bins=bins).alias(f"bin_{i}") for i, c in enumerate(cols)])


def _edges(ranges, cols, bins):
    """Literal lookup for the lower and upper edge of each (column, bin)."""
    rows = []
    for c in cols:
        lo, hi = ranges[c]
        if lo is None:
            continue
        w = (hi - lo) / bins
        for b in range(1, bins + 1):
            rows.append((c, b, lo + (b - 1) * w, lo + b * w))
    return rows


def histograms(df: DataFrame, cols=None, bins: int = 10, ranges=None) -> DataFrame:
    """Equal-width histogram of each column: column_name, bin, lower, upper, n."""
    cols = cols or numeric_columns(df)
    ranges = ranges or column_ranges(df, cols)
    binned = with_bins(df, cols, ranges, bins)
    long = binned.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"bin_{i}").alias("bin")) for i, c in enumerate(cols)
    ]))).where(F.col("bin").isNotNull())
    counts = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    edges = df.sparkSession.createDataFrame(
        _edges(ranges, cols, bins), "column_name string, bin int, lower double, upper double")
    return counts.join(F.broadcast(edges), ["column_name", "bin"]).select(
        "column_name", "bin", "lower", "upper", "n")


def sampled_histograms(df: DataFrame, key: str, seed: int, fraction: float = 0.1, cols=None,
                       bins: int = 10, ranges=None) -> DataFrame:
    """Estimate each histogram from a keyed Bernoulli sample, scaling counts by 1 / fraction.

    Bin edges come from the full columns, so estimates line up with the exact
    histogram bin for bin.
    """
    cols = cols or [c for c in numeric_columns(df) if c != key]
    ranges = ranges or column_ranges(df, cols)
    sample = sample_rows(df, key, seed, fraction)
    binned = with_bins(sample, cols, ranges, bins)
    long = binned.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"bin_{i}").alias("bin")) for i, c in enumerate(cols)
    ]))).where(F.col("bin").isNotNull())
    scale = round(1 / fraction)
    return long.groupBy("column_name", "bin").agg(
        (F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("estimated_n"))


def _pair_names(df: DataFrame, cols: list[str]) -> DataFrame:
    """pair (a's place times the number of columns, plus b's), col_a and col_b for a before b."""
    return df.sparkSession.createDataFrame(
        [(i * len(cols) + j, cols[i], cols[j]) for i, j in combinations(range(len(cols)), 2)], "pair int, col_a string, col_b string")


def pairwise_density(df: DataFrame, cols=None, bins: int = 10, ranges=None) -> DataFrame:
    """Two-dimensional bin counts for every column pair (a before b in the given order).

    Each task marks the bin of every value in a matrix of zeros and ones.  The product
    of that matrix with itself holds the counts of all cells of all pairs, so a task
    hands on one small table and not a row for each account and pair.
    """
    cols = cols or numeric_columns(df)
    ranges = ranges or column_ranges(df, cols)
    binned = with_bins(df, cols, ranges, bins).select(*(F.coalesce(f"bin_{i}", F.lit(0)).cast("int") for i in range(len(cols))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((len(cols) * (bins + 1),) * 2)
        for batch in batches:
            marks = np.zeros((batch.num_rows, len(cells)), np.float32)
            for i, column in enumerate(batch.columns):
                marks[np.arange(len(marks)), i * (bins + 1) + column.to_numpy()] = 1
            cells += marks.T @ marks  # exact: a batch has far fewer rows than float32 can count
        a, b = np.nonzero(cells)
        used = (a // (bins + 1) < b // (bins + 1)) & (a % (bins + 1) > 0) & (b % (bins + 1) > 0)
        a, b = a[used], b[used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in ((a // (bins + 1) * len(cols) + b // (bins + 1), pa.int32()), (a % (bins + 1), pa.int32()),
                                         (b % (bins + 1), pa.int32()), (cells[a, b].astype(np.int64), pa.int64()))],
            names=["pair", "bin_a", "bin_b", "n"])

    counts = binned.mapInArrow(run, "pair int, bin_a int, bin_b int, n bigint").groupBy("pair", "bin_a", "bin_b").agg(F.sum("n").alias("n"))
    return counts.join(F.broadcast(_pair_names(df, cols)), "pair").select("col_a", "col_b", "bin_a", "bin_b", "n")


def pairwise_correlation(df: DataFrame, cols=None, means_of: DataFrame | None = None) -> DataFrame:
    """Pearson correlation for every column pair over rows where both are non-null.

    Each task adds up products of all columns as matrix products, and the sums of all
    tasks are merged for each pair.  Values are taken from their column's mean, which
    keeps the sums precise.  A constant column or fewer than two rows give null.

    The means only need to be close.  Where ``df`` is costly to compute, ``means_of`` can
    name rows with about the same means to take them from.
    """
    cols = cols or numeric_columns(df)
    values = df.select(*(F.col(c).cast("double").alias(str(i)) for i, c in enumerate(cols)))
    first = (df if means_of is None else means_of).agg(*(F.coalesce(F.avg(F.col(c).cast("double")), F.lit(0.0)) for c in cols)).first()
    centre = np.array(tuple(first))
    sums = ["n", "a", "b", "aa", "bb", "ab"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(cols), len(cols)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - centre
            there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            x[there == 0] = 0
            total += there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x
        a, b = np.triu_indices(len(cols), 1)
        yield pa.RecordBatch.from_arrays([pa.array(a * len(cols) + b, pa.int32()), *(pa.array(t[a, b]) for t in total)], names=["pair", *sums])

    merged = (values.mapInArrow(run, "pair int, " + ", ".join(f"{s} double" for s in sums)).groupBy("pair")
              .agg(*(F.sum(s).alias(s) for s in sums)))
    n, a, b = (F.col(c) for c in ("n", "a", "b"))
    # A column that holds one value in all rows of a pair leaves rounding errors only.
    spread_a, spread_b = (F.col(d) - F.try_divide(s * s, n) for d, s in (("aa", a), ("bb", b)))
    varies = (n >= 2) & (spread_a > 1e-12 * F.col("aa")) & (spread_b > 1e-12 * F.col("bb"))
    r = F.try_divide(F.col("ab") - F.try_divide(a * b, n), F.sqrt(spread_a) * F.sqrt(spread_b))
    return _pair_names(df, cols).join(merged, "pair", "left").select(
        "col_a", "col_b", F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("corr"))


def drift(df: DataFrame, cols: list[str], side: str, sides: tuple[str, str]) -> DataFrame:
    """Compare the values of each column between two sets of rows, named by the column ``side``.

    Columns: column_name, then null_share and mean of each side, and distance: the largest
    gap, over all values, between the sides' shares of values up to it (the two-sample
    Kolmogorov-Smirnov distance).  NaN stands above all numbers.  A figure without values
    to take it from is null.
    """
    long = df.select(side, F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols))))
    # Every figure follows from how often each value occurs, so the rows are read once.  Nulls count as rows, not as values.
    values = long.groupBy("column_name", "value").agg(
        *(F.count_if(F.col(side) == s).alias(f"rows_{s}") for s in sides),
        *(F.count(F.when(F.col(side) == s, F.col("value"))).alias(f"here_{s}") for s in sides))
    upto = running_totals(values, ["column_name", "value"], {f"upto_{s}": f"here_{s}" for s in sides}, within="column_name")
    sums = [F.sum(F.when(F.col(f"here_{s}") > 0, F.col("value") * F.col(f"here_{s}"))) for s in sides]
    summary = upto.groupBy("column_name").agg(
        *(F.sum(f"rows_{s}").alias(f"rows_{s}") for s in sides), *(F.sum(f"here_{s}").alias(f"n_{s}") for s in sides),
        *(F.try_divide(x, F.sum(f"here_{s}")).alias(f"mean_{s}") for x, s in zip(sums, sides, strict=True)))
    shares = [F.try_divide(f"upto_{s}", f"n_{s}") for s in sides]
    gaps = upto.join(F.broadcast(summary), "column_name").groupBy("column_name").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    return summary.join(gaps, "column_name", "left").select(
        "column_name", *(F.try_divide(F.col(f"rows_{s}") - F.col(f"n_{s}"), f"rows_{s}").alias(f"null_share_{s}") for s in sides),
        *(f"mean_{s}" for s in sides), "distance")


def sample_rows(df: DataFrame, key: str, seed: int, fraction: float = 0.1) -> DataFrame:
    """Bernoulli sample without replacement, decided by the key and seed only."""
    return df.where(key_uniform(key, seed, "sample") < F.lit(fraction))


def first_distinct(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest distinct ``key``, one row per key, with a 1-based rank.

    Only the key column is shuffled to find the smallest keys; the full rows
    are then fetched with a broadcast semi-join of at most ``n`` keys.
    """
    keys = df.select(key).distinct().orderBy(key).limit(n)
    rows = df.join(F.broadcast(keys), key, "left_semi").dropDuplicates([key])
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(key)))


def to_text(col: str, data_type: str) -> Column:
    """A value as display text: doubles in plain digits with at least one after the point, booleans lower case."""
    text = F.col(f"`{col}`").cast("string")
    if data_type not in ("double", "float"):
        return text
    # Very large and very small numbers come as 1.5E10; their shortest digits are kept and the point is moved.
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).cast("int")
    sign, digits = F.regexp_extract(text, "^-?", 0), F.regexp_replace(text, r"\.0E.*|E.*|[-.]", "")
    whole = F.rpad(digits, F.greatest(F.length(digits), power + 2), "0")
    large = F.concat(sign, F.substring(whole, F.lit(1), power + 1), F.lit("."), F.substring(whole, power + 2, F.length(whole)))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).when(power > 0, large).otherwise(small)


def preview_transposed(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct rows by ``key``, transposed: one row per column, v1..vn as text."""
    top = first_distinct(df, key, n)
    cols = [(i + 1, name, t) for i, (name, t) in enumerate(df.dtypes)]
    long = top.select("rank", F.inline(F.array(*[
        F.struct(F.lit(p).alias("position"), F.lit(name).alias("column_name"),
                 to_text(name, t).alias("value"))
        for p, name, t in cols
    ])))
    wide = long.groupBy("position", "column_name").pivot("rank", list(range(1, n + 1))).agg(F.first("value"))
    out = [F.col("position"), F.col("column_name")]
    for r in range(1, n + 1):
        name = str(r)
        out.append((F.col(name) if name in wide.columns else F.lit(None).cast("string")).alias(f"v{r}"))
    # Columns that no account filled still get a row.
    spine = df.sparkSession.createDataFrame([(p, name) for p, name, _ in cols], "position int, column_name string")
    return spine.join(wide.select(*out), ["position", "column_name"], "left").select(
        "position", "column_name", *[f"v{r}" for r in range(1, n + 1)])
