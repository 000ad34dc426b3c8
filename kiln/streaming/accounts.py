"""Scoring churn accounts as their lines arrive, with a saved tree and saved values for what is missing.

``save_scorer`` writes everything that scoring needs to one folder.
``score_arrivals`` is a Structured Streaming query: repeated lines of an account
are dropped through the query's state, which grows with the number of accounts,
and the scores go to a Parquet folder that takes each batch exactly once.  A
query that was stopped goes on from its checkpoint.  For very many accounts, keep
the state on disk by setting ``spark.sql.streaming.stateStore.providerClass`` to
Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators import prepare, trees
from kiln.sources import folders

SCORES_SCHEMA = "account_id bigint, filled array<string>, risk double, prediction double"
SEED = 42


def _present(feature: str) -> Column:
    """A feature's value as a double; null where it is null or NaN."""
    value = F.col(feature).cast("double")
    return F.when(~F.isnan(value), value)


def save_scorer(train: DataFrame, folder: str) -> None:
    """Fit the churn tree on the complete accounts of a raw training table, and save it.

    Beside it lie the share of leavers in each leaf, and for each feature the median of
    its values over all accounts, 0 where it has none.
    """
    cleaned = prepare.clean(prepare.distinct_accounts(train))
    cleaned.agg(*(F.coalesce(F.median(_present(c)), F.lit(0.0)).alias(c) for c in prepare.FEATURES)).write.parquet(folders.join(folder, "fills"))
    complete = prepare.complete_rows(cleaned)
    trees.fit_pipeline(complete, prepare.FEATURES, prepare.LABEL, prepare.KEY, SEED).write().save(folders.join(folder, "model"))
    leaves = trees.saved_leaves(train.sparkSession, folders.join(folder, "model"), prepare.FEATURES)
    risks = trees.leaf_counts(complete, leaves, prepare.LABEL)
    risks.select("leaf", F.try_divide("n_positive", "n_rows").alias("risk")).write.parquet(folders.join(folder, "risks"))


def scored(lines: DataFrame, folder: str) -> DataFrame:
    """account_id, filled (the features that had no value), risk and prediction of each raw line, by the scorer in ``folder``."""
    spark = lines.sparkSession
    leaves = trees.saved_leaves(spark, folders.join(folder, "model"), prepare.FEATURES)
    fills = spark.read.parquet(folders.join(folder, "fills")).first().asDict()
    risks = {r.leaf: r.risk for r in spark.read.parquet(folders.join(folder, "risks")).collect()}
    filled = F.array_compact(F.array(*(F.when(_present(c).isNull(), F.lit(c)) for c in prepare.FEATURES)))
    rows = prepare.clean(lines).select(prepare.KEY, filled.alias("filled"),
                                       *(F.coalesce(_present(c), F.lit(fills[c])).alias(c) for c in prepare.FEATURES))
    risk = F.coalesce(*(F.when(leaf.holds(), F.lit(risks[leaf.number])) for leaf in leaves))
    return rows.select(prepare.KEY, "filled", risk.alias("risk")).withColumn("prediction", (F.col("risk") > 0.5).cast("double"))


def score_arrivals(lines: DataFrame, folder: str, scores: str, checkpoint: str) -> None:
    """Score every account among the lines of a stream that is not yet in ``scores``, then stop."""
    query = (scored(lines.dropDuplicates([prepare.KEY]), folder).writeStream.format("parquet").option("path", scores)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
