"""Customer-churn jobs: ingest, profile, clean, fit a decision tree, tune its depth, score.

Every function takes a Spark session and the folder holding the
``churn_train`` and ``churn_test`` tables and returns a DataFrame.  Jobs that
persist output (validated tables, quarantines, models, reports) write under
the session's checkpoint folder (see ``kiln.session``).
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.functions.text import strip
from kiln.operators import comparison, metrics, prepare, profile, trees
from kiln.sources.tables import read_table, stored_table, stream_table
from kiln.streaming import accounts

SEED = 42
SAMPLE_FRACTION = 0.1
DEPTHS = (2, 3, 4, 5, 6, 7)


def _train(spark, root):
    return read_table(spark, root, "churn_train")


def _test(spark, root):
    return read_table(spark, root, "churn_test")


def _both(spark, root):
    return prepare.with_source(_train(spark, root), _test(spark, root))


def _numeric_cols(df):
    return [c for c in profile.numeric_columns(df)]


# ---------------------------------------------------------------- profiling

def churn_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns stored in the training file, with 1-based position and Spark SQL type."""
    return profile.schema_report(stored_table(spark, root, "churn_train"))


def churn_numeric_projection(spark: SparkSession, root: str) -> DataFrame:
    """Only the columns typed exactly int or double, every line kept, for plotting."""
    return profile.select_numeric(_train(spark, root))


def churn_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile the raw training file: position, type, non-null count and numeric summaries.

    Also writes the schema listing, a five-row preview and a 10% keyed sample
    of the int and double columns (the data behind the pair plots) next to the
    job's report.
    """
    raw = _train(spark, root)
    out = session.fresh_dir(spark, "churn_profile")
    churn_schema_report(spark, root).write.mode("errorifexists").parquet(os.path.join(out, "schema"))
    profile.first_distinct(raw, prepare.KEY, 5).write.mode("errorifexists").parquet(os.path.join(out, "preview"))
    churn_bernoulli_sample(spark, root).write.mode("errorifexists").parquet(os.path.join(out, "sample"))
    return profile.describe_columns(raw)


def churn_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five training accounts with the smallest account_id, ranked 1..5, all columns."""
    raw = _train(spark, root)
    top = profile.first_distinct(raw, prepare.KEY, 5)
    return top.select("rank", *raw.columns)


def churn_preview_transposed(spark: SparkSession, root: str) -> DataFrame:
    """The same five accounts transposed: one row per column, v1..v5 as text."""
    return profile.preview_transposed(_train(spark, root), prepare.KEY, 5)


def churn_bernoulli_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 10% Bernoulli sample of distinct accounts with their int and double columns."""
    raw = _train(spark, root)
    accounts = prepare.distinct_accounts(raw)
    cols = [prepare.KEY] + _numeric_cols(raw)
    return profile.sample_rows(accounts.select(*cols), prepare.KEY, SEED, SAMPLE_FRACTION)


def churn_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every cleaned training column except the key."""
    cleaned = prepare.clean(prepare.distinct_accounts(_train(spark, root)))
    cols = [c for c in cleaned.columns if c != prepare.KEY]
    stats = profile.describe_columns(cleaned.select(*cols), summary_types=("int", "bigint", "double"))
    return stats.select("column_name", "n_non_null", "mean", "stddev", "min", "max")


def _binned_input(spark, root):
    raw = _train(spark, root)
    cols = _numeric_cols(raw)
    accounts = prepare.distinct_accounts(raw).select(prepare.KEY, *cols)
    return accounts, cols


def churn_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins per int and double column over distinct accounts."""
    accounts, cols = _binned_input(spark, root)
    accounts = accounts.cache()
    try:
        ranges = profile.column_ranges(accounts, cols)
    finally:
        accounts.unpersist()
    return profile.histograms(accounts, cols, 10, ranges)


def churn_sampled_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histogram estimates from a 10% keyed sample, on the bin edges of the full columns."""
    accounts, cols = _binned_input(spark, root)
    ranges = profile.column_ranges(accounts, cols)
    return profile.sampled_histograms(accounts, prepare.KEY, SEED, SAMPLE_FRACTION, cols, 10, ranges)


def churn_pair_density(spark: SparkSession, root: str) -> DataFrame:
    """Ten-by-ten bin counts for every pair of int and double columns."""
    accounts, cols = _binned_input(spark, root)
    ranges = profile.column_ranges(accounts, cols)
    return profile.pairwise_density(accounts, cols, 10, ranges)


def churn_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation for every pair of int and double columns."""
    accounts, cols = _binned_input(spark, root)
    # Means over all lines are close enough, even if one account is repeated often, and need no shuffle.
    return profile.pairwise_correlation(accounts, cols, means_of=_train(spark, root))


# ---------------------------------------------------------------- cleaning

def churn_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned modelling table over both files: one row per account, flags and label as 0/1."""
    both = prepare.distinct_accounts(_both(spark, root))
    cleaned = prepare.clean(both)
    return cleaned.select(prepare.KEY, "source", *prepare.FEATURES[:3], *prepare.FEATURES[3:], prepare.LABEL)


def flag_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per raw flag text and the value that text encodes to."""
    accounts = prepare.distinct_accounts(_both(spark, root))
    long = accounts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in prepare.FLAG_COLUMNS
    ])))
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_accounts"))
    from kiln.functions.text import encode_flag
    return counts.withColumn("encoded", encode_flag("raw_value"))


def churn_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Both files as one validated table, one row per account; unusable lines quarantined.

    A line is unusable when its label is null or a flag is not a yes/no
    spelling.  The validated table and the quarantine (with a reason) are
    written once; a report counts lines read, kept, quarantined and repeated.
    """
    both = _both(spark, root)
    out = session.fresh_dir(spark, "churn_ingest")
    accounts = prepare.distinct_accounts(both)
    tagged = accounts.withColumn("reason", F.nullif(prepare.validation_reason(accounts), F.lit("")))
    tagged.write.mode("errorifexists").parquet(os.path.join(out, "tagged"))
    stored = spark.read.parquet(os.path.join(out, "tagged"))
    counts = stored.agg(F.count(F.lit(1)).alias("n"), F.count("reason").alias("q")).first()
    lines = both.count()
    stored.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    session.write_report(os.path.join(out, "report.json"), {
        "lines_read": lines, "accounts": counts["n"], "kept": counts["n"] - counts["q"],
        "quarantined": counts["q"], "repeated_lines": lines - counts["n"],
    })
    cols = ["account_id", "source"] + [c for c in _train(spark, root).columns if c != "account_id"]
    stored.where(F.col("reason").isNull()).select(*cols).write.mode("errorifexists").parquet(os.path.join(out, "validated"))
    return spark.read.parquet(os.path.join(out, "validated"))


def churn_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 13 cleaned features of every account as one ordered double array beside its label.

    Accounts with a null feature are left out; their count is written to a report.
    """
    cleaned = prepare.clean(_both(spark, root))
    out = session.fresh_dir(spark, "churn_features")
    # Each use narrows the lines before repeats are removed, as every column left is shuffled.
    incomplete = prepare.distinct_accounts(cleaned.select(prepare.KEY, prepare.has_null_feature().alias("incomplete")))
    n_excluded = incomplete.where("incomplete").count()
    session.write_report(os.path.join(out, "report.json"), {"excluded_null_feature": n_excluded})
    features = F.when(~prepare.has_null_feature(), prepare.feature_array())
    packed = cleaned.select(prepare.KEY, "source", features.alias("features"), prepare.LABEL)
    return prepare.complete_rows(prepare.distinct_accounts(packed), ["features"], label=None)


# ---------------------------------------------------------------- modelling

def _model_rows(df: DataFrame) -> DataFrame:
    cleaned = prepare.clean(prepare.distinct_accounts(df))
    return prepare.complete_rows(cleaned)


def _saved_tree(train: DataFrame, path: str) -> PipelineModel:
    """Fit the default tree and save it at ``path``."""
    model = trees.fit_pipeline(train, prepare.FEATURES, prepare.LABEL, prepare.KEY, SEED, max_depth=5)
    model.write().save(path)
    return model


def churn_tree_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the default tree on the training file, save it, score the test file.

    Rows with a null label or feature are left out of fitting and scoring;
    the hard-prediction AUC and the excluded-row count go to a report.
    """
    train_raw, test_raw = _train(spark, root), _test(spark, root)
    out = session.fresh_dir(spark, "churn_tree")
    train, test = _model_rows(train_raw), _model_rows(test_raw)
    model = _saved_tree(train, os.path.join(out, "model"))
    scored = trees.score_table(model, test).select(prepare.KEY, prepare.LABEL, "prediction")
    scored.write.mode("errorifexists").parquet(os.path.join(out, "predictions"))
    stored = spark.read.parquet(os.path.join(out, "predictions"))
    auc = metrics.hard_auc(stored).first()
    n_all = (prepare.distinct_accounts(train_raw).count() + prepare.distinct_accounts(test_raw).count())
    n_used = train.count() + auc["n_rows"]
    session.write_report(os.path.join(out, "report.json"), {
        "test_rows_scored": auc["n_rows"], "hard_auc": auc["auc"], "excluded_rows": n_all - n_used})
    return stored


def churn_tree_summary(spark: SparkSession, root: str) -> DataFrame:
    """Depth and node count of the default tree fitted on the training file."""
    train = _model_rows(_train(spark, root))
    model = trees.fit_pipeline(train, prepare.FEATURES, prepare.LABEL, prepare.KEY, SEED, max_depth=5)
    tree = trees.tree_of(model)
    return spark.createDataFrame([(int(tree.depth), int(tree.numNodes), int(tree.numFeatures))],
                                 "depth int, num_nodes int, n_features int")


def churn_cv_depth_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean 3-fold cross-validated hard AUC per maximum depth 2..7 on the training file."""
    train = _model_rows(_train(spark, root))
    out = session.fresh_dir(spark, "churn_cv")
    trees.assign_folds(train, prepare.KEY, SEED).select(prepare.KEY, "fold") \
        .write.mode("errorifexists").parquet(os.path.join(out, "folds"))
    result = trees.cross_validate(train, prepare.FEATURES, prepare.LABEL, prepare.KEY, SEED, DEPTHS)
    rows = [(d, 3, m) for d, m in zip(result.depths, result.mean_auc)]
    return spark.createDataFrame(rows, "depth int, n_folds int, mean_auc double")


def churn_depth_tuning_job(spark: SparkSession, root: str) -> DataFrame:
    """Pick depth 2..7 by 3-fold CV, refit on all training rows and score the test file."""
    train, test = _model_rows(_train(spark, root)), _model_rows(_test(spark, root))
    out = session.fresh_dir(spark, "churn_tuning")
    trees.assign_folds(train, prepare.KEY, SEED).select(prepare.KEY, "fold") \
        .write.mode("errorifexists").parquet(os.path.join(out, "folds"))
    result = trees.cross_validate(train, prepare.FEATURES, prepare.LABEL, prepare.KEY, SEED, DEPTHS)
    result.model.write().save(os.path.join(out, "model"))
    scored = (trees.score_table(result.model, test)
              .select(prepare.KEY, prepare.LABEL, "prediction")
              .withColumn("best_depth", F.lit(result.best_depth)))
    scored.write.mode("errorifexists").parquet(os.path.join(out, "predictions"))
    stored = spark.read.parquet(os.path.join(out, "predictions"))
    auc = metrics.hard_auc(stored).first()
    session.write_report(os.path.join(out, "report.json"), {
        "depths": result.depths, "mean_auc": result.mean_auc, "best_depth": result.best_depth,
        "test_rows_scored": auc["n_rows"], "hard_auc": auc["auc"]})
    return stored


def churn_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The default tree as rules: each leaf's value ranges, training accounts, leavers and prediction."""
    train, path = _model_rows(_train(spark, root)), os.path.join(session.fresh_dir(spark, "churn_rules"), "model")
    _saved_tree(train, path)
    leaves = trees.saved_leaves(spark, path, prepare.FEATURES)
    ranges = spark.createDataFrame(
        [(leaf.number, [(name, *limits) for name, limits in leaf.ranges.items()]) for leaf in leaves],
        "leaf int, conditions array<struct<feature:string,low:double,high:double>>")
    return ranges.join(trees.leaf_counts(train, leaves, prepare.LABEL), "leaf").select(
        "leaf", "conditions", F.col("n_rows").alias("n_accounts"), F.col("n_positive").alias("n_churned"),
        (F.col("n_positive") * 2 > F.col("n_rows")).cast("double").alias("prediction"))


def churn_risk_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many leavers and stayers among the test accounts each risk threshold of the default tree would catch.

    An account's risk is the share of leavers among the training accounts in its leaf.
    Accounts are saved with their risk.
    """
    train, out = _model_rows(_train(spark, root)), session.fresh_dir(spark, "churn_risk")
    _saved_tree(train, os.path.join(out, "model"))
    leaves = trees.saved_leaves(spark, os.path.join(out, "model"), prepare.FEATURES)
    risks = trees.leaf_counts(train, leaves, prepare.LABEL).select("leaf", F.try_divide("n_positive", "n_rows").alias("risk"))
    scored = trees.with_leaf(_model_rows(_test(spark, root)), leaves).join(risks, "leaf")
    scored.select(prepare.KEY, prepare.LABEL, "risk").write.parquet(os.path.join(out, "accounts"))
    curve = metrics.roc_curve(spark.read.parquet(os.path.join(out, "accounts")), prepare.LABEL, "risk")
    return curve.select(F.col("rank").alias("risk_rank"), "risk", F.col("n_rows").alias("n_accounts"),
                        F.col("n_positive").alias("n_churned"), "recall", "false_alarm_rate", "auc")


def churn_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much worse the default tree scores the test accounts when one feature's values are shuffled among them."""
    path = os.path.join(session.fresh_dir(spark, "churn_importance"), "model")
    _saved_tree(_model_rows(_train(spark, root)), path)
    leaves = trees.saved_leaves(spark, path, prepare.FEATURES)
    return trees.shuffled_aucs(_model_rows(_test(spark, root)), leaves, prepare.FEATURES, prepare.LABEL, prepare.KEY, SEED)


def churn_model_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the single tree with a forest, boosted trees and logistic regression, and save the best of them.

    All are measured on the same three folds of the training file, which are stored, and on
    the test file.  The model with the highest mean over the folds is chosen.
    """
    out = session.fresh_dir(spark, "churn_comparison")
    train = trees.stable_layout(trees.assign_folds(_model_rows(_train(spark, root)), prepare.KEY, SEED), prepare.KEY)
    train.select(prepare.KEY, "fold").write.parquet(os.path.join(out, "folds"))
    kinds = comparison.classifiers(prepare.FEATURES, prepare.LABEL, SEED)
    compared = comparison.compare(train, _model_rows(_test(spark, root)), kinds, prepare.LABEL)
    chosen = comparison.best(compared)
    chosen.model.write().save(os.path.join(out, "model"))
    return spark.createDataFrame([(c.name, c.cv_auc, c.test_auc, c is chosen) for c in compared],
                                 "model string, cv_auc double, test_auc double, chosen boolean")


def churn_scoring_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score every account of the test file as a stream of lines, with medians in place of missing values."""
    out = session.fresh_dir(spark, "churn_scoring")
    scorer, scores = os.path.join(out, "scorer"), os.path.join(out, "scores")
    accounts.save_scorer(_train(spark, root), scorer)
    accounts.score_arrivals(stream_table(spark, root, "churn_test"), scorer, scores, os.path.join(out, "checkpoint"))
    return spark.read.schema(accounts.SCORES_SCHEMA).parquet(scores)


def churn_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the values of each cleaned column lie apart between the training and the test file."""
    return profile.drift(churn_clean(spark, root), [*prepare.FEATURES, prepare.LABEL], "source", ("train", "test"))


def churn_region_report(spark: SparkSession, root: str) -> DataFrame:
    """Churn rates by state and area code with subtotals, and how far chance alone would spread them."""
    accounts = prepare.distinct_accounts(_train(spark, root)).where(F.col(prepare.LABEL).isNotNull())
    state = F.nullif(F.upper(strip("state")), F.lit(""))
    counts = accounts.select(state.alias("state"), "area_code", prepare.LABEL).cube("state", "area_code").agg(
        F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("n_accounts"), F.count_if(prepare.LABEL).alias("n_churned"))
    levels = F.element_at(F.array(*map(F.lit, ("state_area_code", "state", "area_code", "all"))), (F.col("left_out") + 1).cast("int"))
    counts = counts.where("n_accounts > 0").withColumn("level", levels)
    overall = counts.where("level = 'all'").select((F.col("n_churned") / F.col("n_accounts")).alias("p"))
    return counts.crossJoin(F.broadcast(overall)).select(
        "level", "state", "area_code", "n_accounts", "n_churned", (F.col("n_churned") / F.col("n_accounts")).alias("churn_rate"),
        F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n_accounts")).alias("chance_spread"))
