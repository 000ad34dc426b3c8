"""Decision-tree training, scoring and depth tuning with MLlib.

MLlib's tree learner samples rows to choose split candidates, and that
sample depends on how rows are laid out over partitions.  ``stable_layout``
hash-partitions the training rows by key and sorts each partition, so the
fitted tree is the same however the input arrived.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.keys import key_hash
from kiln.operators import metrics
from kiln.operators.ranking import beside_another


# Cuts tried for each feature.  Minutes hold thousands of values, and Spark's default of 32 cuts misses the best ones.
MAX_BINS = 512


def stable_layout(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition by ``key`` into a fixed count and sort within partitions."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)


def tree_pipeline(features, label: str, seed: int, max_depth: int = 5,
                  handle_invalid: str = "error") -> tuple[Pipeline, DecisionTreeClassifier]:
    """Assembler and Gini tree of Spark's default depth as one reusable unit."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid=handle_invalid)
    tree = DecisionTreeClassifier(labelCol=label, featuresCol="features", impurity="gini",
                                  maxDepth=max_depth, maxBins=MAX_BINS, seed=seed)
    return Pipeline(stages=[assembler, tree]), tree


def fit_pipeline(df: DataFrame, features, label: str, key: str, seed: int, max_depth: int = 5) -> PipelineModel:
    pipeline, _ = tree_pipeline(features, label, seed, max_depth)
    train = stable_layout(df, key).cache()
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def score_table(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``features``, ``rawPrediction``, ``probability`` and ``prediction`` to ``df``."""
    return model.transform(df)


def hard_auc_evaluator(label: str) -> BinaryClassificationEvaluator:
    """AUC of the 0/1 prediction column, as the tuning criterion."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="prediction",
                                         metricName="areaUnderROC")


def assign_folds(df: DataFrame, key: str, seed: int, folds: int = 3, col: str = "fold") -> DataFrame:
    """Each key in exactly one fold, decided by a hash of key and seed."""
    return df.withColumn(col, F.pmod(key_hash(key, seed, "fold"), F.lit(folds)).cast("int"))


@dataclass
class TuningResult:
    model: PipelineModel
    depths: list[int]
    mean_auc: list[float]
    best_depth: int


def cross_validate(df: DataFrame, features, label: str, key: str, seed: int,
                   depths=(2, 3, 4, 5, 6, 7), folds: int = 3, parallelism: int = 4) -> TuningResult:
    """K-fold cross-validated AUC per depth on keyed folds, then a refit at the best depth.

    The fold column is part of the data, so every depth sees the same folds;
    the fits of one fold run concurrently.  Ties go to the smaller depth.
    """
    pipeline, tree = tree_pipeline(features, label, seed)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=hard_auc_evaluator(label),
                        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=seed)
    data = stable_layout(assign_folds(df, key, seed, folds), key).cache()
    try:
        cv_model = cv.fit(data)
    finally:
        data.unpersist()
    metrics = [float(m) for m in cv_model.avgMetrics]
    depth_of = [grid[i][tree.maxDepth] for i in range(len(grid))]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -depth_of[i]))
    return TuningResult(cv_model.bestModel, depth_of, metrics, depth_of[best])


def tree_of(model: PipelineModel):
    return model.stages[-1]


@dataclass
class Leaf:
    """A leaf of a tree: the range (low, high] that each tested feature must lie in; None sets no limit."""

    number: int
    ranges: dict[str, tuple[float | None, float | None]]
    prediction: float = 0.0

    def holds(self, column: Callable[[str], Column] = F.col) -> Column:
        """Whether a row falls in this leaf; ``column`` gives the value of a feature."""
        limits = [F.lit(True)]
        for name, (low, high) in self.ranges.items():
            limits += [column(name) > low] * (low is not None) + [column(name) <= high] * (high is not None)
        return functools.reduce(Column.__and__, limits)


def saved_leaves(spark: SparkSession, path: str, features) -> list[Leaf]:
    """The leaves of a tree pipeline saved at ``path``, from left to right.

    A tree's nodes are few, 2^(depth + 1) at most, and are read from its saved form.
    """
    nodes = {n.id: n for n in spark.read.parquet(f"{path}/stages/*/data").collect()}
    leaves: list[Leaf] = []

    def descend(node_id: int, ranges: dict) -> None:
        node = nodes[node_id]
        if node.leftChild < 0:
            leaves.append(Leaf(len(leaves), ranges, node.prediction))
            return
        name, (threshold,) = features[node.split.featureIndex], node.split.leftCategoriesOrThreshold
        low, high = ranges.get(name, (None, None))
        descend(node.leftChild, ranges | {name: (low, threshold)})
        descend(node.rightChild, ranges | {name: (threshold, high)})

    descend(0, {})
    return leaves


def with_leaf(df: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """Add the number of the one leaf whose ranges hold for each row."""
    return df.withColumn("leaf", F.coalesce(*(F.when(leaf.holds(), F.lit(leaf.number)) for leaf in leaves)))


def leaf_counts(df: DataFrame, leaves: list[Leaf], label: str) -> DataFrame:
    """leaf, n_rows and n_positive of every leaf, also of those that no row falls in."""
    found = with_leaf(df, leaves).groupBy("leaf").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1.0).alias("n_positive"))
    every = df.sparkSession.createDataFrame([(leaf.number,) for leaf in leaves], "leaf int")
    return every.join(found, "leaf", "left").fillna(0)


def shuffled_aucs(df: DataFrame, leaves: list[Leaf], features, label: str, key: str, seed: int) -> DataFrame:
    """feature, auc and auc_drop: how a 0/1 tree's AUC falls when one feature's values are shuffled over the rows.

    Every row is paired with another one and takes one feature at a time from it, so one
    sort and one join serve all features, and a single pass counts all outcomes.
    """
    def predicted(shuffled: str | None = None) -> Column:
        hits = [leaf.holds(lambda name: F.col(f"other.{name}" if name == shuffled else name)) for leaf in leaves if leaf.prediction == 1.0]
        return functools.reduce(Column.__or__, hits, F.lit(False)).cast("double")

    used = {name for leaf in leaves for name in leaf.ranges}
    tried = [name for name in features if name in used]
    paired = beside_another(df.select(key, label, *features), key, features, seed)
    scored = paired.select(label, predicted().alias("plain"), *(predicted(name).alias(f"shuffled_{name}") for name in tried))
    aucs = scored.agg(*(metrics.hard_auc_aggs(label, c)[1].alias(c) for c in scored.columns[1:]))
    rows = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(f"shuffled_{name}" if name in used else "plain").alias("auc")) for name in features))
    return aucs.select("plain", F.explode(rows).alias("row")).select("row.feature", "row.auc", (F.col("plain") - F.col("row.auc")).alias("auc_drop"))
