"""Comparing kinds of classifiers by cross-validation on shared folds and on a test table."""

from __future__ import annotations

import functools
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import metrics, trees


@dataclass
class Compared:
    """One kind of classifier: its mean AUC over the folds, its AUC on the test table, and the model behind the latter."""

    name: str
    cv_auc: float | None
    test_auc: float | None
    model: PipelineModel


def classifiers(features, label: str, seed: int) -> dict[str, Pipeline]:
    """Four kinds of binary classifiers over the same columns, the simplest to explain first."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    grown = {"labelCol": label, "maxDepth": 5, "maxBins": trees.MAX_BINS, "seed": seed}
    return {"tree": trees.tree_pipeline(features, label, seed)[0],
            "forest": Pipeline(stages=[assembler, RandomForestClassifier(numTrees=30, **grown)]),
            "boosted": Pipeline(stages=[assembler, GBTClassifier(maxIter=10, **grown)]),
            "logistic": Pipeline(stages=[assembler, LogisticRegression(labelCol=label, maxIter=50)])}


def compare(train: DataFrame, test: DataFrame, kinds: dict[str, Pipeline], label: str, fold: str = "fold",
            parallelism: int = 4) -> list[Compared]:
    """Fit every kind once without each fold of ``train`` and once on all of it, and measure each model on the rows it never saw.

    ``fold`` is a column of ``train``, so all kinds share their folds.  A fold or test
    table without both outcomes has no AUC, and the mean leaves it out.
    """
    data = train.cache()
    try:
        folds = [r[0] for r in data.select(fold).distinct().orderBy(fold).collect()]
        tasks = [(name, left_out) for name in kinds for left_out in (*folds, None)]

        def fit(task: tuple[str, int | None]) -> PipelineModel:
            name, left_out = task
            return kinds[name].fit(data if left_out is None else data.where(F.col(fold) != left_out))

        with ThreadPool(parallelism) as pool:
            models = dict(zip(tasks, pool.map(inheritable_thread_target(train.sparkSession)(fit), tasks), strict=True))
        risk = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
        scored = [model.transform(test if left_out is None else data.where(F.col(fold) == left_out))
                  .select(F.lit(i).alias("task"), label, risk.alias("risk")) for i, ((_, left_out), model) in enumerate(models.items())]
        areas = metrics.areas_under_roc(functools.reduce(DataFrame.unionByName, scored), "task", label, "risk")
        found = {tasks[r.task]: r.auc for r in areas.collect()}
    finally:
        data.unpersist()
    compared = []
    for name in kinds:
        own = [found[name, k] for k in folds if found.get((name, k)) is not None]
        compared.append(Compared(name, sum(own) / len(own) if own else None, found.get((name, None)), models[name, None]))
    return compared


def best(compared: list[Compared]) -> Compared:
    """The kind with the highest mean AUC over the folds, the first one on a tie."""
    return max(compared, key=lambda c: -1.0 if c.cv_auc is None else c.cv_auc)
