"""The churn tree jobs: a planted rule is found, rules equal the tree, folds are disjoint, scores are useful."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kiln.operators import prepare, trees
from kiln.plans import churn


def test_planted_rule_is_found(spark, tmp_path):
    df = spark.range(4000).select(F.col("id"), (F.col("id") % 20).cast("double").alias("a"), F.pmod(F.xxhash64("id"), F.lit(20)).cast("double").alias("b"))
    df = df.withColumn("y", ((F.col("a") > 13) & (F.col("b") <= 7)).cast("double"))
    trees.fit_pipeline(df, ["a", "b"], "y", "id", 1, max_depth=2).write().save(str(tmp_path / "m"))
    leaves = trees.saved_leaves(spark, str(tmp_path / "m"), ["a", "b"])
    counts = {r.leaf: (r.n_rows, r.n_positive) for r in trees.leaf_counts(df, leaves, "y").collect()}
    pure = [leaf for leaf in leaves if counts[leaf.number][1]]
    assert len(pure) == 1 and sum(n for n, _ in counts.values()) == 4000
    # With fewer values than bins, cuts lie halfway between two values.
    assert pure[0].ranges == {"a": (13.5, None), "b": (None, 7.5)}


def test_rules_equal_the_tree(spark, tables):
    rules = churn.churn_tree_rules(spark, tables).collect()
    train = churn._model_rows(churn._train(spark, tables))
    assert len(rules) <= 32 and sum(r.n_accounts for r in rules) == train.count()
    leaves = [trees.Leaf(r.leaf, {c.feature: (c.low, c.high) for c in r.conditions}) for r in rules]
    matches = sum((F.when(leaf.holds(), 1).otherwise(0) for leaf in leaves), F.lit(0))
    assert train.where(matches != 1).isEmpty()
    says = {r.leaf: r.prediction for r in rules}
    test = trees.with_leaf(churn._model_rows(churn._test(spark, tables)), leaves).select(prepare.KEY, "leaf").collect()
    job = {r.account_id: r.prediction for r in churn.churn_tree_job(spark, tables).collect()}
    assert {r.account_id: says[r.leaf] for r in test} == job


def test_risk_curve_counts_all_scored_accounts(spark, tables):
    curve = churn.churn_risk_curve(spark, tables).orderBy("risk_rank").collect()
    assert sum(r.n_accounts for r in curve) == churn.churn_tree_job(spark, tables).count()
    for column in ("recall", "false_alarm_rate"):
        shares = [r[column] for r in curve]
        assert shares == sorted(shares) and shares[-1] == pytest.approx(1)
    assert [r.risk for r in curve] == sorted({r.risk for r in curve}, reverse=True)


def test_tuning_and_summary(spark, small_tables):
    scores = {r.depth: r for r in churn.churn_cv_depth_scores(spark, small_tables).collect()}
    assert sorted(scores) == list(churn.DEPTHS) and all(0 <= r.mean_auc <= 1 and r.n_folds == 3 for r in scores.values())
    best = max(scores.values(), key=lambda r: (r.mean_auc, -r.depth)).depth
    assert {r.best_depth for r in churn.churn_depth_tuning_job(spark, small_tables).collect()} == {best}
    summary = churn.churn_tree_summary(spark, small_tables).first()
    rules = churn.churn_tree_rules(spark, small_tables).count()
    assert summary.depth <= 5 and summary.num_nodes == 2 * rules - 1 and summary.n_features == 13


def test_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(300).withColumnRenamed("id", "account_id")
    folds = [{r.account_id: r.fold for r in trees.assign_folds(df.repartition(n), "account_id", 42).collect()} for n in (1, 7)]
    assert folds[0] == folds[1] and set(folds[0].values()) == {0, 1, 2}
