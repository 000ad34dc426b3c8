"""Mixing a corpus to target shares of tokens by source, language and topic.

Iterative proportional fitting finds one weight for each combination of source,
language and topic, so that the weighted tokens meet the target share of every
source, every language and every topic at once.  Documents are then drawn with
probabilities in proportion to the weights, up to 1, so that a wanted share of all
tokens stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.keys import key_uniform
from kiln.llm.common import written

MARGINS = ["source", "lang", "topic"]
RATE = 0.5  # share of all tokens that a mixed corpus keeps
LOWEST = 0.1  # least weight, against a mean of 1, where the targets cannot all be met

# Word stems that mark a topic; the first topic with a match in the text wins.
TOPICS = {"legal": "licen[sc]e|copyright|all rights reserved|warranty",
          "technical": "password|secret|token|api_?key|akia",
          "tabular": r"\|"}


def text_topic(text: str = "text") -> Column:
    """A text's topic by the first matching pattern of TOPICS; ``general`` without a match or text."""
    lower, topic = F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(lower.rlike(pattern), name).otherwise(topic)
    return topic


def token_count(text: str = "text") -> Column:
    """Words of the text, as the measure of its tokens; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


@dataclass
class Mix:
    """Weight and probability of each cell as a stored table, and for each margin the values with a target (None: all)."""

    cells: DataFrame
    named: dict[str, list[str] | None]


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 1000, within: float = 1e-12) -> np.ndarray:
    """Weights for a table of token counts, one axis for each margin, that give each axis its target shares."""
    weights = np.ones(tokens.shape)
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(targets):
            now = (weights * tokens).sum(axis=tuple(a for a in range(tokens.ndim) if a != axis))
            now /= max(now.sum(), 1e-300)
            wanted = np.where(now > 0, target, 0)
            factor = np.where(now > 0, wanted / max(wanted.sum(), 1e-300) / np.maximum(now, 1e-300), 1)
            worst = max(worst, np.abs(factor - 1).max(initial=0))
            weights *= factor.reshape([-1 if a == axis else 1 for a in range(tokens.ndim)])
        if worst < within:
            break
    return weights


def _shares(held: dict[str | None, float], targets: dict[str, float] | None, power: float) -> dict[str | None, float]:
    """Target share of each value: its own target, or its tokens to the ``power``; the null group keeps its natural share."""
    total, rest = max(sum(held.values()), 1e-300), held.get(None, 0.0)
    raw = {x: n ** power if targets is None else targets[x] for x, n in held.items() if x is not None and n > 0}
    whole = max(sum(raw.values()), 1e-300)
    return {x: rest / total if x is None else raw.get(x, 0.0) / whole * (1 - rest / total) for x in held}


def fit_mix(measured: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = 0.7, rate: float | None = None) -> Mix:
    """Fit the probabilities to a table of source, lang, topic and tokens.

    ``targets`` maps a margin to the share of each of its values.  A margin without
    targets gets softened natural shares, between the natural ones (``power`` 1) and
    equal ones (0), for every value it has.  Null, and values that ``targets`` leaves
    out, form one group that keeps its natural share.

    Sources may be very many.  Given the factors of languages and topics, each source
    finds its own factor by itself, so a round is one pass over a table with one row per
    source, and only the token sums by language and topic reach the driver.

    ``rate`` is the share of all tokens to keep.  Cells too small for their share are
    then kept whole.  Without a rate, as much is kept as meets the shares exactly,
    which one small cell with a high weight can make very little.  Cells without
    tokens are always kept.
    """
    targets = targets or {}
    named = {m: sorted(targets[m]) if m in targets else None for m in MARGINS}
    cells = written(measured.select(*(_named(m, named[m]).alias(m) for m in MARGINS), "tokens")
                    .groupBy(*MARGINS).agg(F.sum("tokens").cast("double").alias("tokens")), "mix-cells")
    if cells.isEmpty():
        return Mix(cells.select(*MARGINS, F.lit(1.0).alias("weight"), F.lit(1.0).alias("probability")), named)
    sums = {(r.lang, r.topic): r.n for r in cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("n")).collect()}
    axes = [sorted({pair[i] for pair in sums}, key=lambda x: (x is None, x)) for i in (0, 1)]
    held = np.array([[sums.get((a, b), 0.0) for b in axes[1]] for a in axes[0]])
    goals = []
    for i, margin in enumerate(("lang", "topic")):
        shares = _shares(dict(zip(axes[i], held.sum(axis=1 - i).tolist(), strict=True)), targets.get(margin), power)
        goals.append(np.array([shares[x] for x in axes[i]]))

    sources = _sources(cells, axes, targets.get("source"), power)
    factors, met = _factors(sources, held, goals)
    weight = F.col("own") * F.element_at(F.lit(factors.ravel().tolist()), F.col("cell.place") + 1) * float(held.sum())
    if not met:
        wanted = F.element_at(F.lit(np.logical_and.outer(*(g > 0 for g in goals)).ravel().tolist()), F.col("cell.place") + 1)
        weight = F.when(wanted & (F.col("wanted") > 0), F.greatest(weight, F.lit(LOWEST))).otherwise(weight)
    fitted = sources.select("source", "wanted", _own_factor(factors).alias("own"), F.explode("cells").alias("cell"))
    fitted = written(fitted.select("source", "cell.lang", "cell.topic", "cell.tokens",
                                   F.when(F.col("cell.tokens") > 0, weight).otherwise(1.0).alias("weight")), "mix-weights")
    chance = F.least(F.lit(1.0), F.col("weight") * _scale(fitted.where("tokens > 0"), rate))
    return Mix(fitted.select(*MARGINS, "weight", F.when(F.col("tokens") > 0, chance).otherwise(1.0).alias("probability")), named)


def _sources(cells: DataFrame, axes: list[list], targets: dict[str, float] | None, power: float) -> DataFrame:
    """One row per source: its target share (wanted), and its cells with their place in the table of languages and topics."""
    spark = cells.sparkSession
    places = [(a, b, i * len(axes[1]) + k) for i, a in enumerate(axes[0]) for k, b in enumerate(axes[1])]
    places = spark.createDataFrame(places, "__lang string, __topic string, place int")
    placed = cells.join(places, F.col("lang").eqNullSafe(F.col("__lang")) & F.col("topic").eqNullSafe(F.col("__topic")))
    rows = placed.groupBy("source").agg(F.sum("tokens").alias("held"), F.collect_list(F.struct("place", "lang", "topic", "tokens")).alias("cells"))
    if targets is None:
        raw = F.pow("held", F.lit(power))
    else:
        own = spark.createDataFrame(list(targets.items()), "source string, target double")
        rows, raw = rows.join(own, "source", "left"), F.when(F.col("held") > 0, F.col("target")).otherwise(0.0)
    rows = rows.withColumn("raw", F.when(F.col("source").isNotNull(), raw))
    whole = rows.agg(F.sum("held").alias("total"), F.sum("raw").alias("raw"), F.sum(F.when(F.col("source").isNull(), F.col("held"))).alias("rest")).first()
    rest = (whole.rest or 0.0) / (whole.total or 1.0)
    return written(rows.select("source", "cells", F.when(F.col("source").isNull(), F.lit(rest))
                               .otherwise(F.col("raw") / (whole.raw or 1.0) * (1 - rest)).alias("wanted")), "mix-sources")


def _own_factor(factors: np.ndarray) -> Column:
    """The factor that gives a source its target share, with those of languages and topics as they are; 0 without tokens."""
    by_place = F.lit(factors.ravel().tolist())
    held = F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["tokens"] * F.element_at(by_place, c["place"] + 1))
    return F.when(held > 0, F.col("wanted") / held).otherwise(0.0)


def _factors(sources: DataFrame, held: np.ndarray, goals: list[np.ndarray], rounds: int = 100, within: float = 1e-7) -> tuple[np.ndarray, bool]:
    """Factors by language and topic that fit all three margins, and whether they do.

    Targets that exclude each other show in corrections that no longer shrink.
    """
    factors, worst = np.ones(held.shape), []
    while held.any() and len(worst) < rounds:
        sums = (sources.select(_own_factor(factors).alias("own"), F.explode("cells").alias("cell"))
                .groupBy("cell.place").agg(F.sum(F.col("own") * F.col("cell.tokens")).alias("n")).collect())
        now = np.zeros(held.size)
        now[[r.place for r in sums]] = [r.n for r in sums]
        now = now.reshape(held.shape) * factors
        change = rake(now, goals)
        factors = np.where(factors > 0, np.clip(factors * change, 1e-100, 1e100), 0) * (change > 0)
        worst.append(np.abs(change[now > 0] - 1).max(initial=0))
        if worst[-1] < within:
            break
        if len(worst) > 10 and worst[-1] > 0.9 * worst[-11]:
            return factors, False
    return factors, not worst or worst[-1] < 1e-3


def _scale(cells: DataFrame, rate: float | None) -> float:
    """What to multiply weights with, so that probabilities of at most 1 keep ``rate`` of all tokens.

    The tokens kept grow with the scale along straight lines that get flatter as cells
    reach 1.  From below, following the present line never goes too far.
    """
    if rate is None:
        return 1 / (cells.agg(F.max("weight")).first()[0] or 1.0)
    scale = 0.0
    while True:
        whole = F.col("weight") * scale >= 1
        r = cells.agg(F.sum("tokens").alias("all"), F.sum(F.when(whole, F.col("tokens"))).alias("whole"),
                      F.sum(F.when(~whole, F.col("tokens") * F.col("weight"))).alias("rest")).first()
        if not r["rest"] or (after := (r["all"] * rate - (r["whole"] or 0.0)) / r["rest"]) <= scale * (1 + 1e-12):
            return scale
        scale = after


def _named(margin: str, names: list[str] | None) -> Column:
    return F.col(margin) if names is None else F.when(F.col(margin).isin(names), F.col(margin))


def draw(measured: DataFrame, mix: Mix, seed: int = 5) -> DataFrame:
    """Add weight, probability and selected to a table of doc_id, source, lang, topic and tokens.

    No probability is above 1, so no document is needed twice.  A document is drawn by a hash of its id,
    so repeated rows are drawn together and partitioning does not matter.  Spark broadcasts the cells
    if they are small, and splits up frequent ones if they are not.
    """
    cells = mix.cells.withColumnsRenamed({m: f"__{m}" for m in MARGINS})
    same = [_named(m, mix.named[m]).eqNullSafe(F.col(f"__{m}")) for m in MARGINS]
    return (measured.join(cells, same, "left").drop(*(f"__{m}" for m in MARGINS))
            .withColumn("selected", key_uniform("doc_id", seed, "mix") < F.col("probability")))


def measure(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, source, lang, topic and tokens of every document, and the columns of ``more``; others are not read."""
    return docs.select("doc_id", "source", "lang", text_topic().alias("topic"), token_count().alias("tokens"), *more)
