"""Mixes a corpus to target shares by iterative proportional fitting.

Tokens are summed per cell, a combination of values (source, language, topic)
that occurs.  Raking scales the cell weights to one target marginal after the
other until all of them hold; each step sums the cells of every value.  Each
document is then kept with a probability that follows its cell's weight, and
the probabilities are calibrated so that the kept tokens meet the budget.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.operators.joins import small_side
from chanlake.sources.store import written
from chanlake.sources.tables import read_table

CLOSE = 1e-6  # raking ends when no weight changes by a larger share
# What a text is about, by the first pattern that it contains; any other text is "general".
TOPICS = {
    "licence": r"(?i)licen[cs]ed? |copyright",
    "contact": r"@[A-Za-z0-9-]+\.|\+[0-9][0-9 ().-]{7}",
    "numbers": r"[0-9]{3}",
}


@dataclass
class Mix:
    """The wanted shares, the share of all tokens to keep, and the seed of the draw.

    ``targets`` has a table (value, share) per dimension; shares need not add up to 1.
    """

    targets: dict[str, DataFrame]
    budget: float = 0.8
    seed: int = 17
    rounds: int = 100


def token_count(text: Column) -> Column:
    """The number of words between white space; NULL counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def topic(text: Column, patterns: dict[str, str] = TOPICS) -> Column:
    """The name of the first pattern that the text contains, else ``general``."""
    out = F.lit("general")
    for name, pattern in reversed(patterns.items()):
        out = F.when(text.rlike(pattern), name).otherwise(out)
    return out


def tempered_shares(docs: DataFrame, column: str, power: float = 0.7) -> DataFrame:
    """A target (value, share) for every value of ``column``, drawn towards equal ones by ``power`` below 1."""
    sums = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.sum("n_tokens").alias("n"))
    return sums.where("n > 0").select("value", F.pow("n", F.lit(power)).alias("share"))


def _label(value: Column) -> Column:
    """The value as a join key; NULL has a key of its own."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 100) -> DataFrame:
    """``cells`` (one label per dimension, tokens) with weights that bring the tokens of every dimension to its shares.

    ``targets`` has a table (label, share) per dimension.  Labels without a
    target keep their share together; a target without tokens cannot be met, and
    the others then keep their proportions to one another.
    """
    spark, columns = cells.sparkSession, cells.columns
    sums = [F.coalesce(F.sum("tokens"), F.lit(0))]
    for name, target in targets.items():
        label = Window.partitionBy(name)
        cells = cells.join(target.select(F.col("label").alias(name), F.col("share").alias(f"{name}_share")), name, "left").withColumns(
            {f"{name}_tokens": F.sum("tokens").over(label), f"{name}_cells": F.count(F.lit(1)).over(label)})
        sums += [F.sum(F.col(f"{name}_share") / F.col(f"{name}_cells")), F.sum(F.when(F.col(f"{name}_share").isNull(), F.col("tokens")))]
    cells = written(spark, cells, "marginals")
    total, *found = cells.agg(*sums).first()
    wanted = {}
    for name, given, rest in zip(targets, found[::2], found[1::2]):
        met = F.col(f"{name}_share") * F.lit((total - (rest or 0)) / (given or 1.0))
        wanted[f"{name}_wanted"] = F.coalesce(met, F.col(f"{name}_tokens"))
    cells = cells.select(*columns, F.lit(1.0).alias("weight"), *[c.alias(n) for n, c in wanted.items()])
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for name in targets:
            now = F.sum(F.col("weight") * F.col("tokens")).over(Window.partitionBy(name))
            cells = cells.withColumn("scale", F.col(f"{name}_wanted") / now).withColumns(
                {"weight": F.col("weight") * F.col("scale"), "off": F.greatest("off", F.abs(F.col("scale") - 1))})
        cells = written(spark, cells.drop("scale"), "raked-cells")
        if (cells.agg(F.max("off")).first()[0] or 0) < CLOSE:
            break
    return cells.select(*columns, "weight")


def keep_probabilities(cells: DataFrame, budget: float) -> DataFrame:
    """``cells`` (tokens, weight) with probabilities in proportion to the weights, at most 1, that keep a share ``budget`` of all tokens."""
    mass = F.col("weight") * F.col("tokens")
    total, free = cells.agg(F.sum("tokens"), F.sum(mass)).first()
    factor, sure = 0.0, 0.0  # ``sure`` tokens belong to cells that are kept whole
    while free and (raised := (budget * total - sure) / free) > factor * (1 + 1e-12):
        factor = raised
        whole = F.col("weight") * F.lit(factor) >= 1
        sure, free = cells.agg(F.coalesce(F.sum(F.when(whole, F.col("tokens"))), F.lit(0)), F.sum(F.when(~whole, mass))).first()
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.lit(factor)))


def draw(docs: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` with ``probability`` and ``kept``, by the shares of ``mix``.

    ``docs`` needs doc_id, n_tokens and every dimension of the targets.  Values
    that the targets do not name, NULL included, keep their share together.
    Whether a row is kept depends on its doc_id, the seed and its probability
    alone, so a repeated doc_id is kept or left as one.  Rows of cells without
    tokens are kept.  Earlier columns of the two names are replaced.
    """
    docs = docs.drop("probability", "kept")
    labels = {n: f"_label_{i}" for i, n in enumerate(mix.targets)}
    placed = docs.withColumns({label: _label(F.col(n)) for n, label in labels.items()})
    cells = written(docs.sparkSession, placed.groupBy(*labels.values()).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "cells")
    targets = {labels[n]: t.select(_label(F.col("value")).alias("label"), "share") for n, t in mix.targets.items()}
    chance = keep_probabilities(rake(cells, targets, mix.rounds), mix.budget).drop("tokens", "weight")
    found = placed.join(small_side(chance), list(labels.values()), "left").drop(*labels.values())
    uniform = F.pmod(F.xxhash64("doc_id", F.lit(mix.seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return found.withColumn("probability", F.coalesce("probability", F.lit(1.0))).withColumn(
        "kept", uniform < F.col("probability"))


def corpus_mix(docs: DataFrame) -> DataFrame:
    """``docs`` drawn so that large sources, languages and topics weigh less than their size."""
    return draw(docs, Mix({c: tempered_shares(docs, c) for c in ("source", "lang", "topic")}))


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns n_tokens and topic."""
    return docs.withColumns({"n_tokens": token_count(F.col("text")), "topic": topic(F.col("text"))})


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draw over the ``documents`` table, kept or not."""
    docs = described(read_table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "topic", "n_tokens")
    return corpus_mix(written(spark, docs, "token-counts"))
