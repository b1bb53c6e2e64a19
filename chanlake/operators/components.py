"""Connected components of a link table, by alternating large-star and small-star steps.

Each step re-hangs a node's neighbours under the smallest node it knows, which
keeps components intact and shortens every path; the number of rounds grows
with the logarithm of the longest path, not with its length.  Links are
checkpointed each round, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.session import ensure_checkpoint_dir


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node in ``a``."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(low, "a").where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))))


def _is_star_forest(links: DataFrame) -> bool:
    """TRUE when every node hangs under one node that hangs under none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    mixed = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return mixed.where((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("least") == 0))).limit(1).count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component, as (node, label).

    ``links`` holds pairs (a, b) of one orderable type.  Repeated pairs and
    pairs of a node with itself do no harm; a node that is linked with no
    other does not appear in the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = _downward(links).checkpoint()
    while not _is_star_forest(stars):
        stars = _small_star(_downward(_large_star(stars))).distinct().checkpoint()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("label"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()))
