"""Groups photos whose 64-bit perceptual hashes differ in few bits.

The bits are cut into blocks.  Two hashes that differ in at most ``d`` bits
agree on all but ``d`` blocks, so with ``d + 3`` blocks they share at least
three.  Every hash is filed under each choice of three blocks, and only hashes
filed together are compared; no alike pair is missed.  Equal hashes are one
entry from the start, however many photos have them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.components import connected_components

SHARED_BLOCKS = 3


def block_masks(max_distance: int) -> list[int]:
    """The bit masks of every choice of blocks, as signed 64-bit numbers."""
    n = max_distance + SHARED_BLOCKS
    limits = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(limits, limits[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def alike_pairs(hashes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of different values in the only column of ``hashes`` within ``max_distance`` bits."""
    h = hashes.toDF("h").distinct()
    filed = h.select("h", F.posexplode(F.array(*[F.col("h").bitwiseAND(F.lit(m)) for m in block_masks(max_distance)]))
                     .alias("choice", "bits"))
    a, b = filed.withColumnRenamed("h", "a"), filed.withColumnRenamed("h", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return a.join(b, ["choice", "bits"]).where(near).select("a", "b").distinct()


def alike_photo_groups(photos: DataFrame, max_distance: int = 4) -> DataFrame:
    """Photos that look like one of another message, directly or through further photos.

    Input: image_path, channel_name, message_id and phash (not NULL).  Output:
    image_path, channel_name, message_id, group_path (the group's smallest
    path), n_messages and n_channels, for groups of two or more messages.
    """
    labels = connected_components(alike_pairs(photos.select("phash"), max_distance)).withColumnRenamed("node", "phash")
    placed = photos.join(labels, "phash", "left").withColumn("label", F.coalesce("label", "phash"))
    groups = placed.groupBy("label").agg(
        F.min("image_path").alias("group_path"),
        F.count_distinct("channel_name", "message_id").alias("n_messages"),
        F.count_distinct("channel_name").alias("n_channels"),
    ).where(F.col("n_messages") > 1)
    return placed.join(groups, "label").select(
        "image_path", "channel_name", "message_id", "group_path", "n_messages", "n_channels")
