"""Near-duplicate message groups by MinHash and LSH banding.

A message text is reduced to its normal form and then to its word 3-grams
(a text of fewer words is one shingle).  Identical normal forms are collapsed
first, so a text reposted a million times is signed once.  Each distinct text
gets a MinHash signature, computed row by row with built-in higher-order
functions, and the signature is cut into bands; texts sharing a band land in
the same bucket.

A bucket first compares its members with a few representatives, links those
whose signatures agree in at least ``min_similarity`` of their positions, and
goes on with new representatives for the rest.  Texts of one bucket that these
links leave in different components are then compared with each other, so a
text that is similar to a member but to no representative joins its group.
Groups are the connected components of all links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.calendar import micros_between
from chanlake.functions.text import normal_form, tokens
from chanlake.operators.components import connected_components
from chanlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
BANDS = 15
ROWS_PER_BAND = 4
# Representatives per bucket and round.
REPRESENTATIVES = 4
ROUNDS = 3
# Texts of a bucket that are compared with as many others in one unit of work.
BLOCK_TEXTS = 2048
NUM_HASHES = BANDS * ROWS_PER_BAND
# Texts of one template that differ in product and price agree on about 0.4
# of their shingles; a repost with one word changed agrees on 0.7 or more.
MIN_SIMILARITY = 0.7


def shingles_of_tokens(t: Column, width: int = SHINGLE_WORDS) -> Column:
    """The word ``width``-grams of a token array, or all its tokens as one shingle if fewer.

    The tokens are zipped with themselves shifted by one place, two places and
    so on, so the lambda only reads zipped elements: a lambda slicing ``t``
    would evaluate the whole token expression again for every shingle.
    """
    n = F.size(t)
    shifted = F.arrays_zip(*[F.slice(t, k + 1, n - width + 1).alias(f"w{k}") for k in range(width)])
    grams = F.transform(shifted, lambda z: F.concat_ws(" ", *[z[f"w{k}"] for k in range(width)]))
    return (F.when(n == 0, F.array().cast("array<string>"))
            .when(n < width, F.array(F.array_join(t, " ")))
            .otherwise(grams))


def shingles(text_norm: Column, width: int = SHINGLE_WORDS) -> Column:
    """The word ``width``-grams of a normalised text, or all its words as one shingle if fewer."""
    return shingles_of_tokens(tokens(text_norm), width)


def minhash(sh: Column, num_hashes: int = NUM_HASHES) -> Column:
    """MinHash signature: for each seed, the smallest 64-bit hash over the shingles.

    One fold over the shingles merges each shingle's hashes under all seeds
    into the running minimum, so the shingle array is evaluated once per
    text, not once per seed.  An empty array gives all NULLs.
    """
    seeds = F.sequence(F.lit(0), F.lit(num_hashes - 1))
    start = F.array_repeat(F.lit(None).cast("bigint"), num_hashes)
    return F.aggregate(sh, start, lambda acc, s: F.zip_with(acc, F.transform(seeds, lambda i: F.xxhash64(i, s)),
                                                            lambda a, b: F.least(a, b)))


def agreement(a: Column, b: Column) -> Column:
    """Share of positions where two signatures agree: an estimate of Jaccard similarity."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x) / F.size(a)


def _representative_links(buckets: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) between the texts of each bucket and those of its representatives that they agree with.

    Each round compares a bucket's texts with a few representatives.  Texts
    that match none of them go on to the next round with new ones.  A few rounds
    find the large families of a bucket; what is left is compared in blocks.
    """
    found, rest, turn = None, buckets, 0
    while turn == 0 or (turn < ROUNDS and not rest.isEmpty()):
        slot = F.pmod(F.xxhash64("text_key", F.lit(turn)), F.lit(REPRESENTATIVES))
        first = rest.groupBy("band", "bucket", slot.alias("slot")).agg(
            F.min_by(F.struct("text_key", "sig"), "text_key").alias("rep"), F.count(F.lit(1)).alias("n"))
        reps = first.groupBy("band", "bucket").agg(F.collect_list("rep").alias("reps"), F.sum("n").alias("n")).where("n > 1")
        near = F.filter("reps", lambda r: (r["text_key"] != F.col("text_key")) & (agreement(F.col("sig"), r["sig"]) >= min_similarity))
        met = rest.join(reps, ["band", "bucket"]).select(
            "band", "bucket", "text_key", "sig", F.transform(near, lambda r: r["text_key"]).alias("near"),
            F.exists("reps", lambda r: r["text_key"] == F.col("text_key")).alias("is_rep")).checkpoint()
        links = met.select(F.col("text_key").alias("a"), F.explode("near").alias("b"))
        found = links if found is None else found.unionByName(links)
        rest, turn = met.where((F.size("near") == 0) & ~F.col("is_rep")).select("band", "bucket", "text_key", "sig"), turn + 1
    return found.distinct()


def _links_across(buckets: DataFrame, labels: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) that join different components (node, label) whose texts share a bucket.

    The texts of a bucket's largest component are compared with the others
    only, not among themselves.  Large buckets are cut into blocks, and each
    pair of blocks is compared on its own.  Of all links between the same
    components, a pair of blocks returns just enough to join them.
    """
    key = ["band", "bucket"]
    placed = buckets.join(labels.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "label", F.coalesce("label", "text_key"))
    open_ = (placed.groupBy(*key, "label").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(key).agg(F.max_by("label", "n").alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
             .where((F.col("n") > F.col("most")) & (F.col("n") > 2))
             .select(*key, "main", F.ceil((F.col("n") - F.col("most")) / BLOCK_TEXTS).alias("askers"),
                     F.ceil(F.col("n") / BLOCK_TEXTS).alias("others")))

    def unit(asker: Column, other: Column, asks: bool) -> Column:
        return F.struct(asker.alias("asker"), other.alias("other"), F.lit(asks).alias("asks"))

    place = F.xxhash64("text_key")
    asking = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1), lambda o: unit(F.pmod(place, "askers"), o, True))
    asked = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("askers") - 1), lambda a: unit(a, F.pmod(place, "others"), False))
    units = placed.join(open_, key).select(
        *key, "text_key", "sig", "label",
        F.explode(F.when(F.col("label") == F.col("main"), asked).otherwise(F.concat(asking, asked))).alias("u")).select(
        *key, "u.*", "text_key", "sig", "label")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sig = np.array(rows.column("sig").to_pylist())
        group = rows.column("label").combine_chunks().dictionary_encode().indices.to_numpy().copy()
        asks = rows.column("asks").to_numpy()
        a, b = [], []
        for i in np.flatnonzero(asks).tolist():
            ask = np.flatnonzero(~asks & (group != group[i]))
            for j in ask[(sig[ask] == sig[i]).sum(axis=1) / sig.shape[1] >= min_similarity].tolist():
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    a.append(i)
                    b.append(j)
        keys = rows.column("text_key")
        return pa.table({"a": keys.take(pa.array(a, pa.int64())), "b": keys.take(pa.array(b, pa.int64()))})

    return units.groupBy(*key, "asker", "other").applyInArrow(compare, "a binary, b binary")


def bucket_links(buckets: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) between the texts of each bucket (band, bucket, text_key, sig) that agree well enough.

    Two texts of a bucket that agree are always connected, directly or over others.
    """
    found = _representative_links(buckets, min_similarity).checkpoint()
    return found.unionByName(_links_across(buckets, connected_components(found), min_similarity)).distinct()


def near_duplicate_groups(messages: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Group messages whose texts are nearly the same.

    Input: channel_name, message_id, message_date, message_text.  Output: one
    row per message in a group of two or more messages, with group_id (the
    hex key of the group's representative text), group_text (that text),
    n_messages and n_channels of the group, and the message's own columns.
    Messages without any word are left out.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    m = (messages.select("channel_name", "message_id", "message_date", "message_text",
                         normal_form(F.col("message_text")).alias("text_norm"))
         .where(F.size(tokens(F.col("text_norm"))) > 0)
         .withColumn("text_key", F.unhex(F.sha2(F.col("text_norm"), 256))))
    texts = m.groupBy("text_key").agg(F.any_value("text_norm").alias("text_norm"))
    # tokens are a column of their own: shingling reads them several times
    words = texts.select("text_key", tokens(F.col("text_norm")).alias("t"))
    signed = words.select("text_key", minhash(shingles_of_tokens(F.col("t"))).alias("sig")).checkpoint()

    buckets = signed.select(
        "text_key", "sig",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                                 lambda b: F.xxhash64(b, F.slice(F.col("sig"), b * ROWS_PER_BAND + 1,
                                                                 ROWS_PER_BAND)))).alias("band", "bucket"))
    comp = connected_components(bucket_links(buckets, min_similarity))

    labelled = (m.join(comp.withColumnRenamed("node", "text_key"), "text_key", "left")
                .withColumn("group_key", F.coalesce(F.col("label"), F.col("text_key"))))
    groups = labelled.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("channel_name").alias("n_channels"),
        F.min_by("text_norm", "text_key").alias("group_text"),
    ).where(F.col("n_messages") > 1)
    return labelled.join(groups, "group_key").select(
        F.lower(F.hex("group_key")).alias("group_id"), "group_text", "n_messages", "n_channels",
        "channel_name", "message_id", "message_date", "message_text")


def repost_pairs(groups: DataFrame) -> DataFrame:
    """Who reposts whom: per ordered channel pair, the near-duplicate groups the second joined after the first.

    Input: the rows of :func:`near_duplicate_groups`.  In each group, every
    channel's first message (by date, then id) places the channel in time;
    the channel posting first is the group's originator, and every other
    channel counts as reposting the originator, with the lag between their
    first messages.  Each group thus yields one row per channel, never one
    per pair of members.  Messages without a date cannot be placed and are
    left out.  Output: first_channel, repost_channel, n_groups and the
    minimum, average and maximum lag in hours.
    """
    g = groups.where(F.col("message_date").isNotNull())
    firsts = g.groupBy("group_id", "channel_name").agg(
        F.min(F.struct("message_date", "message_id")).alias("f"))
    origin = firsts.groupBy("group_id").agg(
        F.min(F.struct(F.col("f.message_date").alias("d"), F.col("f.message_id").alias("i"),
                       F.col("channel_name").alias("c"))).alias("o"))
    j = firsts.join(origin, "group_id").where(~F.col("channel_name").eqNullSafe(F.col("o.c")))
    lag = F.floor(micros_between(F.col("o.d"), F.col("f.message_date")) / 1_000_000) / 3600.0
    return j.groupBy(F.col("o.c").alias("first_channel"), F.col("channel_name").alias("repost_channel")).agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.min(lag).alias("min_lag_hours"),
        F.avg(lag).alias("avg_lag_hours"),
        F.max(lag).alias("max_lag_hours"))
