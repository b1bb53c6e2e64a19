"""Resolving reply chains to their roots by pointer doubling.

Every node starts pointing at its parent.  Each round joins the unresolved
nodes with the pointer table, so every pointer jumps twice as far; a chain of
depth d resolves in about log2(d) rounds, and resolved nodes leave the
working set.  Nodes still unresolved after log2(N) + 1 rounds lead into a
cycle: the smallest id of each cycle becomes its root (its outgoing edge is
cut) and the doubling runs again on those nodes only.  The working set is
checkpointed each round, so lineage stays short and a lost executor only
recomputes one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.session import ensure_checkpoint_dir


def _double(spark, table: DataFrame, max_rounds: int) -> DataFrame:
    """Run doubling rounds over (g, node, anc, dist, done, minid) until done or ``max_rounds``."""
    t = table
    for _ in range(max_rounds):
        if t.where(~F.col("done")).isEmpty():
            break
        a = t.select(F.col("g"), F.col("node").alias("anc"), F.col("anc").alias("a_anc"),
                     F.col("dist").alias("a_dist"), F.col("done").alias("a_done"), F.col("minid").alias("a_min"))
        todo = t.where(~F.col("done")).join(a, ["g", "anc"], "left")
        step = todo.select(
            "g", "node",
            F.col("a_anc").alias("anc"),
            (F.col("dist") + F.col("a_dist")).alias("dist"),
            F.col("a_done").alias("done"),
            F.least("minid", "a_min").alias("minid"))
        t = t.where(F.col("done")).unionByName(step).checkpoint()
    return t


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Roots and depths for ``(g, node, parent)``; ``parent`` is NULL or a node of the same group.

    Output: g, node, root, depth.  A chain that enters a cycle ends at the
    cycle's smallest node.  Nodes without any link take no part in the rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    replied = edges.where(F.col("parent").isNotNull()).select("g", F.col("parent").alias("node")).distinct()
    lone = edges.where(F.col("parent").isNull()).join(replied, ["g", "node"], "left_anti").select(
        "g", "node", F.col("node").alias("root"), F.lit(0).alias("depth"))
    edges = edges.where(F.col("parent").isNotNull()).unionByName(
        edges.where(F.col("parent").isNull()).join(replied, ["g", "node"], "left_semi"))
    return lone.unionByName(_resolve_linked(edges))


def _resolve_linked(edges: DataFrame) -> DataFrame:
    """:func:`resolve_roots` for nodes that have a parent or are one."""
    spark = edges.sparkSession
    n = edges.where(F.col("parent").isNotNull()).count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    start = edges.select(
        "g", "node",
        F.coalesce("parent", "node").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
        F.least("node", F.coalesce("parent", "node")).alias("minid"),
    ).checkpoint()
    t = _double(spark, start, rounds)
    open_nodes = t.where(~F.col("done"))
    if open_nodes.isEmpty():
        return t.select("g", "node", F.col("anc").alias("root"), F.col("dist").cast("int").alias("depth"))
    # After >= N steps every open pointer sits on a cycle, and its running
    # minimum covers the whole cycle: those minima are the cycle roots.
    on_cycle = open_nodes.select("g", F.col("anc").alias("node")).distinct()
    cyc_min = on_cycle.join(t.select("g", "node", "minid"), ["g", "node"], "inner")
    roots = cyc_min.where(F.col("node") == F.col("minid")).select("g", "node", F.lit(True).alias("is_root"))
    affected = edges.join(open_nodes.select("g", "node"), ["g", "node"], "left_semi")
    cut = affected.join(roots, ["g", "node"], "left").select(
        "g", "node", F.when(F.col("is_root"), F.lit(None)).otherwise(F.col("parent")).alias("parent"))
    restart = cut.select(
        "g", "node",
        F.coalesce("parent", "node").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
        F.col("node").alias("minid"),
    ).checkpoint()
    fixed = _double(spark, restart, rounds)
    done = t.where(F.col("done")).unionByName(fixed)
    return done.select("g", "node", F.col("anc").alias("root"), F.col("dist").cast("int").alias("depth"))
