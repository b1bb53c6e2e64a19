"""Product mentions: lexicon terms found as consecutive tokens on a message line.

Each line's tokens are expanded into the n-grams whose lengths occur in the
lexicon, and the n-grams are equi-joined with the lexicon's term keys.  The
lexicon is a small reference table; it is broadcast only after its row count
is checked, otherwise the join shuffles like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.text import lines, tokens

# Largest lexicon (rows) that is broadcast to every task.
BROADCAST_LEXICON_ROWS = 1_000_000


def lexicon_keys(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(term_key, n_tokens, product)``; terms without tokens are ignored."""
    t = lexicon.select(tokens(F.col("term")).alias("tok"), "product")
    t = t.where(F.size("tok") > 0)
    return t.select(F.array_join("tok", " ").alias("term_key"), F.size("tok").alias("n_tokens"),
                    "product").distinct()


def message_lines(fact_named: DataFrame) -> DataFrame:
    """One row per line of every non-empty message text, numbered from 1."""
    f = fact_named.where(F.col("message_text").isNotNull() & (F.col("message_text") != ""))
    x = f.select("channel_name", "message_id", "message_date",
                 F.posexplode(lines(F.col("message_text"))).alias("pos", "line"))
    return x.select("channel_name", "message_id", "message_date",
                    (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _gram_at(tok, n: int):
    """The n-gram starting at a 1-based token position."""
    def gram(i):
        return F.array_join(F.slice(tok, i, n), " ")
    return gram


def grams(tok, sizes: Iterable[int]):
    """The distinct runs of tokens of the given lengths, each joined by blanks."""
    parts = []
    for n in sorted(set(sizes)):
        seq = F.sequence(F.lit(1), F.size(tok) - n + 1)
        grams = F.transform(seq, _gram_at(tok, n))
        parts.append(F.when(F.size(tok) >= n, grams).otherwise(F.array().cast("array<string>")))
    if not parts:
        return F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.array(*parts)) if len(parts) > 1 else parts[0])


def mention_lines(fact_named: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per (message, line, product) with a mentioned term of the product.

    Output: channel_name, message_id, message_date, line_no, line, product.
    """
    # tokens get a column of their own: the n-gram lambdas read them many times
    m = mentioned_terms(message_lines(fact_named).withColumn("tok", tokens(F.col("line"))), lexicon)
    m = m.select("channel_name", "message_id", "message_date", "line_no", "line", "product")
    return m.dropDuplicates(["message_id", "line_no", "product"])


def mentioned_terms(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The rows of ``lines``, whose tokens are in ``tok``, once per lexicon term on them, with its product."""
    keys = lexicon_keys(lexicon)
    stats = keys.agg(F.collect_set("n_tokens").alias("sizes"), F.count(F.lit(1)).alias("n")).first()
    sizes = list(stats["sizes"] or [])
    small = stats["n"] <= BROADCAST_LEXICON_ROWS
    g = lines.withColumn("gram", F.explode(grams(F.col("tok"), sizes)))
    k = F.broadcast(keys) if small else keys
    return g.join(k.select("term_key", "product"), g["gram"] == k["term_key"], "inner")
