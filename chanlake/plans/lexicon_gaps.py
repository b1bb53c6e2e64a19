"""What the product lexicon lacks, judged by the offers that it does not explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.prices import CURRENCY_TOKEN, line_price
from chanlake.functions.text import tokens
from chanlake.operators.mentions import mentioned_terms, message_lines
from chanlake.operators.phrases import count_phrases
from chanlake.plans.rekey import written_model
from chanlake.session import fresh_dir
from chanlake.sources import store
from chanlake.sources.tables import read_table

LINE_KEY = ["channel_name", "message_id", "line_no"]


def unlisted_products(spark: SparkSession, data_dir: str, max_words: int = 3) -> DataFrame:
    """Phrases of up to ``max_words`` words on priced lines that mention no lexicon product.

    Output: phrase, n_messages, n_channels.  The messages are those of every
    channel, also where channels share an id.  Words with digits (strengths,
    prices) and currency words end a phrase.  A name added to the lexicon as a
    term leaves the report.
    """
    fact = written_model(spark, data_dir, fresh_dir(spark, "raw_messages_by_channel")).fact_named
    priced = message_lines(fact).where(line_price(F.col("line")).isNotNull())
    priced = store.written(spark, priced.select(*LINE_KEY, tokens(F.col("line")).alias("tok")), "priced-lines")
    listed = mentioned_terms(priced, read_table(spark, data_dir, "product_lexicon")).select(*LINE_KEY)
    return count_phrases(priced.join(listed, LINE_KEY, "left_anti"), max_words, rf"\p{{N}}|{CURRENCY_TOKEN}")
