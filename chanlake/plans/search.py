"""Message search for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators.search import best_matches
from chanlake.plans.warehouse import model
from chanlake.sources.tables import read_table


def search_messages(spark: SparkSession, data_dir: str, phrases: list[str] | None = None) -> DataFrame:
    """The ten most relevant messages for each phrase; without ``phrases``, for each term of the product lexicon."""
    asked = (read_table(spark, data_dir, "product_lexicon").select(F.col("term").alias("phrase")) if phrases is None
             else spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    return best_matches(model(spark, data_dir).fact, asked)
