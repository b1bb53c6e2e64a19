"""The warehouse keyed by channel and message id.

Ids are only unique within a channel.  A raw table keyed by id alone keeps one
message where channels share an id; the jobs here bring the others back from
the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions import payload as P
from chanlake.operators import upsert
from chanlake.operators.quality import check_unique
from chanlake.plans.refresh import publish_dimensions, publish_fact
from chanlake.plans.warehouse import Model, existing_raw, model_over
from chanlake.session import fresh_dir
from chanlake.sources import lake
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable, hash_buckets


def messages_of_every_channel(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """One raw row per channel and id: (channel_name, id, message, scraped_at).

    A lake line belongs to the channel it was landed under.  A row of the old
    ``raw`` table belongs to the channel that its payload names, as its own
    column may name another channel that used the id earlier.
    """
    own = F.coalesce(P.field(F.col("message"), "$.channel_name"), F.col("channel_name"))
    return upsert.upsert_by_channel(raw.withColumn("channel_name", own), accepted.withColumn("payload_channel", F.col("channel_name")))


def written_model(spark: SparkSession, data_dir: str, raw_dir: str) -> Model:
    """Write the raw table under its new key to ``raw_dir`` and model the warehouse over it."""
    raw = existing_raw(spark, data_dir)
    accepted = lake.accepted_lines(read_table(spark, data_dir, "lake_messages"))
    table = VersionedTable(spark, raw_dir, hash_buckets("channel_name, id", raw.count()))
    table.put(messages_of_every_channel(raw, accepted))
    return model_over(table.read(), F.col("id"))


def rekey_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Move the warehouse at ``root`` to a key of channel and message id and return its fact.

    The new raw table, ``raw_messages_by_channel``, stands beside the old one.
    The dimensions and the fact are replaced only after the new key has proved
    unique; otherwise the run fails and leaves them as they were.
    """
    root = (root or fresh_dir(spark, "warehouse")).rstrip("/")
    m = written_model(spark, data_dir, f"{root}/raw_messages_by_channel")
    if repeated := check_unique(m.fact.select("channel_id", "message_id"), "channel_id", "message_id").first():
        raise ValueError(f"message {repeated.message_id} of channel {repeated.channel_id} occurs {repeated.n_records} times")
    return publish_fact(spark, m, publish_dimensions(spark, m, root).fct_messages)
