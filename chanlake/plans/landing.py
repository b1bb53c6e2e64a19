"""Landing channel exports in the lake, and keeping the lake's files few and large."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.functions import payload as P
from chanlake.operators.history import rank_desc
from chanlake.operators.joins import small_side
from chanlake.operators.pruning import needed_lines
from chanlake.plans.loads import load_lake_to_raw, load_new_lines
from chanlake.plans.refresh import publish_fact, read_fact, refresh_fact
from chanlake.plans.warehouse import model_over
from chanlake.session import fresh_dir, prepare
from chanlake.sources import lake, lake_writer, store
from chanlake.sources.tables import read_table
from chanlake.sources.versions import VersionedTable

# Root of the landed photos inside the lake, as the scraper writes them.
IMAGE_ROOT = "data/raw/telegram_images"
# Lines per landed batch file.
BATCH_SIZE = 100


def _set_field(v, key: str, value):
    """The object payload with top-level ``key`` set to the string ``value``, replacing any old value."""
    m = F.try_variant_get(v, "$", "map<string,variant>")
    rest = F.map_filter(m, lambda k, _: k != F.lit(key))
    as_variant = F.try_variant_get(F.parse_json(F.to_json(F.array(value))), "$[0]", "variant")
    return F.to_variant_object(F.map_concat(rest, F.create_map(F.lit(key), as_variant)))


def tagged_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows of registered channels, tagged with the channel name and any landed photo path."""
    prepare(spark)
    arch = read_table(spark, data_dir, "channel_archive")
    reg = small_side(read_table(spark, data_dir, "channel_registry").select("channel_link", "channel_name"))
    a = arch.join(reg, "channel_link", "inner")
    a = a.withColumn("v", F.try_parse_json("message")).withColumn("scrape_date", F.to_date("exported_at"))
    a = a.withColumn("id", P.message_id(F.col("v")))
    want = F.concat(F.lit(IMAGE_ROOT + "/"), F.date_format("scrape_date", "yyyy-MM-dd"), F.lit("/"),
                    F.col("channel_name"), F.lit("/"), F.col("id").cast("string"), F.lit(".jpg"))
    a = a.withColumn("want_path", F.when(P.has_photo_field(F.col("v")), want))
    files = read_table(spark, data_dir, "image_files").select(F.col("path").alias("want_path"),
                                                              F.lit(True).alias("landed"))
    a = a.join(files, "want_path", "left")
    tagged = _set_field(F.col("v"), "channel_name", F.col("channel_name"))
    with_img = F.when(F.col("landed"), _set_field(tagged, "image_path", F.col("want_path"))).otherwise(tagged)
    usable = P.is_json_object(F.col("message"), F.col("v")) & F.col("id").isNotNull()
    return a.select("scrape_date", "channel_name", "id", "exported_at", with_img.alias("payload"), "channel_link", "message",
                    usable.alias("usable"))


def archive_lines(tagged: DataFrame) -> DataFrame:
    """Tagged archive rows as lake lines.

    Lines are cut into batches of 100 per scrape date and channel, newest id
    first, each batch stamped with its newest export time.
    """
    t = tagged.withColumn("grp", F.concat_ws("/", F.col("scrape_date").cast("string"), "channel_name"))
    ranked = rank_desc(t, "grp", "id")
    b = ranked.withColumn("batch", F.floor(F.col("k") / F.lit(BATCH_SIZE)))
    w = Window.partitionBy("grp", "batch")
    return b.select("scrape_date", "channel_name",
                    F.max("exported_at").over(w).alias("landed_at"),
                    (F.col("k") % F.lit(BATCH_SIZE)).cast("int").alias("pos"),
                    "payload")


def land_archive_to_lake(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Tag an exported history with registered names and photo paths and append it to the lake."""
    lake_root = lake_root or fresh_dir(spark, "lake")
    lake_writer.write_lines(archive_lines(tagged_archive(spark, data_dir)), lake_root)
    return lake_writer.read_lines(spark, lake_root, "variant")


def backfill_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring an exported history into the warehouse at ``root`` and return the refreshed fact.

    A warehouse that does not exist yet is first built from the raw table and
    the lake.  Archive rows without a usable id go to ``quarantine/archive``; the
    others are appended to the lake and upserted into the raw table, where only
    the buckets of their ids are rewritten.  Then both dimensions are rebuilt and
    the fact takes every new or changed message, however old.  A repeated run
    changes nothing.
    """
    root = (root or fresh_dir(spark, "warehouse")).rstrip("/")
    raw = VersionedTable(spark, f"{root}/raw_messages")
    if raw.version < 0:
        load_lake_to_raw(spark, data_dir, raw_dir=raw.root, audit_dir=f"{root}/load_audit")
        raw = VersionedTable(spark, raw.root)
        publish_fact(spark, model_over(raw.read()), f"{root}/fct_messages")
    tagged = store.written(spark, tagged_archive(spark, data_dir), "tagged-archive")
    store.write(tagged.where("NOT usable").select("channel_link", "message", "exported_at"), f"{root}/quarantine/archive")
    tagged = tagged.where("usable")
    lake_writer.append_new(archive_lines(tagged), f"{root}/lake")
    # The table's rules for repeated ids: the first line gives the channel, the last one the message.
    order = F.struct("channel_name", "exported_at", "message")
    last = tagged.groupBy("id").agg(F.min_by("channel_name", order).alias("payload_channel"), F.max_by("payload", order).alias("payload"),
                                    F.max("scrape_date").alias("scrape_date"), F.max("exported_at").alias("landed_at"))
    load_new_lines(raw, last.select("id", "payload_channel", F.to_json("payload").alias("payload"), "scrape_date", "landed_at",
                                    F.col("payload_channel").alias("channel_name"), F.lit(0).alias("pos")))
    return read_fact(spark, refresh_fact(spark, model_over(raw.read()), f"{root}/fct_messages", root, "merge"))


def migrate_array_files(spark: SparkSession, root: str, lake_root: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Append the messages of the array-layout files below ``root`` to the lake and return its lines.

    A file lands as one lake batch: its folder tells the scrape date, its name
    the channel and the time.  A file whose path tells no valid ones, or whose
    content no load would accept, goes to the table ``quarantine`` whole, with
    its path and what is wrong.  Files of batches that the lake holds are
    skipped, so a repeated run adds nothing.
    """
    prepare(spark)
    lake_root, quarantine = lake_root or fresh_dir(spark, "lake"), quarantine or fresh_dir(spark, "quarantine")
    files = lake.read_array_files(spark, root).where(F.col("path").rlike(lake.ARRAY_FILE_PATTERN))
    scrape_date, channel, landed_at = lake.landing_of(F.col("path"))
    with store.packed_files(spark):
        messages = store.written(spark, lake.explode_array_files(files).select(
            "path", "pos", "file_bad", F.when(~F.col("file_bad"), F.col("v")).alias("payload")), "file-messages")
    named = scrape_date.isNotNull() & landed_at.isNotNull()
    bad = messages.where("file_bad").select("path").distinct().withColumn("bad", F.lit(True))
    problem = F.when(~named, "path").when(F.col("bad"), "content")
    unusable = files.join(bad, "path", "left").select("path", "content", problem.alias("problem")).where("problem IS NOT NULL")
    with store.packed_files(spark):
        store.write(unusable.unionByName(lake.unread_array_files(spark, root)), quarantine)
    lines = messages.where(~F.col("file_bad") & named).select(
        scrape_date.alias("scrape_date"), channel.alias("channel_name"), landed_at.alias("landed_at"), "pos", "payload")
    lake_writer.append_new(lines, lake_root)
    return lake_writer.read_lines(spark, lake_root, "variant")


def compact_lake(spark: SparkSession, lake_root: str, scrape_date: str | None = None) -> DataFrame:
    """Merge the small files of one scrape date of the lake, the most recent by default, and return its lines."""
    if scrape_date is None:
        fs, root = store._fs_path(spark, lake_root)
        scrape_date = max(n.split("=", 1)[1] for s in fs.listStatus(root) if (n := s.getPath().getName()).startswith("scrape_date="))
    lake_writer.compact_date(spark, lake_root, scrape_date)
    return lake_writer.read_lines(spark, lake_root).where(F.col("scrape_date") == F.lit(scrape_date).cast("date"))


def prune_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Remove the lines that only repeat earlier ones from the lake, and return what it still holds.

    Only scrape dates that lose lines are rewritten.  Their old files stay in
    a hidden folder of the lake, for its owner to delete.  A repeated run, also
    after one that stopped half-way, leads to the same lake.
    """
    prepare(spark)
    with store.packed_files(spark):
        needed, shorter = needed_lines(lake_writer.read_lines(spark, lake_root))
        if shorter:
            lake_writer.replace_dates(needed, lake_root, shorter)
    return lake_writer.read_lines(spark, lake_root)
