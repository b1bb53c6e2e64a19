"""The JSON lake: message lines by scrape date and channel, and older array files.

Two layouts exist.  The line layout keeps one message per row with
``(scrape_date, channel_name, landed_at, pos, payload)``; a *batch* is the lines
sharing ``(scrape_date, channel_name, landed_at)``, i.e. one landed page of up
to 100 messages.  The array layout keeps one JSON array (or a lone object) per
file under ``<root>/<scrape date>/<channel>_<HHMMSS>.json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.functions import payload as P
from chanlake.sources import store

BATCH_KEYS = ["scrape_date", "channel_name", "landed_at"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each lake line once and flag the lines that make their batch unloadable.

    Adds ``v`` (the payload as VARIANT), ``is_object``, ``id`` (BIGINT or NULL),
    ``payload_channel`` (the payload's own channel_name) and ``bad``.  A line is
    bad when its payload is not a JSON object or its id is absent, null, or
    neither an integer nor a string of decimal digits.
    """
    v = P.parse_payload(F.col("payload"))
    parsed = lines.withColumn("v", v)
    is_obj = P.is_json_object(F.col("payload"), F.col("v"))
    parsed = parsed.withColumn("is_object", is_obj)
    mid = F.when(F.col("is_object"), P.message_id(F.col("v")))
    return (parsed.withColumn("id", mid)
            .withColumn("payload_channel", F.when(F.col("is_object"), P.field(F.col("v"), "$.channel_name")))
            .withColumn("bad", F.col("id").isNull()))


def bad_batches(parsed: DataFrame) -> DataFrame:
    """The distinct keys of batches holding at least one bad line.

    Map-side partial aggregation collapses a batch's bad lines before the
    shuffle, so even a batch holding most of the lake sends one row per task.
    """
    return parsed.where(F.col("bad")).select(*BATCH_KEYS).distinct()


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The parsed lines of batches that a load accepts whole.

    Bad batches are removed with an anti join on the batch keys, which the
    tables promise are never NULL.  Adaptive execution broadcasts the bad keys
    when their measured size is small, so the lines are not shuffled at all;
    otherwise the join shuffles and a batch holding a large share of the lines
    is split over several tasks.
    """
    parsed = parse_lines(lines)
    return parsed.join(bad_batches(parsed), BATCH_KEYS, "left_anti")


def load_audit(lines: DataFrame) -> DataFrame:
    """Per batch: line count, bad lines, load status and distinct message ids loaded.

    Output columns: scrape_date, channel_name, landed_at, n_lines, n_bad, status, n_messages.
    """
    p = parse_lines(lines)
    agg = p.groupBy(*BATCH_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("bad")).alias("n_bad"),
        F.count_distinct("id").alias("n_ids"),
    )
    status = F.when(F.col("n_bad") > 0, F.lit("rejected")).otherwise(F.lit("loaded"))
    return agg.select(
        *BATCH_KEYS, "n_lines", "n_bad", status.alias("status"),
        F.when(F.col("n_bad") > 0, F.lit(0).cast("bigint")).otherwise(F.col("n_ids")).alias("n_messages"),
    )


# Array layout -----------------------------------------------------------------

# A lake file path is read only when it lies exactly one folder below the
# messages root and ends in lower-case ".json".
ARRAY_FILE_PATTERN = r"^data/raw/telegram_messages/[^/]+/[^/]+\.json$"


ARRAY_FILE_GLOB = "/data/raw/telegram_messages/*/*.json"
# <scrape date>/<channel>_<HHMMSS>.json: the last underscore ends the channel.
ARRAY_FILE_NAME = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)_([0-9]{2})([0-9]{2})([0-9]{2})\.json$"


def read_array_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as (path, content), the path relative to ``root``.

    Content that is not UTF-8 comes with replacement characters.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(store.path_below(spark, root, F.col("path")).alias("path"), F.col("content").cast("string").alias("content"))


def unread_array_files(spark: SparkSession, root: str) -> DataFrame:
    """Array files below ``root`` that Spark's file sources pass over, as (path, content, problem): empty and hidden ones."""
    fs, folder = store._fs_path(spark, root.rstrip("/"))
    start = len(fs.makeQualified(folder).toString()) + 1
    found = []
    for status in fs.globStatus(folder.suffix(ARRAY_FILE_GLOB)) or []:
        path, empty = status.getPath(), status.getLen() == 0
        if empty or path.getName()[0] in "._":
            found.append((path.toString()[start:], "" if empty else None, "content" if empty else "path"))
    return spark.createDataFrame(found, "path string, content string, problem string")


def landing_of(path: Column) -> tuple[Column, Column, Column]:
    """The scrape date, channel and landing time that an array file's path tells, NULL where it tells none."""
    parts = [F.regexp_extract(path, ARRAY_FILE_NAME, i) for i in range(1, 6)]
    landed_at = F.concat(parts[0], F.lit("T"), F.concat_ws(":", *parts[2:])).try_cast("timestamp_ntz")
    return parts[0].try_cast("date"), parts[1], landed_at


def explode_array_files(files: DataFrame, path_pattern: str = ARRAY_FILE_PATTERN) -> DataFrame:
    """One row per message of the array-layout files that match ``path_pattern``.

    ``files`` has ``path`` and ``content``.  A JSON array yields its elements in
    order, a lone object yields itself and ``[]`` yields nothing.  Every file
    also yields a ``file_bad`` flag: invalid JSON (including empty content), an
    element that is not an object, or a bad id rejects the whole file.
    Output: path, pos, payload (element JSON text), v, id, payload_channel, file_bad.
    """
    f = files.where(F.col("path").rlike(path_pattern)).withColumn("doc", F.try_parse_json("content"))
    content = F.col("content")
    is_array = F.col("doc").isNotNull() & F.coalesce(content.rlike(r"^[ \t\r\n]*\["), F.lit(False))
    is_object = P.is_json_object(content, F.col("doc"))
    elems = (F.when(is_array, F.try_variant_get("doc", "$", "array<variant>"))
             .when(is_object, F.array(F.col("doc"))))
    f = f.withColumn("elems", elems).withColumn("valid_doc", is_array | is_object)
    x = f.select("path", "valid_doc", F.posexplode_outer("elems").alias("pos", "v"))
    elem_obj = F.coalesce(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    x = (x.withColumn("is_object", elem_obj)
         .withColumn("id", F.when(F.col("is_object"), P.message_id(F.col("v"))))
         .withColumn("payload_channel", F.when(F.col("is_object"), P.field(F.col("v"), "$.channel_name")))
         .withColumn("elem_bad", F.col("v").isNotNull() & F.col("id").isNull())
         .withColumn("payload", F.to_json("v")))
    w = Window.partitionBy("path")
    bad = (~F.col("valid_doc")) | (F.max(F.col("elem_bad").cast("int")).over(w) == 1)
    return x.withColumn("file_bad", bad).where(F.col("v").isNotNull() | F.col("file_bad"))
