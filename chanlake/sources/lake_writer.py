"""Writing the line-layout lake: JSON Lines under scrape_date=…/channel_name=… folders.

Each line carries its landing time and position, so part-file names carry no
meaning.  NULL fields are written, not dropped, and timestamps keep
microseconds.
"""

from __future__ import annotations

import math
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources import store
from chanlake.sources.lake import BATCH_KEYS

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
PARTITION = "scrape_date"
FOLDERS = [PARTITION, "channel_name"]
LINE_COLUMNS = ["channel_name", "landed_at", "pos", "payload"]
# Lines per lake file at most.
MAX_LINES_PER_FILE = 1_000_000
# Size a compacted file aims for.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def _writer(df: DataFrame):
    return (df.write.option("ignoreNullFields", "false").option("maxRecordsPerFile", MAX_LINES_PER_FILE)
            .option("timestampNTZFormat", TS_FORMAT))


def write_lines(lines: DataFrame, root: str, mode: str = "append") -> None:
    """Append lines (scrape_date, channel_name, landed_at, pos, payload) to the lake at ``root``."""
    # Rebalancing gives each folder few files, and still splits a channel
    # that holds most lines over several tasks.
    placed = store.by_partition(lines.select(PARTITION, *LINE_COLUMNS), FOLDERS)
    with store.spread_folders(lines.sparkSession):
        _writer(placed).mode(mode).partitionBy(*FOLDERS).json(root)


def append_new(lines: DataFrame, root: str) -> None:
    """Append the lines of those lake batches that the lake at ``root`` does not hold yet, so a repeated load adds nothing."""
    spark = lines.sparkSession
    if store.exists(spark, root):
        held = read_lines(spark, root).select(*BATCH_KEYS).distinct()
        lines = store.written(spark, lines.join(held, BATCH_KEYS, "left_anti"), "new-lines")
        if lines.isEmpty():
            return
    write_lines(lines, root)


def read_lines(spark: SparkSession, root: str, payload_type: str = "string") -> DataFrame:
    """Read the lake back with an explicit schema; ``payload_type`` is 'string' or 'variant'."""
    schema = f"channel_name string, landed_at timestamp_ntz, pos int, payload {payload_type}, scrape_date date"
    df = spark.read.schema(schema).option("timestampNTZFormat", TS_FORMAT).json(root)
    return df.select("scrape_date", "channel_name", "landed_at", "pos", "payload")


def compact_date(spark: SparkSession, root: str, scrape_date: str,
                 target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Merge the small files of one scrape date into files of up to ``target_file_bytes``; lines unchanged.

    Only channel folders with several small files (below half the target) are
    rewritten.  Small folders share tasks, and each gets one file; a large one
    is spread over several.  The new copies are complete, in a hidden folder,
    before they change places with the old ones folder by folder; if that fails,
    the old one is put back.  Old copies stay in a hidden folder that readers
    skip.  Returns the number of files of the date.
    """
    part = f"{root.rstrip('/')}/{PARTITION}={scrape_date}"
    fs, date = store._fs_path(spark, part)
    if not fs.exists(date):
        return 0
    files, chosen = 0, []
    for folder in fs.listStatus(date):
        sizes = [f.getLen() for f in fs.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-")]
        wanted = math.ceil(sum(sizes) / target_file_bytes)
        if sum(2 * s < target_file_bytes for s in sizes) > 1 and wanted < len(sizes):
            chosen.append((folder.getPath().toString(), sum(sizes), wanted))
        files += len(sizes)
    if not chosen:
        return files
    lines = spark.read.option("timestampNTZFormat", TS_FORMAT).option("basePath", part).schema(
        "landed_at timestamp_ntz, pos int, payload string, channel_name string").json([path for path, *_ in chosen])
    wanted = spark.createDataFrame([(unquote(path.rsplit("channel_name=", 1)[1]), n) for path, _, n in chosen], "channel_name string, files int")
    chunk = F.pmod(F.xxhash64("landed_at", "pos"), F.col("files"))
    placed = lines.join(F.broadcast(wanted), "channel_name").withColumn("chunk", chunk)
    tasks = math.ceil(sum(size for _, size, _ in chosen) / target_file_bytes)
    run = uuid.uuid4().hex
    staged, aside = f"{root.rstrip('/')}/_compacted-{run}", f"{root.rstrip('/')}/_replaced-{run}"
    (_writer(placed.repartition(tasks, "channel_name", "chunk").sortWithinPartitions("channel_name", "landed_at", "pos")
             .select(*LINE_COLUMNS)).partitionBy("channel_name").json(staged))
    fs.mkdirs(store._fs_path(spark, aside)[1])
    for path, *_ in chosen:
        name = path.rsplit("/", 1)[1]
        swap(fs, *[store._fs_path(spark, p)[1] for p in (path, f"{staged}/{name}", f"{aside}/{name}")])
    return sum(1 for _ in _files(fs, date))


def replace_dates(lines: DataFrame, root: str, dates: list[str]) -> str:
    """Put ``lines`` in the place of all lines that the lake at ``root`` holds for the scrape ``dates``.

    The new files of all dates are complete, in a hidden folder, before the
    first date changes places with its old files.  Those stay in another hidden
    folder that readers skip, whose path is returned.  A run that stops between
    two dates leaves every date either old or new.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex
    staged, aside = f"{root.rstrip('/')}/_staged-{run}", f"{root.rstrip('/')}/_replaced-{run}"
    write_lines(lines.where(F.col(PARTITION).cast("string").isin(dates)), staged)
    fs, old_files = store._fs_path(spark, aside)
    fs.mkdirs(old_files)
    for date in dates:
        old, new, kept = [store._fs_path(spark, f"{folder}/{PARTITION}={date}")[1] for folder in (root.rstrip("/"), staged, aside)]
        if not fs.exists(new):  # no line is left
            fs.mkdirs(new)
        swap(fs, old, new, kept)
    return aside


def swap(fs, old, new, aside) -> None:
    """Put folder ``new`` in the place of ``old``, which moves to ``aside``; on failure ``old`` is back in its place."""
    if not fs.rename(old, aside):
        raise OSError(f"could not move {old}")
    try:
        moved = fs.rename(new, old)
    except Exception:
        fs.rename(aside, old)
        raise
    if not moved:
        fs.rename(aside, old)
        raise OSError(f"could not move {new} to {old}")


def _files(fs, folder):
    found = fs.listFiles(folder, True)
    while found.hasNext():
        name = found.next().getPath().getName()
        if name.startswith("part-"):
            yield name
