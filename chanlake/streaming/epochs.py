"""Micro-batch plumbing: a file stream, ``foreachBatch`` and epoch-versioned state.

State written by a batch goes to ``<root>/epoch=<batch id>``; a batch reads
the newest complete version before its own id.  When Spark replays a batch
after a failure it recomputes the same version from the same predecessor and
overwrites it, so the sink is idempotent and the checkpoint plus these
folders are the only state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chanlake.sources import store

_PREFIX = "epoch="


class EpochTable:
    """A table with one complete version per micro-batch.

    With ``keep``, each version replaces the one before it, and of the versions
    that this object wrote only the last ``keep`` stay on disk.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.keep, self.own = keep, []
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, epoch: int) -> str:
        return f"{self.root}/{_PREFIX}{epoch:012d}"

    def epochs(self) -> list[int]:
        """Batch ids with a complete version, ascending."""
        fs, p = store._fs_path(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith(_PREFIX) and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest_before(self, epoch: int | None = None) -> int | None:
        eps = [e for e in self.epochs() if epoch is None or e < epoch]
        return eps[-1] if eps else None

    def read(self, epoch: int) -> DataFrame:
        return self.spark.read.parquet(self.path(epoch))

    def read_all(self, schema: str) -> DataFrame:
        eps = self.epochs()
        if not eps:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*[self.path(e) for e in eps])

    def write(self, df: DataFrame, epoch: int) -> None:
        store.write(df, self.path(epoch))
        self.own = [*(e for e in self.own if e != epoch), epoch]
        while self.keep and len(self.own) > self.keep:
            fs, old = store._fs_path(self.spark, self.path(self.own.pop(0)))
            fs.delete(old, True)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches and stop; resumes from ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, a file or a glob) with an explicit schema."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    fs, p = store._fs_path(spark, path)
    if "*" not in path and fs.exists(p) and fs.getFileStatus(p).isFile():
        # A single file: watch its folder for that name only.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(parent)
    return r.parquet(path)
