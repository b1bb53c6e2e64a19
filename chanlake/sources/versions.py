"""Parquet tables whose versions stand side by side behind one small list.

Plain Parquet has no transactions.  Here a change writes new folders only, one
per part of the table that it touches, and then publishes a version: a small
file that names the schema, the layout and the folders of every part.  Readers
follow the newest version, so a change that fails half-way leaves the table as
it was, and a change to few parts leaves the files of all others alone.  As the
schema is kept with the version, an empty table can be read too.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chanlake.sources import store

_PART = "_part"
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16


def hash_buckets(key: str, rows: int) -> str:
    """A layout of buckets by the hash of ``key``, for a table of about ``rows`` rows."""
    return f"pmod(xxhash64({key}), {max(LEAST_BUCKETS, rows // ROWS_PER_BUCKET)})"


class VersionedTable:
    """The table at ``root``.

    ``layout`` is the SQL expression that gives a row's part, a whole number and
    never NULL; once the table exists its own layout counts.  It should bound the
    number of parts, as they are listed on Spark's driver.  Of the folders that this
    object wrote, those that the newest ``keep`` versions no longer use are deleted.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "0", keep: int = 2) -> None:
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep
        self._made: set[str] = set()
        self._recent: list[set[str]] = []
        self.version, self.schema, self.folders = -1, None, {}
        self._rows: DataFrame | None = None  # all rows of the newest version, so that its folders are listed once
        self.layout = layout
        fs, versions = store._fs_path(spark, f"{self.root}/versions")
        if fs.exists(versions):
            names = [s.getPath().getName() for s in fs.listStatus(versions)]
            found = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()]
            if found:
                self._load(max(found))

    def _file(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"

    def _load(self, version: int) -> None:
        fs, path = store._fs_path(self.spark, self._file(version))
        stream = fs.open(path)
        try:
            entry = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        self.version, self.layout, self.folders = version, entry["layout"], entry["folders"]
        self.schema = StructType.fromJson(entry["schema"])

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The rows of the newest version; with ``parts``, only those parts are opened."""
        if parts is None and self._rows is not None:
            return self._rows
        used = [f for part, folders in self.folders.items() if parts is None or part in parts for f in folders]
        if not used:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in used])
        if parts is None:
            self._rows = rows
        return rows

    def parts_of(self, rows: DataFrame) -> set[str]:
        """The parts that hold or would hold ``rows``."""
        return {r[0] for r in rows.select(F.expr(self.layout).cast("string")).distinct().collect()}

    def put(self, rows: DataFrame, replacing: set[str] | None = None, version: int | None = None) -> None:
        """Publish a version in which ``rows`` stand in place of the parts ``replacing``, or of all parts when None.

        An empty set adds the rows to those that are there.  ``rows`` may read
        from this table.  Versions are numbered on unless ``version`` is given.
        """
        version = self.version + 1 if version is None else version
        if version <= self.version:
            raise ValueError(f"version {version} of {self.root} is not newer than {self.version}")
        kept = {} if replacing is None else {p: f for p, f in self.folders.items() if p not in replacing}
        written = self._write(rows)
        folders = {p: [*kept.get(p, []), *([written[p]] if p in written else [])] for p in sorted(kept.keys() | written.keys())}
        self._publish(version, {"layout": self.layout, "schema": rows.schema.jsonValue(), "folders": folders})
        self.version, self.schema, self.folders, self._rows = version, rows.schema, folders, None
        self._drop_unused()

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` to new folders; return the folder of each part."""
        run = f"data/{uuid.uuid4().hex}"
        placed = rows.withColumn(_PART, F.expr(self.layout).cast("string"))
        with store.spread_folders(self.spark):
            store.by_partition(placed, [_PART]).write.partitionBy(_PART).parquet(f"{self.root}/{run}")
        fs, path = store._fs_path(self.spark, f"{self.root}/{run}")
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        found = {n.split("=", 1)[1]: f"{run}/{n}" for n in names if n.startswith(f"{_PART}=")}
        self._made |= set(found.values())
        return found

    def _publish(self, version: int, entry: dict) -> None:
        fs, path = store._fs_path(self.spark, self._file(version))
        _, draft = store._fs_path(self.spark, f"{self.root}/versions/_{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise OSError(f"version {version} of {self.root} was published by another writer")

    def _drop_unused(self) -> None:
        self._recent = [*self._recent, {f for folders in self.folders.values() for f in folders}][-self.keep:]
        for folder in self._made.difference(*self._recent):
            fs, path = store._fs_path(self.spark, f"{self.root}/{folder}")
            fs.delete(path, True)
            self._made.discard(folder)
