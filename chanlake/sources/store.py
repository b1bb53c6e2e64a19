"""Path-based Parquet tables: create-if-absent, write and read back.

Tables live in folders below the session's shared root (see
:func:`chanlake.session.fresh_dir`) or any folder the caller names.  Writes go
through Spark's own writers, so a lost executor only retries its tasks.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.session import fresh_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """TRUE when ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def path_below(spark: SparkSession, root: str, path: Column) -> Column:
    """File paths as Spark's sources report them, without the folder ``root`` that they lie in."""
    fs, folder = _fs_path(spark, root.rstrip("/"))
    return F.substr(path, F.lit(len(fs.makeQualified(folder).toString()) + 2))


def create_if_absent(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` rebalanced on its output partition columns before a partitioned write.

    Each task then writes few partition folders, so the table gets about one
    file per partition value instead of one per task and value; adaptive
    execution splits a value that holds a large share of the rows over
    several tasks and packs small ones together.
    """
    return df.hint("rebalance", *partition_by)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread_folders(spark: SparkSession):
    """Let a partitioned write use every core although its rows are few.

    Adaptive execution packs less than a megabyte into one task, which then
    opens hundreds of day folders one after the other.
    """
    return _setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


def packed_files(spark: SparkSession):
    """Let one task read some thousand small files.

    Spark counts each as 4 MB more than its size, so a task gets 32 of them at
    most and, in a write, leaves one more small file.
    """
    return _setting(spark, "spark.sql.files.openCostInBytes", "64k")


def write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing any earlier copy in full."""
    if partition_by:
        with spread_folders(df.sparkSession):
            by_partition(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def read(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table back, with columns in ``columns`` order when given."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared root and read back, so later steps do not compute it again."""
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

