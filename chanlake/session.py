"""Session-level helpers shared by every job.

Jobs never rely on settings made when the session was started; the few SQL
settings they need are applied here, at run time, on the session passed in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the message jobs depend on.

    Channel exports may repeat a key inside one JSON object; the JSON standard
    keeps the last value, so variant parsing must accept duplicates instead of
    treating the whole payload as malformed.  Batches sent to Python functions
    are bounded in bytes, as rows may hold photos or whole books.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and checkpoints go there, so they survive the loss of an
    executor.  Only a local session may fall back to a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="chanlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/chanlake/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/chanlake/checkpoints")
