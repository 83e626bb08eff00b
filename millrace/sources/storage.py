"""Where jobs write: run folders under the cluster's shared checkpoint folder.

Jobs never write into a machine-local temporary folder. The shared location is
the one the cluster names in ``spark.checkpoint.dir``; each run takes a fresh
sub-folder, so a result is never written over a table that is being read, and
a rerun never collides with an earlier one. Parquet has no ``MERGE INTO``, so a
merge writes its result as a new table next to the old one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Most tables of a graph are small: several jobs at once keep the cluster busy.
WRITES_AT_ONCE = 8


class NoSharedFolderError(RuntimeError):
    """Raised when the session names no shared folder to write to."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write to.

    ``spark.checkpoint.dir`` when the session names it, else the context's
    checkpoint folder. Only a local session may name neither: it writes below
    its warehouse directory, which on a cluster can be a folder of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/millrace-work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared root when it has none yet.

    ``spark.checkpoint.dir`` is read by the context only at start-up; a
    session that sets it later, or not at all, still checkpoints to shared
    storage this way.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet at a new ``path``; returns its row count from the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_tables(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Write each table as Parquet at its new path, several at a time; returns the row counts by path.

    One union of them all would be slower and need more memory: Spark runs branches that are partitioned
    alike in the same tasks, and such a task holds the sort buffers and hash maps of every branch.
    """
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return dict(zip(tables, pool.map(write_table, tables.values(), tables), strict=True))


def materialize(df: DataFrame, spark: SparkSession | None = None, job: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` to the shared folder and reading it back.

    Unlike a cache, the written table survives the loss of any executor; unlike
    ``localCheckpoint`` it does not live on executors' local disks.
    """
    session = spark or df.sparkSession
    path = new_run_dir(session, job)
    df.write.mode("errorifexists").parquet(path)
    return session.read.parquet(path)
