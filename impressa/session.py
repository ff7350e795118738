"""Session helpers: shared output folders under the cluster's checkpoint directory."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or persist intermediate tables write below this
    folder, which every executor can reach. It is never set here: clusters
    configure it, and tests set it on their own sessions.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def set_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` for checkpoints and job outputs unless the session already names one.

    For local sessions (tests, single-machine runs) only: clusters configure
    ``spark.checkpoint.dir`` to a shared folder.
    """
    current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/impressa/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts lineage, survives lost executors, and gives the optimizer the true
    size, so a later join broadcasts the table only when it is small.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; storage and permission errors are raised, not taken for an absence."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def new_version(path: str) -> str:
    """A fresh folder below ``path`` for a new version of what is stored there."""
    return f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a wholly written version the one that readers take from now on.

    Creating an empty file is a single step, so readers meet the old version or
    the new one, whole. Old versions stay, for those who still read them.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/_PUBLISHED")
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False).close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest published version below ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_PUBLISHED")
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of every file at or below ``path``, in order of their names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(target, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
