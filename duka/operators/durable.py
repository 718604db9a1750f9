"""Cutting lineage on the cluster's shared checkpoint folder.

Long iterative jobs and jobs that read the same intermediate twice freeze it: the
intermediate is written once as Parquet to a fresh folder under the checkpoint folder
and read back.  (``DataFrame.checkpoint(eager=True)`` would compute an unpersisted
input twice, once for its count and once for the checkpoint write.)  The folder is the one the session names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a fresh
temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_frozen: list[str] = []  # folders that freeze made in this process


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared folder to find; use a fresh local one.
        configured = tempfile.mkdtemp(prefix="duka-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def freeze(df: DataFrame, name: str = "frozen") -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return a DataFrame reading it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _frozen.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_frozen(spark: SparkSession) -> None:
    """Delete what this process has frozen so far, once no DataFrame that reads it is needed any more."""
    while _frozen:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_frozen.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
