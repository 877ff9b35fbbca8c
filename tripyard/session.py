"""Where jobs keep their durable working files.

Jobs never invent machine-local folders: tables they write, lineage cuts and
streaming checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``. A caller that owns its session may pass an explicit
root instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return directory.rstrip("/")


def new_lake(spark: SparkSession, name: str = "lake") -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tripyard-{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves ``path`` and the JVM Path for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_directory, length) of the entries directly under ``path``."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [
        (status.getPath().getName(), bool(status.isDirectory()), int(status.getLen()))
        for status in fs.listStatus(jpath)
    ]


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Sum of the sizes of the given files or folders."""
    size = 0
    for path in paths:
        fs, jpath = hadoop_fs(spark, path)
        if fs.exists(jpath):
            size += int(fs.getContentSummary(jpath).getLength())
    return size
