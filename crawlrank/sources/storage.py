"""The shared folder for tables a job writes, and small file-system checks.

Jobs that must write (a new version of the document store, a checkpoint of
a stream, a quarantine table) put their output under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.  Nothing
here ever deletes a path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "crawlrank"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach "
            "(for example a distributed file system path)"
        )
    return folder.rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for the output of one run of ``job``."""
    return f"{shared_folder(spark)}/{PACKAGE_FOLDER}/{job}-{uuid.uuid4().hex}"


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _path(spark, location)
    return bool(fs.exists(path))


def has_data(spark: SparkSession, location: str) -> bool:
    """True when the folder exists and holds at least one file or sub-folder."""
    path, fs = _path(spark, location)
    if not fs.exists(path):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(path))


def committed(spark: SparkSession, location: str) -> bool:
    """True when a Spark write to ``location`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{location.rstrip('/')}/_SUCCESS")


def is_file(spark: SparkSession, location: str) -> bool:
    path, fs = _path(spark, location)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isFile())


def materialize(df, job: str):
    """Write ``df`` once as a table in the shared folder and return it read back.

    Used where several branches of one job need the same costly input: the
    input is computed in one job instead of once per branch.
    """
    spark = df.sparkSession
    location = new_location(spark, job)
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)
