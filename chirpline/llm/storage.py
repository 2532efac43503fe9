"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


#: Where the tables are that this process wrote.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _local_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="run-")


def work_folder(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``.

    A session that names no such folder gets one of this machine, if the
    executors run here; otherwise this fails, since they could not share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = _local_folder()
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it from there.

    The result no longer depends on what made it: later steps neither compute
    it again nor lose it with an executor.
    """
    path = work_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that ``saved`` returned, once nothing that is still to be computed reads it."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
