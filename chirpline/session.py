"""Session settings and shared work folders.

Jobs that write intermediate state (stream checkpoints, saved models,
merge-on-read tables) put it under the cluster's shared checkpoint folder,
read from the session, so that a lost executor or a restarted driver finds it
again.  The library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session running these jobs should have.  Timestamps are handled
# in UTC; adaptive execution re-plans joins and shuffle widths at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder.

    The RocksDB state store keeps streaming state (running word counts,
    deduplication keys, join buffers) off the JVM heap, which matters once
    the vocabulary or the number of messages in the horizon is large.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Uses the folder set with ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting, and fails when neither is set.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (a folder every node can reach)"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/chirpline/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh work folder and read it from there.

    Later steps neither compute it again nor lose it with an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
