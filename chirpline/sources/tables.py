"""Table schemas and readers for the message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw message feed, in arrival order.
FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("created_at", TimestampType()),
        StructField("author_id", LongType()),
        StructField("lang", StringType()),
        StructField("reply_to", LongType()),
        StructField("text", StringType()),
    ]
)

# The labelled training corpus.  The id is a long: a double is inexact above 2^53.
LABELLED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("class", DoubleType()),
        StructField("text", StringType()),
    ]
)

# Scored messages checked by hand.
AUDIT_SCHEMA = StructType(
    [
        StructField("text", StringType()),
        StructField("pred", DoubleType()),
        StructField("hand", DoubleType()),
    ]
)

STOP_LIST_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("entry", StringType())]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_stream")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_tweets")


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hand_audit")


def stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_list")
