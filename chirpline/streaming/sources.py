"""Streaming sources: the message feed and plain text lines.

Both read files as they arrive in a folder, with a fixed schema, so a
restarted query picks up exactly the files it has not processed (the file
source records them in the checkpoint).  ``max_files_per_trigger`` bounds the
size of one micro-batch.  Any other streaming format (Kafka, a socket for
demos) can be used instead by passing its reader options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpline.sources.tables import FEED_SCHEMA


def read_feed_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """The message feed as a stream, from files arriving in ``path``."""
    reader = spark.readStream.format(fmt).schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**options).load(path)


def read_line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "text",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """One row per line, column ``value``, from text files arriving in ``path``.

    With ``fmt="socket"`` and ``host``/``port`` options it reads a socket
    instead (no fault tolerance; for demos only).
    """
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger and fmt != "socket":
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**options).load(path if fmt != "socket" else None)
