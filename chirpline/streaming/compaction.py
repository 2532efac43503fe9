"""Fold the many small files of live scoring into one table by day.

Live scoring adds a file per task and trigger to a CSV folder.  ``start_fold``
reads that folder as a stream of files, so its checkpoint is the record of what
has been folded: a run takes only files written since the last one, and only
those that the scoring query has committed.  Each run writes its rows into its
own partition below their day; a run that broke off is repeated with the same
files and replaces what it had written.  So no step that fails loses a row or
repeats one, and live scoring can go on meanwhile.

Nothing is deleted here.  ``folded_files`` names the files whose rows are safe
in the table; the storage's own clean-up may remove them, and neither live
scoring nor later runs will miss them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpline.sources.csv import READ_OPTIONS

SCORED = "scored_at timestamp, msg_id bigint, received_at timestamp, text string, predicted double"


def write_run(rows: DataFrame, table: str, run: int) -> None:
    """Write one run's rows into ``day=.../epoch=<run>``, in few large files for each day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    (
        # A day of many rows is spread over several tasks, one of few goes to one.
        rows.withColumn("day", day).withColumn("epoch", F.lit(run).cast("bigint")).hint("rebalance", "day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "epoch").parquet(table)
    )


def start_fold(spark: SparkSession, scores: str, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Fold what live scoring has written to ``scores`` since the last run.

    By default the query ends once it has folded all files that are there.
    """
    written = spark.readStream.options(**READ_OPTIONS).option("header", "false").schema(SCORED).csv(scores)
    return (
        written.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda rows, run: write_run(rows, table, run))
        .start()
    )


def read_folded(spark: SparkSession, table: str) -> DataFrame:
    """``day, scored_at, msg_id, received_at, text, predicted`` of all folded rows."""
    rows = spark.read.schema(f"{SCORED}, day date, epoch bigint").parquet(table)
    return rows.select("day", *(c for c in rows.columns if c not in ("day", "epoch")))


def folded_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``path`` of every file whose rows a finished run has put into the table."""
    entry = F.from_json("value", "path string, batchId bigint")
    log = spark.read.text(f"{checkpoint}/sources/0").where("value LIKE '{%'").select(entry.alias("e")).select("e.path", F.col("e.batchId").alias("run"))
    finished = spark.read.text(f"{checkpoint}/commits").select(F.col("_metadata.file_name").cast("bigint").alias("run")).distinct()
    return log.join(finished, "run", "left_semi").select("path").distinct()
