"""Bursts: stretches in which one account posts message after message.

Each micro-batch writes pieces of bursts, and ``read_bursts`` joins pieces that
lie within the gap of each other.  A message that arrives late is a piece of
its own, which may join two bursts into one, so no open burst has to be kept in
memory.  State holds only which postings have been counted, and drops them once
the watermark has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpline.streaming.queries import _write_epoch, _writer, read_changes

GAP = "1 minute"


def _joined(pieces: DataFrame, gap: str, *within: str) -> DataFrame:
    """Join pieces (``burst_start, burst_end, n_messages``) that are at most ``gap`` apart."""
    order = Window.partitionBy("author_id", *within).orderBy("burst_start", "burst_end")
    before = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("burst_start") > before + F.expr(f"INTERVAL {gap}")).cast("int")
    numbered = pieces.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("number", F.sum("apart").over(order))
    return numbered.groupBy("author_id", *within, "number").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("n_messages").alias("n_messages")
    ).drop("number", *within)


def start_bursts(
    messages: DataFrame, path: str, checkpoint: str, gap: str = GAP, lateness: str = "72 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Write the pieces of bursts that each micro-batch adds.

    A posting is a distinct ``author_id, msg_id, created_at``; copies and
    redeliveries add nothing.  Rows without a posting time are left out, and
    rows more than ``lateness`` behind the latest one may be.  Pieces are
    joined by account and hour, so that an account that writes much of the feed
    is not sorted by one task.
    """
    postings = messages.where("created_at IS NOT NULL").select("author_id", "msg_id", "created_at").withWatermark("created_at", lateness)

    def write(rows: DataFrame, epoch: int) -> None:
        pieces = rows.select("author_id", F.col("created_at").alias("burst_start"), F.col("created_at").alias("burst_end"), F.lit(1).cast("bigint").alias("n_messages"))
        _write_epoch(_joined(pieces.withColumn("hour", F.floor(F.unix_seconds("burst_start") / 3600)), gap, "hour"), path, epoch)

    return _writer(postings.dropDuplicates(["author_id", "msg_id", "created_at"]), checkpoint, trigger).foreachBatch(write).start()


def read_bursts(spark: SparkSession, path: str, gap: str = GAP, base: str | None = None, changes: DataFrame | None = None) -> DataFrame:
    """``author_id, burst_start, burst_end, n_messages`` of all bursts of at least two postings."""
    pieces = changes if changes is not None else read_changes(spark, path, base)
    return _joined(pieces.select("author_id", "burst_start", "burst_end", "n_messages"), gap).where("n_messages > 1")


BURSTS_SQL = """
WITH p AS (SELECT DISTINCT author_id, msg_id, created_at FROM tweet_stream WHERE created_at IS NOT NULL),
g AS (SELECT *, created_at > lag(created_at) OVER w + INTERVAL 1 MINUTE AS apart FROM p WINDOW w AS (PARTITION BY author_id ORDER BY created_at, msg_id)),
n AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY author_id ORDER BY created_at, msg_id) AS number FROM g)
SELECT author_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS n_messages
FROM n GROUP BY author_id, number HAVING count(*) > 1
"""
