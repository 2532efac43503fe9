"""Scores and word counts that honour deletions.

Authors delete messages, and whoever stores a feed has to follow.  One query
reads messages and deletion notices together and keeps three tables below one
folder: ``messages`` (scores, and the words each message added to the counts),
``notices`` (deleted ids) and ``words`` (changes of the word counts).  A notice
takes a stored message's words out of the counts again and hides its score at
once; a message whose notice came first, or that is delivered again after it,
is never stored.

Each micro-batch writes only its own ``epoch=`` partition, from what earlier
ones wrote, so a repeated micro-batch gives the same tables.  The rows of
deleted messages leave the storage with ``rewrite_messages``: it copies what is
left into a new folder, and ``superseded_files`` names the files that the
storage's clean-up must remove then.  Nothing is deleted here.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpline.operators import models as M

MESSAGES = (
    "msg_id bigint, words array<string>, first_received_at timestamp, last_received_at timestamp, "
    "deliveries bigint, predicted double"
)
NOTICES = "msg_id bigint"
WORDS = "word string, count bigint"
REWRITES = "upto bigint"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _epochs(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return _table(spark, f"{root}/{name}", f"{schema}, epoch bigint")


def _write(rows: DataFrame, root: str, name: str, epoch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{name}/epoch={epoch}")


def _last_rewrite(spark: SparkSession, root: str, before: int | None = None) -> int:
    """The last epoch that a finished rewrite holds; -1 without any."""
    done = _table(spark, f"{root}/rewrites", REWRITES)
    if before is not None:
        done = done.where(F.col("upto") < before)
    return done.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]


def _stored(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Stored message rows, of the micro-batches before ``before`` if given."""
    upto = _last_rewrite(spark, root, before)
    rows = _epochs(spark, root, "messages", MESSAGES).where(F.col("epoch") > upto)
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    rows = rows.drop("epoch")
    return rows if upto < 0 else rows.union(spark.read.schema(MESSAGES).parquet(f"{root}/rewritten/upto={upto}"))


def apply_batch(model: PipelineModel, batch: DataFrame, root: str, epoch: int) -> None:
    """Store one micro-batch of messages and notices (``msg_id, received_at, text, deleted``)."""
    spark = batch.sparkSession
    earlier = _epochs(spark, root, "notices", NOTICES).where(F.col("epoch") < epoch).select("msg_id")
    _write(batch.where("deleted").select("msg_id").distinct().join(earlier, "msg_id", "left_anti"), root, "notices", epoch)
    fresh = spark.read.schema(NOTICES).parquet(f"{root}/notices/epoch={epoch}")

    live = batch.where("NOT deleted").select("msg_id", "received_at", "text").join(earlier.union(fresh), "msg_id", "left_anti")
    scored = M.score(model, live).groupBy("msg_id", F.col("clean_tokens").alias("words")).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("predicted").alias("predicted"),  # equal words have equal predictions
    )
    _write(scored, root, "messages", epoch)

    added = spark.read.schema(MESSAGES).parquet(f"{root}/messages/epoch={epoch}").select("words", "deliveries")
    low, high = fresh.agg(F.min("msg_id"), F.max("msg_id")).first()
    if low is not None:
        # Ids grow with time, so their range lets the scan skip most files.
        gone = _stored(spark, root, epoch).where(F.col("msg_id").between(low, high)).join(fresh, "msg_id", "left_semi")
        added = added.union(gone.select("words", -F.col("deliveries")))
    words = added.select(F.explode("words").alias("word"), "deliveries").groupBy("word").agg(F.sum("deliveries").alias("count"))
    _write(words.where("count != 0"), root, "words", epoch)


def start_scores_with_deletions(
    model: PipelineModel, messages: DataFrame, notices: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score and count a stream of messages, without those that a stream of notices (``msg_id``) names.

    Both streams may run ahead of each other, and a notice may come again.
    """
    told = notices.select("msg_id", F.lit(None).cast("timestamp"), F.lit(None).cast("string"), F.lit(True))
    both = messages.select("msg_id", "received_at", "text", F.lit(False).alias("deleted")).union(told)
    writer = both.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(lambda batch, epoch: apply_batch(model, batch, root, epoch)).start()


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per scored message that is not deleted, with its deliveries merged."""
    notices = _epochs(spark, root, "notices", NOTICES).select("msg_id")
    return _stored(spark, root).join(notices, "msg_id", "left_anti").groupBy("msg_id").agg(
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").alias("deliveries"),
        F.max_by("predicted", "last_received_at").alias("predicted"),
    )


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``word, count`` over all deliveries of messages that are not deleted."""
    return _epochs(spark, root, "words", WORDS).groupBy("word").agg(F.sum("count").alias("count")).where("count > 0")


def rewrite_messages(spark: SparkSession, root: str) -> None:
    """Copy the stored messages without deleted ones; readers and the running query use the copy from then on.

    The newest micro-batch may still be at work or be repeated, so it and its
    notices wait for the next rewrite.  A rewrite that broke off can be
    repeated; run one at a time.
    """
    notices = _epochs(spark, root, "notices", NOTICES)
    newest = _epochs(spark, root, "messages", MESSAGES).select("epoch").union(notices.select("epoch")).agg(F.max("epoch")).first()[0]
    if newest is None or newest - 1 <= _last_rewrite(spark, root):
        return
    deleted = notices.where(F.col("epoch") < newest).select("msg_id")
    _stored(spark, root, newest).join(deleted, "msg_id", "left_anti").write.mode("overwrite").parquet(f"{root}/rewritten/upto={newest - 1}")
    spark.createDataFrame([(newest - 1,)], REWRITES).coalesce(1).write.mode("append").parquet(f"{root}/rewrites")


def superseded_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of every file of messages that the last rewrite replaced."""
    upto = _last_rewrite(spark, root)
    path = F.col("_metadata.file_path").alias("path")
    old = []
    for name, column in (("messages", "epoch"), ("rewritten", "upto")):
        try:
            rows = spark.read.schema(f"{MESSAGES}, {column} bigint").parquet(f"{root}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        old.append(rows.where(F.col(column) <= upto if name == "messages" else F.col(column) < upto).select(path))
    files = old[0] if old else spark.createDataFrame([], "path string")
    return (files.union(old[1]) if len(old) > 1 else files).distinct()
