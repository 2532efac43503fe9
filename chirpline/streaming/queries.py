"""Structured Streaming queries over the message feed.

Every query takes a streaming DataFrame, an output location and a
checkpoint folder, and returns the started ``StreamingQuery``.  Sinks are
exactly-once: file sinks commit through their metadata log, and
``foreachBatch`` sinks write each micro-batch into its own ``epoch=<id>``
partition with dynamic overwrite, so a micro-batch replayed after a failure
replaces its own output instead of adding to it.  Nothing is deleted at
start, so a restarted query resumes from its checkpoint.

The keyed tables written by ``foreachBatch`` are merge-on-read: each
micro-batch appends its changes, and ``read_*`` functions fold them into the
current table with one aggregation.  Writes stay proportional to the
micro-batch; the full table is only touched when it is read.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from chirpline.functions import text as T
from chirpline.operators import models as M
from chirpline.operators import words as W
from chirpline.sources.csv import WRITE_OPTIONS

# The word ranking triggers, and its snapshot is rewritten, every 70 seconds.
# Messages are scored as soon as they arrive.  Bounded runs pass
# {"availableNow": True} instead.
SNAPSHOT_PERIOD = "70 seconds"
LIVE_TRIGGER = {"processingTime": SNAPSHOT_PERIOD}


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w


def read_changes(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """The committed changes of a merge-on-read table, with its compacted base.

    ``base`` is a table written by ``compact``; changes of micro-batches it
    already folded are skipped, so base and newer changes fold to the same
    result as all changes.
    """
    changes = spark.read.parquet(path)
    if base is None:
        return changes
    folded = spark.read.parquet(base)
    cut = folded.agg(F.max("epoch")).first()[0]
    newer = changes.where(F.col("epoch") > F.lit(cut)) if cut is not None else changes
    return folded.unionByName(newer, allowMissingColumns=True)


def compact(spark: SparkSession, path: str, fold, base: str) -> None:
    """Fold every committed change of a merge-on-read table into a new base table.

    ``fold`` is the table's reader (for example ``read_word_counts``); the
    base keeps the last folded epoch, so readers given ``base`` combine it
    with the changes written after it.  ``base`` must be a new folder; the
    change folders are left as they are.
    """
    last = spark.read.parquet(path).agg(F.max("epoch")).first()[0]
    if last is None:
        return
    changes = spark.read.parquet(path).where(F.col("epoch") <= F.lit(last))
    folded = fold(spark, path, changes=changes)
    folded.withColumn("epoch", F.lit(int(last)).cast("bigint")).write.mode(
        "errorifexists").parquet(base)


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch to ``path/epoch=<id>``, replacing a replayed attempt."""
    (
        df.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def _earlier_epochs(spark: SparkSession, path: str, schema: str | StructType, epoch_id: int) -> DataFrame | None:
    """What the micro-batches before ``epoch_id`` wrote to ``path``; None before the first write."""
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("epoch") < epoch_id)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# ---------------------------------------------------------------------------
# Plain sinks
# ---------------------------------------------------------------------------


def start_parquet_sink(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder."""
    return _writer(df, checkpoint, trigger).format("parquet").outputMode("append").start(path)


def start_csv_sink(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream to a headerless CSV folder that ``read_csv`` reads back unchanged."""
    return (
        _writer(df, checkpoint, trigger)
        .format("csv")
        .options(**WRITE_OPTIONS)
        .option("header", "false")
        .outputMode("append")
        .start(path)
    )


def stamped(messages: DataFrame, column: str = "stamped_at") -> DataFrame:
    """Adds the processing time of the micro-batch that handles each row."""
    return messages.withColumn(column, F.current_timestamp())


def cleaned_rows(messages: DataFrame) -> DataFrame:
    """``received_at, msg_id, text, tokens`` of messages with clean tokens;
    tokens joined by commas for text formats."""
    kept = T.with_clean_tokens(messages.select("received_at", "msg_id", "text"), "text",
                               nonempty=True)
    return kept.select("received_at", "msg_id", "text",
                       F.concat_ws(",", "clean_tokens").alias("tokens"))


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------


def scored_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """``scored_at, msg_id, received_at, text, predicted`` for messages with tokens.

    Each message carries its own prediction: the text goes through the
    model's transform with the row, so nothing has to be joined back.
    """
    scored = M.score(model, messages.select("msg_id", "received_at", "text"))
    return scored.select(
        F.current_timestamp().alias("scored_at"), "msg_id", "received_at", "text", "predicted"
    )


def start_live_scoring(
    model: PipelineModel, messages: DataFrame, path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score the stream with a saved text model and append to headerless CSV."""
    return start_csv_sink(scored_messages(model, messages), path, checkpoint, trigger)


def start_stream_scores(
    model: PipelineModel, messages: DataFrame, path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append ``msg_id, received_at, predicted`` of messages with tokens to Parquet."""
    scored = M.score(model, messages.select("msg_id", "received_at", "text"))
    return start_parquet_sink(scored.select("msg_id", "received_at", "predicted"), path,
                              checkpoint, trigger)


# ---------------------------------------------------------------------------
# Word counts and rankings
# ---------------------------------------------------------------------------


def stream_words(messages: DataFrame) -> DataFrame:
    """One ``word`` row per clean-token occurrence (rows without tokens vanish)."""
    return messages.select(F.explode(T.clean_tokens("text")).alias("word"))


def start_word_counts(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of every word; each trigger appends the words it changed.

    Counts live in the state store (checkpointed).  ``read_word_counts``
    gives the current count of every word seen so far.
    """
    counts = stream_words(messages).groupBy("word").count()
    return (
        _writer(counts, checkpoint, trigger)
        .outputMode("update")
        .foreachBatch(lambda df, epoch: _write_epoch(df, path, epoch))
        .start()
    )


def read_word_counts(spark: SparkSession, path: str, base: str | None = None,
                     changes: DataFrame | None = None) -> DataFrame:
    """``word, count`` as of the last committed trigger (counts only grow)."""
    rows = changes if changes is not None else read_changes(spark, path, base)
    return rows.groupBy("word").agg(F.max("count").alias("count"))


RANKING_LOG_SCHEMA = "rank int, word string, count bigint, epoch bigint"


class RankingPublisher:
    """Keeps the running top ``k`` from the words each trigger updated.

    Counts only grow, so after a trigger the top ``k`` lies within the
    previous top ``k`` plus the top ``k`` of the words that trigger updated.
    Each trigger therefore reads only its updated words, never the whole
    count state.  The ranking of every trigger is logged under ``log_path``
    (one ``epoch=`` partition each), so a restarted query starts from the
    ranking of the last trigger before the one it replays.  After each
    trigger the live table ``table`` and, if given, the one-file CSV
    snapshot are replaced.
    """

    def __init__(self, spark: SparkSession, table: str, k: int, log_path: str,
                 snapshot_path: str | None = None):
        self.spark = spark
        self.table = table
        self.k = k
        self.log_path = log_path
        self.snapshot_path = snapshot_path
        self.last: tuple[int, list[tuple[str, int]]] | None = None

    def previous(self, epoch_id: int) -> list[tuple[str, int]]:
        if self.last is not None and self.last[0] < epoch_id:
            return self.last[1]
        log = _earlier_epochs(self.spark, self.log_path, RANKING_LOG_SCHEMA, epoch_id)
        if log is None:
            return []
        latest = log.agg(F.max("epoch")).first()[0]
        if latest is None:
            return []
        rows = log.where(F.col("epoch") == latest).collect()
        return [(r["word"], int(r["count"])) for r in rows]

    def __call__(self, updated: DataFrame, epoch_id: int) -> None:
        fresh = updated.orderBy(F.desc("count"), F.asc("word")).limit(self.k).collect()
        best: dict[str, int] = {}
        for word, count in self.previous(epoch_id) + [(r["word"], int(r["count"])) for r in fresh]:
            best[word] = max(count, best.get(word, 0))
        top = sorted(best.items(), key=lambda wc: (-wc[1], wc[0]))[: self.k]
        ranking = self.spark.createDataFrame(
            [(i + 1, w, c) for i, (w, c) in enumerate(top)], "rank int, word string, count bigint"
        )
        _write_epoch(ranking.coalesce(1), self.log_path, epoch_id)
        ranking.createOrReplaceTempView(self.table)
        if self.snapshot_path:
            (
                ranking.select("word", "count")
                .coalesce(1)
                .write.mode("overwrite")
                .option("header", "false")
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
                .csv(self.snapshot_path)
            )
        self.last = (epoch_id, top)


def start_top_words(
    spark: SparkSession,
    messages: DataFrame,
    checkpoint: str,
    table: str = "wordCount",
    k: int = 10,
    snapshot_path: str | None = None,
    trigger: dict | None = LIVE_TRIGGER,
    ranking_log: str | None = None,
) -> StreamingQuery:
    """Running top ``k`` words, published after each trigger.

    The counts are a stateful aggregation in update mode; see
    ``RankingPublisher`` for how the ranking follows them.  With the default
    trigger the table and snapshot are replaced every 70 seconds.
    ``ranking_log`` defaults to a folder next to the checkpoint.
    """
    counts = stream_words(messages).groupBy("word").count()
    log = ranking_log or f"{checkpoint.rstrip('/')}-ranking"
    publisher = RankingPublisher(spark, table, k, log, snapshot_path)
    return (
        _writer(counts, checkpoint, trigger, name=f"{table}_counts")
        .outputMode("update")
        .foreachBatch(publisher)
        .start()
    )


def start_hourly_top_words(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str = "72 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Word counts per UTC hour of posting time, with a lateness allowance.

    Rows posted more than ``lateness`` behind the latest posting time seen
    may be dropped; a window's state is dropped once the watermark passes
    it.  Each trigger appends the (hour, word) counts it changed;
    ``read_hourly_top_words`` ranks them.
    """
    words = (
        messages.where(F.col("created_at").isNotNull())
        .withWatermark("created_at", lateness)
        .select("created_at", F.explode(T.clean_tokens("text")).alias("word"))
    )
    counts = words.groupBy(F.window("created_at", "1 hour"), "word").count().select(
        F.col("window.start").alias("window_start"), "word", "count"
    )
    return (
        _writer(counts, checkpoint, trigger)
        .outputMode("update")
        .foreachBatch(lambda df, epoch: _write_epoch(df, path, epoch))
        .start()
    )


def read_hourly_counts(spark: SparkSession, path: str, base: str | None = None,
                       changes: DataFrame | None = None) -> DataFrame:
    """``window_start, word, count`` as of the last committed trigger."""
    rows = changes if changes is not None else read_changes(spark, path, base)
    return rows.groupBy("window_start", "word").agg(F.max("count").alias("count"))


def read_hourly_top_words(spark: SparkSession, path: str, k: int = 10,
                          base: str | None = None) -> DataFrame:
    """``window_start, rank, word, count``: the top ``k`` words of each hour."""
    counts = read_hourly_counts(spark, path, base)
    return W.top_words(counts, k, by=["window_start"]).select(
        "window_start", F.col("rank").cast("int"), "word", "count"
    )


def start_sentiment_share(
    model: PipelineModel,
    messages: DataFrame,
    path: str,
    checkpoint: str,
    window: str = "10 minutes",
    lateness: str = "72 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Scored messages and positive predictions per window of posting time.

    Every row with clean tokens counts.  Rows posted more than ``lateness``
    behind the latest posting time may be dropped, and a window's state goes
    once the watermark passes it.  Each trigger appends the windows it
    changed; ``read_sentiment_share`` gives the current value of each.
    """
    rows = messages.where(F.col("created_at").isNotNull()).withWatermark("created_at", lateness)
    scored = M.score(model, rows.select("created_at", "text"))
    per_window = scored.groupBy(F.window("created_at", window)).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.when(F.col("predicted") == 1.0, 1).otherwise(0)).cast("bigint")
        .alias("n_positive"),
    ).select(F.col("window.start").alias("window_start"), "n_messages", "n_positive")
    return (
        _writer(per_window, checkpoint, trigger)
        .outputMode("update")
        .foreachBatch(lambda df, epoch: _write_epoch(df, path, epoch))
        .start()
    )


def read_sentiment_share(spark: SparkSession, path: str, base: str | None = None,
                         changes: DataFrame | None = None) -> DataFrame:
    """``window_start, n_messages, n_positive, share_positive`` per window (counts only grow)."""
    rows = changes if changes is not None else read_changes(spark, path, base)
    latest = rows.groupBy("window_start").agg(
        F.max("n_messages").alias("n_messages"), F.max("n_positive").alias("n_positive")
    )
    return latest.withColumn("share_positive", F.col("n_positive") / F.col("n_messages"))


# ---------------------------------------------------------------------------
# Deduplication, keyed merge and joins
# ---------------------------------------------------------------------------


def write_first_deliveries(batch: DataFrame, path: str, epoch_id: int, horizon: str = "24 hours") -> None:
    """Append the earliest row of each ``msg_id`` in one micro-batch, unless an earlier
    micro-batch wrote the message within ``horizon`` before it."""
    row = F.struct(*batch.columns)
    first = batch.groupBy("msg_id").agg(F.min_by(row, "received_at").alias("r")).select("r.*")
    schema = StructType([*batch.schema.fields, StructField("epoch", LongType())])
    written = _earlier_epochs(batch.sparkSession, path, schema, epoch_id)
    if written is not None:
        span = F.expr(f"INTERVAL {horizon}")
        start = batch.agg(F.min("received_at") - span).first()[0]
        seen = written.where(F.col("received_at") >= F.lit(start)).select("msg_id", F.col("received_at").alias("seen_at"))
        repeated = (first["msg_id"] == seen["msg_id"]) & (first["received_at"] <= seen["seen_at"] + span)
        first = first.join(seen, repeated, "left_anti")
    _write_epoch(first, path, epoch_id)


def start_first_deliveries(
    messages: DataFrame, path: str, checkpoint: str, horizon: str = "24 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the first delivery of each message, dropping others within ``horizon`` of it.

    The table at ``path`` is its own memory: each micro-batch is compared
    with the rows received in the horizon before it, which the Parquet
    statistics on ``received_at`` find without reading older ones.  The
    stream must arrive in order of ``received_at`` from one micro-batch to
    the next; within a micro-batch the order does not matter.
    """
    return (
        _writer(messages, checkpoint, trigger)
        .foreachBatch(lambda df, epoch: write_first_deliveries(df, path, epoch, horizon))
        .start()
    )


def read_first_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The messages that ``start_first_deliveries`` kept."""
    return spark.read.parquet(path).drop("epoch")


def merge_scores_batch(model: PipelineModel, batch: DataFrame, path: str, epoch_id: int) -> None:
    """Score one micro-batch and write its per-``msg_id`` changes to the keyed table."""
    scored = M.score(model, batch.select("msg_id", "received_at", "text"))
    changes = scored.groupBy("msg_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("predicted", "received_at").alias("predicted"),
    )
    _write_epoch(changes, path, epoch_id)


def start_upsert_scores(
    model: PipelineModel, messages: DataFrame, path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge scores of each micro-batch into a table keyed by ``msg_id``."""
    return (
        _writer(messages, checkpoint, trigger)
        .foreachBatch(lambda df, epoch: merge_scores_batch(model, df, path, epoch))
        .start()
    )


def read_upserted_scores(spark: SparkSession, path: str, base: str | None = None,
                         changes: DataFrame | None = None) -> DataFrame:
    """The keyed score table: one row per ``msg_id`` with its merged deliveries."""
    rows = changes if changes is not None else read_changes(spark, path, base)
    return rows.groupBy("msg_id").agg(
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.max_by("predicted", "last_received_at").alias("predicted"),
    )


def join_scores(
    messages: DataFrame, scores: DataFrame, bound: str = "15 minutes"
) -> DataFrame:
    """Pair messages with scores of the same ``msg_id`` stamped within ``bound``.

    Both sides carry a watermark of ``bound``, so join state older than the
    bound is dropped.  ``scores`` has ``msg_id, scored_at, predicted``.
    """
    m = messages.select("msg_id", "received_at", "text").withWatermark("received_at", bound)
    s = scores.select(F.col("msg_id").alias("s_msg_id"), "scored_at", "predicted") \
        .withWatermark("scored_at", bound)
    cond = (
        (F.col("msg_id") == F.col("s_msg_id"))
        & (F.col("scored_at") >= F.col("received_at"))
        & (F.col("scored_at") <= F.col("received_at") + F.expr(f"INTERVAL {bound}"))
    )
    return m.join(s, cond, "inner").select("msg_id", "received_at", "text", "scored_at",
                                           "predicted")


def score_stream(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """``msg_id, scored_at, predicted`` of messages with tokens, stamped at receipt."""
    scored = M.score(model, messages.select("msg_id", "received_at", "text"))
    return scored.select("msg_id", F.col("received_at").alias("scored_at"), "predicted")


# ---------------------------------------------------------------------------
# The live job
# ---------------------------------------------------------------------------


def start_live_job(
    spark: SparkSession,
    model: PipelineModel,
    messages: DataFrame,
    scores_path: str,
    checkpoint_root: str,
    snapshot_path: str | None = None,
    table: str = "wordCount",
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start live scoring and the running top words on one source definition.

    Each query has its own checkpoint below ``checkpoint_root``.  Without a
    ``trigger`` for both, messages are scored as they arrive and the ranking
    follows ``LIVE_TRIGGER``.
    """
    scoring = start_live_scoring(model, messages, scores_path, f"{checkpoint_root}/scores",
                                 trigger)
    ranking = start_top_words(spark, messages, f"{checkpoint_root}/top_words", table,
                              snapshot_path=snapshot_path, trigger=trigger or LIVE_TRIGGER)
    return [scoring, ranking]


def await_live_job(spark: SparkSession, queries: Sequence[StreamingQuery],
                   drain: bool = False) -> None:
    """Wait until either query ends, then stop the other.

    With ``drain`` (bounded runs with an ``availableNow`` trigger), a query
    that ends without error lets the others finish their input first.  A
    failed query always stops the rest and its error is raised.
    """
    while all(q.isActive for q in queries):
        time.sleep(0.2)
    failed = [q for q in queries if not q.isActive and q.exception() is not None]
    if failed or not drain:
        for q in queries:
            if q.isActive:
                q.stop()
        if failed:
            raise failed[0].exception()
        return
    for q in queries:
        q.awaitTermination()
