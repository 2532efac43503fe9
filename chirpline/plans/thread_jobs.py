"""Reports on conversations and on what is known of the accounts in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.functions import duckdb_text as D
from chirpline.operators import models as M
from chirpline.operators.threads import reply_threads
from chirpline.plans import model_jobs as J
from chirpline.session import materialized
from chirpline.sources.tables import feed, read_table


def thread_sentiment(model, messages: DataFrame) -> DataFrame:
    """Size and positive share of each conversation of at least two messages.

    ``messages`` is the feed; each ``msg_id`` counts once, from its
    earliest-received row.  Every row is scored where it lies, so that the
    shuffle by message carries no text.
    """
    scored = M.score(model, messages.select("msg_id", "received_at", "reply_to", "text"), nonempty=False)
    facts = scored.select("msg_id", "received_at", "reply_to", (F.size("clean_tokens") > 0).alias("scored"), (F.col("predicted") == 1.0).alias("positive"))
    first = materialized(
        facts.groupBy("msg_id").agg(F.min(F.struct("received_at", "reply_to", "scored", "positive")).alias("r")).select("msg_id", "r.*"), "messages"
    )
    threads = reply_threads(first)
    sizes = first.join(threads, F.col("msg_id") == F.col("id")).groupBy("thread").agg(
        F.min("msg_id").alias("thread_id"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("scored").alias("n_scored"),
        F.count_if(F.col("scored") & F.col("positive")).alias("n_positive"),
    )
    share = F.try_divide("n_positive", "n_scored").alias("share_positive")
    return sizes.where("n_messages > 1").select("thread_id", "n_messages", "n_scored", "n_positive", share)


def thread_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations of the feed, and the share of their messages that naive Bayes scores positive."""
    model, _ = J.fit_model(spark, data_dir, "naive_bayes")
    return thread_sentiment(model, feed(spark, data_dir))


# The same result in DuckDB SQL, by walking from every id to all that it is tied to.
THREAD_SENTIMENT_SQL = f"""
WITH RECURSIVE msgs AS (
  SELECT row_number() OVER () AS rid, msg_id, reply_to, {D.clean_tokens('text')} AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS k FROM tweet_stream) WHERE k = 1),
s AS ({J.nb_scores_sql(J.TRAIN_NAIVE_BAYES_SQL, 'SELECT * FROM msgs WHERE len(t) > 0', 'r.msg_id')}),
e AS (SELECT msg_id AS a, reply_to AS b FROM msgs WHERE reply_to IS NOT NULL
      UNION SELECT reply_to, msg_id FROM msgs WHERE reply_to IS NOT NULL),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
c AS (SELECT a, least(a, min(b)) AS c FROM r GROUP BY a)
SELECT min(m.msg_id) AS thread_id, count(*) AS n_messages, count(s.msg_id) AS n_scored,
       count(*) FILTER (s.predicted = 1.0) AS n_positive,
       count(*) FILTER (s.predicted = 1.0) / nullif(count(s.msg_id), 0) AS share_positive
FROM msgs m JOIN c ON c.a = m.msg_id LEFT JOIN s ON s.msg_id = m.msg_id
GROUP BY c.c HAVING count(*) > 1
"""


def last_hand_label(messages: DataFrame, audited: DataFrame) -> DataFrame:
    """Each message with the latest earlier hand label of its account.

    A message counts once, from its earliest-received row; labels received at
    the same time as a message are not earlier.  An account may write a large
    part of the feed, so its messages are not sorted as one: each hour is
    looked through by itself, and messages before the hour's first label take
    the last one of the hours before, which are one row each.
    """
    first = messages.groupBy("msg_id").agg(F.min(F.struct("received_at", "author_id")).alias("r")).select("msg_id", "r.*")
    hands = audited.where(F.col("hand").isin(0.0, 1.0)).select("msg_id", "hand")
    label = F.when(F.col("hand").isNotNull(), F.struct("received_at", "msg_id", "hand"))
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    rows = first.join(hands, "msg_id", "left").withColumn("label", label).withColumn("hour", hour)
    earlier = Window.partitionBy("author_id", "hour").orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("author_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("author_id", "hour").agg(F.max("label").alias("last")).withColumn("carried", F.max("last").over(before)).drop("last")
    found = rows.withColumn("own", F.max("label").over(earlier)).join(hours, ["author_id", "hour"]).withColumn("last", F.coalesce("own", "carried"))
    return found.select("msg_id", "author_id", "received_at", F.col("last.msg_id").alias("last_labelled_id"), F.col("last.hand").alias("last_hand"))


def last_hand_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's messages with their accounts' latest earlier hand labels."""
    return last_hand_label(feed(spark, data_dir), read_table(spark, data_dir, "audited_messages"))


# Compares every message with every label of its account.
LAST_HAND_LABEL_SQL = """
WITH m AS (SELECT msg_id, author_id, min(received_at) AS received_at FROM tweet_stream GROUP BY msg_id, author_id),
l AS (SELECT m.*, a.hand FROM m JOIN audited_messages a ON a.msg_id = m.msg_id WHERE a.hand IN (0.0, 1.0))
SELECT m.msg_id, m.author_id, m.received_at,
       max_by(l.msg_id, struct_pack(t := l.received_at, i := l.msg_id)) AS last_labelled_id,
       max_by(l.hand, struct_pack(t := l.received_at, i := l.msg_id)) AS last_hand
FROM m LEFT JOIN l ON l.author_id = m.author_id AND l.received_at < m.received_at
GROUP BY ALL
"""
