"""Reports on the feed: rising words, accounts that skew the picture, and checks of the models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.functions import duckdb_text as D
from chirpline.functions import text as T
from chirpline.functions.stopwords import NEGATIONS
from chirpline.operators import evaluation as E
from chirpline.operators import features as V
from chirpline.operators import models as M
from chirpline.operators import words as W
from chirpline.plans import model_jobs as J
from chirpline.sources.tables import feed, labelled, read_table


def trending_words_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each UTC day whose use grew most over the day before.

    Growth is ``(count + 1) / (previous_count + 1)``.  A day that follows a
    day without words gives no rows.
    """
    rows = feed(spark, data_dir).where(F.col("created_at").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    counts = rows.select(day.alias("day"), F.explode(T.clean_tokens("text")).alias("word")).groupBy("day", "word").count()
    # Each word has one row a day, so its history is short however common it is.
    history = Window.partitionBy("word").orderBy("day")
    follows = F.lag("day").over(history) == F.date_sub("day", 1)
    growing = counts.withColumn(
        "previous_count", F.when(follows, F.lag("count").over(history)).otherwise(0)
    ).withColumn("growth", (F.col("count") + 1) / (F.col("previous_count") + 1))
    top = W.rank_top(growing, k, [F.desc("growth"), F.desc("count"), F.asc("word")], by=["day"])
    # Every day with words has ranked rows, so they tell which days follow one.
    day_before = Window.orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    return top.withColumn("n_before", F.count(F.lit(1)).over(day_before)).where("n_before > 0").select(
        "day", F.col("rank").cast("int").alias("rank"), "word", "count", "previous_count", "growth"
    )


def author_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and positive share of each account, and the positive share without it.

    A message counts once, from its earliest-received row with clean tokens.
    """
    scored = J.first_deliveries_scored(spark, data_dir, ("author_id",))
    authors = scored.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("predicted") == 1.0).alias("n_positive")
    )
    total = authors.agg(F.sum("n_messages").alias("all_messages"), F.sum("n_positive").alias("all_positive"))
    others = F.col("all_messages") - F.col("n_messages")
    return authors.crossJoin(total).select(  # one row of totals
        "author_id", "n_messages", "n_positive",
        (F.col("n_positive") / F.col("n_messages")).alias("share_positive"),
        (F.col("n_messages") / F.col("all_messages")).alias("share_of_feed"),
        F.when(others > 0, (F.col("all_positive") - F.col("n_positive")) / others).alias("share_positive_without"),
    )


def negation_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out naive Bayes metrics with default cleaning and with negations kept, on one split."""
    docs = V.labelled_documents(labelled(spark, data_dir))
    default = J.holdout(docs, "naive_bayes").select(F.lit("default").alias("cleaning"), "*")
    kept = J.holdout(docs, "naive_bayes", keep_words=NEGATIONS).select(F.lit("keep_negation").alias("cleaning"), "*")
    return default.unionByName(kept)


def rescore_audited_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the live predictions and of all four classifiers on hand-labelled feed messages.

    The text of a message is that of its earliest-received row with clean
    tokens.  Hand labels are only compared with, never learned from.
    """
    audited = read_table(spark, data_dir, "audited_messages").where("pred IN (0.0, 1.0) AND hand IN (0.0, 1.0)")
    rows = T.with_clean_tokens(feed(spark, data_dir).select("msg_id", "received_at", "text"), "text", nonempty=True)
    messages = rows.join(audited, "msg_id").groupBy("msg_id", "pred", "hand").agg(
        F.min_by("clean_tokens", "received_at").alias("clean_tokens")
    )
    docs = V.labelled_documents(labelled(spark, data_dir)).select("class", T.clean_tokens("text").alias("clean_tokens"))
    vectorizer, _ = V.fit_count_vectorizer(docs, "clean_tokens")
    train = M.in_even_parts(vectorizer.transform(docs).select("class", "features"), docs.count()).persist(StorageLevel.MEMORY_AND_DISK)
    test = vectorizer.transform(messages).select("pred", "hand", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        M.check_binary_labels(train)
        found = [("live", *E.weighted_metrics(test, "hand", "pred").first())]
        for kind in M.CLASSIFIERS:
            scored = M.make_classifier(kind).fit(train).transform(test)
            found.append((kind, *E.weighted_metrics(scored, "hand", "predicted").first()))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(
        found, "model string, n_messages bigint, f1 double, weighted_precision double, weighted_recall double"
    )


# The same results in DuckDB SQL, over tables registered under their names.

TRENDING_WORDS_SQL = f"""
WITH c AS (SELECT day, word, count(*) AS count
           FROM (SELECT CAST(created_at AS DATE) AS day, unnest({D.clean_tokens('text')}) AS word
                 FROM tweet_stream WHERE created_at IS NOT NULL) GROUP BY day, word),
g AS (SELECT c.day, c.word, c.count, coalesce(p.count, 0) AS previous_count,
             (c.count + 1) / (coalesce(p.count, 0) + 1) AS growth
      FROM c LEFT JOIN c p ON p.word = c.word AND p.day = c.day - 1
      WHERE c.day - 1 IN (SELECT day FROM c))
SELECT day, CAST(rank AS INTEGER) AS rank, word, count, previous_count, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY growth DESC, count DESC, word) AS rank FROM g)
WHERE rank <= 10
"""

AUTHOR_SENTIMENT_SQL = f"""
WITH f AS (SELECT msg_id, received_at, author_id, {D.clean_tokens('text')} AS t FROM tweet_stream),
firsts AS (SELECT row_number() OVER () AS rid, author_id, t FROM (
             SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS k
             FROM f WHERE len(t) > 0) WHERE k = 1),
scored AS ({J.nb_scores_sql(J.TRAIN_NAIVE_BAYES_SQL, 'SELECT * FROM firsts', 'r.author_id')}),
a AS (SELECT author_id, count(*) AS n, count(*) FILTER (predicted = 1.0) AS p FROM scored GROUP BY author_id),
s AS (SELECT sum(n) AS n, sum(p) AS p FROM a)
SELECT a.author_id, a.n AS n_messages, a.p AS n_positive, a.p / a.n AS share_positive, a.n / s.n AS share_of_feed,
       CASE WHEN s.n > a.n THEN (s.p - a.p) / (s.n - a.n) END AS share_positive_without
FROM a, s
"""

NEGATION_HOLDOUT_SQL = f"""
SELECT 'default' AS cleaning, * FROM ({J.HOLDOUT_NAIVE_BAYES_SQL})
UNION ALL SELECT 'keep_negation', * FROM ({J.holdout_sql(NEGATIONS)})
"""

LIVE_PREDICTIONS_SQL = J.weighted_sql(f"""
SELECT pred, hand FROM audited_messages WHERE pred IN (0.0, 1.0) AND hand IN (0.0, 1.0) AND msg_id IN (
  SELECT msg_id FROM tweet_stream WHERE len({D.clean_tokens('text')}) > 0)
""", "hand", "pred")
