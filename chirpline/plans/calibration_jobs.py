"""Daily sentiment corrected for the classifier's errors, as hand labels show them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions import duckdb_text as D
from chirpline.plans import model_jobs as J
from chirpline.sources.tables import feed, read_table


def message_leads(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``received_at``, ``lead`` and ``predicted`` of each message, from its earliest-received row with clean tokens.

    The lead is by how much the positive class outscores the negative one.
    Rows are scored before they are shuffled by ``msg_id``, without their texts.
    """
    lead = F.round(F.col("score_1") - F.col("score_0"), 6).alias("lead")
    scored = J.naive_bayes_scores(model, rows.select("msg_id", "received_at", "text"))
    first = scored.groupBy("msg_id").agg(F.min(F.struct("received_at", lead, "predicted")).alias("first"))
    return first.select("msg_id", "first.*")


def fit_calibration(labelled_leads: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of ``lead`` that lies nearest to ``hand``; none without rows.

    Rows of one lead are added up first. The model holds two numbers for each
    of its steps, of which there are at most as many as hand-labelled leads.
    """
    points = labelled_leads.groupBy("lead").agg(F.avg("hand").alias("hand"), F.count("*").cast("double").alias("n"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="lead", labelCol="hand", weightCol="n", predictionCol="calibrated").fit(points)


def calibrated_share(model: PipelineModel, messages: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Each day's share of positive messages, as predicted and as the hand labels correct it.

    ``hand_labels`` has ``msg_id`` and ``hand`` (0.0 or 1.0; others count for
    nothing). Redeliveries and repeated rows change nothing. Without any label
    of a message in the feed, ``share_calibrated`` is null.
    """
    hand = hand_labels.where("hand IN (0.0, 1.0)").select("msg_id", "hand").distinct()
    checked = messages.join(hand, "msg_id", "left_semi")
    calibration = fit_calibration(message_leads(model, checked).join(hand, "msg_id"))
    leads = message_leads(model, messages)
    leads = calibration.transform(leads) if calibration else leads.withColumn("calibrated", F.lit(None).cast("double"))
    return leads.groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")).agg(
        F.count("*").alias("n_messages"),
        F.avg((F.col("predicted") == 1.0).cast("double")).alias("share_predicted"),
        F.avg("calibrated").alias("share_calibrated"),
    )


def calibrated_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive share of the feed under naive Bayes, calibrated on the hand-labelled messages."""
    model, _ = J.fit_model(spark, data_dir, "naive_bayes")
    return calibrated_share(model, feed(spark, data_dir), read_table(spark, data_dir, "audited_messages"))


# The same result in DuckDB SQL. The fitted value at a lead is the largest, over
# all starts up to it, of the smallest mean of a stretch that ends at or after it.
CALIBRATED_SHARE_SQL = f"""
WITH f AS (SELECT msg_id, received_at, {D.clean_tokens('text')} AS t FROM tweet_stream),
firsts AS (SELECT row_number() OVER () AS rid, msg_id, received_at, t FROM (
             SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS k FROM f WHERE len(t) > 0) WHERE k = 1),
scored AS ({J.nb_scores_sql(J.TRAIN_NAIVE_BAYES_SQL, 'SELECT * FROM firsts', 'r.msg_id, r.received_at')}),
m AS (SELECT msg_id, received_at, predicted, round(score_1 - score_0, 6) AS lead FROM scored),
p AS (SELECT lead, row_number() OVER (ORDER BY lead) AS i, sum(n) OVER (ORDER BY lead) AS upto, n,
             sum(s) OVER (ORDER BY lead) AS total, s
      FROM (SELECT lead, count(*) AS n, sum(hand) AS s
            FROM m JOIN (SELECT DISTINCT msg_id, hand FROM audited_messages WHERE hand IN (0, 1)) USING (msg_id) GROUP BY lead)),
lows AS (SELECT b.i, min((b.total - a.total + a.s) / (b.upto - a.upto + a.n)) OVER (PARTITION BY a.i ORDER BY b.i DESC) AS low
         FROM p a JOIN p b ON a.i <= b.i),
fitted AS (SELECT lead, max(low) AS y FROM lows JOIN p USING (i) GROUP BY lead),
placed AS (SELECT m.*, a.lead AS x0, a.y AS y0, b.lead AS x1, b.y AS y1
           FROM m ASOF LEFT JOIN fitted a ON m.lead >= a.lead ASOF LEFT JOIN fitted b ON m.lead <= b.lead)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_messages, avg(CASE WHEN predicted = 1 THEN 1.0 ELSE 0.0 END) AS share_predicted,
       avg(CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL OR x0 = x1 THEN y0
                ELSE y0 + (y1 - y0) * (lead - x0) / (x1 - x0) END) AS share_calibrated
FROM placed GROUP BY 1
"""
