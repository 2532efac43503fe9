"""Classification metrics as DataFrames.

Rows are first reduced to a confusion table (one row per label and
prediction pair), which is as small as the number of classes squared; every
metric is computed from it with DataFrame aggregations.  The definitions are
those of Spark's ``MulticlassClassificationEvaluator``: weighted F1,
weighted precision and weighted recall (which equals accuracy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``label, prediction, n_rows`` over rows where neither is null."""
    return (
        df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(label, prediction)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def per_class(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``class, support, predicted_count, precision, recall, f1`` per true class.

    Each confusion cell counts once towards its true class (support and true
    positives) and once towards its predicted class (predicted count), so one
    aggregation gives all three counts.  A class never predicted has
    precision 0 and F1 0.
    """
    cells = confusion(df, label, prediction)
    contrib = F.array(
        F.struct(
            F.col(label).cast("double").alias("c"),
            F.col("n_rows").alias("support"),
            F.lit(0).cast("bigint").alias("predicted"),
            F.when(F.col(label) == F.col(prediction), F.col("n_rows"))
            .otherwise(F.lit(0)).cast("bigint").alias("tp"),
        ),
        F.struct(
            F.col(prediction).cast("double").alias("c"),
            F.lit(0).cast("bigint").alias("support"),
            F.col("n_rows").alias("predicted"),
            F.lit(0).cast("bigint").alias("tp"),
        ),
    )
    counts = (
        cells.select(F.explode(contrib).alias("e"))
        .groupBy(F.col("e.c").alias("class"))
        .agg(
            F.sum("e.support").alias("support"),
            F.sum("e.predicted").alias("predicted_count"),
            F.sum("e.tp").alias("tp"),
        )
        .where(F.col("support") > 0)
    )
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_count")), F.lit(0.0))
    r = F.col("tp") / F.col("support")
    with_pr = counts.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1).select(
        "class",
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted_count").cast("bigint").alias("predicted_count"),
        F.col("precision").cast("double").alias("precision"),
        F.col("recall").cast("double").alias("recall"),
        F.col("f1").cast("double").alias("f1"),
    )


def weighted_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n_rows, f1, weighted_precision, weighted_recall``.

    Each per-class value is weighted by the class's share of the rows used.
    With no usable row the metrics are null.
    """
    pc = per_class(df, label, prediction)
    n = F.sum("support")
    return pc.agg(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows"),
        (F.sum(F.col("support") * F.col("f1")) / n).alias("f1"),
        (F.sum(F.col("support") * F.col("precision")) / n).alias("weighted_precision"),
        (F.sum(F.col("support") * F.col("recall")) / n).alias("weighted_recall"),
    )
