"""Drift: how the live model's margins on the feed move away from those on its training corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.operators import features as V
from chirpline.operators import models as M
from chirpline.plans import model_jobs as J
from chirpline.session import new_work_dir
from chirpline.sources.tables import feed, labelled

LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)
#: Keeps a quantile's rank within 0.01 of the wanted one.
SKETCH_SIZE = 800

_SKETCHES = "n_rows bigint, margins binary, day date"


def _sketched(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One sketch of the margins for each ``day``; sketches of tasks are merged."""
    return J.svm_margins(model, rows).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_double("margin", F.lit(SKETCH_SIZE)).alias("margins")
    )


def add_days(model: PipelineModel, messages: DataFrame, table: str) -> None:
    """Sketch the margins of the days that ``table`` lacks; other days are not scored again.

    ``messages`` should end with a whole day, since a day that is in the table
    counts as done.
    """
    spark = messages.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    rows = messages.select(day.alias("day"), "text")
    try:
        done = [r.day for r in spark.read.schema(_SKETCHES).parquet(table).select("day").distinct().collect()]
        rows = rows.where(~F.col("day").isin(done)) if done else rows
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    _sketched(model, rows).write.mode("append").partitionBy("day").parquet(table)


def margin_drift(model: PipelineModel, corpus: DataFrame, table: str, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Quantiles of each day's margins beside those of the training corpus."""
    docs = V.labelled_documents(corpus).select(F.lit(None).cast("date").alias("day"), "text")
    own = _sketched(model, docs).select(F.col("margins").alias("corpus"))
    days = corpus.sparkSession.read.schema(_SKETCHES).parquet(table)
    quantile = lambda sketch, p: F.kll_sketch_get_quantile_double(sketch, F.lit(p))
    both = F.array(*(
        F.struct(F.lit(p).alias("p"), quantile("margins", p).alias("margin"), quantile("corpus", p).alias("corpus_margin")) for p in levels
    ))
    found = days.crossJoin(own).select("day", "n_rows", F.inline(both))  # one row for the corpus
    return found.select("day", "p", "n_rows", "margin", "corpus_margin", (F.col("margin") - F.col("corpus_margin")).alias("shift"))


def margin_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the saved SVM model over the days of the feed."""
    work, corpus = new_work_dir(spark, "margin_drift"), labelled(spark, data_dir)
    J.train_and_save(spark, corpus, f"{work}/model")
    model = M.load_model(f"{work}/model")
    add_days(model, feed(spark, data_dir), f"{work}/days")
    return margin_drift(model, corpus, f"{work}/days")
