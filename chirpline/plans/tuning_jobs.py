"""Choosing the live model: cross-validation, and retraining on newer labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpline.functions import text as T
from chirpline.operators import corpus as C
from chirpline.operators import evaluation as E
from chirpline.operators import features as V
from chirpline.operators import models as M
from chirpline.session import materialized, new_work_dir
from chirpline.sources.tables import feed, labelled, read_table

PENALTIES = (0.01, 0.1, 1.0)
VOCABULARY_SIZES = (2000, 10000)
FOLDS = 3


def cross_validate_svm(
    docs: DataFrame, penalties: Sequence[float] = PENALTIES, sizes: Sequence[int] = VOCABULARY_SIZES, folds: int = FOLDS
) -> list[tuple[float, int, int, float]]:
    """``penalty, vocabulary_size, n_scored, f1`` of each combination, best first.

    ``docs`` has ``id, class, text``.  Every document is predicted once, by a
    model whose vocabulary and weights come from the other folds; ``f1`` is the
    plain mean of the folds' weighted F1.  A smaller vocabulary is the head of
    a larger one, so each fold's words are counted once.  Ties go to the
    smaller vocabulary, then to the larger penalty.
    """
    tokens = docs.select("class", C.fold_of("id", folds).alias("fold"), T.clean_tokens("text").alias("clean_tokens"))
    tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
    scores: dict[tuple[float, int], list] = {(p, size): [] for size in sizes for p in penalties}
    try:
        for fold in range(folds):
            inside, outside = tokens.where(F.col("fold") == fold), tokens.where(F.col("fold") != fold)
            M.check_binary_labels(outside)
            terms = [r.term for r in V.vocabulary(outside, "clean_tokens", max(sizes)).orderBy("term_index").collect()]
            for size in sizes:
                vectorizer = V.count_vectorizer(terms[:size], "clean_tokens", "features")
                train = vectorizer.transform(outside).select("class", "features").persist(StorageLevel.MEMORY_AND_DISK)
                test = vectorizer.transform(inside).select("class", "features")
                for penalty in penalties:
                    model = M.make_classifier("svm", svm_penalty=penalty).fit(train)
                    scores[penalty, size].append(E.weighted_metrics(model.transform(test), "class", "predicted").first())
                train.unpersist()
    finally:
        tokens.unpersist()
    found = []
    for (penalty, size), rows in scores.items():
        f1 = [r.f1 for r in rows if r.f1 is not None]
        found.append((penalty, size, sum(r.n_rows for r in rows), sum(f1) / len(f1)))
    return sorted(found, key=lambda r: (-r[3], r[1], -r[0]))


def tune_svm(corpus: DataFrame, store: str, **grid) -> DataFrame:
    """Rank penalties and vocabulary sizes, fit the best on all documents and publish it.

    ``grid`` is passed to ``cross_validate_svm``.  The published model takes
    raw text (see ``models.load_live_model``).
    """
    docs = V.labelled_documents(corpus).select("id", "class", "text")
    found = cross_validate_svm(docs, **grid)
    penalty, size, n_docs, _ = found[0]
    model, _ = M.fit_text_model(docs, "svm", vocab_size=size, svm_penalty=penalty)
    M.publish_model(model, store, n_docs)
    ranked = [(*row, rank) for rank, row in enumerate(found, 1)]
    return corpus.sparkSession.createDataFrame(ranked, "penalty double, vocabulary_size int, n_scored bigint, f1 double, rank int")


def tune_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the live model's settings on the labelled corpus."""
    return tune_svm(labelled(spark, data_dir), new_work_dir(spark, "tuned"))


def hand_labelled_messages(messages: DataFrame, audited: DataFrame) -> DataFrame:
    """``msg_id, received_at, text, class`` of feed messages with a hand label.

    A message's text is that of its earliest-received row with clean tokens.
    """
    hand = audited.where(F.col("hand").isin(0.0, 1.0)).select("msg_id", F.col("hand").alias("class"))
    rows = T.with_clean_tokens(messages.select("msg_id", "received_at", "text").join(hand, "msg_id"), "text", nonempty=True)
    first = rows.groupBy("msg_id", "class").agg(F.min(F.struct("received_at", "text")).alias("r"))
    return first.select("msg_id", "r.received_at", "r.text", "class")


def latest_share(rows: DataFrame, parts: int = 5) -> tuple[Column, int]:
    """A condition for the latest 1/``parts`` of the rows, rounded down, and their number.

    Rows are ordered by ``received_at``, then ``msg_id``.  Counts by hour find
    the hour in which the share begins; only rows of that hour are sorted.
    """
    hour = F.date_trunc("hour", "received_at")
    counts = rows.groupBy(hour.alias("hour")).count().orderBy(F.desc("hour")).collect()
    total = left = sum(r["count"] for r in counts) // parts
    if not total:
        return F.lit(False), 0
    for row in counts:
        if row["count"] >= left:
            break
        left -= row["count"]
    place = F.struct("received_at", "msg_id")
    first = rows.where(hour == F.lit(row.hour)).orderBy(place.desc()).limit(left).agg(F.min(place).alias("p")).first().p
    at = F.lit(first.received_at)
    return (F.col("received_at") > at) | ((F.col("received_at") == at) & (F.col("msg_id") >= first.msg_id)), total


def retrain_live_model(store: str, corpus: DataFrame, messages: DataFrame, audited: DataFrame) -> DataFrame:
    """Fit a challenger on the corpus and hand-labelled messages, and publish it if it does better.

    Both models predict the latest fifth of the hand-labelled messages, which
    the challenger never sees.  Returns a row for each: ``model`` (``current``
    or ``retrained``), ``n_train, n_test``, the weighted metrics and ``live``,
    true for the one that the store holds afterwards.
    """
    spark = corpus.sparkSession
    rows = materialized(hand_labelled_messages(messages, audited), "hand_labelled")
    newest, n_test = latest_share(rows)
    test = rows.where(newest).select("class", "text")
    train = V.labelled_documents(corpus).select("class", "text").union(rows.where(~newest).select("class", "text"))
    retrained, _ = M.fit_text_model(train, "svm")
    sizes = {"current": M.live_version(spark, store).n_train, "retrained": train.count()}
    metrics = {
        name: E.weighted_metrics(M.score(model, test, nonempty=False), "class", "predicted").first()
        for name, model in (("current", M.load_live_model(spark, store)), ("retrained", retrained))
    }
    better = n_test > 0 and metrics["retrained"].f1 > metrics["current"].f1
    if better:
        M.publish_model(retrained, store, sizes["retrained"])
    found = [
        (name, sizes[name], n_test, m.f1, m.weighted_precision, m.weighted_recall, (name == "retrained") == better) for name, m in metrics.items()
    ]
    return spark.createDataFrame(
        found, "model string, n_train bigint, n_test bigint, f1 double, weighted_precision double, weighted_recall double, live boolean"
    )


def retrain_live_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model of the labelled corpus, then let one with the feed's hand labels challenge it."""
    corpus, store = labelled(spark, data_dir), new_work_dir(spark, "live_model")
    model, _ = M.fit_labelled_text_model(corpus, "svm")
    M.publish_model(model, store, V.labelled_documents(corpus).count())
    return retrain_live_model(store, corpus, feed(spark, data_dir), read_table(spark, data_dir, "audited_messages"))
