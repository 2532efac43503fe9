"""Cross-validation of the SVM, and replacing the live model.  All texts are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chirpline.operators import corpus as C
from chirpline.operators import features as V
from chirpline.operators import models as M
from chirpline.plans import tuning_jobs as J
from chirpline.sources.tables import FEED_SCHEMA, labelled

GOOD, BAD = "love great happy movie", "hate awful angry movie"


def corpus(spark, flipped=False, n=90):
    rows = [(i, float(i % 2), GOOD if (i % 2) != flipped else BAD) for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, GOOD), (n + 1, 2.0, BAD)], "id long, class double, text string")


def hand_labels(spark, n=50, flipped=0):
    """Messages an hour apart or less, some redelivered; the oldest ``flipped`` labels are wrong."""
    start = datetime(2026, 3, 2)
    messages, audited = [], []
    for i in range(n):
        at = start + timedelta(minutes=13 * i)
        messages += [(i, at, at, 1, "en", None, GOOD if i % 2 else BAD), (i, at + timedelta(days=1), at, 1, "en", None, "other words again")]
        audited.append((i, 1.0, float(i % 2) if i >= flipped else float((i + 1) % 2)))
    audited += [(n + 1, 1.0, 1.0), (0 - 1, 1.0, None)]
    return spark.createDataFrame(messages, FEED_SCHEMA), spark.createDataFrame(audited, "msg_id long, pred double, hand double")


def test_folds_depend_on_the_id_alone(spark):
    rows = corpus(spark).select("id", C.fold_of("id", 3).alias("f"))
    found = {tuple(r) for r in rows.union(rows.repartition(7)).collect()}
    assert len(found) == 92 and {f for _, f in found} == {0, 1, 2}


def test_tuning_equals_single_experiments(spark, small_dir, scratch):
    docs = V.labelled_documents(labelled(spark, small_dir))
    table = J.tune_svm(labelled(spark, small_dir), scratch, penalties=(0.1, 1.0), sizes=(20, 200), folds=2)
    found = {(r.penalty, r.vocabulary_size): r for r in table.collect()}
    assert len(found) == 4 and {r.n_scored for r in found.values()} == {docs.count()}
    assert [r.f1 for r in sorted(found.values(), key=lambda r: r["rank"])] == sorted((r.f1 for r in found.values()), reverse=True)
    f1 = []
    for fold in range(2):
        own = C.fold_of("id", 2) == fold
        model, _ = M.fit_text_model(docs.where(~own), "svm", vocab_size=20, svm_penalty=1.0)
        scored = M.score(model, docs.where(own), nonempty=False)
        f1.append(J.E.weighted_metrics(scored, "class", "predicted").first().f1)
    assert found[1.0, 20].f1 == pytest.approx(sum(f1) / 2)
    best = min(found.values(), key=lambda r: r["rank"])
    live = M.load_live_model(spark, scratch)
    assert len(M.vocabulary_of(live)) <= best.vocabulary_size and M.classifier_of(live).getRegParam() == best.penalty
    assert M.score(live, spark.createDataFrame([("so happy today",)], "text string"), nonempty=False).count() == 1


def test_latest_share(spark):
    start = datetime(2026, 3, 2)
    rows = [(i, start + timedelta(minutes=7 * (i // 3))) for i in range(101)]
    table = spark.createDataFrame(rows, "msg_id long, received_at timestamp")
    newest, n = J.latest_share(table)
    assert n == 20 and sorted(r.msg_id for r in table.where(newest).collect()) == list(range(81, 101))
    assert J.latest_share(table.limit(4))[1] == 0


@pytest.mark.parametrize("flipped_corpus, flipped_labels, winner", [(True, 0, "retrained"), (False, 0, "current")])
def test_the_better_model_goes_live(spark, scratch, flipped_corpus, flipped_labels, winner):
    docs = corpus(spark, flipped_corpus, n=20)
    model, _ = M.fit_labelled_text_model(docs, "svm")
    M.publish_model(model, scratch, 20)
    before = M.live_version(spark, scratch)
    messages, audited = hand_labels(spark, 50, flipped_labels)
    rows = {r.model: r for r in J.retrain_live_model(scratch, docs, messages, audited).collect()}
    assert (rows["current"].n_train, rows["retrained"].n_train, rows["current"].n_test) == (20, 60, 10)
    assert [name for name, r in rows.items() if r.live] == [winner]
    after = M.live_version(spark, scratch)
    assert (after == before) == (winner == "current") and after.n_train == rows[winner].n_train
    text = spark.createDataFrame([(GOOD, 1.0), (BAD, 0.0)], "text string, hand double")
    assert M.score(M.load_live_model(spark, scratch), text).where(F.col("hand") != F.col("predicted")).count() == 0


def test_a_model_is_live_only_when_it_is_whole(spark, scratch):
    model, _ = M.fit_labelled_text_model(corpus(spark), "svm")
    M.publish_model(model, scratch, 90)
    live = M.live_version(spark, scratch)
    model.save(f"{scratch}/model-broken-off")  # written, but never named in the log
    assert M.live_version(spark, scratch) == live
    with pytest.raises(ValueError):
        M.load_live_model(spark, f"{scratch}/empty")
