"""Phrases, earlier hand labels and margin drift against plain computations."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from chirpline.operators import models as M
from chirpline.plans import drift_jobs as R
from chirpline.plans import model_jobs as J
from chirpline.plans import thread_jobs as H
from chirpline.sources.tables import feed, labelled
from tests.compare import assert_same_rows


def test_last_hand_labels_match_sql(spark, sf_dir, duck):
    assert_same_rows(H.last_hand_label_job(spark, sf_dir), duck, H.LAST_HAND_LABEL_SQL)


def test_quantiles_of_margins(spark, sf_dir, scratch):
    corpus = labelled(spark, sf_dir)
    model, _ = M.fit_labelled_text_model(corpus, "svm")
    messages = feed(spark, sf_dir)
    R.add_days(model, messages.where("received_at < '2026-03-04'"), scratch + "/days")
    files = {r[0] for r in spark.read.parquet(scratch + "/days").select(F.input_file_name()).collect()}
    R.add_days(model, messages, scratch + "/days")
    assert files < {r[0] for r in spark.read.parquet(scratch + "/days").select(F.input_file_name()).collect()}
    margins = {}
    for r in J.svm_margins(model, messages.select("received_at", "text")).select("received_at", "margin").collect():
        margins.setdefault(r.received_at.date(), []).append(r.margin)
    own = sorted(r.margin for r in J.svm_margins(model, corpus.where("class IN (0, 1)")).select("margin").collect())
    rows = R.margin_drift(model, corpus, scratch + "/days").collect()
    assert len(rows) == 5 * len(margins)
    for r in rows:
        values = sorted(margins[r.day])
        assert r.n_rows == len(values) and r["shift"] == r.margin - r.corpus_margin
        for found, of in ((r.margin, values), (r.corpus_margin, own)):
            assert found in (of[bisect.bisect_left(of, found)],)
            assert bisect.bisect_left(of, found) / len(of) <= r.p + 0.01 and bisect.bisect_right(of, found) / len(of) >= r.p - 0.01
