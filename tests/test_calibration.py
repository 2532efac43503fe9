"""Calibrated daily shares against SQL, and the laws that calibration keeps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chirpline.plans import calibration_jobs as C
from chirpline.plans import model_jobs as J
from chirpline.sources.tables import feed, read_table
from tests.compare import assert_same_rows


def test_calibrated_share_matches_sql(spark, sf_dir, duck):
    assert_same_rows(C.calibrated_share_job(spark, sf_dir), duck, C.CALIBRATED_SHARE_SQL)


def test_steps_ties_and_weights(spark):
    """Leads out of order are pooled, repeated ones weigh more, and values between leads lie on a line."""
    rows = [(-2.0, 0.0), (-1.0, 1.0), (0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (3.0, 1.0)]
    model = C.fit_calibration(spark.createDataFrame(rows, "lead double, hand double"))
    asked = [-9.0, -2.0, -1.5, -1.0, 0.0, 0.5, 1.0, 9.0]
    found = model.transform(spark.createDataFrame([(x,) for x in asked], "lead double")).collect()
    assert [r.calibrated for r in found] == pytest.approx([0, 0, 1 / 6, 1 / 3, 1 / 3, 2 / 3, 1, 1])


def test_laws(spark, sf_dir):
    """The labelled messages keep their mean; repeated rows and redeliveries change nothing; no labels give null."""
    model, _ = J.fit_model(spark, sf_dir, "naive_bayes")
    messages, hand = feed(spark, sf_dir), read_table(spark, sf_dir, "audited_messages")
    labels = hand.where("hand IN (0.0, 1.0)").select("msg_id", "hand")
    leads = C.message_leads(model, messages).join(labels, "msg_id")
    means = C.fit_calibration(leads).transform(leads).agg(F.avg("calibrated"), F.avg("hand")).first()
    assert means[0] == pytest.approx(means[1])
    once = {r.day: r for r in C.calibrated_share(model, messages, hand).collect()}
    later = messages.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOUR"))
    twice = C.calibrated_share(model, messages.union(messages).union(later), hand.union(hand)).collect()
    assert len(twice) == len(once)
    for r in twice:
        assert tuple(r)[1:] == pytest.approx(tuple(once[r.day])[1:])
    unlabelled = C.calibrated_share(model, messages, hand.where("hand IS NULL")).collect()
    assert {(r.day, r.n_messages, r.share_calibrated) for r in unlabelled} == {(d, r.n_messages, None) for d, r in once.items()}
    assert C.calibrated_share(model, messages.limit(0), hand).count() == 0
