"""Deleted messages leave scores and word counts.  All messages are made up."""

from __future__ import annotations

import collections
import os
from datetime import timedelta
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException

from chirpline.operators import models as M
from chirpline.streaming import deletions as D
from chirpline.streaming.sources import read_feed_stream
from tests.test_streaming import ONCE, T0, add_file, feed_rows, run, separable_model

TEXTS = ["love great movie", "hate rain", "happy movie happy", "the and this", "awful movie", "angry rain rain"]


def words_of(rows):
    stop = {"the", "and", "this"}
    return collections.Counter(w for r in rows for w in (r[6] or "").split() if w not in stop)


def counts(spark, root):
    return {r["word"]: r["count"] for r in D.read_word_counts(spark, root).collect()}


def notify(spark, folder, ids):
    spark.createDataFrame([(i,) for i in ids], "msg_id long").coalesce(1).write.mode("append").parquet(folder)


class Feed:
    """A feed and its notices, in one scratch folder."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.root = spark, folder, f"{folder}/tables"
        self.model = separable_model(spark)
        self.rows = []
        notify(spark, f"{folder}/notices", [])

    def post(self, first, later=timedelta()):
        rows = feed_rows(TEXTS, start_id=first, start=T0 + later)
        add_file(self.spark, f"{self.folder}/in", rows)
        self.rows += rows

    def read(self):
        notices = self.spark.readStream.schema("msg_id long").parquet(f"{self.folder}/notices")
        messages = read_feed_stream(self.spark, f"{self.folder}/in")
        run(D.start_scores_with_deletions(self.model, messages, notices, self.root, f"{self.folder}/ckpt", ONCE))

    def check(self, deleted):
        left = [r for r in self.rows if r[0] not in deleted]
        assert counts(self.spark, self.root) == words_of(left)
        scores = {r.msg_id: r for r in D.read_scores(self.spark, self.root).collect()}
        deliveries = collections.Counter(r[0] for r in left if r[6] != "the and this")
        assert {i: r.deliveries for i, r in scores.items()} == deliveries
        for i, row in scores.items():
            times = [r[1] for r in left if r[0] == i]
            assert (row.first_received_at, row.last_received_at) == (min(times), max(times))
        want = M.score(self.model, self.spark.createDataFrame([(r[0], r[6]) for r in left], "msg_id long, text string"))
        assert {i: r.predicted for i, r in scores.items()} == {r.msg_id: r.predicted for r in want.collect()}


def test_notices_before_with_and_after_their_messages(spark, scratch):
    feed = Feed(spark, scratch)
    feed.post(1)
    notify(spark, f"{scratch}/notices", [2, 13, 4])  # with its message, long before it, without words
    feed.read()
    feed.check({2, 13, 4})
    notify(spark, f"{scratch}/notices", [3, 3, 2])  # after its message, and again
    feed.read()
    feed.check({2, 13, 4, 3})
    feed.post(1, timedelta(minutes=7))  # delivered again, deleted ones too
    feed.post(11)
    feed.read()
    feed.check({2, 13, 4, 3})


@pytest.mark.parametrize("broken_table", ["notices", "messages", "words"])
def test_repeated_micro_batches_change_nothing(spark, scratch, monkeypatch, broken_table):
    feed = Feed(spark, scratch)
    feed.post(1)
    feed.read()
    notify(spark, f"{scratch}/notices", [1, 5])
    feed.post(11)
    write = D._write

    def broken(rows, root, name, epoch):
        write(rows, root, name, epoch)
        if name == broken_table:
            raise RuntimeError("made-up failure")

    monkeypatch.setattr(D, "_write", broken)
    with pytest.raises(StreamingQueryException):
        feed.read()
    monkeypatch.setattr(D, "_write", write)
    D.rewrite_messages(spark, feed.root)
    feed.read()
    feed.check({1, 5})


def test_rewriting_takes_deleted_messages_out_of_the_storage(spark, scratch):
    feed = Feed(spark, scratch)
    assert D.superseded_files(spark, feed.root).count() == 0
    D.rewrite_messages(spark, feed.root)
    for first, deleted in ((1, [2]), (11, [3]), (21, [12]), (31, [])):
        feed.post(first)
        notify(spark, f"{scratch}/notices", deleted)
        feed.read()
        D.rewrite_messages(spark, feed.root)
        D.rewrite_messages(spark, feed.root)
        # Clean-up by the storage.
        for row in D.superseded_files(spark, feed.root).collect():
            os.remove(unquote(urlparse(row.path).path))
    feed.check({2, 3, 12})
    assert not {2, 3, 12} & {r.msg_id for r in D._stored(spark, feed.root).collect()}
