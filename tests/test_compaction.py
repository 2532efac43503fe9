"""Folding scored files by day, with runs that break off.  All messages are made up."""

from __future__ import annotations

import collections
import os
from datetime import timedelta
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException

from chirpline.streaming import compaction as K
from chirpline.streaming import queries as Q
from chirpline.streaming.sources import read_feed_stream
from tests.test_streaming import ONCE, add_file, feed_rows, run, separable_model

TEXTS = ["love, \"great\" movie", " hate\r\nrain ", "happy\nmovie, happy", "the and this", "awful movie"]


def rows_of(df):
    return collections.Counter((r.msg_id, r.received_at, r.text, r.predicted) for r in df.collect())


def test_runs_that_break_off_lose_and_repeat_nothing(spark, scratch, monkeypatch):
    model = separable_model(spark)
    expected = collections.Counter()
    scores, table, record = (f"{scratch}/{x}" for x in ("scores", "table", "fold"))

    def score(first):
        rows = feed_rows(TEXTS * 3, start_id=first, step=timedelta(hours=5))
        add_file(spark, f"{scratch}/in", rows + rows[:1])
        stream = read_feed_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        run(Q.start_live_scoring(model, stream, scores, f"{scratch}/live", ONCE))
        known = [r for r in rows + rows[:1] if r[6] != "the and this"]
        expected.update((r[0], r[1], r[6]) for r in known)

    def found():
        return collections.Counter((r.msg_id, r.received_at, r.text) for r in K.read_folded(spark, table).collect())

    write = K.write_run
    for start, fails in ((0, "before"), (100, "after"), (200, None)):
        score(start)
        if fails:
            def broken(rows, path, number, fails=fails):
                if fails == "after":
                    write(rows, path, number)
                raise RuntimeError("made-up failure")

            monkeypatch.setattr(K, "write_run", broken)
            with pytest.raises(StreamingQueryException):
                run(K.start_fold(spark, scores, table, record))
            monkeypatch.setattr(K, "write_run", write)
        run(K.start_fold(spark, scores, table, record))
        assert found() == expected
        run(K.start_fold(spark, scores, table, record))
        assert found() == expected
        # Clean-up of the storage, which neither scoring nor later runs notice.
        files = [unquote(urlparse(r.path).path) for r in K.folded_files(spark, record).collect()]
        present = [f for f in files if os.path.exists(f)]
        assert present
        for file in present:
            os.remove(file)
    days = K.read_folded(spark, table)
    assert {(r.day, r.received_at.date()) for r in days.collect()} == {(d, d) for d in {r.received_at.date() for r in days.collect()}}
    assert days.columns == ["day", "scored_at", "msg_id", "received_at", "text", "predicted"]
