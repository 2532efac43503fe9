"""Streaming queries on small made-up feeds: results equal batch, across restarts."""

from __future__ import annotations

import collections
import glob
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chirpline.operators import models as M
from chirpline.sources.csv import read_csv
from chirpline.sources.tables import FEED_SCHEMA
from chirpline.streaming import queries as Q
from chirpline.streaming.sources import read_feed_stream, read_line_stream

ONCE = {"availableNow": True}
T0 = datetime(2026, 3, 5, 12, 0, 0)


def feed_rows(texts, start_id=1, start=T0, step=timedelta(seconds=10)):
    return [
        (start_id + i, start + i * step, start + i * step, 7, "en", None, t)
        for i, t in enumerate(texts)
    ]


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def separable_model(spark):
    # Made-up training corpus: odd ids positive, even ids negative.
    rows = [(i, float(i % 2), "love great happy movie" if i % 2 else "hate awful angry movie")
            for i in range(200)]
    model, _ = M.fit_text_model(spark.createDataFrame(rows, "id long, class double, text string"),
                                "naive_bayes")
    return model


FILE_1 = ["love love movie", "hate movie", "the and this"]
FILE_2 = ["great movie", "hate rain"]


def test_top_words_across_restart(spark, scratch):
    src = f"{scratch}/in"
    add_file(spark, src, feed_rows(FILE_1))
    stream = read_feed_stream(spark, src, max_files_per_trigger=1)
    run(Q.start_top_words(spark, stream, f"{scratch}/ckpt", "topTest", k=3,
                          snapshot_path=f"{scratch}/snap", trigger=ONCE))
    first = [tuple(r) for r in spark.sql("SELECT rank, word, count FROM topTest").collect()]
    assert first == [(1, "love", 2), (2, "movie", 2), (3, "hate", 1)]
    add_file(spark, src, feed_rows(FILE_2, start_id=10, start=T0 + timedelta(minutes=5)))
    stream = read_feed_stream(spark, src, max_files_per_trigger=1)
    run(Q.start_top_words(spark, stream, f"{scratch}/ckpt", "topTest", k=3,
                          snapshot_path=f"{scratch}/snap", trigger=ONCE))
    second = [tuple(r) for r in spark.sql("SELECT rank, word, count FROM topTest").collect()]
    assert second == [(1, "movie", 3), (2, "hate", 2), (3, "love", 2)]
    files = [f for f in glob.glob(f"{scratch}/snap/*") if not os.path.basename(f).startswith(".")]
    assert len(files) == 1
    snap = read_csv(spark, f"{scratch}/snap", "word string, count bigint", header=False)
    assert [tuple(r) for r in snap.collect()] == [("movie", 3), ("hate", 2), ("love", 2)]


def test_scoring_one_row_per_message_and_resume(spark, scratch):
    model = separable_model(spark)
    src = f"{scratch}/in"
    add_file(spark, src, feed_rows(FILE_1))
    for i, texts in enumerate((None, FILE_2)):
        if texts:
            add_file(spark, src, feed_rows(texts, start_id=10, start=T0 + timedelta(minutes=5)))
        stream = read_feed_stream(spark, src, max_files_per_trigger=1)
        run(Q.start_live_scoring(model, stream, f"{scratch}/out", f"{scratch}/ckpt", ONCE))
    schema = ("scored_at timestamp, msg_id bigint, received_at timestamp, text string, "
              "predicted double")
    out = read_csv(spark, f"{scratch}/out", schema, header=False)
    rows = {r["text"]: r["predicted"] for r in out.collect()}
    assert out.count() == 4
    assert set(rows) == {"love love movie", "hate movie", "great movie", "hate rain"}
    batch = M.score(model, spark.createDataFrame([(t,) for t in rows], "text string"))
    assert {r["text"]: r["predicted"] for r in batch.collect()} == rows


def test_word_counts_and_line_stream_resume(spark, scratch):
    src = f"{scratch}/in"
    add_file(spark, src, feed_rows(FILE_1))
    stream = read_feed_stream(spark, src, max_files_per_trigger=1)
    run(Q.start_word_counts(stream, f"{scratch}/table", f"{scratch}/ckpt", ONCE))
    add_file(spark, src, feed_rows(FILE_2, start_id=10))
    stream = read_feed_stream(spark, src, max_files_per_trigger=1)
    run(Q.start_word_counts(stream, f"{scratch}/table", f"{scratch}/ckpt", ONCE))
    got = {r["word"]: r["count"] for r in Q.read_word_counts(spark, f"{scratch}/table").collect()}
    assert got == {"love": 2, "movie": 3, "hate": 2, "great": 1, "rain": 1}

    lines_dir = f"{scratch}/lines"
    # Made-up lines, blank and non-ASCII ones included.
    spark.createDataFrame([("one",), ("",), ("  ",)], "value string").coalesce(1).write.text(
        lines_dir)
    run(Q.start_parquet_sink(read_line_stream(spark, lines_dir), f"{scratch}/lout",
                             f"{scratch}/lckpt", ONCE))
    spark.createDataFrame([("ζωή 😂",)], "value string").coalesce(1).write.mode("append").text(
        lines_dir)
    run(Q.start_parquet_sink(read_line_stream(spark, lines_dir), f"{scratch}/lout",
                             f"{scratch}/lckpt", ONCE))
    got_lines = sorted(r["value"] for r in spark.read.parquet(f"{scratch}/lout").collect())
    assert got_lines == sorted(["one", "", "  ", "ζωή 😂"])


def test_csv_sink_keeps_odd_texts(spark, scratch):
    # Made-up texts with commas, quotes, tabs and line breaks.
    texts = ['say "hi", love', "tab\there movie", "two\nlines great", "ok it is"]
    src = f"{scratch}/in"
    add_file(spark, src, feed_rows(texts))
    stream = read_feed_stream(spark, src)
    run(Q.start_csv_sink(Q.cleaned_rows(stream), f"{scratch}/out", f"{scratch}/ckpt", ONCE))
    out = read_csv(spark, f"{scratch}/out",
                   "received_at timestamp, msg_id bigint, text string, tokens string",
                   header=False)
    got = {r["text"]: r["tokens"] for r in out.collect()}
    assert got == {'say "hi", love': "say,love", "tab\there movie": "tab,movie",
                   "two\nlines great": "two,lines,great"}
    stamps = {r["msg_id"]: r["received_at"] for r in out.collect()}
    assert stamps[1] == T0


def test_dedup_keeps_first_delivery(spark, scratch):
    src = f"{scratch}/in"
    first = feed_rows(["love movie", "hate rain"])
    add_file(spark, src, first)
    again = [(1, T0 + timedelta(seconds=40), T0, 7, "en", None, "love movie")]
    add_file(spark, src, again)
    stream = read_feed_stream(spark, src, max_files_per_trigger=1)
    run(Q.start_first_deliveries(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE))
    got = {r["msg_id"]: r["received_at"] for r in Q.read_first_deliveries(spark, f"{scratch}/out").collect()}
    assert got == {1: T0, 2: T0 + timedelta(seconds=10)}


def test_first_delivery_whatever_the_batches(spark, scratch):
    hours = timedelta(hours=1)
    rows = [(1, T0 + h * hours, T0, 7, "en", None, "love movie") for h in (0, 1, 23, 30)]
    batches = [spark.createDataFrame(part, FEED_SCHEMA) for part in ([rows[1], rows[0]], [rows[2]], [rows[3]])]
    for epoch in (0, 1, 1, 2, 2):
        Q.write_first_deliveries(batches[epoch], scratch, epoch)
    got = sorted(r["received_at"] for r in Q.read_first_deliveries(spark, scratch).collect())
    assert got == [T0, T0 + 30 * hours]


def test_upsert_merges_and_replay_changes_nothing(spark, scratch):
    model = separable_model(spark)
    table = f"{scratch}/table"
    b0 = spark.createDataFrame(feed_rows(["love movie", "hate rain"]), FEED_SCHEMA)
    b1 = spark.createDataFrame(
        [(1, T0 + timedelta(minutes=2), T0, 7, "en", None, "love movie")], FEED_SCHEMA)
    Q.merge_scores_batch(model, b0, table, 0)
    Q.merge_scores_batch(model, b1, table, 1)
    before = sorted(tuple(r) for r in Q.read_upserted_scores(spark, table).collect())
    Q.merge_scores_batch(model, b1, table, 1)
    after = sorted(tuple(r) for r in Q.read_upserted_scores(spark, table).collect())
    assert before == after
    by_id = {r[0]: r for r in after}
    assert by_id[1][1] == T0 and by_id[1][2] == T0 + timedelta(minutes=2) and by_id[1][3] == 2
    assert by_id[2][3] == 1


def test_join_scores_within_bound(spark, scratch):
    model = separable_model(spark)
    src = f"{scratch}/in"
    copy = (1, T0, T0, 7, "en", None, "love movie")
    late = (1, T0 + timedelta(seconds=30), T0, 7, "en", None, "love movie")
    far = (2, T0, T0, 7, "en", None, "hate rain")
    far_again = (2, T0 + timedelta(minutes=20), T0, 7, "en", None, "hate rain")
    add_file(spark, src, [copy, copy, late, far, far_again])
    messages = read_feed_stream(spark, src)
    scores = Q.score_stream(model, read_feed_stream(spark, src))
    run(Q.start_parquet_sink(Q.join_scores(messages, scores), f"{scratch}/out",
                             f"{scratch}/ckpt", ONCE))
    got = collections.Counter(
        (r["msg_id"], r["received_at"], r["scored_at"])
        for r in spark.read.parquet(f"{scratch}/out").collect()
    )
    t30 = T0 + timedelta(seconds=30)
    t20m = T0 + timedelta(minutes=20)
    assert got == collections.Counter({
        (1, T0, T0): 4, (1, T0, t30): 2, (1, t30, t30): 1, (2, T0, T0): 1, (2, t20m, t20m): 1,
    })


def test_hourly_top_words_counts_late_rows(spark, scratch):
    src = f"{scratch}/in"
    add_file(spark, src, [(1, T0, T0, 7, "en", None, "love movie")])
    late = [(2, T0 + timedelta(hours=30), T0 + timedelta(hours=30), 7, "en", None, "rain"),
            (3, T0 + timedelta(hours=31), T0 + timedelta(minutes=5), 7, "en", None, "love")]
    add_file(spark, src, late)
    stream = read_feed_stream(spark, src, max_files_per_trigger=1)
    run(Q.start_hourly_top_words(stream, f"{scratch}/table", f"{scratch}/ckpt", trigger=ONCE))
    got = {(r["window_start"], r["word"]): r["count"]
           for r in Q.read_hourly_top_words(spark, f"{scratch}/table").collect()}
    assert got[(T0, "love")] == 2
    assert got[(T0, "movie")] == 1
    assert got[(T0 + timedelta(hours=30), "rain")] == 1


def test_stamped_rows_share_a_batch_time(spark, scratch):
    src = f"{scratch}/in"
    add_file(spark, src, feed_rows(FILE_1))
    stream = read_feed_stream(spark, src)
    run(Q.start_parquet_sink(Q.stamped(stream.select("msg_id")), f"{scratch}/out",
                             f"{scratch}/ckpt", ONCE))
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 3
    assert out.select(F.countDistinct("stamped_at")).first()[0] == 1


def test_live_job_stops_when_one_query_fails(spark, scratch):
    import pytest

    src = f"{scratch}/in"
    add_file(spark, src, feed_rows(FILE_1))
    healthy = Q.start_parquet_sink(read_feed_stream(spark, src).select("msg_id"),
                                   f"{scratch}/out", f"{scratch}/ckpt",
                                   {"processingTime": "1 second"})

    def broken(df, epoch):
        raise RuntimeError("made-up failure for the test")

    failing = (read_feed_stream(spark, src).writeStream
               .option("checkpointLocation", f"{scratch}/ckpt2")
               .foreachBatch(broken).start())
    with pytest.raises(Exception):
        Q.await_live_job(spark, [healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_live_job_ends_when_either_query_ends(spark, scratch):
    src = f"{scratch}/in"
    add_file(spark, src, feed_rows(FILE_1))
    a = Q.start_parquet_sink(read_feed_stream(spark, src).select("msg_id"), f"{scratch}/a",
                             f"{scratch}/ca", {"processingTime": "1 second"})
    b = Q.start_parquet_sink(read_feed_stream(spark, src).select("msg_id"), f"{scratch}/b",
                             f"{scratch}/cb", {"availableNow": True})
    Q.await_live_job(spark, [a, b])
    assert not a.isActive and not b.isActive


def test_compaction_keeps_merge_on_read_results(spark, scratch):
    model = separable_model(spark)
    table = f"{scratch}/table"
    batches = [
        feed_rows(["love movie", "hate rain"]),
        [(1, T0 + timedelta(minutes=2), T0, 7, "en", None, "love movie")],
        [(3, T0 + timedelta(minutes=3), T0, 7, "en", None, "great day"),
         (1, T0 + timedelta(minutes=4), T0, 7, "en", None, "love movie")],
    ]
    for epoch, rows in enumerate(batches[:2]):
        Q.merge_scores_batch(model, spark.createDataFrame(rows, FEED_SCHEMA), table, epoch)
    Q.compact(spark, table, Q.read_upserted_scores, f"{scratch}/base")
    Q.merge_scores_batch(model, spark.createDataFrame(batches[2], FEED_SCHEMA), table, 2)
    full = sorted(tuple(r) for r in Q.read_upserted_scores(spark, table).collect())
    based = sorted(tuple(r) for r in Q.read_upserted_scores(spark, table,
                                                            base=f"{scratch}/base").collect())
    assert full == based
    assert {r[0]: r[3] for r in full} == {1: 3, 2: 1, 3: 1}


def test_carriage_returns_survive_headerless_csv(spark, scratch):
    from chirpline.sources.csv import read_csv, write_csv

    texts = ["tail\r", "a\rb", "pair\r\nof\nlines", "\r", "plain, \"quoted\""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").coalesce(1)
    for header in (False, True):
        write_csv(rows, f"{scratch}/{header}", header=header)
        back = read_csv(spark, f"{scratch}/{header}", rows.schema, header=header)
        assert [r.text for r in back.orderBy("id").collect()] == texts


def test_live_job_watches_only_its_own_queries(spark):
    def stream(name):
        rates = spark.readStream.format("rate").load()
        return rates.writeStream.format("memory").queryName(name).start()

    ended, running, other = stream("ended"), stream("running"), stream("other")
    try:
        ended.stop()
        Q.await_live_job(spark, [ended, running])
        assert not running.isActive and other.isActive
    finally:
        for query in (ended, running, other):
            query.stop()
