"""Cleaning steps on hand-worked cases, and laws of the fused cleaning."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirpline.functions import text as T
from chirpline.functions.stopwords import (
    ENGLISH_STOP_WORDS,
    NEGATIONS,
    collect_stop_words,
    default_stop_words,
    parse_stop_list,
)

# Made-up messages for the tests, with the tokens the cleaning must give.
CLEAN_CASES = [
    ("@bob I LOVE this movie!!! #happy", ["love", "movie"]),
    ("https://www.example.com/page great", ["example", "com", "page", "great"]),
    ("see https://t.co/abc123 today", ["see", "https", "abc", "today"]),
    ("HTTP://abc.org news", ["http", "abc", "org", "news"]),
    ("mail bob@site.com today", ["mail", "bob", "com", "today"]),
    ("meet @ noon", ["meet", "noon"]),
    ("fun#tag,more stuff", ["fun", "stuff"]),
    ("café naïve", ["caf"]),
    ("good\nday 2019", ["good", "day"]),
    ("&amp; sunny", ["amp", "sunny"]),
    ("not good", ["good"]),
    ("don't worry", ["worry"]),
    ("didn't like it", ["didn", "like"]),
    ("rain rain RAIN", ["rain", "rain", "rain"]),
    ("the and this", []),
    ("ok go :)", []),
    ("", []),
    ("   ", []),
    (None, []),
]


def _one(spark, col, text):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(col.alias("v")).first()["v"]


def test_clean_token_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEAN_CASES], "text string")
    got = [r["v"] for r in df.select(T.clean_tokens("text").alias("v")).collect()]
    assert got == [want for _, want in CLEAN_CASES]


@pytest.mark.parametrize(
    "step,text,want",
    [
        (T.strip_links, "https://www.example.com/a b", "example.com/a b"),
        (T.strip_links, "HTTP://x", "HTTP://x"),
        (T.strip_links, " https://x", " https://x"),
        (T.strip_links, "www.site.org hi", "site.org hi"),
        (T.strip_mentions, "@bob hi", " hi"),
        (T.strip_mentions, "meet @ noon", "meet noon"),
        (T.strip_mentions, "a@b.com", "a.com"),
        (T.strip_mentions, "  @x  ", ""),
        (T.strip_hashtags, "fun#tag,more stuff", "fun stuff"),
        (T.strip_hashtags, "a #b\tc", "a \tc"),
        (T.strip_punctuation, "Hi, 2 you!", "Hi    you "),
        (T.strip_punctuation, "a\U0001F600b", "a b"),
        (T.squeeze_spaces, ' a  "b"\t\tc ', "a  b  c"),
        (T.squeeze_spaces, "a\tb", "a\tb"),
        (T.lowercase, "ÉCOLE Abc", "école abc"),
        (T.drop_short_words, "ok go home", "home"),
        (T.drop_short_words, "a  b", " "),
    ],
)
def test_single_steps(spark, step, text, want):
    assert _one(spark, step("text"), text) == want


def test_steps_keep_null(spark):
    for step in (T.strip_links, T.strip_mentions, T.strip_hashtags, T.strip_punctuation,
                 T.squeeze_spaces, T.lowercase, T.drop_short_words):
        assert _one(spark, step("text"), None) is None


def test_tokenize_and_stop_words(spark):
    assert _one(spark, T.tokenize("text"), "Hi!  there\tyou\n") == ["hi!", "there", "you"]
    assert _one(spark, T.tokenize("text"), None) == []
    df = spark.createDataFrame([(["Not", "good", "the", "didn", "don"],)], "t array<string>")
    assert df.select(T.remove_stop_words("t").alias("v")).first()["v"] == ["good", "didn"]


def test_variants(spark):
    whole = T.clean_tokens("text", whole_urls=True)
    assert _one(spark, whole, "see https://t.example/abc123 today") == ["see", "today"]
    assert _one(spark, whole, "HTTP://abc.org news") == ["news"]
    keep = T.clean_tokens("text", keep_words=NEGATIONS)
    assert _one(spark, keep, "not good") == ["not", "good"]
    assert _one(spark, keep, "don't worry nor no") == ["worry", "nor"]


def test_default_stop_list_is_sparks(spark):
    words = default_stop_words()
    assert tuple(words) == ENGLISH_STOP_WORDS
    assert len(words) == 181
    assert {"not", "no", "nor", "don", "s", "t"} <= set(words)
    assert "didn" not in words


def test_custom_stop_list_parsing(spark):
    # Made-up stop-list lines, dirty as such files are.
    lines = spark.createDataFrame(
        [(1, "don't"), (2, "-- chat words --"), (3, "très"), (4, "  "), (5, " The\t"),
         (6, "the"), (7, "2")],
        "line_no long, entry string",
    )
    words = collect_stop_words(parse_stop_list(lines))
    assert words == sorted({"don", "t", "chat", "words", "tr", "s", "the", "2"})


def test_nonempty_filter_runs_cleaning_once(spark):
    df = spark.createDataFrame([("a good day",), ("ok",)], "text string")
    kept = T.with_clean_tokens(df, "text", nonempty=True)
    assert [r["clean_tokens"] for r in kept.collect()] == [["good", "day"]]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


PIECES = list("abcXYZ @#!.,'\"\t\n-_:/éü0123") + ["http://", "www.", "love", "the", "not"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=16).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_fused_cleaning_equals_stepwise_chain(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(
        T.clean_tokens("text").alias("fused"), T.stepwise_clean_tokens("text").alias("chain")
    ).collect()
    for r in rows:
        assert r["fused"] == [t for t in r["chain"] if t != ""]
        assert all(re.fullmatch(r"[a-z]{3,}", t) for t in r["fused"])


def test_cleaning_ignores_partitioning(spark, sf_dir):
    from chirpline.sources.tables import feed

    base = feed(spark, sf_dir).select("msg_id", "received_at", "text")
    a = base.select("msg_id", "received_at", T.clean_tokens("text").alias("t"))
    b = base.repartition(13).select("msg_id", "received_at", T.clean_tokens("text").alias("t"))
    def key(r):
        return (r[0], r[1], tuple(r[2]))

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
