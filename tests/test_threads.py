"""Conversations against a plain union-find, and the job against its SQL statement."""

import random

import pytest

from chirpline.operators.threads import reply_threads
from chirpline.plans import thread_jobs as J
from tests.compare import assert_same_rows


def union_find(rows):
    root = {}

    def find(i):
        root.setdefault(i, i)
        while root[i] != i:
            i = root[i]
        return i

    for a, b in rows:
        if b is not None and a != b:
            root[find(a)] = find(b)
    groups = {}
    for i in list(root):
        groups.setdefault(find(i), set()).add(i)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("seed", range(3))
def test_equals_union_find(spark, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(10_000), 400)
    rows = [(i, draw.choice(ids[:300] + [20_000, 20_001]) if draw.random() < 0.6 else None) for i in ids]
    chain = list(range(30_000, 30_070))
    rows += list(zip(chain, [*chain[1:], None]))
    loop = draw.sample(range(40_000, 50_000), 37)
    rows += [*zip(loop, [*loop[1:], loop[0]]), (1_000_000, loop[5]), (1_000_001, 1_000_000), (1_000_002, 1_000_002), (1_000_003, None)]
    found = {}
    out = reply_threads(spark.createDataFrame(rows, "msg_id long, reply_to long")).collect()
    for r in out:
        found.setdefault(r.thread, set()).add(r.id)
    assert len(out) == len({r.id for r in out})
    assert {frozenset(g) for g in found.values()} == union_find(rows)


def test_no_answers(spark):
    assert reply_threads(spark.createDataFrame([(1, None)], "msg_id long, reply_to long")).count() == 0


def test_job_matches_sql(spark, sf_dir, duck):
    assert_same_rows(J.thread_sentiment_job(spark, sf_dir), duck, J.THREAD_SENTIMENT_SQL)
