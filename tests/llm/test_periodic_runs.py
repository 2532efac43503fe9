"""Periodic runs against a plain search, in one tile and in many."""

import random

import pytest

from chirpline.llm.periodic_runs import collapse_runs


def brute_force(text):
    words = (text or "").split()
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    runs = sorted((start, period, length) for (start, length), period in found.items())
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [(s, n, p) for s, p, n in runs], " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    draw = random.Random(5)
    word = lambda: draw.choice("ab cd é fgh ij k lm no".split())
    for size in (0, 1, 23, 24, 25, 90, 400, 1100):
        yield " ".join(word() for _ in range(size))
        for _ in range(6):
            parts = []
            while len(parts) < size:
                unit = [word() for _ in range(draw.choice((1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 130, 300)))]
                length = int(len(unit) * draw.uniform(0.5, 6))
                parts += [unit[i % len(unit)] for i in range(length)] + [word() for _ in range(draw.randrange(4))]
            yield "  ".join(parts)
    yield "same " * 700
    yield ("a a a b " * 60 + "c ") * 4


@pytest.mark.parametrize("tile, spread_from", [(1 << 16, 1 << 22), (128, 3000)])
def test_equals_a_plain_search(spark, tile, spread_from):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, tile=tile, spread_from=spread_from).collect()}
    expected = {i: brute_force(text) for i, text in rows}
    assert sum(len(runs) for runs, _ in expected.values()) > 50
    assert found == expected


def test_odd_rows(spark):
    schema = "doc_id long, text string, runs int, id string, print int"
    assert collapse_runs(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "x y " * 20, 1, "a", 1), (None, "x " * 30, 1, "b", 2), (1, None, None, None, None), (1, "", 1, "c", 3), (1, "x y " * 20, 1, "d", 4), (1, "x y " * 20, 1, "d", 4)]
    out = collapse_runs(spark.createDataFrame(rows, schema))
    assert out.columns == ["doc_id", "id", "print", "runs", "collapsed"]
    assert sorted((str(r.id), r.collapsed, [tuple(x) for x in r.runs]) for r in out.collect()) == [
        ("None", "", []), ("a", "x y", [(0, 40, 2)]), ("b", "x", [(0, 30, 1)]), ("c", "", []), ("d", "x y", [(0, 40, 2)]), ("d", "x y", [(0, 40, 2)])
    ]
