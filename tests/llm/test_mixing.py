"""Mixing: targets against a plain loop, positions against the schedule."""

import random
from collections import defaultdict

import pytest

from chirpline.llm.mixing import mix_sources

FLAT = [(0.0, 1.0), (1.0, 1.0)]


def plain_targets(sizes, weights, most):
    targets, total = dict.fromkeys(sizes, 0.0), sum(sizes.values())
    open_ = {s for s in sizes if weights[s]}
    left = total
    while open_ and left > 1e-9:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= most * sizes[s] - 1e-9}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * weights[s]
        left -= sum(targets[s] for s in full or open_)
        open_ = open_ - full if full else set()
    return targets


def test_targets_and_positions(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(40), draw.choice(["a", "a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(9000, "word " * 50, "tiny"), (9001, None, "empty"), (9001, None, "empty")]
    weights = {"a": 1, "b": 5, "c": 2, "d": 0, None: 1, "tiny": 4, "empty": 1}
    knots = {s: [(0.0, 0.5 * w), (0.25, 1.0 * w), (1.0, 7 / 6 * w)] for s, w in weights.items()}
    schedules = spark.createDataFrame(list(knots.items()), "source string, knots array<struct<time: double, weight: double>>")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, schedules).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    targets = plain_targets(sizes, weights, 3)
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=1)
    uses = sorted((u.position, u.words) for r in found if r.source == "b" for u in r.uses)
    early = sum(words for position, words in uses if position <= 0.25)
    assert early / targets["b"] == pytest.approx(0.1875, abs=0.01)  # the schedule's integral up to a quarter
    places = [r.position for r in found if r.position is not None]
    assert places == sorted(places)
    assert {tuple(r) [:6] for r in found} == {tuple(r)[:6] for r in mix_sources(docs.repartition(7), schedules).collect()}


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, part int, weight int"
    schedules = spark.createDataFrame([("a", FLAT)], "source string, knots array<struct<time: double, weight: double>>")
    assert mix_sources(spark.createDataFrame([], schema), schedules).count() == 0
    docs = spark.createDataFrame([(None, "x y", "a", 1, 2), (1, "x", "unnamed", 1, 2), (1, "x " * 100_000, "a", None, None)], schema)
    taken = {r["size"]: r.taken for r in mix_sources(docs, schedules).collect()}
    assert taken[1] == 0 and taken[2] >= 2 and sum(taken.values()) == 100_003
