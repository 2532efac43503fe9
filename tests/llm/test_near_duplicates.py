"""Near duplicates against a comparison of all pairs."""

import os
import random

import pytest

from chirpline.llm import near_duplicates as operator
from chirpline.llm.near_duplicates import MinHash, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    words = (text or "").translate(LOWER).encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = component[a], component[b]
                low = min(old, new)
                component = {i: low if c in (old, new) else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def found(docs, rule):
    return {r[0]: tuple(r[1:]) for r in near_duplicates(docs, rule).collect()}


@pytest.mark.parametrize("block", [512, 8])
def test_equals_a_comparison_of_all_pairs(spark, block):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(6):
        text = draw.choices(words, k=60)
        for copy in range(15):
            for _ in range(draw.randrange(3)):
                text = text.copy()
                text[draw.randrange(len(text))] = draw.choice(words).upper()
            rows.append((100 * copy + base, " ".join(text)))
    rows += [(9000, None), (9001, ""), (9002, " \n\t"), (9003, "one"), (9004, "ONE "), (9005, "one two"), (9006, "é É")]
    rows += [(9007, rows[0][1].replace(" ", "\n")), (9008, "long " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rule = MinHash(shingle=3, percent=85, block=block)
    assert found(docs, rule) == brute_force(rows, 3, 85)


def test_boilerplate_moves_no_texts(spark, monkeypatch):
    """Texts that share half of their words meet in many buckets, but hardly any reaches the comparison of full sets."""
    draw = random.Random(9)
    shared = " ".join(f"b{i}" for i in range(130))
    rows = [(i, shared + " " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(60))) for i in range(1500)]
    rows.append((5000, rows[7][1] + " end"))
    moved, confirm = [], operator._confirmed_links
    monkeypatch.setattr(operator, "_confirmed_links", lambda rule, docs, sets, groups: (moved.append(groups.count()), confirm(rule, docs, sets, groups))[1])
    result = found(spark.createDataFrame(rows, "doc_id long, text string"), MinHash(block=32))
    assert {i: r[1] for i, r in result.items()} == {i: i for i, _ in rows} | {5000: 7}
    assert 2 <= moved[0] < 75


def test_equals_all_pairs_on_odd_tables(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(docs, MinHash()) == brute_force(rows, 5, 80)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, component string, node int, doc int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "a b", "x", 1, 2), (2, "a b", None, 1, 2), (None, "a b", None, 3, 4)], schema)
    assert sorted(near_duplicates(docs).collect(), key=str) == [(1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False)]
