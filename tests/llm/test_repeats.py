"""Removal of repeated passages against a plain search."""

import random

import pytest

from chirpline.llm.repeats import without_repeats


def brute_force(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        spans = [i for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1])]
        out[doc] = (len(spans), bytes(b for b, g in zip(data, gone) if not g))
    return out


def found(docs, length):
    return {r[0]: (len(r.removed), bytes(r.kept)) for r in without_repeats(docs, length).collect()}


@pytest.mark.parametrize("length", [100, 12])
def test_equals_a_plain_search(spark, length):
    draw = random.Random(length)
    words = ["".join(draw.choices("abcdeéß", k=draw.randrange(1, 9))) for _ in range(300)]
    passages = [" ".join(draw.choices(words, k=draw.randrange(5, 60))) for _ in range(12)]
    rows = []
    for doc in range(150):
        parts = [" ".join(draw.choices(words, k=draw.randrange(0, 80)))]
        for passage in draw.sample(passages, draw.randrange(4)):
            cut = draw.randrange(len(passage))
            parts += [passage[cut:], " ".join(draw.choices(words, k=draw.randrange(30)))]
        rows.append((doc * 7 - 300, "".join(parts)))
    rows += [(5000, None), (5001, ""), (5002, "a" * 350), (5003, "a" * 99), (5004, "ab" * 200), (5005, "x" + "a" * 120)]
    rows += [(5006, rows[3][1]), (-999, rows[3][1]), (5007, "x" * 99 + "y"), (5008, "x" * 99 + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs, length) == brute_force(rows, length)


def test_cuts_long_texts_into_pieces(spark, monkeypatch):
    monkeypatch.setattr("chirpline.llm.repeats.PIECE_BYTES", 50)
    from chirpline.llm import repeats

    text = bytes(random.Random(1).choices(b"ab", k=500))
    spans = [s >> 32 for *_, spans in repeats._stretches(text, 0, 3, 12) for s in spans]
    assert spans[0] == 0 and sorted(spans) == spans and len(set(spans)) == len(spans)


def test_odd_rows(spark):
    schema = "doc_id long, text string, doc int, starts string"
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0
    same = "word " * 9 + "".join(map(chr, range(300, 400)))
    docs = spark.createDataFrame([(1, same, 1, "x"), (1, same, 1, "x"), (None, same, None, None), (2, same, 2, "y")], schema)
    kept = [(r.doc_id, len(r.kept)) for r in without_repeats(docs).collect()]
    size = len(same.encode())
    assert sorted(kept, key=str) == [(1, size), (1, size), (2, 0), (None, size)]


def test_one_identifier_on_different_texts_loses_none(spark):
    draw = random.Random(3)
    one, two, three = ("".join(draw.choices("abcdef ", k=300)) for _ in range(3))
    rows = [(1, one), (5, two), (5, three), (5, three), (7, two + one), (None, one), (9, None), (9, three[:150])]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), carried=("text",)).collect()
    kept = sorted((str(r.doc_id), r.text or "", bytes(r.kept).decode()) for r in found)
    cut = {(7, two + one): "", (9, three[:150]): ""}
    assert kept == sorted((str(i), t or "", cut.get((i, t), t or "")) for i, t in rows)


def test_keeps_characters_whole(spark):
    rows = [(1, "é" * 60 + "a" * 10), (2, "aé" + "é" * 70)]
    for row in without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 15, whole_characters=True).collect():
        bytes(row.kept).decode()
