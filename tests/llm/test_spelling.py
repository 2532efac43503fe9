"""Spelling variants against a comparison of all words."""

import collections
import random

from chirpline.llm.spelling import letter_words, spelling_variants


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def brute_force(words, ratio=10):
    counts = {w: n for w, n in collections.Counter(words).items() if len(w) >= 7 and n >= 2}
    letters = sorted(set("".join(counts)))
    near = {w: {v for v in edits(w, letters) if v in counts and v != w} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def test_equals_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    bases = ["".join(draw.choices("abé", k=draw.randrange(7, 12))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    words = []
    for word in bases:
        words += [word] * draw.choice((2, 30, 400))
        for variant in draw.sample(sorted(set(edits(word, "abéz"))), 12):
            words += [variant] * draw.choice((1, 2, 3, 25))
            words += [draw.choice(sorted(set(edits(variant, "abéz"))))] * 2
    draw.shuffle(words)
    expected = brute_force(words)
    assert any(root != form for _, form, root, *_ in expected if form)
    table = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    for group in (100_000, 20):
        rows = spelling_variants(table, group=group).collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_odd_rows(spark):
    schema = "doc_id long, text string, word string, n int"
    assert spelling_variants(letter_words(spark.createDataFrame([], schema))).count() == 0
    docs = spark.createDataFrame([(None, "Harbour, HARBOUR harbours short", None, 1), (1, None, "x", 2), (1, "", "x", 2), (2, "harbours9harbour", None, None)], schema)
    rows = spelling_variants(letter_words(docs)).collect()
    assert sorted(tuple(r) for r in rows) == [("harbour", None, "harbour", 3, 1, None), ("harbours", None, "harbours", 2, 1, None)]
