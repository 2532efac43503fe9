"""The rule ledger against plain counting."""

import re
from collections import Counter

from chirpline.llm.quality_rules import MEASURES, POLICIES, RULES, ablations, rejects, rule_ledger


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_policies_and_ablations(spark):
    texts = [None, "", " \n\n\t", "a b c", "a a a a", "a a a", "é ß ü\x1cx\x85 y", "one two three one two three four", "x\nx\ny\n x\nx ",
             "#$ a|b <p> & **", "word " * 60, " ".join(f"word{i}" for i in range(60)), "line of words\n" * 30, "🙂 " * 70, "a" * 3000 + " b" * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", None)], "doc_id long, text string, n_words string")
    ledger = rule_ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        assert tuple(rows[i][m] for m in MEASURES) == plain(text), text
    gone = {r.doc_id for r in ledger.where(rejects(POLICIES["v1"])).collect()}
    assert 11 not in gone and {0, 1, 3, 10, 12} <= gone
    names = list(RULES)
    for row in ablations(ledger, POLICIES["v1"]).collect():
        bit = 1 << names.index(row.rule)
        assert row.failed == sum(r.failed & bit > 0 for r in rows.values())
        assert row.failed_alone == sum(r.failed == bit for r in rows.values())
    assert rule_ledger(docs.limit(0)).count() == 0
