"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule judged once. The ledger keeps the
measurements and one bit for each rule that a text fails. A policy is a set of
rules, and so a mask: applying another version of it, or asking what a rule
alone costs, needs only the bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpline.llm.hashing import shingle_fingerprints, word_fingerprints

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Each rule's name and the condition under which a text fails it; a text's
#: bit for a rule is the rule's place in this order.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Versions of the filter, by the rules that reject a text.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in three-word windows found twice or more."""
    if len(words) < 4:
        return 0
    _, place, count = np.unique(shingle_fingerprints(words, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), dtype=bool)
    again = count[place] > 1
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = word_fingerprints(text)
    data = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        int(data[_STARTS_CHARACTER & ~_IS_BLANK].sum()),
        int(data[_IS_SYMBOL].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and judge it by every rule.

    Returns one row per row of ``docs``: the identifier under its own name, the
    measures and ``failed``, the bits of the failed rules. A null text counts
    as empty. Other columns of ``docs`` play no part.
    """
    schema = docs.select(F.col(id_col)).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure_text(x.as_py() or b"") for x in batch.column(1)], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.record_batch([batch.column(0), *map(pa.array, rows.T.copy())], names=schema.names)

    measured = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias(f"{id_col}_text")).mapInArrow(measure, schema)
    bits = F.lit(0).cast("long")
    for place, condition in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << place)).otherwise(0))
    return measured.withColumn("failed", bits)


def rejects(policy: Sequence[str], rules: Mapping[str, str] = RULES, failed_col: str = "failed") -> Column:
    """Whether a policy's rules reject a row of the ledger."""
    names = list(rules)
    mask = sum(1 << names.index(name) for name in set(policy))
    return F.col(failed_col).bitwiseAND(F.lit(mask)) != 0


def ablations(ledger: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it rejects.

    The ledger is first counted by its bits, so few rows are left to compare.
    """
    names = list(rules)
    mask = sum(1 << names.index(name) for name in set(policy))
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    bit = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit")) for n in policy)))
    each = counts.select("bits", "n", bit.alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
    )
