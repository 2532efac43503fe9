"""Language identification with one Bloom filter that answers for all languages at once.

Each language is described by the n-grams that are more usual in it than
elsewhere. The filter's slots hold bitmasks, one bit for each language, so a
single look-up tells all languages that contain an n-gram. A text's hits are
counted per language, less those that the filter gives by chance, and the
language with the most decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from chirpline.llm.columns import with_arrow_columns
from chirpline.llm.hashing import mix
from chirpline.llm.sampling import even_sample
from chirpline.llm.storage import saved

UNKNOWN = "und"
_PIECE_BYTES = 1 << 20
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that are no letters end words; all count as one space.
_LOWER[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32


def has_letter(text: bytes | None) -> bool:
    """Whether a text has a letter. Fractions and raised digits are none, though patterns take them for word characters."""
    return any(found[0].isalpha() for found in _LETTER_OR_NUMBER.finditer((text or b"").decode(errors="replace")))


def _grams(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Hashes of a text's n-grams of bytes, in pieces, without those of spaces alone."""
    for at in range(0, len(text), _PIECE_BYTES):
        data = _LOWER[np.frombuffer(text, np.uint8, min(len(text) - at, _PIECE_BYTES + size - 1), at)]
        data = np.concatenate(([32], data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))], [32])).astype(np.uint64)
        grams = np.zeros(max(0, len(data) - size + 1), dtype=np.uint64)
        for k in range(size):
            grams = grams << np.uint64(8) | data[k : k + len(grams)]
        yield grams


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted filter. ``slots`` has a row of bytes per slot, with a bit for each language."""

    languages: tuple[str, ...]
    slots: np.ndarray
    gram: int
    hashes: int = 2

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        mixed = mix(grams)
        for k in range(self.hashes):
            yield (mixed >> np.uint64(32 * k)) & np.uint64(len(self.slots) - 1)

    def add(self, language: int, grams: np.ndarray) -> None:
        for places in self._places(grams):
            self.slots[places.astype(np.int64), language // 8] |= np.uint8(1 << language % 8)

    def chance(self) -> np.ndarray:
        """For each language, how often the filter claims an n-gram that it lacks."""
        return (np.unpackbits(self.slots, axis=1, bitorder="little").mean(axis=0) ** self.hashes)[: len(self.languages)]

    def shares(self, text: bytes, chance: np.ndarray) -> np.ndarray:
        """The share of the text's n-grams that each language contains, corrected for chance."""
        hits, total = np.zeros(self.slots.shape[1] * 8), 0
        for grams in _grams(text, self.gram):
            masks = np.bitwise_and.reduce([self.slots[places.astype(np.int64)] for places in self._places(grams)])
            total += len(masks)
            for byte, column in enumerate(masks.T):
                bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
                hits[8 * byte : 8 * byte + 8] += np.bincount(column, minlength=256) @ bits
        return np.clip((hits[: len(self.languages)] / max(total, 1) - chance) / (1 - chance), 0, 1)


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", gram: int = 4, sample: int = 20_000, grams: int = 20_000, slot_bits: int = 20
) -> LanguageFilter:
    """Learn the filter from labelled texts.

    ``sample`` bounds the different texts that are read, shared evenly among the
    languages, so that rare ones are learned too; fewer are all used. Each language keeps the ``grams`` n-grams (of ``gram``
    bytes) that speak for it most. Rows with a null text or language are no
    examples; without examples the filter knows no language.
    """
    labelled = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null"
    )
    labelled = even_sample(labelled, "lang", F.col("text"), sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(*batch.columns, strict=True):
                own = found.setdefault(lang.as_py(), [])
                own += [np.unique(x) for x in _grams(text.as_py(), gram)]
            for lang, parts in found.items():
                values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    counts = saved(labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    texts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(texts))
    usual = F.col("n") / _lookup(texts)
    by_gram = counts.withColumn("usual", usual).groupBy("gram").agg(F.sum("usual").alias("all"), F.collect_list(F.struct("lang", "usual")).alias("own"))
    weights = by_gram.select("gram", "all", F.inline("own")).withColumn(
        "weight", F.col("usual") - (F.col("all") - F.col("usual")) / max(1, len(languages) - 1)
    )
    table = LanguageFilter(languages, np.zeros((1 << slot_bits, max(1, -(-len(languages) // 8))), dtype=np.uint8), gram)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "gram"))
    top = weights.where("weight > 0").withColumn("rank", rank).where(F.col("rank") <= grams).groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    for row in top.collect():
        table.add(languages.index(row.lang), np.array(row.grams, dtype=np.int64).view(np.uint64))
    return table


def _lookup(values: dict[str, int]) -> Column:
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*pairs)[F.col("lang")] if pairs else F.lit(1)


def identify_languages(docs: DataFrame, languages: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Tell the language of each whole text.

    Returns ``docs`` with ``lang_pred`` and ``score``, the winner's part of all
    languages' corrected shares (0 to 1); columns that are called so already
    are replaced. A text that is null or has no letter is ``und`` with score 0,
    and so are all texts if the filter knows no language. Equal shares go to the
    language that comes first by name; if all are 0, so is the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def identify(texts: pa.Array) -> list[pa.Array]:
        table = shared.value
        chance = table.chance()
        names, scores = [], []
        for value in texts:
            text = value.as_py()
            lettered = table.languages and has_letter(text)
            shares = table.shares(text, chance) if lettered else np.zeros(1)
            best = int(shares.argmax())
            names.append(table.languages[best] if lettered else UNKNOWN)
            scores.append(float(shares[best] / shares.sum()) if shares[best] else 0.0)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return with_arrow_columns(docs, F.col(text_col).cast("binary"), added, identify)
