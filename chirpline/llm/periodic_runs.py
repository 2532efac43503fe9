"""Stretches of a text that repeat themselves over and over, and texts without the repeats.

A run is a stretch of words that has a period (words that many apart are
equal), lasts for several periods and cannot be made longer. Runs are found in
tiles whose size grows with the period:

* A document is cut into overlapping tiles, anew for each octave of periods
  (from ``m`` words to ``2 * m``) that a shorter tile could not hold.
* Within a tile there is a boundary every ``m`` words. Its Z-function tells how
  long the words from the boundary on agree with those a period later. Only
  values of ``m`` and more can belong to a run, and equal fingerprints of ``m``
  words find them for all boundaries and periods of the octave at once; then
  both ends of the agreement are looked up.
* Fragments from neighbouring tiles are shuffled by document and period, and
  those that touch are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chirpline.llm.hashing import mix, word_fingerprints

#: The first octaves share boundaries that are this many words apart.
_FIRST = 8
#: Runs are at least this many words and this many periods long. The distance
#: of the boundaries depends on both.
LEAST_WORDS, LEAST_PERIODS = 24, 3

_TILE = "id string, print long, size long, start long, low int, high int, words binary"
_TILE_COLUMNS = ("id", "print", "size", "start", "low", "high", "words")
_FRAGMENT = "id string, print long, period long, start long, stop long"


def _tiles(size: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """Start, stop and octaves (boundary distances from ``low`` to ``high``) of a document's tiles.

    Neighbours overlap by four boundary distances, which is more than a run
    needs to be found in each of them.
    """
    low, high = _FIRST, _FIRST
    while high * 2 * LEAST_PERIODS <= size and (size <= tile or high * 32 <= tile):
        high *= 2
    while low * LEAST_PERIODS <= size:
        length = max(tile, 16 * high)
        for start in range(0, max(1, size - 4 * high), length - 4 * high):
            yield start, min(size, start + length), low, high
        low = high = high * 2


def _agreement(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from (or before) two places on; ``grams[k]`` has the fingerprints of ``2**k`` words."""
    found = np.zeros(len(left), dtype=np.int64)
    for k in range(len(grams) - 1, -1, -1):
        a, b = (left + found, right + found) if forward else (left - found - (1 << k), right - found - (1 << k))
        inside = (a >= 0) & (b < len(grams[k]))
        same = inside.copy()
        same[inside] = grams[k][a[inside]] == grams[k][b[inside]]
        found += same.astype(np.int64) << k
    return found


def _fragments(words: np.ndarray, low: int, high: int, cut_before: bool, cut_after: bool) -> np.ndarray:
    """Period, start and end of the agreement for the runs of a tile, and for what may go on in the next one."""
    grams = [words]
    while 2 << len(grams) - 1 <= len(words):
        half = 1 << len(grams) - 1
        grams.append(mix(grams[-1][:-half] * np.uint64(0x9E3779B97F4A7C15) + grams[-1][half:]))
    found = [np.zeros((3, 0), dtype=np.int64)]
    width = low
    while width <= high and width.bit_length() <= len(grams):
        own = grams[width.bit_length() - 1]
        bounds = np.arange(0, len(own), width)
        periods = np.arange(1 if width == _FIRST else width, 2 * width)
        later = bounds[:, None] + periods
        row, column = np.nonzero((own[np.minimum(later, len(own) - 1)] == own[bounds][:, None]) & (later < len(own)))
        width *= 2
        if not len(row):
            continue
        at, period = bounds[row], periods[column]
        start = at - _agreement(grams, at, at + period, forward=False)
        stop = at + _agreement(grams, at, at + period, forward=True)
        long = stop - start + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        open_ = (cut_before & (start == 0)) | (cut_after & (stop + period == len(words)))
        found.append(np.unique(np.stack([period, start, stop])[:, long | open_], axis=1))
    return np.concatenate(found, axis=1)


def _cut(batches: Iterator[pa.RecordBatch], tile: int) -> Iterator[tuple]:
    for batch in batches:
        for i, print_, text in zip(*(batch.column(c) for c in ("id", "print", "text")), strict=True):
            words = word_fingerprints(text.as_py() or b"")
            if len(words) >= LEAST_WORDS:
                for start, stop, low, high in _tiles(len(words), tile):
                    yield i.as_py(), print_.as_py(), len(words), start, low, high, words[start:stop]


def _solve(tiles: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows: list[list] = []
    for i, print_, size, start, low, high, words in tiles:
        found = _fragments(words, low, high, start > 0, start + len(words) < size)
        rows += [(i, print_, p, start + a, start + b) for p, a, b in found.T.tolist()]
        if len(rows) > 20_000:
            yield _rows(rows, _FRAGMENT)
            rows = []
    if rows:
        yield _rows(rows, _FRAGMENT)


def _rows(rows: list, schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.record_batch([pa.array(x, kinds[kind]) for x, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], names=[name for name, _ in fields])


def _all_fragments(texts: DataFrame, tile: int, spread_from: int) -> DataFrame:
    """Fragments of all documents; the tiles of very long ones go to different tasks."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _solve(_cut(batches, tile))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_rows([(*row[:-1], row[-1].tobytes())], _TILE) for row in _cut(batches, tile))

    def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row[c] for c in _TILE_COLUMNS) for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        return _solve((*row[:-1], np.frombuffer(row[-1], dtype=np.uint64)) for row in rows)

    long = F.octet_length("text") >= spread_from
    spread = texts.where(long).mapInArrow(cut, _TILE).repartition("id", "print", "start", "low")
    return texts.where(~long).mapInArrow(solve, _FRAGMENT).union(spread.mapInArrow(solve_tiles, _FRAGMENT))


def _stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs, in one row for each document that has any.

    A run also agrees with itself at multiples of its period; the least one counts.
    """
    order = Window.partitionBy("id", "print", "period").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = fragments.distinct().withColumn("gap", (F.col("start") > before).cast("int")).withColumn("part", F.coalesce(F.sum("gap").over(order), F.lit(0)))
    whole = joined.groupBy("id", "print", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = whole.withColumn("length", F.col("stop") - F.col("start") + F.col("period")).where(
        (F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period"))
    )
    least = runs.groupBy("id", "print", "start", "length").agg(F.min("period").alias("period"))
    listed = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    return least.groupBy("id", "print").agg(F.transform(listed, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))


def _collapsed(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            words = (text.as_py() or b"").split()
            kept = np.ones(len(words), dtype=bool)
            for run in runs.as_py() or ():
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            texts.append(b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]).decode())
        yield pa.record_batch([*(batch.column(f"own_{c}") for c in names), batch.column("runs"), pa.array(texts, pa.string())], names=[*names, "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile: int = 1 << 16, spread_from: int = 1 << 22) -> DataFrame:
    """Find the periodic runs of each text, and keep only the first period of each.

    Words are runs of characters other than space and the controls 0x09 to
    0x0D. A run is a stretch of at least 24 words and three times its smallest
    period that no neighbouring word extends. Returns the columns of ``docs``
    except the text, and ``runs`` (``start`` in words from 0, ``length`` and
    ``period``, by start, then period; empty without runs) and ``collapsed``,
    the kept words joined by single spaces. Columns that are called so already
    are replaced.

    A null or empty text has no runs and collapses to an empty one. Identifiers
    may be null or occur again: rows are told apart by their texts as well.
    ``tile`` words are searched at once, more for periods that need it; texts
    of ``spread_from`` bytes or more are searched by several tasks.
    """
    names = [c for c in docs.columns if c not in (text_col, "runs", "collapsed")]
    own = [F.col(f"`{c}`").alias(f"own_{c}") for c in names]
    key: list[Column] = [F.col(id_col).cast("string").alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).cast("binary").alias("text")]
    texts = docs.select(*key, *own)
    runs = _stitched(_all_fragments(texts.select("id", "print", "text"), tile, spread_from)).select(F.col("id").alias("run_id"), F.col("print").alias("run_print"), "runs")
    joined = texts.join(runs, F.col("id").eqNullSafe(F.col("run_id")) & (F.col("print") == F.col("run_print")), "left").withColumn(
        "runs", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType))
    )
    schema = StructType([*(docs.schema[c] for c in names), StructField("runs", runs.schema["runs"].dataType), StructField("collapsed", StringType())])
    return joined.select(*(f"`own_{c}`" for c in names), "text", "runs").mapInArrow(lambda batches: _collapsed(batches, names), schema)
