"""Passages that repeat across documents, by sorting sampled fingerprints.

A suffix array finds repeats by sorting all positions of a text. Prefix
doubling builds it in rounds, each of which sorts pairs of the ranks that the
one before gave. This module keeps the rounds, in which positions drop out once
their prefix occurs nowhere else, but builds no suffix array and no rank pairs:
each round takes fingerprints of longer prefixes from the text anew, and Spark
sorts a sample of them. Three measures keep far fewer rows than bytes:

* A round sorts samples instead of all positions. Of the prefixes within each
  string of the threshold's length, it takes the smallest fingerprint, so equal
  strings have equal samples. One sample stands for a stretch of neighbouring
  positions.
* Each sample is paired with the fingerprint of its whole stretch. Where an
  earlier stretch is equal in full, all of its positions are settled at once.
* Only stretches whose sample occurs elsewhere, in another stretch, go on to
  the next round, with their own bytes and no others.

The last round sorts strings of the full length, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from chirpline.llm.columns import with_arrow_columns
from chirpline.llm.hashing import PIECE_BYTES, Fingerprints, sliding_min
from chirpline.llm.storage import discard, saved

#: What is known of a stretch: nothing yet, that its sample occurs elsewhere,
#: or that all of it occurs earlier.
_UNKNOWN, _OPEN, _REPEATED = 0, 1, 2

#: Stretches that a task sorts at once before the shuffle.
_BATCH_ROWS = 1 << 18

_STRETCH = "rank long, whole long, doc long, span long"
_FOUND = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("repeated", pa.bool_())])


def _packed(docs: DataFrame) -> DataFrame:
    """Compress each text, since texts are what the joins below move."""

    def pack(texts: pa.Array) -> list[pa.Array]:
        compress = zstandard.ZstdCompressor().compress
        return [pa.array([compress(x.as_py() or b"") for x in texts], pa.binary())]

    return with_arrow_columns(docs, F.col("text"), [StructField("text", BinaryType())], pack).withColumnRenamed("text", "data")


def _placed(texts: DataFrame) -> DataFrame:
    """Give each different text a place of its own (``doc``), in the order of ``id``.

    The identifiers themselves serve, unless one of them names several texts.
    """
    content = F.xxhash64("data")
    keys = texts.where("id is not null").select("id", content.alias("content")).distinct()
    if keys.groupBy("id").count().where("count > 1").isEmpty():
        return texts.withColumn("doc", F.col("id"))
    order = keys.repartitionByRange("id", "content").sortWithinPartitions("id", "content")
    places = saved(order.withColumn("doc", F.monotonically_increasing_id()))
    return saved(texts.withColumn("content", content).join(places, ["id", "content"], "left").drop("content"))


def _unpack(data: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data.as_py())


def _stretches(text: bytes, first: int, prefix: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranks, fingerprints and spans of a text's stretches; ``first`` is its place in its document.

    A span holds the start in the upper 32 bits and the number of positions,
    shifted by two bits for what is known, in the lower.
    """
    width = length - prefix + 1
    for at in range(0, len(text) - length + 1, PIECE_BYTES):
        data = np.frombuffer(text, np.uint8, min(len(text) - at, PIECE_BYTES + length - 1), at)
        prints = Fingerprints(data)
        every = prints.of_length(prefix)
        least = sliding_min(every, width)
        begins = np.ones(len(least), dtype=bool)
        begins[1:] = (least[1:] != least[:-1]) | (least[1:] == every[width:])
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(least))
        spans = ((starts + at + first) << 32) | ((stops - starts) << 2)
        yield least[starts].view(np.int64), prints.between(starts, stops + length - 1).view(np.int64), spans


def _combined(rank: np.ndarray, whole: np.ndarray, doc: np.ndarray, span: np.ndarray) -> list[np.ndarray]:
    """Settle within a batch what can be, so that few rows of a common passage meet in one task.

    Of equal stretches, all but the first occur earlier for certain. Of the
    different stretches of a sample, two tell any other task that it is shared;
    the rest are known to be open and go with their own kind.
    """
    order = np.lexsort((span, doc, whole, rank))
    rank, whole, doc, span = rank[order], whole[order], doc[order], span[order]
    first = np.ones(len(rank), dtype=bool)
    first[1:] = (rank[1:] != rank[:-1]) | (whole[1:] != whole[:-1])
    same_place = np.zeros(len(rank), dtype=bool)
    same_place[1:] = ~first[1:] & (doc[1:] == doc[:-1]) & (span[1:] == span[:-1])
    at = np.flatnonzero(first)
    middle = np.zeros(len(at), dtype=bool)
    middle[1:-1] = (rank[at[1:-1]] == rank[at[:-2]]) & (rank[at[1:-1]] == rank[at[2:]])
    middle = at[middle]
    rank[middle] = whole[middle]
    span[middle] |= _OPEN
    later = ~first
    rank[later], whole[later] = doc[later], 0
    span[later] |= _REPEATED
    return [x[~same_place] for x in (rank, whole, doc, span)]


def _ranked(texts: DataFrame, prefix: int, length: int) -> DataFrame:
    """The stretches of all texts (``doc``, ``first``, ``data``) for one round."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            size = 0
            columns = (batch.column(c) for c in ("doc", "first", "data"))
            for doc, first, data in zip(*columns, strict=True):
                for ranks, wholes, spans in _stretches(_unpack(data), first.as_py(), prefix, length):
                    parts.append((ranks, wholes, np.full(len(ranks), doc.as_py()), spans))
                    size += len(ranks)
                    if size > _BATCH_ROWS:
                        yield _batch(parts)
                        parts, size = [], 0
            if parts:
                yield _batch(parts)

    return texts.mapInArrow(rank, _STRETCH)


def _batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = _combined(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    return pa.record_batch([pa.array(x) for x in columns], names=["rank", "whole", "doc", "span"])


def _found(rows: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    start = rows[3] >> 32
    stop = start + ((rows[3] & 0xFFFFFFFF) >> 2)
    return pa.record_batch([pa.array(rows[2]), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(repeated)], schema=_FOUND)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk through sorted stretches and tell repeated from open ones; the others drop out.

    The last first-of-its-kind stretch of a batch waits for the next one, which
    may hold another stretch with the same sample.
    """
    waiting = np.zeros((4, 0), dtype=np.int64)
    for batch in batches:
        rows = np.concatenate([waiting, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        rank, whole, _, span = rows
        first = np.ones(len(rank), dtype=bool)
        first[1:] = (rank[1:] != rank[:-1]) | (whole[1:] != whole[:-1])
        again = np.zeros(len(rank), dtype=bool)
        again[1:] = ~first[1:] & (rows[2:, 1:] == rows[2:, :-1]).all(axis=0)
        at = np.flatnonzero(first)
        shared = rank[at[1:]] == rank[at[:-1]]
        span[at[1:][shared]] |= _OPEN
        span[at[:-1][shared]] |= _OPEN
        repeated = ((span & _REPEATED) > 0) | ~first
        open_ = ~repeated & ((span & _OPEN) > 0)
        waits = np.zeros(len(rank), dtype=bool)
        waits[at[-1]] = not repeated[at[-1]]
        out = (repeated | open_) & ~waits & ~again
        yield _found(rows[:, out], repeated[out])
        waiting = rows[:, at[-1:]].copy()
        if repeated[at[-1]]:  # told already, and alone with its kind
            waiting = np.zeros((4, 0), dtype=np.int64)
    if waiting.shape[1] and waiting[3, 0] & _OPEN:
        yield _found(waiting, np.array([False]))


def _round(texts: DataFrame, prefix: int, length: int) -> DataFrame:
    """Sort the stretches of one round; returns the repeated and the open ones."""
    stretches = _ranked(texts, prefix, length).repartition("rank").sortWithinPartitions("rank", "whole", "doc", "span")
    return saved(stretches.mapInArrow(_settle, "doc long, start int, stop int, repeated boolean"))


def _by_document(places: DataFrame) -> DataFrame:
    """All places of a document in one row; there are fewer than it has bytes."""
    return places.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))


def _merged(starts: pa.Scalar, stops: pa.Scalar, reach: int) -> list[tuple[int, int]]:
    """The spans that the places cover, each stop moved on by ``reach``; touching spans become one."""
    start, stop = (x.values.to_numpy().astype(np.int64) for x in (starts, stops))
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order] + reach)
    cut = np.flatnonzero(start[1:] > stop[:-1])
    return list(zip(start[np.append(0, cut + 1)].tolist(), stop[np.append(cut, len(stop) - 1)].tolist(), strict=True))


def _segments(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Only the bytes around open places, for the next round."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            docs, firsts, data = [], [], []
            columns = (batch.column(c) for c in ("doc", "first", "data", "starts", "stops"))
            for doc, first, packed, starts, stops in zip(*columns, strict=True):
                text, offset = _unpack(packed), first.as_py()
                for start, stop in _merged(starts, stops, 0):
                    start, stop = max(start - offset, 0), stop - offset
                    if start < stop and start + length <= len(text):
                        docs.append(doc.as_py())
                        firsts.append(start + offset)
                        data.append(compress(text[start : stop + length - 1]))
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(firsts, pa.int32()), pa.array(data, pa.binary())], names=["doc", "first", "data"])

    return texts.join(_by_document(places), "doc").select("doc", "first", "data", "starts", "stops").mapInArrow(
        cut, "doc long, first int, data binary"
    )


def _without(texts: DataFrame, places: DataFrame, length: int, whole_characters: bool) -> DataFrame:
    """Cut the repeated places out of the texts."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    same = [field for field in texts.schema if field.name not in ("first", "data")]
    names = [field.name for field in same]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            columns = (batch.column(c) for c in ("data", "starts", "stops"))
            for data, starts, stops in zip(*columns, strict=True):
                text = _unpack(data)
                spans = _merged(starts, stops, length - 1) if starts.is_valid else []
                if whole_characters:
                    spans = [_whole(text, *span) for span in spans]
                spans = [(a, min(b, len(text))) for a, b in spans if a < min(b, len(text))]
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "stop": b} for a, b in spans])
            added = [pa.array(removed, spans_type), pa.array(kept, pa.binary())]
            yield pa.record_batch([*(batch.column(c) for c in names), *added], names=[*names, "removed", "kept"])

    span = StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())])
    schema = StructType([*same, StructField("removed", ArrayType(span)), StructField("kept", BinaryType())])
    return texts.join(_by_document(places), "doc", "left").select(*names, "data", "starts", "stops").mapInArrow(remove, schema)


def _whole(text: bytes, start: int, stop: int) -> tuple[int, int]:
    """Shrink a span so that it splits no character."""
    while start < stop and start < len(text) and text[start] & 0xC0 == 0x80:
        start += 1
    while stop > start and stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop


def without_repeats(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    doc_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller identifier, or before in the
    same one; strings do not run across documents, and are judged on the texts
    as given. Returns one row per row of ``docs``: the identifier under its own
    name, ``removed`` (the removed spans, in bytes), ``kept`` (the other bytes)
    and the columns of ``docs`` that ``carried`` names. With ``whole_characters`` the spans shrink to whole characters, so
    that ``kept`` stays valid text.

    A null text counts as empty. A row without an identifier has no place in
    the order and stays whole. Equal rows are one document, each with the same
    result. Different texts under one identifier are documents of their own, one
    after the other in an order that reruns keep. Other columns of ``docs`` play
    no part.
    """
    others = [F.struct(*carried).alias("carried")] if carried else []
    docs = docs.select(F.col(doc_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), *others)
    texts = _placed(saved(_packed(docs))).withColumn("first", F.lit(0))
    rest, found = texts.where("doc is not null").select("doc", "first", "data"), []
    for prefix in (max(1, length // 4), max(1, length * 7 // 8), length):
        places = _round(rest, prefix, length)
        found.append(places.where("repeated"))
        last, rest = rest, saved(_segments(rest, places.where("not repeated"), length)) if prefix < length else None
        if len(found) > 1:  # the first round reads the texts themselves, which are needed at the end
            discard(last)
    repeated = found[0].union(found[1]).union(found[2])
    cut = _without(texts, repeated, length, whole_characters)
    return cut.select(F.col("id").alias(doc_col), "removed", "kept", *(["carried.*"] if carried else []))
