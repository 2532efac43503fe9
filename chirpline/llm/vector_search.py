"""Exact search for the largest inner products, with vectors bucketed by length.

Vectors are sorted by length and cut into buckets. A query's score so far,
over its own length and that of a bucket's longest vector, is the least cosine
that still matters there. Above 1 the bucket is skipped. A high one confines
the coordinates of possible vectors, so a few strong coordinates of the query
rule out most of them; a low one only rules out short vectors. What is left is
multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpline.llm.storage import saved

_BUCKET = "ids binary, lengths binary, vectors binary, kind string, dim int, longest double"
#: From this cosine on, coordinates rule out more than lengths do.
_BY_COORDINATES = 0.5
_COORDINATES = 3
#: Up to so many buckets give each query its first score to beat.
_FIRST = 16


def _narrow(rows: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them."""
    low, high = rows.min(initial=0), rows.max(initial=0)
    return rows.astype(next(t for t in ("i1", "i2", "i4", "i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def _buckets(vectors: DataFrame, size: int) -> DataFrame:
    """Pack vectors of one dimension and similar length, longest first, into rows; copies count once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            cuts = [0, *(np.flatnonzero(dims[1:] != dims[:-1]) + 1), len(dims)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(start, stop - start)
                ids, lengths = part.column("id").to_numpy(), np.sqrt(part.column("squares").to_numpy())
                rows = part.column("vector").flatten().to_numpy().reshape(len(ids), dims[start])
                new = np.ones(len(ids), dtype=bool)
                new[1:] = (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1]).any(axis=1)
                new[0] = last is None or last[0] != ids[0] or not np.array_equal(last[1], rows[0])
                last = ids[-1], rows[-1]
                ids, lengths, rows = ids[new], lengths[new], rows[new]
                for at in range(0, len(ids), size):
                    block = _narrow(rows[at : at + size])
                    columns = [pa.array([x.tobytes()], pa.binary()) for x in (ids[at : at + size], lengths[at : at + size], block)]
                    columns += [pa.array([block.dtype.str]), pa.array([dims[start]], pa.int32()), pa.array([lengths[at]])]
                    yield pa.record_batch(columns, names=["ids", "lengths", "vectors", "kind", "dim", "longest"])

    order = ("dim", F.desc("squares"), "id")
    return saved(vectors.repartitionByRange(*order).sortWithinPartitions(*order, "vector").mapInArrow(pack, _BUCKET))


def _longest(buckets: DataFrame, size: int) -> DataFrame:
    """One row per dimension with its longest vectors: ``size`` or more, where its ``_FIRST`` longest buckets hold as many."""
    order = Window.partitionBy("dim").orderBy(F.desc("longest"), "ids")
    before = F.sum(F.octet_length("ids") / 8).over(order.rowsBetween(Window.unboundedPreceding, -1))
    top = buckets.withColumn("place", F.row_number().over(order)).where(F.col("place") <= _FIRST).withColumn("before", before)
    part = F.struct("place", "longest", "ids", "lengths", "vectors", "kind")
    return top.where(F.coalesce("before", F.lit(0)) < size).groupBy("dim").agg(F.sort_array(F.collect_list(part)).alias("parts"))


def _joined(parts: list[dict]) -> dict:
    """One bucket out of several, longest first."""
    vectors = np.concatenate([np.frombuffer(part["vectors"], part["kind"]) for part in parts])
    return {
        "longest": parts[0]["longest"],
        **{name: b"".join(part[name] for part in parts) for name in ("ids", "lengths")},
        "vectors": vectors.tobytes(),
        "kind": vectors.dtype.str,
    }


def _grid(buckets: int, blocks: int, tasks: int) -> tuple[int, int]:
    """Into how many groups to deal buckets and blocks of queries, a quarter as large.

    About ``tasks`` pairs of groups arise, with the fewest bytes in copies.
    """
    groups = max(1, min(blocks, round(math.sqrt(tasks * blocks / (4 * max(1, buckets))))))
    return max(1, min(buckets, math.ceil(tasks / groups))), groups


def _products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Exact integer inner products; floats hold them as long as the bound is below 2**53."""
    if bound < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _may_reach(query: np.ndarray, length: float, vectors: np.ndarray, lengths: np.ndarray, cosine: float) -> np.ndarray:
    """Which vectors can have the cosine, by the query's strongest coordinates."""
    unit = query / length
    possible = np.ones(len(vectors), dtype=bool)
    for k in np.argsort(-np.abs(unit))[:_COORDINATES]:
        spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[k] ** 2)))
        low, high = unit[k] * cosine - spread - 1e-9, unit[k] * cosine + spread + 1e-9
        # A vector with a higher cosine may lie beyond the edge on the query's own side.
        low, high = (low, 1.0 + 1e-9) if unit[k] > 0 else (-1.0 - 1e-9, high)
        own = vectors[:, k]
        possible &= (own >= low * lengths) & (own <= high * lengths)
    return possible


def _best(k: int, row: dict, floors: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of up to ``k`` results for each query in one bucket."""
    ids, queries = (np.frombuffer(row[x], np.int64) for x in ("ids", "q_ids"))
    lengths, q_lengths = (np.frombuffer(row[x], np.float64) for x in ("lengths", "q_lengths"))
    vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), row["dim"])
    asked = np.frombuffer(row["q_vectors"], row["q_kind"]).reshape(len(queries), row["dim"])
    bound = float(lengths.max() * q_lengths.max())
    if floors is None:
        floors = np.full(len(queries), -(2**63), dtype=np.int64)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = np.where(floors > 0, floors / (q_lengths * row["longest"]), -1.0)
    found: list[tuple[np.ndarray, ...]] = []

    def keep(which: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(ids[columns] == queries[which][:, None], -(2**63), scores)
        least = floors[which]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        at, column = np.nonzero((scores >= least[:, None]) & (ids[columns] != queries[which][:, None]))
        score, vector = scores[at, column], ids[columns][column]
        order = np.lexsort((vector, ~score, at))
        at, vector, score = at[order], vector[order], score[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        found.append((queries[which][at[place < k]], vector[place < k], score[place < k]))

    by_length = np.flatnonzero(cosines < _BY_COORDINATES)
    if len(by_length):
        needed = np.where(floors[by_length] > 0, cosines[by_length] * row["longest"], 0.0).min()
        columns = np.flatnonzero(lengths >= needed * (1 - 1e-12))
        keep(by_length, columns, _products(asked[by_length], vectors[columns], bound))
    for i in np.flatnonzero((cosines >= _BY_COORDINATES) & (cosines <= 1 + 1e-9)):
        columns = np.flatnonzero(_may_reach(asked[i], q_lengths[i], vectors, lengths, min(1.0, cosines[i])))
        if len(columns):
            keep(np.array([i]), columns, _products(asked[i : i + 1], vectors[columns], bound))
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 20, bucket: int = 4096) -> DataFrame:
    """Find the ``k`` vectors with the largest inner products for each query.

    Both tables have ``id`` (long) and ``vector`` (array of long). Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller
    id, and a query is not its own result. Null ids and vectors, and vectors
    with a null in them, take no part. Only vectors of one length are
    compared. Products beyond the range of a long are cut to it.

    Equal rows count once. Different vectors under one id are results of their
    own; as queries, they ask together for the ``k`` best of their results.

    Every query meets every bucket, both packed into blocks; a first pass over
    the longest vectors gives each query a score to beat. Buckets and blocks
    are dealt into groups, and each pair of groups meets in one of about as
    many tasks as the session has shuffle partitions, so that the work spreads
    although most vectors have one dimension. The copies this takes go from
    task to task and never through the driver.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    packed = [
        _buckets(df.where(usable).select("id", "vector", F.size("vector").alias("dim"), squares.alias("squares")), size)
        for df, size in ((vectors, bucket), (queries, bucket // 4))
    ]
    buckets, asked = packed[0], packed[1].select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "lengths", "vectors", "kind", "dim")))
    longest = saved(_longest(buckets, bucket))

    def first_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query, _, score = _best(k, row | _joined(row["parts"]), None)
                order = np.lexsort((score, query))
                query, score = query[order], score[order]
                own = np.frombuffer(row["q_ids"], np.int64)
                start, stop = np.searchsorted(query, own), np.searchsorted(query, own, "right")
                floors = np.full(len(own), -(2**63), dtype=np.int64)
                full = stop - start >= k
                floors[full] = score[start[full]]
                columns = [row["q_ids"], row["q_lengths"], row["q_vectors"], floors.tobytes()]
                columns = [*(pa.array([x], pa.binary()) for x in columns), pa.array([row["q_kind"]]), pa.array([row["dim"]], pa.int32())]
                yield pa.record_batch(columns, names=["q_ids", "q_lengths", "q_vectors", "floors", "q_kind", "q_dim"])

    asked = saved(
        asked.join(longest, F.col("q_dim") == F.col("dim")).drop("q_dim").mapInArrow(
            first_floors, "q_ids binary, q_lengths binary, q_vectors binary, floors binary, q_kind string, q_dim int"
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = _best(k, row, np.frombuffer(row["floors"], np.int64))
                yield pa.record_batch([pa.array(x) for x in found], names=["query_id", "id", "score"])

    # One row for each block of queries and bucket.
    deals, groups = _grid(buckets.count(), asked.count(), int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def dealt(blocks: DataFrame, ids: str, own: str, n: int, other: str, copies: int) -> DataFrame:
        places = F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))
        return blocks.withColumn(own, F.pmod(F.xxhash64(ids), F.lit(n))).withColumn(other, F.explode(places))

    left = dealt(buckets, "ids", "deal", deals, "group", groups)
    right = dealt(asked, "q_ids", "q_group", groups, "q_deal", deals)
    # Files do not tell how large the copies are, so Spark might broadcast them.
    met = (F.col("q_dim") == F.col("dim")) & (F.col("q_deal") == F.col("deal")) & (F.col("q_group") == F.col("group"))
    pairs = left.hint("merge").join(right, met).drop("q_dim", "deal", "q_deal", "group", "q_group")
    results = pairs.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
