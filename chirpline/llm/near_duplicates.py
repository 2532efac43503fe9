"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles gets a few hundred minima under random
hash functions. Of these only the low bits are kept, packed into machine words
and stored as the set's signature. Sets that agree in all minima of a band meet
in a bucket, where only signatures are compared: counting equal bits, less those
that agree by chance, estimates the similarity of two sets. Texts move only for
groups of sets whose estimates come near the threshold, to be confirmed on the
full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpline.llm.graph import components
from chirpline.llm.hashing import mix, shingle_fingerprints, word_fingerprints
from chirpline.llm.storage import discard, saved

_UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@dataclass(frozen=True)
class MinHash:
    """Which documents count as near duplicates, and how they are found.

    ``shingle``: words in a shingle; a text with fewer is one shingle.
    ``percent``: least similarity, the size of the intersection of two sets
    over that of their union. ``bands`` times ``rows`` minima are taken: of
    pairs right at 85 percent, the defaults miss fewer than one in 10**8.
    ``bits`` low bits of each minimum are compared. About ``block`` texts meet
    as many others in one task, and eight times as many signatures.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    bits: int = 4
    block: int = 512

    def shingles(self, text: bytes | None) -> np.ndarray:
        """The sorted fingerprints of a text's distinct shingles."""
        words = word_fingerprints((text or b"").translate(_UPPER_TO_LOWER))
        return np.unique(shingle_fingerprints(words, self.shingle))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of the set under each hash function."""
        size = self.bands * self.rows
        draw = np.random.default_rng(size)
        factors, shifts = draw.integers(0, 1 << 32, (2, size, 1), dtype=np.uint32)
        factors |= np.uint32(1)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(values), 2048):
            np.minimum(least, (values[at : at + 2048] * factors + shifts).min(axis=1), out=least)
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One value for each band, equal where all minima of the band are."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for column in minima.reshape(self.bands, self.rows).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return keys.view(np.int64)

    def signature(self, minima: np.ndarray) -> np.ndarray:
        """The low bits of the minima, one row of packed words for each bit."""
        planes = (minima >> np.arange(self.bits, dtype=np.uint32)[:, None]) & np.uint32(1)
        packed = np.packbits(planes.astype(bool), axis=1)
        return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Similarity of one set to others, corrected for bits that agree by chance."""
        unequal = np.bitwise_count(np.bitwise_or.reduce(signature ^ others, axis=1)).sum(axis=1)
        chance = 0.5**self.bits
        return (1 - unequal / (self.bands * self.rows) - chance) / (1 - chance)

    def possible(self, one: np.void, others: np.ndarray) -> np.ndarray:
        """Which of the other sketches may reach the threshold, by their sizes and signatures."""
        sizes, size = others["size"], one["size"]
        alike = 100 * np.minimum(sizes, size) >= self.percent * np.maximum(sizes, size)
        return alike & (self.estimates(one["signature"], others["signature"]) >= self.least_estimate)

    @property
    def sketch_type(self) -> np.dtype:
        """What is stored of a set: its identifier, its size and its signature."""
        words = -(-self.bands * self.rows // 64)
        return np.dtype([("set_id", np.int64), ("size", np.int64), ("signature", np.uint64, (self.bits, words))])

    @property
    def least_estimate(self) -> float:
        """Six standard deviations below the threshold: what lies lower needs no confirmation."""
        chance = 0.5**self.bits
        equal = self.percent / 100 * (1 - chance) + chance
        return self.percent / 100 - 6 * (equal * (1 - equal) / (self.bands * self.rows)) ** 0.5 / (1 - chance)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(rule: MinHash, docs: DataFrame) -> DataFrame:
    """Set size, identifier of the set, sketch and band keys for each document; only the size without words."""
    schema = pa.schema([("doc", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("sketch", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                shingles = rule.shingles(text.as_py())
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                minima, set_id = rule.minima(shingles), _set_id(shingles)
                packed = np.array([(set_id, len(shingles), rule.signature(minima))], rule.sketch_type).tobytes()
                rows.append((len(shingles), set_id, packed, rule.band_keys(minima)))
            columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(list(schema)[1:])]
            yield pa.record_batch([batch.column("doc"), *columns], schema=schema)

    return docs.mapInArrow(sketch, "doc long, n_shingles long, set_id long, sketch binary, keys array<long>")


def _meetings(members: DataFrame) -> DataFrame:
    """Let each block of a bucket (``blocks`` in all) meet each other one, and itself.

    Returns one row per meeting, with the sketches of both blocks as ``left``
    and ``right``; the latter is empty where a block meets itself.
    """
    met = members.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    second = F.col("block") > F.col("other")
    return met.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.when(~second, F.col("sketch"))).alias("left"), F.collect_list(F.when(second, F.col("sketch"))).alias("right")
    )


def _forest(left: int, right: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that tie together what is near, fewer than there are members.

    Members are numbered, those of the left block first. ``near`` tells which
    of some members are near one; it is asked only for those that no link ties
    to it yet. With members on the right, only links between the sides count.
    """
    root = np.arange(left + right)
    for i in range(left):
        start = left if right else i + 1
        apart = start + np.flatnonzero(root[start:] != root[i])
        for j in near(i, apart) if len(apart) else ():
            if root[i] != root[j]:
                yield i, j
                root[root == root[j]] = root[i]


def _estimated_links(rule: MinHash, sets: DataFrame) -> DataFrame:
    """Tie sets that share a band's bucket and whose signatures come near the threshold."""
    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    # Written, so that the join can split the rows of a very common key.
    shared = saved(keyed.groupBy("key").agg(F.ceil(F.count("*") / (8 * rule.block)).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for sides in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = (side.as_py() for side in sides)
                met = np.frombuffer(b"".join(left + right), rule.sketch_type)
                pairs = _forest(len(left), len(right), lambda i, others: others[rule.possible(met[i], met[others])])
                links += [(met["set_id"][i], met["set_id"][j]) for i, j in pairs]
            yield pa.record_batch([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], names=["a", "b"])

    # Sketches join late: most keys belong to one set alone.
    members = keyed.join(shared, "key").join(sets.select("set_id", "sketch"), "set_id")
    links = saved(_meetings(members).select("left", "right").mapInArrow(compare, "a long, b long").distinct())
    discard(shared)
    return links


def _confirmed(rule: MinHash, table: pa.Table) -> pa.Table:
    """Links among the documents of one block, or between those of two."""
    table = table.sort_by("side")
    sets, sketches, sides = [], [], []
    for text, sketch, side in zip(*(table.column(c) for c in ("text", "sketch", "side")), strict=True):
        shingles, kept = rule.shingles(text.as_py()), np.frombuffer(sketch.as_py(), rule.sketch_type)
        if _set_id(shingles) == kept["set_id"][0]:  # else another row has the same doc
            sets.append(shingles)
            sketches.append(kept)
            sides.append(side.as_py())
    met = np.concatenate([np.zeros(0, rule.sketch_type), *sketches])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        others = others[rule.possible(met[i], met[others])]
        if not len(others):
            return others
        own, sizes = sets[i], met["size"][others]
        joined = np.concatenate([sets[j] for j in others])
        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        both = np.add.reduceat(own[at] == joined, np.cumsum(sizes) - sizes, dtype=np.int64)
        return others[100 * both >= rule.percent * (len(own) + sizes - both)]

    right = sum(sides)
    across = table.column("low")[0] != table.column("high")[0]
    links = list(_forest(len(sets) - right, right, near)) if right or not across else []
    return pa.table({name: pa.array([met["set_id"][link[side]] for link in links], pa.int64()) for side, name in enumerate("ab")})


def _confirmed_links(rule: MinHash, docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare the full sets of each group, a block of them with another at a time."""
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / rule.block).cast("int").alias("blocks"))
    members = (
        groups.join(blocks, "component")
        .join(sets.select(F.col("set_id").alias("node"), "doc", "sketch"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    )
    tiles = (
        docs.join(members, "doc")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "sketch",
            "text",
        )
    )
    return tiles.groupBy("component", "low", "high").applyInArrow(lambda t: _confirmed(rule, t), "a long, b long")


def near_duplicates(docs: DataFrame, rule: MinHash = MinHash(), doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the groups of documents that near duplicates link, directly or in a chain.

    Returns one row per row of ``docs``: the document's identifier under its
    own name, ``n_shingles``, ``component_id`` (the smallest identifier in its
    group) and ``kept``, true for that one. A text that is null or has no word
    is linked with nothing; equal sets of shingles are always linked. A null
    identifier stays null and is never kept for its group unless it stands
    alone. Other columns of ``docs`` play no part.

    Copies with equal sets count as one from the start, and large buckets and
    groups are compared block by block in separate tasks. Texts that share
    boilerplate meet as sketches of 144 bytes.
    """
    docs = docs.select(F.col(doc_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    sketches = saved(_sketches(rule, docs))
    sets = saved(sketches.where("set_id is not null and doc is not null").groupBy("set_id").agg(F.min("doc").alias("doc"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys")))
    groups = components(_estimated_links(rule, sets))
    found = components(_confirmed_links(rule, docs, sets, groups))
    first = sets.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), "doc"
    )
    smallest = first.groupBy("component").agg(F.min("doc").alias("component_id"))
    placed = first.join(smallest, "component").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc")
    return sketches.drop("keys", "sketch").join(placed, "set_id", "left").select(
        F.col("doc").alias(doc_col), "n_shingles", component.alias("component_id"), F.equal_null(component, "doc").alias("kept")
    )
