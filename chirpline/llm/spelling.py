"""Words that are spelled almost alike, by composing finite-state machines.

The words of a vocabulary form an acceptor, minimised so that equal rests share
one state. Composed with a transducer that makes one edit, and with the
acceptor again, it accepts exactly the pairs of words that are one edit apart.

No task needs the whole vocabulary. An edit leaves one half of a word as it is,
so words are shuffled by their first halves and, read backwards, by their last
ones. Each half is the initial state of a small machine of the other halves,
whose pairs are enumerated by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpline.llm.hashing import mix
from chirpline.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Pairs of states that are followed at once.
_FRONTIER = 1 << 19


def letter_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 7) -> DataFrame:
    """Every occurrence (``word``) of a run of Latin letters with ``least_chars`` or more, A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate(text_col, _UPPER, _LOWER), F.lit(rf"[A-Za-zÀ-ÿ]{{{least_chars},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


@dataclass
class _Acceptor:
    """A minimal acceptor of the rests of many groups of words.

    ``state``, ``first``, ``parent`` and ``char`` describe the nodes of the
    tree of all beginnings: their state, the number of their first word, the
    node before and the arc from there. ``keys`` (state and character, sorted),
    ``targets`` and ``skips`` are the arcs of the states.
    """

    state: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    char: np.ndarray
    final: np.ndarray
    words: np.ndarray
    begin: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray


def _minimised(group: np.ndarray, rests: list[str]) -> _Acceptor:
    """Build the acceptor from words that are sorted by group and rest.

    States are named by fingerprints of what they accept, from the last
    characters back, so that equal ones need no search.
    """
    codes = np.array(rests, dtype=np.str_)
    width = max(1, codes.dtype.itemsize // 4)
    codes = codes.view(np.uint32).reshape(len(rests), width).astype(np.int64)
    lengths = np.fromiter(map(len, rests), np.int64, len(rests))
    new = np.append(True, group[1:] != group[:-1])
    firsts, parents, chars, levels = [np.flatnonzero(new)], [np.full(new.sum(), -1)], [np.full(new.sum(), -1)], [0]
    node = np.cumsum(new) - 1
    total = len(firsts[0])
    for depth in range(width):
        new = new | np.append(True, codes[1:, depth] != codes[:-1, depth])
        starts = np.flatnonzero(new & (lengths > depth))
        firsts.append(starts)
        parents.append(node[starts])
        chars.append(codes[starts, depth])
        levels.append(total)
        inside = lengths > depth
        node = np.where(inside, total - 1 + np.cumsum(new & inside), -1)
        total += len(starts)
    first, parent, char = (np.concatenate(x) for x in (firsts, parents, chars))
    ends = [*levels[1:], total]
    own_length = np.repeat(np.arange(width + 1), np.diff([*levels, total]))
    final = lengths[first] == own_length
    prints, words = final.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), final.astype(np.int64)
    skips = np.zeros(total, dtype=np.int64)
    for start, end in list(zip(levels, ends, strict=True))[:0:-1]:
        arcs = mix(prints[start:end] * np.uint64(0xD6E8FEB86659FD93) + char[start:end].astype(np.uint64) + np.uint64(1))
        np.add.at(prints, parent[start:end], arcs)
        np.add.at(words, parent[start:end], words[start:end])
        skips[start:end] = first[start:end] - first[parent[start:end]]
    _, chosen, state = np.unique(prints, return_index=True, return_inverse=True)
    is_chosen = np.zeros(total, dtype=bool)
    is_chosen[chosen] = True
    arcs = np.flatnonzero((parent >= 0) & is_chosen[parent])
    keys = state[parent[arcs]] << 21 | char[arcs]
    order = np.argsort(keys)
    keys, arcs = keys[order], arcs[order]
    begin = np.searchsorted(keys, np.arange(len(chosen) + 1) << 21)
    return _Acceptor(state, first, parent, char, final[chosen], words[chosen], begin, keys, state[arcs], skips[arcs])


def _spans(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` runs, its number and the numbers from 0 up to its length."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


def _edited(machine: _Acceptor) -> Iterator[tuple[np.ndarray, ...]]:
    """The composition's states right after the edit: two states, their first words, and a character to avoid.

    Either both words go on from one node with different characters, or one
    has a character more. That one must not come again at once: the same pair
    is found where the words part for good.
    """
    child = np.flatnonzero(machine.parent >= 0)
    parent = machine.parent[child]
    order = np.argsort(parent, kind="stable")
    child, parent = child[order], parent[order]
    rank = np.arange(len(child)) - np.searchsorted(parent, parent)
    for at in range(0, len(child), _FRONTIER // 32):
        own, above, before = (x[at : at + _FRONTIER // 32] for x in (child, parent, rank))
        which, back = _spans(before)
        one, other = own[which], child[at + which - 1 - back]
        yield machine.state[one], machine.state[other], machine.first[one], machine.first[other], np.full(len(one), -1)
        yield machine.state[own], machine.state[above], machine.first[own], machine.first[above], machine.char[own]


def _pairs(machine: _Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the words one edit apart, each pair once."""
    for left, right, i, j, avoid in _edited(machine):
        while len(left):
            same = left == right
            which, step = _spans(machine.words[left[same]])
            yield i[same][which] + step, j[same][which] + step
            left, right, i, j, avoid = (x[~same] for x in (left, right, i, j, avoid))
            both = machine.final[left] & machine.final[right]
            yield i[both], j[both]
            swap = machine.begin[left + 1] - machine.begin[left] > machine.begin[right + 1] - machine.begin[right]
            left, right, i, j = np.where(swap, right, left), np.where(swap, left, right), np.where(swap, j, i), np.where(swap, i, j)
            which, step = _spans(machine.begin[left + 1] - machine.begin[left])
            arc = machine.begin[left][which] + step
            char = machine.keys[arc] & 0x1FFFFF
            key = right[which] << 21 | char
            match = np.minimum(np.searchsorted(machine.keys, key), len(machine.keys) - 1)
            found = (machine.keys[match] == key) & (char != avoid[which]) if len(arc) else np.zeros(0, dtype=bool)
            arc, match, which = arc[found], match[found], which[found]
            left, right = machine.targets[arc], machine.targets[match]
            i, j = i[which] + machine.skips[arc], j[which] + machine.skips[match]
            avoid = np.full(len(left), -1)


_NEAR = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def _near_words(rows: pa.Table) -> pa.RecordBatch:
    """Count the near words of each row within its group, and choose the most frequent one."""
    keys = rows.column("half").combine_chunks().dictionary_encode().indices.to_numpy()
    n, fence, short = (rows.column(c).to_numpy() for c in ("n", "fence", "short"))
    words = rows.column("word").combine_chunks()
    place = np.empty(len(n), dtype=np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(n))
    count, best = np.zeros(len(n), dtype=np.int64), np.full(len(n), -1)
    for i, j in _pairs(_minimised(keys, rows.column("rest").to_pylist())):
        valid = (short[i] | short[j]) & (fence[i] != fence[j])
        i, j = np.concatenate([i[valid], j[valid]]), np.concatenate([j[valid], i[valid]])
        if not len(i):
            continue
        order = np.lexsort((place[j], -n[j], i))
        i, j = i[order], j[order]
        lead = np.append(True, i[1:] != i[:-1])
        count += np.bincount(i, minlength=len(n))
        i, j = i[lead], j[lead]
        old = best[i]
        better = (old < 0) | (n[j] > n[old]) | ((n[j] == n[old]) & (place[j] < place[old]))
        best[i[better]] = j[better]
    told = np.flatnonzero((best >= 0) | rows.column("own").to_numpy())
    near = pa.array(best[told], mask=best[told] < 0)
    return pa.record_batch([words.take(pa.array(told)), pa.array(n[told]), pa.array(count[told]), pa.array(n).take(near), words.take(near)], schema=_NEAR)


def _by_halves(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Work on many whole groups at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        halves = batch.column("half")
        start = pc.index(halves, halves[-1]).as_py() if batch.num_rows else 0
        if start and sum(x.num_rows for x in waiting) + start >= size:
            yield _near_words(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
            waiting, batch = [], batch.slice(start)
        if batch.num_rows:
            waiting.append(batch)
    if waiting:
        yield _near_words(pa.Table.from_batches(waiting))


def _halves(vocabulary: DataFrame) -> DataFrame:
    """Four rows for each word: it meets words of its own length and of one less, by either half.

    Pairs that share the first half are left to it, so rows of last halves
    carry a fingerprint of the first one (``fence``), which must differ.
    """
    size = F.char_length("word")
    short = F.explode(F.array(size, size - 1)).alias("size")
    half = F.floor(F.col("size") / 2).cast("int")
    reverse, rest = F.reverse("word"), F.col("size") - half
    key = lambda side, text: F.concat(F.lit(side), F.col("size").cast("string"), F.lit(":"), text)
    head = F.left("word", half)
    sides = F.array(
        F.struct(key("<", head).alias("half"), F.substr("word", half + 1).alias("rest"), F.xxhash64("word").alias("fence"), F.col("short").alias("own")),
        F.struct(key(">", F.left(reverse, rest)).alias("half"), F.substr(reverse, rest + 1).alias("rest"), F.xxhash64(head).alias("fence"), F.lit(False).alias("own")),
    )
    sized = vocabulary.select("word", "n", size.alias("chars"), short).withColumn("short", F.col("size") == F.col("chars"))
    return sized.select("word", "n", "short", F.inline(sides))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's forms to the last one. Forms grow more frequent by a factor each time, so ways are short."""
    step, ways = saved(forms.select("word", F.col("form").alias("root"), F.lit(0).alias("steps"))), []
    following = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
    while not step.isEmpty():
        ways.append(step)
        step = saved(step.join(following, "root").select("word", F.col("next").alias("root"), (F.col("steps") + 1).alias("steps")))
    every = step
    for way in ways:
        every = every.union(way)
    return every.groupBy("word").agg(F.max_by("root", "steps").alias("root"))


def spelling_variants(words: DataFrame, word_col: str = "word", least_chars: int = 7, least_count: int = 2, ratio: int = 10, group: int = 100_000) -> DataFrame:
    """Group the words of a corpus with the usual spelling they vary.

    ``words`` has one row for each occurrence. Words of ``least_chars`` code
    points (4 at least) that occur ``least_count`` times are near each other if
    they differ by one inserted, deleted or replaced code point. A word's form
    is its most frequent near word (the first in code-point order among
    equals), if that occurs ``ratio`` (2 or more) times as often as the word.

    Returns ``word``, ``form`` (null if there is none), ``root`` (the end of
    the chain of forms, or the word itself), ``n`` (occurrences), ``n_near``
    (near words) and ``form_n`` (the form's occurrences). Null words count for
    nothing; other columns play no part.
    """
    counts = words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = saved(counts.where(F.col("n") >= least_count))
    near = (
        _halves(vocabulary).repartition("half").sortWithinPartitions("half", "rest")
        .mapInArrow(lambda batches: _by_halves(batches, group), "word string, n long, n_near long, near_n long, near string")
    )
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    variants = saved(found.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _roots(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
