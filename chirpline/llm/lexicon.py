"""A minimal acyclic transducer from words to numbers, in one array that can be memory-mapped.

Words that end alike share their last states. An arc carries how many words
come before the ones behind it, so that the sum along a word's path is the
word's number in sorted order, and indexes its token ids.
"""

from __future__ import annotations

import numpy as np


class Lexicon:
    """Looks up many words at once; see ``compile_lexicon`` for the array."""

    def __init__(self, table: np.ndarray):
        arcs, states, words, ids = (int(x) for x in table[:4])
        parts = np.split(table[4:], np.cumsum([arcs, arcs, arcs, states, words + 1]))
        self._keys, self._targets, self._skips, self._final, self._offsets, self._ids = parts
        assert len(self._ids) == ids

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those that the lexicon lacks."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        state = np.zeros(len(words), dtype=np.int64)
        number = np.zeros(len(words), dtype=np.int64)
        going = np.arange(len(words))
        step = 0
        while len(self._keys) and len(going := going[lengths[going] > step]):
            key = state[going] << 8 | data[starts[going] + step]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            found = self._keys[at] == key
            state[going[~found]] = -1
            going, at = going[found], at[found]
            state[going] = self._targets[at]
            number[going] += self._skips[at]
            step += 1
        known = (state >= 0) & (lengths > 0) & (len(self._keys) > 0)
        known[known] = self._final[state[known]] > 0
        number[~known] = -1
        return number

    def ids(self, number: int) -> np.ndarray:
        """The token ids of a word."""
        return self._ids[self._offsets[number] : self._offsets[number + 1]]


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Build the array from non-empty words and their ids.

    Words are added in order. As soon as no later word can pass through a
    state, it is replaced by an equal one, if there is any.
    """
    words = sorted(entries)
    arcs: list[dict[int, int]] = [{}]
    final = [False]
    same: dict[tuple, int] = {}
    path = [0]
    none: dict[int, int] = {}

    def fold(depth: int) -> None:
        while len(path) > depth + 1:
            state, parent = path.pop(), path[-1]
            known = same.setdefault((final[state], tuple(arcs[state].items())), state)
            if known != state:
                arcs[parent][next(reversed(arcs[parent]))] = known
                arcs[state] = none

    last = b""
    for word in words:
        shared = next((i for i, (x, y) in enumerate(zip(last, word)) if x != y), min(len(last), len(word)))
        fold(shared)
        for byte in word[shared:]:
            arcs[path[-1]][byte] = len(arcs)
            path.append(len(arcs))
            arcs.append({})
            final.append(False)
        final[path[-1]] = True
        last = word
    fold(0)

    below: dict[int, int] = {}
    stack = [0]
    while stack:
        state = stack[-1]
        missing = [t for t in arcs[state].values() if t not in below]
        if missing:
            stack += missing
        else:
            below[state] = final[state] + sum(below[t] for t in arcs[state].values())
            stack.pop()
    order = {state: i for i, state in enumerate(sorted(below))}
    keys, targets, skips = [], [], []
    for state, i in order.items():
        before = int(final[state])
        for byte, target in sorted(arcs[state].items()):
            keys.append(i << 8 | byte)
            targets.append(order[target])
            skips.append(before)
            before += below[target]
    ids = [entries[w] for w in words]
    offsets = np.cumsum([0, *map(len, ids)])
    flat = [x for own in ids for x in own]
    head = [len(keys), len(order), len(words), len(flat)]
    return np.concatenate([np.array(x, dtype=np.int64) for x in (head, keys, targets, skips, [final[s] for s in order], offsets, flat)])
