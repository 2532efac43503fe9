"""Vectorised 64-bit fingerprints of words, shingles and byte strings.

A fingerprint is a polynomial over the bytes, modulo 2**64, with a random value
for each byte. Prefix sums give the fingerprint of any substring in constant
time, so all strings of one length in a text cost a few array passes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Texts are worked on in pieces of about this many bytes, so that the arrays
#: beside them stay small however long a text is.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << 14
    while size < n + 1:
        size *= 2
    return _powers(size)


class Fingerprints:
    """Fingerprints of the substrings of one piece of bytes."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        powers, self._inverse = _tables_for(self.size)
        self._sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: self.size], out=self._sums[1:])

    def of_length(self, length: int) -> np.ndarray:
        """The fingerprint of the string of ``length`` bytes at every start."""
        starts = self.size - length + 1
        return mix((self._sums[length:] - self._sums[:starts]) * self._inverse[:starts])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The fingerprints of the strings from ``starts`` up to ``ends``."""
        own = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(own + (ends - starts).astype(np.uint64))


def word_fingerprints(text: bytes) -> np.ndarray:
    """The fingerprint of every word of a text, in order.

    A word is a run of bytes other than space and the controls 0x09 to 0x0D.
    """
    parts, at = [], 0
    while at < len(text):
        end = min(len(text), at + PIECE_BYTES)
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        data = np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)
        gaps = np.concatenate(([True], _IS_SPACE[data], [True]))
        starts = np.flatnonzero(gaps[:-1] & ~gaps[1:])
        ends = np.flatnonzero(~gaps[:-1] & gaps[1:])
        if len(starts):
            parts.append(Fingerprints(data).between(starts, ends))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def shingle_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of every run of ``size`` words, repeats included.

    A shorter text gives one fingerprint of its whole sequence; no words, none.
    """
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return mix(total + np.uint64(width))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span = 1
    lows = values
    while span * 2 <= width:
        lows = np.minimum(lows[:-span], lows[span:])
        span *= 2
    rest = width - span
    return np.minimum(lows[:-rest], lows[rest:]) if rest else lows
