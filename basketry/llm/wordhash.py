"""Stable 64-bit hashes of all words of a batch of texts, in whole-batch NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, or other than all ASCII punctuation if asked.  Its hash is a polynomial over a fixed table of
random byte values, taken from one running sum over the whole batch, so no
Python code runs per word.  The constants are fixed: every task of a job, and
every later job, gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in slices of about this many bytes (one longer text is a slice of its own).
SLICE_BYTES = 1 << 19

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(n, np.uint64)
    size, factor = 1, base
    while size < n:
        step = min(size, n - size)
        out[size:size + step] = out[:step] * np.uint64(factor)
        size, factor = size + step, factor * factor & (2**64 - 1)
    return out


class WordHasher:
    """Hashes the words of text batches.

    ``lower`` folds A-Z to a-z first; ``letters`` ends words at every ASCII
    character that is no letter or digit.
    """

    def __init__(self, lower: bool = True, letters: bool = False):
        table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
        if lower:
            table[65:91] = table[97:123]
        self._table = table
        self._space = np.zeros(256, bool)
        self._space[list(_SPACES)] = True
        if letters:
            self._space[:128] = [not chr(b).isalnum() for b in range(128)]
        self._fold = np.arange(256, dtype=np.uint16)
        if lower:
            self._fold[65:91] += 32
        self._up = self._down = np.ones(0, np.uint64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the bounds of each text among them (one more than texts)."""
        return self.with_endings(texts)[:2]

    def with_endings(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same, and the last two bytes of each word as one number (of one-byte words, the byte)."""
        parts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
        n = len(data)
        if len(self._up) < n:
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, 2**64), n)
        space = self._space[data]
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, end = change[::2], change[1::2]
        total = np.cumsum(self._table[data] * self._up[:n])
        hashes = mix((total[end - 1] - total[start - 1]) * self._down[start])
        bounds = np.cumsum([1] + [len(p) + 1 for p in parts])
        last, before = self._fold[data[end - 1]], self._fold[data[end - 2]]
        return hashes, np.searchsorted(start, bounds), last + 256 * np.where(end - start > 1, before, 0).astype(np.uint16)


def slices(texts: list[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` characters each."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = mix(h * np.uint64(_BASE) + words[k:k + n])
    return np.unique(h)
