"""Words and hashes of whole Arrow batches of text, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than 0x20 and 0x09 to 0x0D. Texts are worked on
in blocks of about ``BLOCK_BYTES``, so memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of them behave like random values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def powers(n: int, base: np.uint64 = _ODD) -> np.ndarray:
    """The first ``n`` powers of an odd constant modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@cache
def _block_powers(back: bool) -> np.ndarray:
    """Powers of the constant, or of its inverse, for every place of a usual block."""
    return powers(BLOCK_BYTES + 1, np.uint64(pow(int(_ODD), -1, 2**64)) if back else _ODD)


def _powers_to(n: int, back: bool = False) -> np.ndarray:
    if n <= BLOCK_BYTES + 1:
        return _block_powers(back)[:n]
    return powers(n, np.uint64(pow(int(_ODD), -1, 2**64)) if back else _ODD)


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums (modulo 2**64) of the given ranges; an empty range gives 0."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:], dtype=np.uint64)
    return total[ends] - total[starts]


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


@dataclass
class Block:
    """Some rows of a batch: their bytes and where each row begins (with the end of the last).

    ``blank`` tells for each byte value whether it separates words.
    """

    blank = _BLANK
    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def lower(self) -> np.ndarray:
        return _LOWER[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        word = ~self.blank[self.data]
        before = np.concatenate([[False], word[:-1]])
        after = np.concatenate([word[1:], [False]])
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(word))]
        before[inner], after[inner - 1] = False, False
        return np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """The number of words before each row, and that of all."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, with A-Z in lower case."""
        starts, ends = self.words
        if not len(starts):
            return np.zeros(0, np.uint64)
        # Powers count from the start of the block; the inverse power of a word's start sets it back to 1.
        terms = sums(_BYTE[self.lower] * _powers_to(len(self.data)), starts, ends)
        back = _powers_to(len(self.data), back=True)[starts]
        return mixed(terms * back + (ends - starts).astype(np.uint64))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` words in a row and their bounds by row; a shorter text is one shingle."""
        hashes, bounds = self.word_hashes, self.word_bounds
        counts = np.diff(bounds)
        made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        at = places(bounds[:-1], made)
        weights, padded = powers(n), np.concatenate([hashes, np.zeros(n, np.uint64)])
        out = np.zeros(len(at), np.uint64)
        last = np.repeat(bounds[1:], made)
        for k in range(n):
            out += np.where(at + k < last, padded[at + k] * weights[k], np.uint64(0))
        return mixed(out), np.concatenate([[0], np.cumsum(made)])


def blocks(texts: pa.Array, kind: type[Block] = Block) -> Iterator[Block]:
    """The rows of a string or binary column in blocks (of a given ``kind``); nulls are empty texts."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield kind(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
