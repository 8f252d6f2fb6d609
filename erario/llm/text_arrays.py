"""Words and word windows of whole Arrow text columns, as numpy arrays.

Texts are hashed a block at a time straight from Arrow's buffers, so no
Python loop runs over words. A block holds about ``BLOCK_BYTES`` of text, or
one longer text, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.uint64(0x9E3779B97F4A7C15)
_IN_WINDOW = np.uint64(0xD6E8FEB86659FD93)

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers_to(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2**64."""
    return _powers_to(int(base), 1 << max(10, int(size).bit_length()))[:size]


@dataclass
class Block:
    """Texts ``first`` to ``first + len(bounds) - 1`` of a column, as words.

    ``words`` are 64-bit word hashes in order; text ``i`` of the block has
    ``words[bounds[i]:bounds[i + 1]]``. Word ``w`` covers the bytes from
    ``starts[w]`` to ``ends[w]`` of ``data``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every window of ``size`` words within one text."""
        n = len(self.words) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - size
        at = np.flatnonzero(np.arange(n) <= room[:n])
        up = powers(_IN_WINDOW, len(self.words))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * up)])
        back = powers(pow(int(_IN_WINDOW), -1, 1 << 64), n)
        return at, mix((total[at + size] - total[at]) * back[at])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes in text order, and where each text's begin.

        A text of fewer than ``size`` words has one shingle, all of its
        words; a text without words has none.
        """
        at, hashes = self.windows(size)
        text = np.searchsorted(self.bounds, at, side="right") - 1
        count = np.diff(self.bounds)
        short = np.flatnonzero((count > 0) & (count < size))
        if len(short):
            place = powers(_IN_WINDOW, size)
            whole = [mix(np.sum(self.words[self.bounds[i] : self.bounds[i + 1]] * place[: count[i]], keepdims=True) + np.uint64(count[i])) for i in short]
            text, hashes = np.concatenate([text, short]), np.concatenate([hashes, *whole])
            order = np.argsort(text, kind="stable")
            text, hashes = text[order], hashes[order]
        return hashes, np.searchsorted(text, np.arange(len(count) + 1))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, between: np.ndarray = WHITE_SPACE) -> Iterator[Block]:
    """Split every text of ``column`` into words at the bytes in ``between``."""
    data, offsets = buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield _block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], between)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> Block:
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = between[data]
    begins = ~gap[:-1]
    begins[1:] &= gap[:-2]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = ~gap[text_starts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Block(first, data, offsets, np.zeros(0, np.uint64), bounds, none, none)
    inside = np.flatnonzero(~gap[:-1])
    word = np.cumsum(begins)[inside] - 1
    place = inside - starts[word]
    values = _BYTE_VALUES[data[inside]] * powers(_IN_WORD, int(place.max()) + 1)[place]
    heads = np.flatnonzero(place == 0)
    length = np.diff(np.append(heads, len(inside)))
    return Block(first, data, offsets, mix(np.add.reduceat(values, heads)), bounds, starts, starts + length)
