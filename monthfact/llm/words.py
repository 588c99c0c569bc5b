"""Words of Arrow text columns as numpy arrays: byte spans, owning row and a 64-bit hash each.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Null texts have no words. All work is vectorised
over a block of texts and needs memory in proportion to the block only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

# The same and all ASCII punctuation: for comparing words whatever stands around them.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[c for c in range(128) if not chr(c).isalnum()]] = True

TEXT_BLOCK = 1 << 20  # bytes of text handled at a time
_STEP = 1 << 18  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15  # any odd number: its powers have inverses modulo 2^64
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _STEP)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(batches, column: str, max_bytes: int = TEXT_BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about `max_bytes` of text each (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + max_bytes
            stop = max(int(np.searchsorted(ends, limit, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    data: np.ndarray  # bytes of all texts of the block, one after another
    offsets: np.ndarray  # byte offset of each row's text, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    first: np.ndarray  # index of each row's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; both arrays ascend."""
        total = self._prefix(ends) - self._prefix(starts)
        blocks = starts // _STEP
        n_blocks = int(blocks[-1]) + 1 if len(blocks) else 1
        shift = _powers(pow(_BASE, -_STEP, 1 << 64), n_blocks)
        return mix(total * _DOWN[starts % _STEP] * shift[blocks] + (ends - starts).astype(np.uint64))

    def _prefix(self, at: np.ndarray) -> np.ndarray:
        """Polynomial hash of the first `at` bytes, for ascending `at`."""
        out = np.zeros(len(at), np.uint64)
        carry, scale = 0, 1
        block_scale = pow(_BASE, _STEP, 1 << 64)
        for low in range(0, len(self.data), _STEP):
            part = self.data[low : low + _STEP].astype(np.uint64)
            part += np.uint64(1)
            part *= _UP[: len(part)]
            np.cumsum(part, out=part)
            a, b = np.searchsorted(at, [low + 1, low + len(part) + 1])
            out[a:b] = part[at[a:b] - low - 1] * np.uint64(scale) + np.uint64(carry)
            carry = (carry + int(part[-1]) * scale) & _MASK
            scale = scale * block_scale & _MASK
        return out

    def joined(self, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The (kept) words one after another with one space behind each, and where each begins and ends."""
        starts, ends = (self.starts, self.ends) if kept is None else (self.starts[kept], self.ends[kept])
        size = ends - starts + 1
        stop = np.cumsum(size)
        if not len(stop):
            return np.zeros(0, np.uint8), stop, stop
        source = np.repeat(starts - (stop - size), size) + np.arange(stop[-1])
        out = self.data[np.minimum(source, len(self.data) - 1)]
        out[stop - 1] = 32
        return out, stop - size, stop - 1

    def runs(self, length: int) -> np.ndarray:
        """Indices of the words at which `length` words of one row begin."""
        last = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.starts)) + length <= last)


def text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, one after another, and where each begins; null texts are empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(column: pa.Array, space: np.ndarray = SPACE) -> Words:
    """Find the words of every text of a column; `space` marks the bytes between words."""
    data, offsets = text_data(column)
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data) + 1, bool)
    before[1:] = ~inside
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before[:-1] | edge[:-1]))
    stops = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(data, offsets, starts, stops, np.searchsorted(starts, offsets))


def plain_words(column: pa.Array) -> Words:
    """The lower-case words of every text, without ASCII punctuation."""
    return words(pc.utf8_lower(column.cast(pa.large_string())), PUNCTUATION)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` consecutive word hashes beginning at each word that has so many after it."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, part, size = np.zeros(n, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            total = total * np.uint64(pow(_BASE, size, 1 << 64)) + part[done : done + n]
            done += size
        if done == length:
            return mix(total)
        part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2
