"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

A text is cut into pre-tokens by the tokenizer's pattern. Two tiers then find
the ids: a minimal perfect hash over the vocabulary resolves all pre-tokens that
are tokens themselves, many at a time; the others are merged from single bytes,
always the pair of lowest rank first, with a heap over a linked list of bytes,
so that even a pre-token of a megabyte takes n log n steps. Finished pre-tokens
are remembered for the texts that follow, up to a fixed number, with their ids
packed as four bytes each.

A null or empty text has no ids. Control strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame

from monthfact.llm.words import mix, text_blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 200_000  # finished pre-tokens kept by a Python worker
REMEMBERED_BYTES = 16 << 20  # and their bytes
BLOCK = 1 << 20  # bytes of text encoded at a time
PAIR = 20  # bits of the second id in a pair of ids


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


class PerfectHash:
    """A minimal perfect hash: n keys to the slots 0 to n-1, by one stored displacement per small bucket."""

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.n_buckets = self.size // 3 + 1
        self.moves = np.zeros(self.n_buckets, np.int64)
        hashes = _hashes(keys)
        bucket = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(bucket, minlength=self.n_buckets))[:-1])
        free = np.ones(self.size, bool)
        tries = np.arange(64, dtype=np.uint64)
        singles = []
        for b in sorted(range(self.n_buckets), key=lambda b: -len(members[b])):
            if len(members[b]) < 2:
                singles += [b] * len(members[b])
                continue
            low = np.uint64(0)
            while True:
                slots = np.sort(self._slots(hashes[members[b]][None, :], (low + tries)[:, None]), axis=1)
                fits = free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
                if fits.any():
                    best = int(np.argmax(fits))
                    free[slots[best]] = False
                    self.moves[b] = int(low) + best
                    break
                low += np.uint64(64)
        # A bucket of one key takes any slot left over, stored as a negative displacement.
        self.moves[singles] = -1 - np.flatnonzero(free)
        self.order = np.empty(self.size, np.int64)
        self.order[self.slots(hashes)] = np.arange(self.size)

    def _slots(self, hashes: np.ndarray, moves: np.ndarray) -> np.ndarray:
        return (mix(hashes + moves * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        moves = self.moves[(hashes % np.uint64(self.n_buckets)).astype(np.int64)]
        return np.where(moves < 0, -1 - moves, self._slots(hashes, np.maximum(moves, 0).astype(np.uint64)))

    def candidates(self, keys: list[bytes]) -> np.ndarray:
        """For each key, the index of the only vocabulary entry it can equal."""
        return self.order[self.slots(_hashes(keys))]


class Tokenizer:
    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.tokens = [base64.b64decode(token) for token, _ in pairs]
        self.ids = [int(rank) for _, rank in pairs]
        self.index = PerfectHash(self.tokens)
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}  # ids of pre-tokens
        self.known_bytes = 0
        id_of = dict(zip(self.tokens, self.ids))
        self.byte_ids = [id_of[bytes([b])] for b in range(256)]
        # Every way to make a token out of two tokens; the pair is one integer.
        self.merged = {
            id_of[t[:k]] << PAIR | id_of[t[k:]]: i for t, i in id_of.items()
            for k in range(1, len(t)) if t[:k] in id_of and t[k:] in id_of}
        self.merged_bytes = [id_of.get(bytes([a, b])) for a in range(256) for b in range(256)]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        ids = [self.byte_ids[b] for b in piece]
        n, merged, by_bytes = len(ids), self.merged.get, self.merged_bytes
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank of the pair that begins at each place, None where no token can be made.
        ranks = [by_bytes[a << 8 | b] for a, b in zip(piece, piece[1:])] + [None]
        # A heap entry is such a rank and, in the low bits, the place.
        bits = n.bit_length()
        low = (1 << bits) - 1
        heap = [rank << bits | i for i, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, rank = entry & low, entry >> bits
            if ranks[i] != rank:
                continue  # one of the two has been merged since
            j = after[i]
            ids[i], ids[j], ranks[j] = rank, -1, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                ranks[i] = new = merged(rank << PAIR | ids[k])
                if new is not None:
                    heappush(heap, new << bits | i)
            else:
                ranks[i] = None
            h = before[i]
            if h >= 0:
                ranks[h] = new = merged(ids[h] << PAIR | rank)
                if new is not None:
                    heappush(heap, new << bits | h)
        return [i for i in ids if i >= 0]

    def learn(self, pieces: set[str]) -> None:
        """Find the ids of new pre-tokens: whole tokens by the perfect hash, the rest by merging."""
        if len(self.known) > REMEMBERED or self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = [p for p in pieces if p not in self.known]
        raw = [p.encode() for p in new]
        self.known_bytes += sum(map(len, raw))
        for piece, key, at in zip(new, raw, self.index.candidates(raw).tolist()):
            ids = (self.ids[at],) if self.tokens[at] == key else self.merge(key)
            self.known[piece] = pack(f"{len(ids)}i", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, packed as 32-bit integers."""
        pieces = [self.split.findall(t or "") for t in texts]
        self.learn(set(chain.from_iterable(pieces)))
        find = self.known.__getitem__
        return [b"".join(map(find, p)) for p in pieces]


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> Tokenizer:
    """The tokenizer of a rank file's content, built once per Python worker."""
    return Tokenizer(rank_file)


@lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> pa.Array:
    """The bytes of every token, at the place of its id."""
    pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
    by_id = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())


def decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for: the tokens one after another. Null lists decode to nothing."""
    found = tokens.take(ids.flatten())
    _, edges, data = found.buffers()
    edges = np.frombuffer(edges, np.int32)[found.offset : found.offset + len(found) + 1] if len(found) else np.zeros(1)
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(edges[ends].astype(np.int32)), data or pa.py_buffer(b"")])


def _fields(df: DataFrame, keep: list[str], added: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema] + [added])


def encoded_documents(docs: DataFrame, rank_file: bytes, keep: list[str], text: str = "text",
                      ids: str = "ids") -> DataFrame:
    """The columns `keep` of each document and the token ids of its whole text."""

    def encode(batches):
        bpe = tokenizer(rank_file)
        for block in text_blocks(batches, text, BLOCK):
            found = bpe.encode(block.column(text).to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            values = np.frombuffer(b"".join(found), np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([*[block.column(c) for c in keep], lists], names=[*keep, ids])

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(encode, _fields(docs, keep, f"`{ids}` array<int>"))


def decoded_documents(encoded: DataFrame, rank_file: bytes, keep: list[str], ids: str = "ids",
                      text: str = "text_bytes") -> DataFrame:
    """The columns `keep` and the bytes that each row's ids stand for; null ids decode to nothing."""

    def restore(batches):
        tokens = token_bytes(rank_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], decode(batch.column(ids), tokens)], names=[*keep, text])

    return encoded.select(*dict.fromkeys([*keep, ids])).mapInArrow(restore, _fields(encoded, keep, f"`{text}` binary"))
