"""Benchmark items that documents contain, found by SimHash fingerprints of windows of words.

A fingerprint has 64 bits; each is the majority vote of one bit of the hashes of
a window's words. Documents are read in windows that begin at every fourth word. Items
are cut into windows of the same size, for each of the four ways an item can lie against a
document's windows. Edits that change a word of every window leave less than the required
similarity, so a similar passage always shares an unchanged window with its item.

All fingerprints within RADIUS bits are found: of four blocks of 16 bits, one is equal
in two such fingerprints, and a table per block marks the values of the items. Each candidate
is then checked by the exact weighted similarity of five-word shingles (those that occur
more than once count so often) between the item and the same number of words of
the document.

Words are compared in lower case without punctuation; in scripts without spaces
every character is a word. Null and empty texts contain nothing. Items under 13
words are found by their whole word sequence, as any edit within one leaves too little similarity;
repeated items are found under each id.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.llm.near_duplicates import SIMILAR
from monthfact.llm.words import Words, plain_words, sequence_hashes, text_blocks, text_data

STRIDE = 4
RADIUS = 3
SHORT = 13  # an item with fewer words is no longer similar after any edit between its words
# From this many words on: the size of an item's windows and the step between them. An edit changes five shingles,
# so between edits that leave a similarity of SIMILAR there are size + step - 1 words at least.
WINDOWS = {SHORT: (8, 4), 27: (12, 12)}
SHINGLE = 5
ITEMS_AT_ONCE = 20_000  # benchmark items sent to every task; more are handled in several passes


# Scripts that put no spaces between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"


def compared_words(texts: pa.Array) -> Words:
    """The plain words of every text, and every character of an unspaced script as a word."""
    if (text_data(texts)[0] >= 0xE0).any():  # the first byte of characters from U+0800 on
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), _UNSPACED, r" \1 ")
    return plain_words(texts)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)


def _fingerprints(ones: np.ndarray, size: int) -> np.ndarray:
    """64 majority votes from the number of words with a one in each bit."""
    return np.packbits(ones > size // 2, axis=1).view(np.uint64).reshape(-1)


class ItemIndex:
    """The words and fingerprints of benchmark items, by size class."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        w = compared_words(pa.array(texts, pa.string()))
        hashes = w.hashes()
        self.ids = np.array(ids)
        self.words = [hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:])]
        fingerprints = {}
        for item, own in enumerate(self.words):
            if len(own) >= SHORT:
                size, step = WINDOWS[max(least for least in WINDOWS if least <= len(own))]
                starts = np.flatnonzero(np.arange(len(own) - size + 1) % step < STRIDE)
                ones = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(_bits(own), axis=0, dtype=np.int64)])
                fingerprints.setdefault(size, []).append(
                    (np.full(len(starts), item), starts, _fingerprints(ones[starts + size] - ones[starts], size)))
        self.windows = {size: tuple(map(np.concatenate, zip(*found))) for size, found in fingerprints.items()}
        self.blocks = {size: [self._block(prints, b) for b in range(4)] for size, (_, _, prints) in self.windows.items()}
        self.shingles = [Counter(sequence_hashes(own, SHINGLE).tolist()) for own in self.words]
        self.short = self._short_items()

    def _short_items(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By number of words: the sorted hashes of short items' word sequences, and the items."""
        found = {}
        for item, own in enumerate(self.words):
            if 0 < len(own) < SHORT:
                found.setdefault(len(own), []).append((int(sequence_hashes(own, len(own))[0]), item))
        return {n: (np.array([h for h, _ in sorted(own)], np.uint64), np.array([i for _, i in sorted(own)]))
                for n, own in found.items()}

    def equal_items(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (index into `hashes`, item) of short items with the same word sequence."""
        known, items = self.short[length]
        at = np.flatnonzero(np.isin(hashes, known))
        first = np.searchsorted(known, hashes[at])
        n = np.searchsorted(known, hashes[at], "right") - first
        return np.repeat(at, n), items[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each 16-bit value is some fingerprint's block b, and where its fingerprints begin in the list of all."""
        values = prints.view(np.uint16).reshape(-1, 4)[:, b]
        order = np.argsort(values, kind="stable")
        starts = np.searchsorted(values[order], np.arange(65537))
        return np.diff(starts) > 0, starts, order

    def near(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, fingerprint of an item) within RADIUS bits."""
        found = []
        known = self.windows[size][2]
        for b, (marked, starts, owners) in enumerate(self.blocks[size]):
            values = prints.view(np.uint16).reshape(-1, 4)[:, b]
            window = np.flatnonzero(marked[values])
            first, last = starts[values[window]], starts[values[window].astype(np.int64) + 1]
            n = last - first
            window = np.repeat(window, n)
            owner = owners[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            close = np.bitwise_count(prints[window] ^ known[owner]) <= RADIUS
            found.append(window[close] * len(known) + owner[close])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(known), pairs % len(known)


def _similarity(item: Counter, passage: Counter) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    shared = (item & passage).total()
    return shared / max(item.total() + passage.total() - shared, 1)


def leaks_in(w: Words, index: ItemIndex) -> pd.DataFrame:
    """Row, item, first word, number of words and similarity of every item found in a block of texts."""
    hashes = w.hashes()
    n = len(hashes) // STRIDE
    steps = np.zeros((n + 1, 64), np.uint16)
    np.cumsum(_bits(hashes[: n * STRIDE]).reshape(n, STRIDE, 64).sum(1, dtype=np.uint16), axis=0, out=steps[1:])
    rows = w.rows()
    places = set()
    for size, (items, shifts, _) in index.windows.items():
        inside = np.flatnonzero(rows[: n * STRIDE : STRIDE][: max(n - size // STRIDE + 1, 0)]
                                == rows[size - 1 :: STRIDE][: max(n - size // STRIDE + 1, 0)])
        ones = steps[inside + size // STRIDE] - steps[inside]
        window, owner = index.near(size, _fingerprints(ones, size))
        begin = inside[window] * STRIDE
        places.update(zip(rows[begin].tolist(), items[owner].tolist(), (begin - shifts[owner]).tolist()))
    for length in index.short:
        at = w.runs(length)
        if len(at):
            found, items = index.equal_items(length, sequence_hashes(hashes, length)[at])
            places.update(zip(rows[at[found]].tolist(), items.tolist(), at[found].tolist()))
    shingles = sequence_hashes(hashes, SHINGLE)
    close = []
    for row, item, start in places:
        low = max(start, int(w.first[row]))
        high = min(start + len(index.words[item]), int(w.first[row + 1]))
        if len(index.words[item]) < SHINGLE:
            similarity = float(np.array_equal(index.words[item], hashes[low:high]))
        else:
            passage = shingles[low : max(high - SHINGLE + 1, low)]
            similarity = _similarity(index.shingles[item], Counter(passage.tolist()))
        if similarity >= SIMILAR:
            close.append((row, item, -similarity, low - int(w.first[row]), high - low))
    found, taken = [], {}
    for row, item, similarity, first, n_words in sorted(close):
        # Edits shift the words behind them: places that mostly overlap are one.
        others = taken.setdefault((row, item), [])
        if all(2 * abs(first - other) >= len(index.words[item]) for other in others):
            others.append(first)
            found.append((row, item, first, n_words, -similarity))
    return pd.DataFrame(found, columns=["row", "item", "first_word", "n_words", "similarity"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: the best place, its similarity, and the number of places."""
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    n_passes = -(-items.count() // ITEMS_AT_ONCE) or 1
    parts = [items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_passes)) == k) for k in range(n_passes)]
    kinds = (docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString())
    schema = (f"`{doc_id}` {kinds[0]}, `{item_id}` {kinds[1]}, first_word bigint, n_words bigint, "
              "similarity double, n_places bigint")

    def search(part: DataFrame) -> DataFrame:
        known = part.toPandas()
        index = ItemIndex(known["id"].tolist(), known["text"].tolist())

        def find(batches):
            for block in text_blocks(batches, text):
                found = leaks_in(compared_words(block.column(text)), index)
                places = found.groupby(["row", "item"])["similarity"].transform("size")
                best = (found.assign(n_places=places).sort_values(["similarity", "first_word"], ascending=[False, True])
                        .drop_duplicates(["row", "item"]))
                yield pa.RecordBatch.from_arrays(
                    [block.column(doc_id).take(pa.array(best["row"].to_numpy(np.int64))),
                     pa.array(index.ids[best["item"].to_numpy(np.int64)]),
                     *[pa.array(best[c].to_numpy(np.int64)) for c in ("first_word", "n_words")],
                     pa.array(best["similarity"].to_numpy(float)), pa.array(best["n_places"].to_numpy(np.int64))],
                    names=[doc_id, item_id, "first_word", "n_words", "similarity", "n_places"])

        return docs.select(doc_id, text).mapInArrow(find, schema)

    found = search(parts[0])
    for part in parts[1:]:
        found = found.union(search(part))
    return found
