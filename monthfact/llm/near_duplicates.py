"""Near duplicates by weighted MinHash over the multiset of five-word shingles.

A text's shingles count as often as they occur. Every shingle owns Poisson
processes over its weight: one for the first unit, then one for each doubling
(1 to 2, 2 to 4 and so on). Their points fall into the registers of the
signature at random, points above the shingle's weight are left out, and each
register keeps its earliest point. Two signatures then agree in a register with
a probability equal to the weighted Jaccard similarity of the texts. Points are
made in order of time and only until all registers are filled, so a long text
costs little more than reading it.

Equal word sequences are put together first. Signatures are cut into bands;
texts that share a band are compared with the best connected text of that band,
by their exact multiset similarity. That joins most groups at little cost. Where
a band still holds several classes, every pair of texts of different classes is
compared: the band is dealt into blocks, each two blocks meet in one place unless
both are of the band's largest class, and pairs whose signatures differ too much are left out before any text is read. So
no link between texts that share a band is lost, no table of pairs is written
for a large group, and no group is kept in one task.

Texts of fewer than five words have one shingle, all their words. Texts without
words, null ones included, are alone in their class. Classes are the connected
groups of links; the class id is the smallest document id. Repeated ids count as
one document with several texts; rows with a null id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.llm.tables import stored
from monthfact.llm.words import TEXT_BLOCK, Words, mix, sequence_hashes, text_blocks, words
from monthfact.operators.components import connected_components

SHINGLE = 5
SIMILAR = 0.8
BANDS = 24
BAND_ROWS = 5  # a pair at similarity 0.8 shares no band with probability 0.00007
REGISTERS = BANDS * BAND_ROWS
MIN_EQUAL = 72  # equal registers; a pair at similarity 0.8 has fewer with a probability below 0.000001
BLOCK_TEXTS = 256  # texts and words of a band's block, on average
BLOCK_WORDS = 500_000


def shingles(w: Words, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every shingle; texts shorter than a shingle have one of all their words."""
    hashes = w.hashes()
    at = w.runs(length)
    rows = np.searchsorted(w.first, at, "right") - 1
    found = sequence_hashes(hashes, length)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((w.counts > 0) & (w.counts < length))
    whole = [int(mix(np.array([hash(tuple(hashes[w.first[r] : w.first[r + 1]].tolist())) & (1 << 64) - 1],
                              np.uint64))[0]) for r in short.tolist()]
    return np.concatenate([rows, short]), np.concatenate([found, np.array(whole, np.uint64)])


def weighted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs and how often each occurs."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])])[: len(rows)])
    return rows[new], hashes[new], np.diff(np.append(new, len(rows)))


def signatures(n_rows: int, rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray,
               registers: int = REGISTERS) -> np.ndarray:
    """Per row, the earliest point of every register as 64-bit integers."""
    total = np.bincount(rows, weights, n_rows)
    until = (np.log(registers) + 5) * registers / np.maximum(total, 1)
    earliest = np.full((n_rows, registers), np.inf)
    open_rows = total > 0
    while open_rows.any():
        some = open_rows[rows]
        _add_points(earliest, rows[some], hashes[some], weights[some], until)
        # A register without a point so far may have an earlier one later on: look further.
        open_rows &= np.isinf(earliest).any(axis=1)
        until *= 2
    return earliest.view(np.uint64)


def _add_points(earliest, rows, hashes, weights, until) -> None:
    """Put all points before `until` of every shingle's processes into the registers."""
    registers = np.uint64(earliest.shape[1])
    flat = earliest.reshape(-1)
    low, high = 0, 1
    while len(rows):
        row, state, weight = rows, mix(hashes + np.uint64(high)), weights
        time = np.zeros(len(row))
        while len(row):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (high - low)
            alive = time < until[row]
            row, state, weight, time = row[alive], state[alive], weight[alive], time[alive]
            draw = mix(state ^ np.uint64(0xD1B54A32D192ED03))
            place = row * int(registers) + (draw % registers).astype(np.int64)
            if high > 1:
                below = low + (draw >> np.uint64(32)) * 2.0**-32 * (high - low) < weight
                np.minimum.at(flat, place[below], time[below])
            else:
                np.minimum.at(flat, place, time)
        low, high = high, high * 2
        more = weights > low
        rows, hashes, weights = rows[more], hashes[more], weights[more]


def _signed(texts: DataFrame) -> DataFrame:
    """Per document: a digest of its words (null without words), their number, its signature's bands and registers.

    A register is kept as one byte of its hash.
    """

    def sign(batches):
        for block in text_blocks(batches, "text"):
            w = words(block.column("text"))
            data, starts, _ = w.joined()
            data, edges = data.tobytes(), np.append(starts, len(data))[w.first].tolist()
            digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(edges, edges[1:])]
            first = {}
            own = np.array([first.setdefault(d, i) for i, d in enumerate(digests)])
            rows, hashes = shingles(w)
            once = own[rows] == rows
            found = signatures(len(own), *weighted(rows[once], hashes[once]))
            bands = np.zeros((len(own), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + found[:, k::BAND_ROWS]) + np.arange(BANDS, dtype=np.uint64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(own) + 1) * BANDS, pa.int32()), pa.array(bands[own].view(np.int64).reshape(-1)))
            registers = mix(found).astype(np.uint8)[own]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), pa.array(digests, pa.binary(), mask=w.counts == 0),
                 pa.array(w.counts.astype(np.int64)), lists, pa.array([r.tobytes() for r in registers], pa.binary())],
                names=["doc", "digest", "n_words", "bands", "registers"])

    return texts.mapInArrow(sign, "doc bigint, digest binary, n_words bigint, bands array<bigint>, registers binary")


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The exact weighted Jaccard similarity of the shingles of each pair of texts."""
    n = len(left)
    (rows_a, a), (rows_b, b) = shingles(words(left)), shingles(words(right))
    rows, hashes = np.concatenate([rows_a, rows_b]), np.concatenate([a, b])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((hashes, rows))
    rows, hashes, side = rows[order], hashes[order], side[order]
    if not len(rows):
        return np.zeros(n)
    new = np.concatenate([[True], (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])])
    element = np.cumsum(new) - 1
    in_b = np.bincount(element, side)
    in_a = np.bincount(element) - in_b
    row = rows[new]
    return np.bincount(row, np.minimum(in_a, in_b), n) / np.maximum(np.bincount(row, np.maximum(in_a, in_b), n), 1)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    def compare(batches):
        for batch in text_blocks(batches, "text_a"):
            for block in text_blocks([batch], "text_b"):
                close = similarities(block.column("text_a"), block.column("text_b")) >= SIMILAR
                yield block.select(["a", "b"]).filter(pa.array(close))

    pairs = stored(pairs, "near-duplicate-candidates")
    # Each side fetches its texts by itself, so that only texts of pairs meet in the last join, whose key has no skew.
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(
        pairs.join(texts.toDF("b", "text_b"), "b"), ["a", "b"]).select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(compare, "a bigint, b bigint").distinct(), "near-duplicate-links")


def _whole_blocks(batches) -> Iterator[pa.RecordBatch]:
    """Record batches sorted by `place`, cut anew so that no place is spread over two of them."""
    rest = []
    for batch in batches:
        if not batch.num_rows:
            continue
        places = batch.column("place").to_numpy()
        cut = int(np.searchsorted(places, places[-1]))
        if cut or (rest and rest[0].column("place")[0].as_py() != places[0]):
            yield pa.concat_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.concat_batches(rest)


def _candidates(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs in one place that are of different classes and have enough equal registers.

    Texts that share several bands are a pair in the first of them only.
    """
    place, group, band, part = (block.column(c).to_numpy() for c in ("place", "class", "band", "part"))
    within = block.column("within").to_numpy(zero_copy_only=False)
    bands = block.column("bands").flatten().to_numpy().reshape(-1, BANDS)
    registers = np.frombuffer(b"".join(block.column("registers").to_pylist()), np.uint8).reshape(-1, REGISTERS)
    left, found = np.arange(len(place)), []
    for distance in range(1, len(place)):
        left = left[: np.searchsorted(left, len(place) - distance)]
        left = left[place[left] == place[left + distance]]
        if not len(left):
            break
        a = left[(group[left] != group[left + distance]) & (within[left] | (part[left] != part[left + distance]))]
        a = a[(registers[a] == registers[a + distance]).sum(1) >= MIN_EQUAL]
        a = a[(bands[a] == bands[a + distance]).argmax(1) == band[a]]
        found.append(np.stack([a, a + distance]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
    return tuple(pairs[:, np.lexsort((pairs[1], pairs[0]))])


def _links_in(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of similar texts: enough links to join all classes that belong together."""
    a, b = _candidates(block)
    parts, done = [], 0
    for piece in text_blocks([block], "text"):
        rows, hashes, weights = weighted(*shingles(words(piece.column("text"))))
        parts.append((rows + done, hashes, weights))
        done += piece.num_rows
    rows, hashes, weights = (np.concatenate(column) for column in zip(*parts))
    _, shingle = np.unique(hashes, return_inverse=True)
    first = np.searchsorted(rows, np.arange(done + 1))
    total = np.bincount(rows, weights, done)
    own = np.zeros(len(hashes), np.int64)
    group, links = block.column("class").to_numpy().copy(), []
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    for start, stop in zip(starts, np.append(starts[1:], len(a))):
        one, others = a[start], b[start:stop]
        others = others[group[others] != group[one]]
        if not len(others):
            continue
        mine, near = slice(first[one], first[one + 1]), slice(first[others[0]], first[others[-1] + 1])
        own[shingle[mine]] = weights[mine]
        both = np.bincount(rows[near] - others[0], np.minimum(own[shingle[near]], weights[near]),
                           others[-1] - others[0] + 1)[others - others[0]]
        own[shingle[mine]] = 0
        close = others[both >= SIMILAR * (total[one] + total[others] - both)]
        joined, at = np.unique(group[close], return_index=True)
        links += [(one, other) for other in close[at]]
        group[np.isin(group, joined)] = group[one]
    found = np.array(links, int).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _bounded(block: pa.RecordBatch, max_bytes: int = TEXT_BLOCK) -> Iterator[pa.RecordBatch]:
    """A block cut between places into pieces of about `max_bytes` of text each (one place at least)."""
    places = block.column("place").to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], np.diff(places) != 0]))
    size = np.cumsum(pc.fill_null(pc.binary_length(block.column("text")), 0).to_numpy(zero_copy_only=False).astype(int))
    before = np.concatenate([[0], size])[starts]
    piece = 0
    while piece < len(starts):
        following = max(int(np.searchsorted(before, before[piece] + max_bytes)), piece + 1)
        stop = starts[following] if following < len(starts) else block.num_rows
        yield block.slice(starts[piece], stop - starts[piece])
        piece = following


def _dealt(members: DataFrame) -> DataFrame:
    """Texts of bands with several classes, dealt to the places where those of different classes meet.

    `members` has key, class, n_words and other columns. A band's largest class and the rest of its texts
    are cut into blocks. Every block of the rest meets all blocks; blocks of the largest class don't meet each other,
    so a large class is not copied as often as it has blocks.
    """
    def blocks(texts, n_words):
        return F.ceil(F.greatest(texts / BLOCK_TEXTS, n_words / BLOCK_WORDS)).cast("int")

    classes = members.groupBy("key", "class").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_words").alias("n_words"))
    mixed = stored(classes.groupBy("key").agg(
        F.count(F.lit(1)).alias("classes"), F.max(F.struct("texts", "n_words", "class")).alias("largest"),
        F.sum("texts").alias("texts"), F.sum("n_words").alias("n_words")).where("classes > 1").select(
        "key", F.col("largest.class").alias("largest"),
        blocks(F.col("largest.texts"), F.col("largest.n_words")).alias("own"),
        blocks(F.col("texts") - F.col("largest.texts"), F.col("n_words") - F.col("largest.n_words")).alias("rest")),
        "mixed-bands")
    of_largest = F.col("class") == F.col("largest")
    part = F.pmod(F.xxhash64("digest"), F.when(of_largest, F.col("own")).otherwise(F.col("rest")))
    return (members.join(mixed, "key")
            .withColumn("part", (part + F.when(of_largest, 0).otherwise(F.col("own"))).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.when(of_largest, F.col("own")).otherwise(0),
                                                      F.col("own") + F.col("rest") - 1)))
            .select("digest", "band", "part", (F.col("part") == F.col("other")).alias("within"),
                    F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("place")))


def _links_between_classes(distinct: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between texts of different classes that share a band."""

    def with_candidates(batches):
        for block in _whole_blocks(batches):
            yield block.take(pa.array(np.unique(np.concatenate(_candidates(block)))))

    def compare(batches):
        for whole in _whole_blocks(batches):
            for block in _bounded(whole):
                docs = block.column("doc")
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(side)) for side in _links_in(block)],
                                                 names=["a", "b"])

    classed = distinct.join(classes, F.col("doc") == F.col("node"), "left").withColumn(
        "class", F.coalesce("component", "doc"))
    dealt = _dealt(classed.select("digest", "class", "n_words", F.posexplode("bands").alias("band", "key")))
    signed = dealt.join(classed.select("digest", "doc", "class", "bands", "registers"), "digest").drop("digest")
    near = stored(signed.repartition("place").sortWithinPartitions("place")
                  .mapInArrow(with_candidates, signed.schema), "near-duplicate-candidates")
    return stored(near.join(texts, "doc").repartition("place").sortWithinPartitions("place")
                  .mapInArrow(compare, "a bigint, b bigint").distinct(), "near-duplicate-links")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id and `class_id`, the smallest id of its group of near duplicates."""
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"),
                                                         F.col(text).alias("text"))
    signed = stored(_signed(texts), "signatures")
    distinct = stored(signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc").alias("doc"), *[F.min_by(c, "doc").alias(c) for c in ("n_words", "bands", "registers")]),
        "distinct-texts")
    band = distinct.select("doc", F.explode("bands").alias("key"))
    # The original of many edited copies shares more bands with them than they share with each other.
    shared = band.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    member = stored(band.join(shared, "key"), "shared-bands")
    known = member.join(member.groupBy("doc").agg(F.sum("size").alias("reach")), "doc")
    centres = known.groupBy("key").agg(F.max_by("doc", F.struct("reach", -F.col("doc"))).alias("centre"))
    links = _verified(member.join(centres, "key").where("doc <> centre")
                      .select(F.least("centre", "doc").alias("a"), F.greatest("centre", "doc").alias("b")).distinct(),
                      texts)
    classes = stored(connected_components(links, "a", "b"), "near-duplicate-classes")
    missing = _links_between_classes(distinct, classes, texts)
    if not missing.isEmpty():
        classes = stored(connected_components(classes.toDF("a", "b").union(missing), "a", "b"), "near-duplicate-classes")
    copies = signed.select("doc", "digest").join(
        distinct.select("digest", F.col("doc").alias("first")), "digest", "left")
    return (copies.join(classes, F.col("first") == F.col("node"), "left")
            .groupBy("doc").agg(F.min(F.coalesce("component", "first", "doc")).alias("class_id"))
            .select(F.col("doc").cast(docs.schema[doc_id].dataType).alias(doc_id), "class_id"))
