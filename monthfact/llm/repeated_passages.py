"""Removal of passages that occur earlier in the corpus, by super-k-mer partitioning.

A window is a fixed number of consecutive words of one document. The minimiser
of a window is its word group of smallest hash; consecutive windows mostly share
it, so they travel together as one packed string to the partition of their
minimiser. Equal windows have equal minimisers and meet there, where sorting
finds all copies of a window and keeps the first one. Every word inside a later
copy is removed.

Groups of copies stay small everywhere: equal packed strings of one block of
texts are settled before the shuffle, and word groups that hold a notable share
of the corpus (found by counting all of it) are used as minimisers only where a
window has no rarer one. At most 2 / share groups can be that common. The strings of
one minimiser are compared chunk by chunk in order of their documents, and only
those with the first occurrence of a window stay in memory for the next chunk.

Documents are ordered by id, null ids last; rows with equal id and text count as
one document, and both lose the same words. Null and short texts keep all words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.llm.tables import stored
from monthfact.llm.words import Words, sequence_hashes, text_blocks, words

WINDOW = 20  # words of a window
GROUP = 2  # words of a minimiser
BLOCK = 4 << 20  # bytes of text searched at a time
CHUNK = 100_000  # packed strings compared at a time

# `place` holds the text's checksum and the first word; `packed` the words, or four bytes for the length of a
# range that is already known to be repeated (a window is never so short).
_PACKED = "key bigint, doc bigint, place bigint, packed binary"


def _documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The identity of each document and its text."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                       F.hash(content).alias("copy"), content.alias("text"))


def common_groups(texts: DataFrame, share: float, length: int = GROUP) -> np.ndarray:
    """Hashes of all word groups that make up at least `share` of the corpus's groups (and few others).

    A group of that share has at least half of its occurrences in blocks where
    its own share is `share / 2` or more, so only those blocks need to report it.
    """

    def count(batches):
        for block in text_blocks(batches, "text", BLOCK):
            w = words(block.column("text"))
            at = w.runs(length)
            found, n = np.unique(sequence_hashes(w.hashes(), length)[at], return_counts=True)
            often = n >= max(2.0, share / 2 * len(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(n[often], 0)),
                 pa.array(np.append(np.zeros(often.sum(), np.int64), len(at)))], names=["key", "n", "total"])

    reported = stored(texts.select("text").mapInArrow(count, "key bigint, n bigint, total bigint"), "common-groups")
    total = reported.agg(F.sum("total")).first()[0] or 0
    common = (reported.where("n > 0").groupBy("key").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= max(2.0, share / 2 * total)).select("key").toPandas())
    return np.sort(common["key"].to_numpy(np.int64).view(np.uint64))


def _minimisers(hashes: np.ndarray, window: int, group: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group hashes, and for every window the place of its smallest group, the leftmost of equal ones."""
    groups = sequence_hashes(hashes, group)
    order = groups >> np.uint64(1)
    if len(common):
        near = np.minimum(np.searchsorted(common, groups), len(common) - 1)
        order = order | (common[near] == groups).astype(np.uint64) << np.uint64(63)
    best, size, reach = np.arange(len(groups)), 1, window - group + 1

    def smaller(left, right):
        return np.where(order[right] < order[left], right, left)

    while size * 2 <= reach:
        best, size = smaller(best[:-size], best[size:]), size * 2
    rest = reach - size
    return groups, smaller(best[:-rest], best[rest:]) if rest else best


def packed_windows(texts: DataFrame, common: np.ndarray, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """One row per run of windows with one minimiser, and one per range found to be repeated within a block."""

    def pack(batches):
        for block in text_blocks(batches, "text", BLOCK):
            w = words(block.column("text"))
            at = w.runs(window)
            if not len(at):
                continue
            groups, place = _minimisers(w.hashes(), window, group, common)
            place = place[at]
            new = np.flatnonzero(np.diff(place, prepend=-1))
            begin, last = at[new], at[np.append(new[1:], len(at)) - 1]
            row = np.searchsorted(w.first, begin, "right") - 1
            doc = block.column("doc").to_numpy()[row]
            copy = block.column("copy").to_numpy()[row]
            first = begin - w.first[row]
            order = np.lexsort((first, copy, doc))
            data, starts, ends = w.joined()
            data = data.tobytes()
            strings = pa.array([data[a:b] for a, b in zip(starts[begin[order]].tolist(),
                                                          ends[last[order] + window - 1].tolist())], pa.binary())
            out = pd.DataFrame({"key": groups[place[new]].view(np.int64), "doc": doc, "copy": copy, "first": first,
                                "n_words": last - begin + window}).iloc[order].reset_index(drop=True)
            # Equal strings of the block: the first travels, the others are repeats of it.
            code = strings.dictionary_encode().indices.to_numpy()
            fresh = np.diff(np.maximum.accumulate(code), prepend=-1) > 0
            leader = np.flatnonzero(fresh)[code]
            same = (out[["doc", "copy", "first"]].to_numpy() == out[["doc", "copy", "first"]].to_numpy()[leader])
            repeat = np.flatnonzero(~same.all(axis=1))
            ranges = _merged(out.iloc[repeat])
            sent = np.flatnonzero(fresh)
            yield _batch(out.iloc[sent], strings.take(pa.array(sent)))
            yield _batch(ranges, pa.array(ranges["n_words"].to_numpy(np.int32)).view(pa.binary(4)).cast(pa.binary()))

    return texts.mapInArrow(pack, _PACKED)


def _merged(ranges: pd.DataFrame) -> pd.DataFrame:
    """Join the ranges of a document that touch; they come in order."""
    if ranges.empty:
        return pd.DataFrame(columns=["key", "doc", "copy", "first", "n_words"], dtype=np.int64)
    doc, copy, first = (ranges[c].to_numpy() for c in ("doc", "copy", "first"))
    stop = first + ranges["n_words"].to_numpy()
    fresh = np.ones(len(ranges), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (first[1:] > stop[:-1])
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(ranges)) - 1
    return pd.DataFrame({"key": doc[begin] * 31 + first[begin], "doc": doc[begin], "copy": copy[begin],
                         "first": first[begin], "n_words": stop[end] - first[begin]})


def _batch(rows: pd.DataFrame, packed: pa.Array) -> pa.RecordBatch:
    place = (rows["copy"].to_numpy(np.int64) << 32) | rows["first"].to_numpy(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["key"].to_numpy(np.int64)), pa.array(rows["doc"].to_numpy(np.int64)), pa.array(place), packed],
        names=["key", "doc", "place", "packed"])


def _placed(table: pa.Table) -> pd.DataFrame:
    place = table.column("place").to_numpy()
    return pd.DataFrame({"key": table.column("key").to_numpy(), "doc": table.column("doc").to_numpy(),
                         "copy": place >> 32, "first": place & 0xFFFFFFFF})


def _by_key(batches, rows: int):
    """Tables of about `rows` rows, with whether their last key goes on; only a key with more rows than that is split."""
    held = None
    for batch in batches:
        held = pa.concat_tables([held, pa.table(batch)]) if held is not None else pa.table(batch)
        if held.num_rows >= rows:
            keys = held.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            yield held.slice(0, cut or held.num_rows).combine_chunks(), not cut
            held = held.slice(cut).combine_chunks() if cut else None
    if held is not None and held.num_rows:
        yield held.combine_chunks(), False


def _later_copies(table: pa.Table, window: int, n_settled: int = 0) -> tuple[pd.DataFrame, np.ndarray]:
    """Word ranges covered by windows that occur earlier, and the strings in which a window occurs first.

    The first `n_settled` strings are compared with, but their own ranges are known already.
    """
    ids = _placed(table)
    n_same = ids.groupby("key", sort=False)["key"].transform("size").to_numpy()
    some = np.flatnonzero(n_same > 1)
    some = some[np.lexsort(tuple(ids[c].to_numpy()[some] for c in ("first", "copy", "doc")))]
    if not len(some):
        return pd.DataFrame({c: [] for c in ("doc", "copy", "first", "n_words")}, dtype=np.int64), np.arange(len(ids))
    packed = table.column("packed").combine_chunks().take(pa.array(some))
    w: Words = words(packed)
    at = w.runs(window)
    row = np.searchsorted(w.first, at, "right") - 1
    doc, copy = ids["doc"].to_numpy()[some][row], ids["copy"].to_numpy()[some][row]
    start = ids["first"].to_numpy()[some][row] + at - w.first[row]
    _, first, group = np.unique(sequence_hashes(w.hashes(), window)[at], return_index=True, return_inverse=True)
    leader = first[group]
    data = w.data.tobytes()
    begin, end = w.starts[at], w.ends[at + window - 1]

    # Runs of windows that follow windows of one earlier string are compared as one piece of text.
    own = np.arange(len(at))
    run = np.flatnonzero((np.diff(leader - own, prepend=np.nan) != 0) | (np.diff(row, prepend=-1) != 0)
                         | (np.diff(row[leader], prepend=-1) != 0))
    stop = np.append(run[1:], len(at)) - 1
    wrong = [(a, b) for a, b, p, q, r, s in zip(
        run.tolist(), stop.tolist(), begin[run].tolist(), end[stop].tolist(),
        begin[leader[run]].tolist(), end[leader[stop]].tolist()) if p != r and data[p:q] != data[r:s]]
    if wrong:  # different windows with one hash: compare the windows of those hashes themselves
        doubtful = np.isin(group, group[np.concatenate([np.arange(a, b + 1) for a, b in wrong])])
        seen: dict[bytes, int] = {}
        for i in np.flatnonzero(doubtful).tolist():
            leader[i] = seen.setdefault(data[begin[i] : end[i]], i)

    earlier = (doc != doc[leader]) | (copy != copy[leader]) | (start != start[leader])
    earlier &= some[row] >= n_settled
    found = pd.DataFrame({"doc": doc[earlier], "copy": copy[earlier], "first": start[earlier], "n_words": window})
    return _merged(found), np.unique(some[row[leader]])


def repeated_ranges(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                    chunk: int = CHUNK) -> DataFrame:
    """Word ranges (`first`, `n_words`) to remove, per document identity (`doc`, `copy`); ranges may overlap."""
    texts = _documents(docs, doc_id, text)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_groups(texts, 1 / (20 * partitions))

    def compare(batches):
        seen = None  # strings of an unfinished key that hold the first occurrence of a window
        for table, goes_on in _by_key(batches, chunk):
            known = pc.equal(pc.binary_length(table.column("packed")), 4).to_numpy()
            lengths = table.column("packed").filter(pa.array(known)).cast(pa.binary(4)).combine_chunks()
            settled = _placed(table.filter(pa.array(known)))[["doc", "copy", "first"]].assign(
                n_words=lengths.view(pa.int32()).to_numpy())
            strings, n_seen = table.filter(pa.array(~known)), 0
            if seen is not None:
                strings, n_seen = pa.concat_tables([seen, strings]).combine_chunks(), seen.num_rows
            found, firsts = _later_copies(strings, window, n_seen)
            same = strings.column("key").to_numpy()[firsts] == table.column("key")[0].as_py()
            seen = strings.take(pa.array(firsts[same])) if goes_on else None
            out = pd.concat([settled, found[settled.columns]]).astype(np.int64)
            yield pa.RecordBatch.from_pandas(out.astype({"copy": np.int32, "first": np.int32, "n_words": np.int32}),
                                             preserve_index=False)

    packed = packed_windows(texts, common, window)
    return packed.repartition("key").sortWithinPartitions("key", "doc", "place").mapInArrow(
        compare, "doc bigint, copy int, first int, n_words int")


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              window: int = WINDOW, chunk: int = CHUNK) -> DataFrame:
    """Every document's id, `n_words`, `n_removed` and `kept_text`: the kept words with one space between."""
    ranges = stored(
        repeated_ranges(docs, doc_id, text, window, chunk).groupBy("doc", "copy").agg(
            F.collect_list("first").alias("firsts"), F.collect_list("n_words").alias("lengths")),
        "repeated-ranges")
    texts = _documents(docs.select(doc_id, text), doc_id, text)
    joined = texts.join(ranges, ["doc", "copy"], "left").select("doc", "text", "firsts", "lengths")

    def remove(batches):
        for block in text_blocks(batches, "text", BLOCK):
            w = words(block.column("text"))
            firsts, lengths = block.column("firsts"), block.column("lengths")
            n_ranges = firsts.value_lengths().fill_null(0).to_numpy()
            begin = np.repeat(w.first[:-1], n_ranges) + firsts.flatten().to_numpy()
            change = np.bincount(begin, minlength=len(w.starts) + 1).astype(np.int64)
            change -= np.bincount(begin + lengths.flatten().to_numpy(), minlength=len(w.starts) + 1)
            kept = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(kept)])[w.first]
            data, starts, ends = w.joined(kept)
            data, edges = data.tobytes(), np.append(starts, len(data)).tolist()
            texts = [data[edges[a] : max(edges[b] - 1, edges[a])].decode()
                     for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), pa.array(w.counts), pa.array(w.counts - np.diff(before)), pa.array(texts)],
                names=["doc", "n_words", "n_removed", "kept_text"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return joined.mapInArrow(remove, "doc bigint, n_words bigint, n_removed bigint, kept_text string").select(
        F.nullif("doc", F.lit((1 << 63) - 1)).cast(kind).alias(doc_id), "n_words", "n_removed", "kept_text")
