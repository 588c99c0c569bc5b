"""Repeated passages, near duplicates and benchmark items against plain brute-force versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from samples import split_words
from monthfact.llm import near_duplicates
from monthfact.llm.benchmark_leaks import benchmark_leaks
from monthfact.llm.near_duplicates import near_duplicate_classes, signatures, weighted
from monthfact.llm.repeated_passages import without_repeated_passages
from monthfact.llm.words import mix


def _kept_words(rows, window=20):
    seen, out = set(), {}
    for i, text in sorted(rows):
        w, removed = split_words(text), set()
        for k in range(len(w) - window + 1):
            passage = tuple(w[k : k + window])
            if passage in seen:
                removed.update(range(k, k + window))
            seen.add(passage)
        out[i] = (len(w), len(removed), " ".join(x for k, x in enumerate(w) if k not in removed))
    return out


def test_later_copies_of_passages_are_removed(corpus, odd_texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in
           without_repeated_passages(corpus(odd_texts)).collect()}
    assert got == _kept_words(odd_texts)


@pytest.mark.parametrize("chunk", [1, 7])
def test_a_passage_in_every_document_is_compared_in_chunks(corpus, odd_texts, chunk):
    # Made up: one notice in all documents, with small changes around and inside it.
    notice = " ".join(f"notice{k}" for k in range(60))
    rows = odd_texts + [(5000 + i, f"start{i % 7} {notice if i % 3 else notice.replace('notice30', f'edit{i % 5}')} end{i}")
                        for i in range(60)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in
           without_repeated_passages(corpus(rows).repartition(20), chunk=chunk).collect()}
    assert got == _kept_words(rows)


def test_rows_with_one_id_and_text_are_one_document(corpus):
    text = " ".join(map(str, range(50)))
    rows = without_repeated_passages(corpus([(1, text), (1, text), (None, text)])).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, 0), (False, 0), (True, 50)]


def _shingles(text):
    w = split_words(text)
    return Counter(tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1))))


def _linked_groups(rows):
    shingles = {i: _shingles(t) for i, t in rows}
    group = {i: i for i in shingles}
    for a, b in combinations(shingles, 2):
        both = sum((shingles[a] & shingles[b]).values())
        if both and both >= 0.8 * sum((shingles[a] | shingles[b]).values()):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicate_classes_are_the_linked_groups(corpus, odd_texts):
    assert dict(map(tuple, near_duplicate_classes(corpus(odd_texts)).collect())) == _linked_groups(odd_texts)


def _edited(rng, text, n):
    changed = list(text)
    for k in range(n):
        changed[rng.randrange(k * len(text) // n, (k + 1) * len(text) // n)] = f"edit{rng.random()}"
    return changed


def test_edited_copies_join_their_original_whatever_their_ids(corpus):
    # Made up: copies near their original but not near each other, and copies of copies, which have no common centre.
    rng, texts = random.Random(11), []
    for copies, further in ((60, 0), (8, 8), (8, 8), (8, 8)):
        original = [f"w{rng.random()}" for _ in range(300)]
        near = [_edited(rng, original, 5) for _ in range(copies)]
        texts += [original, *near, *[_edited(rng, c, 5) for c in near for _ in range(further)]]
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    assert dict(map(tuple, near_duplicate_classes(corpus(rows)).collect())) == _linked_groups(rows)


def test_blocks_of_a_band_leave_out_no_pair(corpus, monkeypatch):
    # Made up: every text is an edited copy of the one before it.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    rng = random.Random(12)
    chain = [[f"w{rng.random()}" for _ in range(300)]]
    for _ in range(40):
        chain.append(_edited(rng, chain[-1], 5))
    rows = list(zip(rng.sample(range(10_000), len(chain)), map(" ".join, chain)))
    assert dict(map(tuple, near_duplicate_classes(corpus(rows)).collect())) == _linked_groups(rows)


def test_a_large_class_is_not_copied_to_every_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)
    rows = [(i.to_bytes(4, "big"), 1 if i < 1000 else i, 5, 0, 7) for i in range(1008)] + [(b"x", 3, 5, 0, 8)] * 3
    dealt = near_duplicates._dealt(
        spark.createDataFrame(rows, "digest binary, class long, n_words long, band int, key long")).toPandas()
    # 1000 texts of one class in 100 blocks, each in one place; 8 others visit all these places and their own.
    assert len(dealt) == 1000 + 8 * (100 + 1)
    met = dealt.groupby("place")["digest"].apply(set)
    assert set.union(*(m for m in met if rows[1000][0] in m)) == {r[0] for r in rows[:1008]}


def test_signatures_estimate_the_weighted_similarity():
    rng, errors = np.random.default_rng(3), []
    for trial in range(150):
        a = rng.integers(0, 40, 300)
        b = np.where(rng.random(300) < 0.2, rng.integers(40, 80, 300), a)
        x, y = Counter(a.tolist()), Counter(b.tolist())
        hashes = mix(np.arange(80, dtype=np.uint64) + np.uint64(trial * 100))
        found = signatures(2, *weighted(np.repeat([0, 1], 300), hashes[np.concatenate([a, b])]))
        errors.append((found[0] == found[1]).mean() - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.015


def test_benchmark_items_are_found_wherever_they_lie(spark, corpus, odd_texts):
    long = [(i, t) for i, t in odd_texts if 60 < len(split_words(t)) < 1000]
    items = {k: " ".join(split_words(t)[7 : 7 + n]) for k, ((_, t), n) in enumerate(zip(long[:12], range(16, 64, 4)))}
    hosts = [(5000 + 10 * k + shift, "lead " * shift + items[k].replace("a", "A") + ". And more of it.")
             for k in items for shift in range(5)]
    benchmark = spark.createDataFrame([*items.items(), (99, None), (98, "too short")], "item_id long, text string")
    clean = [(9000, "nothing of interest here " * 30), (9001, None), (9002, "")]
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(corpus(hosts + clean), benchmark).collect()}
    assert {(i, (i - 5000) // 10) for i, _ in hosts} <= found
    assert not {i for i, _ in found} & {9000, 9001, 9002}


def test_edited_benchmark_items_are_found(spark, corpus):
    # Made up: items with one phrase replaced, still similar enough.
    rng, items, hosts = random.Random(13), [], []
    for k in range(120):
        n = (59, 100, 200, 400)[k % 4]
        item = [f"w{rng.randrange(3000)}" for _ in range(n)]
        size = (2, 6, 17, 36)[k % 4]
        at = rng.randrange(n - size)
        edited = item[:at] + [f"new{rng.random()}".replace(".", "") for _ in range(size)] + item[at + size :]
        items.append((k, " ".join(item)))
        hosts.append((k, "lead " * (k % 7) + " ".join(edited) + " and more of it"))
    found = benchmark_leaks(corpus(hosts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_places) for r in found) == [(k, k, 1) for k in range(120)]


def test_short_benchmark_items_are_found(spark, corpus):
    items = [(1, "Who wrote Hamlet?"), (2, "What is the boiling point of water at sea level?"), (3, "光の速さはどれくらいですか"),
             (4, "水在标准大气压下的沸点是多少摄氏度请选择正确答案"), (5, "?!")]
    docs = [(k, f"Some text before. {text} And after.") for k, text in items[:2]]
    docs += [(k, f"前の文{text}後の文") for k, text in items[2:4]] + [(9, "Who wrote it? Hamlet did. 光の速さ"), (10, None)]
    found = benchmark_leaks(corpus(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity, r.n_places) for r in found) == [(k, k, 1.0, 1) for k in range(1, 5)]


def test_empty_tables(spark, corpus):
    none = corpus([(1, "x")]).where("false")
    assert without_repeated_passages(none).isEmpty()
    assert near_duplicate_classes(none).isEmpty()
    assert benchmark_leaks(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
