"""Licence notices in texts, found by the rare words of known notices and their relative positions.

How many documents contain each word of the notices is counted over the whole corpus first. The rarest words of
every notice, by these counts, form a positional index: word -> (notice, position). In a text, each such word
points to where a notice would have to begin. Where enough of a notice's rare words point to the same place, up to a
few words more or less between them, and its mandatory phrases stand there as well, the notice is found. So common words
such as "license" or "the" start no search, and a notice with edited, missing or added words is still found.

Words are runs of digits, letters and non-ASCII characters, with A to Z in lower case. Null texts are empty. Every
document has a row; repeated ids keep their rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.llm.words import PUNCTUATION, Words, text_blocks, words

# Phrases that are reported wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, wording and mandatory phrases of common licence notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0", ["apache org licenses"]),
    ("agpl", "under the terms of the GNU Affero General Public License", ["affero general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", ["redistribution and use", "conditions are met"]),
    ("bsd", "released under the BSD License", ["bsd license"]),
    ("cc-by-nc", "licensed under CC BY-NC", ["cc by nc"]),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial", ["attribution noncommercial"]),
    ("cc-by-sa", "licensed under CC BY-SA", ["cc by sa"]),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike", ["attribution sharealike"]),
    ("cc0", "CC0 1.0 Universal", ["cc0"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", ["free software foundation"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ["with or without fee"]),
    ("lgpl", "under the terms of the GNU Lesser General Public License", ["lesser general public license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", ["hereby granted free of charge"]),
    ("mit", "released under the MIT License", ["mit license"]),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License", ["mozilla public license"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["unencumbered software"]),
]

SLACK = 3  # words added or missing between two rare words of a notice
FOUND = 0.5  # share of a notice's rare words, weighted by rarity, that must agree


def plain(phrase: str) -> list[str]:
    return re.findall("[0-9a-z]+", phrase.lower())


@dataclass
class Index:
    """The words of all notices by hash, and which notice holds its rare ones where."""

    hashes: np.ndarray
    phrases: list[tuple[str, list[int]]]  # label and word numbers of the phrases reported everywhere
    notices: list[tuple[str, int, list[tuple[int, int, float]], list[list[int]]]]  # label, words, rare words, mandatory

    def numbers(self, w: Words) -> np.ndarray:
        """The number of every word of a block of texts among the notices' words, or -1."""
        found = w.hashes()
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, at, -1)


def notice_words() -> tuple[list[str], np.ndarray]:
    """The distinct words of all notices and phrases, in order of their hashes, and these."""
    texts = [*PHRASES, *[text for _, text, _ in NOTICES], *[p for _, _, must in NOTICES for p in must]]
    distinct = sorted({word for text in texts for word in plain(text)})
    hashes = np.array([words(pa.array([word])).hashes()[0] for word in distinct], np.uint64)
    order = np.argsort(hashes)
    return [distinct[i] for i in order], hashes[order]


def build_index(documents_with: dict[int, int], n_documents: int) -> Index:
    """The positional index, from the number of documents that contain each word."""
    distinct, hashes = notice_words()
    number = {word: i for i, word in enumerate(distinct)}
    rarity = [np.log((n_documents + 2) / (documents_with.get(i, 0) + 1)) for i in range(len(distinct))]

    def numbered(phrase: str) -> list[int]:
        return [number[word] for word in plain(phrase)]

    notices = []
    for label, text, mandatory in NOTICES:
        own = numbered(text)
        least = np.median([rarity[i] for i in own])
        rare = [(i, position, rarity[i]) for position, i in enumerate(own) if rarity[i] >= least]
        notices.append((label, len(own), rare, [numbered(p) for p in mandatory]))
    return Index(hashes, [(label, numbered(p)) for p, label in PHRASES.items()], notices)


def phrase_places(numbers: np.ndarray, w: Words, phrase: list[int]) -> np.ndarray:
    """The words at which a phrase begins; it ends in the same text."""
    at = np.flatnonzero(numbers == phrase[0])
    row = np.searchsorted(w.first, at, "right") - 1
    at = at[at + len(phrase) <= w.first[row + 1]]
    for step, word in enumerate(phrase[1:], 1):
        at = at[numbers[at + step] == word]
    return at


def notice_rows(numbers: np.ndarray, w: Words, length: int, rare: list[tuple[int, int, float]],
                mandatory: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The texts that hold a notice, and the weighted share of its rare words found together there."""
    places = [phrase_places(numbers, w, phrase) for phrase in mandatory]
    none = np.zeros(0, np.int64), np.zeros(0)
    if not all(len(p) for p in places):
        return none
    hits = [(np.flatnonzero(numbers == word), position, weight) for word, position, weight in rare]
    at = np.concatenate([a for a, _, _ in hits])
    if not len(at):
        return none
    position = np.repeat([p for _, p, _ in hits], [len(a) for a, _, _ in hits])
    weight = np.repeat([x for _, _, x in hits], [len(a) for a, _, _ in hits])
    row, begin = np.searchsorted(w.first, at, "right") - 1, at - position
    order = np.lexsort((position, begin, row))
    row, begin, position, weight = row[order], begin[order], position[order], weight[order]
    # Words that point to nearly the same beginning belong together; each position counts once.
    group = np.cumsum(np.concatenate([[False], (np.diff(row) != 0) | (np.diff(begin) > SLACK)]))
    _, once = np.unique(group * length + position, return_index=True)
    share = np.bincount(group[once], weight[once]) / sum(x for _, _, x in rare)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    last = np.append(first[1:], len(group)) - 1
    good = share >= FOUND
    for found in places:
        after = np.searchsorted(found, np.maximum(begin[first] - SLACK, w.first[row[first]]))
        inside = found[np.minimum(after, len(found) - 1)]
        good &= (after < len(found)) & (inside <= np.minimum(begin[last] + length + SLACK, w.first[row[first] + 1] - 1))
    return row[first][good], np.minimum(share[good], 1)


def _blocks(batches):
    """Blocks of texts with the words that the scan compares."""
    for block in text_blocks(batches, "text"):
        yield block, words(pc.ascii_lower(block.column("text")), PUNCTUATION)


def word_document_counts(docs: DataFrame, text: str = "text") -> tuple[dict[int, int], int]:
    """How many documents contain each word of the notices, by word number, and how many documents there are."""
    index = Index(notice_words()[1], [], [])

    def count(batches):
        for block, w in _blocks(batches):
            numbers = index.numbers(w)
            known = np.flatnonzero(numbers >= 0)
            row = np.searchsorted(w.first, known, "right") - 1
            distinct = np.unique(row * len(index.hashes) + numbers[known]) % len(index.hashes)
            word, n = np.unique(distinct, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(word, -1), pa.int32()),
                                              pa.array(np.append(n, block.num_rows), pa.int64())], names=["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word int, n bigint")
    found = {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return found, found.pop(-1, 0)


def license_labels(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that every document names.

    Columns: the id, n_words, n_base (places of PHRASES), first_word and last_word (where the first and last of them
    begin), base_labels, labels (with those of found notices) and score (0 to 1, how completely the best
    notice or phrase was found).
    """
    index = build_index(*word_document_counts(docs, text))

    def scan(batches):
        for block, w in _blocks(batches):
            numbers, n = index.numbers(w), block.num_rows
            base, labels, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
            places = []
            for label, phrase in index.phrases:
                at = phrase_places(numbers, w, phrase)
                places.append(at)
                for row in np.unique(np.searchsorted(w.first, at, "right") - 1).tolist():
                    base[row].add(label)
                    score[row] = 1
            at = np.sort(np.concatenate(places))
            bounds = np.searchsorted(at, w.first)
            n_base, some = np.diff(bounds), np.diff(bounds) > 0
            first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
            first[some] = at[bounds[:-1][some]] - w.first[:-1][some]
            last[some] = at[bounds[1:][some] - 1] - w.first[:-1][some]
            for label, length, rare, mandatory in index.notices:
                for row, share in zip(*(a.tolist() for a in notice_rows(numbers, w, length, rare, mandatory))):
                    labels[row].add(label)
                    score[row] = max(score[row], share)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(w.counts.astype(np.int64)), pa.array(n_base.astype(np.int64)),
                 pa.array(first, mask=~some), pa.array(last, mask=~some),
                 pa.array([",".join(sorted(b)) for b in base]),
                 pa.array([",".join(sorted(b | more)) for b, more in zip(base, labels)]), pa.array(score)],
                names=["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        scan, f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
              "labels string, score double").withColumnRenamed("id", doc_id)
