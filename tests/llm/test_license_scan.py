"""Licence notices in made-up texts: phrases by position, whole and edited notices, and texts that only sound alike."""

from __future__ import annotations

import re

from monthfact.llm.license_scan import NOTICES, PHRASES, license_labels

MIT = next(text for label, text, _ in NOTICES if label == "mit")


def scanned(corpus, texts):
    return {r["doc_id"]: r for r in license_labels(corpus(list(enumerate(texts)))).collect()}


def test_phrases_match_a_plain_search(corpus, odd_texts):
    texts = [t for _, t in odd_texts] + [
        "All rights\nreserved. CC-BY all rights", "reserved", "GNU General Public License all RIGHTS reserved",
        "cc by cc by", "cc bÝ", "General Public-License,", "x" * 100_000 + " all rights reserved"]
    for i, row in scanned(corpus, texts).items():
        text = "".join(c.lower() if c.isascii() else c for c in texts[i] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((at for at, _ in places), default=None)
        assert row["last_word"] == max((at for at, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row["labels"].split(",")) or not places


def test_notices_are_found_whole_and_edited_but_not_in_pieces(corpus):
    words = MIT.split()
    edited = words[:9] + ["really"] + words[9:14] + words[15:]
    texts = [f"before {text} after" for _, text, _ in NOTICES]
    texts += [" ".join(edited), "permission was granted to a person", " ".join(reversed(words)), "the MIT has a licence",
              "plain prose " * 50]
    found = scanned(corpus, texts)
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in found[i]["labels"].split(",") and found[i]["score"] > 0.9
    n = len(NOTICES)
    assert found[n]["labels"] == "mit" and 0.5 <= found[n]["score"] <= 1
    assert [found[i]["labels"] for i in range(n + 1, n + 5)] == [""] * 4


def test_empty_table(corpus):
    assert license_labels(corpus([])).count() == 0
