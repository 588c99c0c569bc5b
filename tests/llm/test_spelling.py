"""Spelling variants against comparing every word with every other one."""

from __future__ import annotations

import random
from collections import Counter

from monthfact.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def compared(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), words[w], len(near[w]), words.get(form.get(w))) for w in words}


def test_every_near_pair_is_found(spark, corpus):
    # Invented words over few letters, so that many are near each other, with chains of forms and ties.
    rng = random.Random(11)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abéz", k=rng.randint(6, 12)))
        times = rng.choice([5, 30, 200])
        for _ in range(12):
            counts[word] += times
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "z", word[at] + "b"]) + word[at + 1:]
            times = max(times // rng.choice([1, 5, 6]), 4)
    runs = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(runs)
    texts = [" 1,".join(runs[i::40]) for i in range(40)]
    found = spelling.spelling_variants(corpus(list(enumerate(texts))))
    rows = [tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == compared(counts)
    assert any(form and root != form for _, form, root, *_ in rows)


def test_letters_case_and_odd_texts(spark, corpus):
    texts = [None, "", " 12 ", "Éclairs éclairs ECLAIRS eclairs×1", "x" * 70_000, "short " * 9]
    found = {r["word"]: r["n"] for r in spelling.word_counts(corpus(list(enumerate(texts)))).collect()}
    assert found == {"Éclairs": 1, "éclairs": 1, "eclairs": 1, "eclairs×": 1, "x" * 70_000: 1}
    assert spelling.spelling_variants(corpus([(1, None)])).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 7)
    text = "one two, three " * 5 + "abcdefghijklmnopqrstuvwxyz"
    assert sum(spelling.letter_runs(text), []) == spelling.LETTERS.findall(text)
