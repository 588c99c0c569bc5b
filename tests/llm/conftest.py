"""Small tables for the corpus operators; the Spark session comes from the folder above."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

from monthfact.llm.tables import ship_code
from samples import split_words


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table from (doc_id, text) rows, with an extra column that clashes with inner names."""
    ship_code(spark)

    def make(rows):
        return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", len(t or ""), "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, doc string")

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Null, empty, blank, very long, repeated and nearly repeated texts with shared passages, made up for the tests."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 9))) for _ in range(300)]

    def prose(n):
        return "".join(w + rng.choice([" ", " ", " ", "\n", ", ", "  ", "\t"]) for w in rng.choices(vocabulary, k=n))

    texts = [None, "", " \n\t ", "word", "a b c d", "same " * 400, prose(60_000), "x" * 200_000]
    passage = prose(45)
    texts += [prose(rng.randint(5, 300)) for _ in range(30)]
    texts += [prose(40) + " " + passage + " " + prose(30) for _ in range(6)] + [passage, passage]
    base = split_words(prose(400))
    texts += [" ".join(base)] * 4
    for _ in range(8):
        changed = list(base)
        for _ in range(rng.randint(1, 12)):
            changed[rng.randrange(len(changed))] = "other"
        texts.append(" ".join(changed))
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))
