"""Statistics of every document's whole text, computed in one pass over Arrow batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from monthfact.llm.words import SPACE, sequence_hashes, text_blocks, text_data, words

SYMBOLS = b"#*$%&|<>"
COUNTS = [
    "n_words",  # words between ASCII white space
    "word_chars",  # code points inside words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line of the text
    "n_repeat_words",  # words in 3-word windows found twice or more in the text
    "n_lines",  # lines with a word
    "n_upper",  # ASCII capital letters
    "n_digits",
    "n_marks",  # other ASCII punctuation
    "n_distinct_words",
    "n_short_words",  # words of at most three bytes
]


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_ASCII = bytes(range(33, 127))
_CLASSES = {
    "n_symbols": _byte_class(SYMBOLS),
    "n_upper": _byte_class(bytes(c for c in _ASCII if chr(c).isupper())),
    "n_digits": _byte_class(b"0123456789"),
    "n_marks": _byte_class(bytes(c for c in _ASCII if not chr(c).isalnum() and c not in SYMBOLS)),
    # every code point has exactly one byte that is not a continuation byte
    "word_chars": ~SPACE & ((np.arange(256) & 0xC0) != 0x80),
}


def _repeats(row: np.ndarray, keys: np.ndarray, keep) -> np.ndarray:
    """Which (row, key) pairs occur more than once."""
    return pd.Series(keys ^ (row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))).duplicated(keep=keep).to_numpy()


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    return {name: np.diff(np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])[offsets])
            for name, members in _CLASSES.items()}


def text_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    """Only those COUNTS that are numbers of single characters."""
    return _class_counts(*text_data(texts))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text. Equal words, lines and windows are found by 64-bit hashes."""
    w = words(texts)
    n_rows = len(texts)
    out = {"n_words": w.counts, **_class_counts(w.data, w.offsets)}
    row = w.rows()
    hashes = w.hashes()
    out["n_short_words"] = np.bincount(row[w.ends - w.starts <= 3], minlength=n_rows)
    out["n_distinct_words"] = np.bincount(row[~_repeats(row, hashes, "first")], minlength=n_rows)

    at = w.runs(3)
    again = at[_repeats(row[at], sequence_hashes(hashes, 3)[at], False)]
    covered = np.zeros(len(row), bool)
    for k in range(3):
        covered[again + k] = True
    out["n_repeat_words"] = np.bincount(row[covered], minlength=n_rows)

    # Lines: the spans between line feeds and row ends, of which those with a word count.
    breaks = np.flatnonzero(w.data == 10)
    starts = np.sort(np.concatenate([w.offsets[:-1], breaks + 1]))
    stops = np.sort(np.concatenate([breaks, w.offsets[1:]]))
    has_word = np.searchsorted(w.starts, stops) > np.searchsorted(w.starts, starts)
    starts, stops = starts[has_word], stops[has_word]
    line_row = np.searchsorted(w.offsets, starts, "right") - 1
    out["n_lines"] = np.bincount(line_row, minlength=n_rows)
    repeated = _repeats(line_row, w.span_hashes(starts, stops), "first")
    out["n_dup_lines"] = np.bincount(line_row[repeated], minlength=n_rows)
    return out


def document_stats(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of each document and the COUNTS of its text; a null text counts as empty."""

    def count(batches):
        for block in text_blocks(batches, text):
            found = text_counts(block.column(text))
            columns = [block.column(c) for c in keep] + [pa.array(found[c], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(columns, names=keep + COUNTS)

    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
                       + [f"{c} bigint" for c in COUNTS])
    return docs.select(*keep, text).mapInArrow(count, fields)
