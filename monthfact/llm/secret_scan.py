"""Secrets in texts: fixed patterns, and literals that source code or settings assign to sensitive names.

The patterns find `name = value` pairs with a telling name, access key ids and
long hexadecimal runs. A small lexer then reads names, literals and the signs
between them. It pairs each literal with the name it is assigned to (`=`, `:`,
`:=`, `=>`, also inside JSON, YAML, shell settings or comments), reads subscripts
and annotated names as targets (`env["KEY"] = `, `key: str = `), joins literals
added with `+`, and follows plain copies (`a = "..."`, later `password = a`) to the literal
they came from. A literal is reported where the words of its target names are
sensitive and the literal looks like a secret rather than prose or a placeholder.

Positions are code points, ends exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Weight of a word inside a target name; a name is sensitive when its words reach 1.
SENSITIVE = {
    "password": 1, "passwd": 1, "pwd": 1, "passphrase": 1, "secret": 1, "token": 1, "apikey": 1, "credential": 1,
    "credentials": 1, "bearer": 1, "auth": 0.5, "api": 0.5, "access": 0.5, "private": 0.5, "key": 0.5,
    "signing": 0.5, "encryption": 0.5, "client": 0.25, "db": 0.25, "id": -0.5, "name": -1, "url": -1, "path": -1,
    "file": -1, "type": -1, "length": -1, "count": -1,
}
MIN_LENGTH = 8
MIN_BITS = 2.5  # entropy per character of a literal that is reported

_TOKEN = re.compile(r"""
    (?P<comment>(?:^|(?<=\s))(?:\#+|//+))
  | (?P<string>"(?:[^"\\\n]|\\.)*"|(?<![^\W_]{2})'(?:[^'\\\n]|\\.)*')  # not the apostrophe within a word
  | (?P<name>[A-Za-z_][A-Za-z0-9_.-]*)
  | (?P<sign>:=|=>|==|[=:+,;(){}\[\]\n])
  | (?P<bare>[^\s"'=:+,;(){}\[\]]+)
""", re.X | re.M)
_SETTERS = {"=", ":", ":=", "=>"}
# What follows the colon in `name: type = "..."`.
_TYPE = re.compile(r"""[ \t]*[A-Za-z_][\w.]*(?:\[[^\]\n"']{0,200}\])?(?:[ \t]*\|[ \t]*[\w.]+){0,9}(?:[ \t]+=[ \t]|[ \t]*=[ \t]*["'])""")


class Span(NamedTuple):
    start: int
    kind: int  # index into KINDS
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns: leftmost and non-overlapping within each kind."""
    spans = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        spans += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def sensitivity(name: str) -> float:
    """How strongly the words of a name (snake, kebab, dotted or camel case) speak of a secret."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(SENSITIVE.get(part.lower(), 0) for part in parts)


def looks_secret(value: str) -> bool:
    """Long enough, no white space, and neither repetitive nor a placeholder."""
    if len(value) < MIN_LENGTH or re.search(r"\s|^[<\[$%{]|^\*+$", value):
        return False
    counts = Counter(value).values()
    return -sum(c / len(value) * math.log2(c / len(value)) for c in counts) >= MIN_BITS


def _line_tokens(text: str):
    """The tokens of all lines with an assignment sign; no assignment goes over the end of a line."""
    start = 0
    for line in text.split("\n"):
        end = start + len(line)
        if "=" in line or ":" in line:
            for m in _TOKEN.finditer(text, start, end):
                # A comment is read like other text, but its mark ends the value before it.
                yield "sign" if m.lastgroup == "comment" else m.lastgroup, m[0], m.start(), m.end()
            yield "sign", "\n", end, end + 1
        start = end + 1


def _brackets(tokens: list) -> dict[int, int]:
    """Where the square bracket that each closing one belongs to opens."""
    opened, pairs = [], {}
    for i, (_, part, _, _) in enumerate(tokens):
        if part == "\n":
            opened = []
        elif part == "[":
            opened.append(i)
        elif part == "]" and opened:
            pairs[i] = opened.pop()
    return pairs


def _name_before(tokens: list, i: int, brackets: dict[int, int]) -> tuple[str, int]:
    """The name that ends before token i, subscripts joined with dots, and its first token; empty if there is none."""
    parts, i = [], i - 1
    while i in brackets:
        parts = [part.strip("\"'") for kind, part, _, _ in tokens[brackets[i] + 1 : i]
                 if kind in ("name", "string")] + parts
        i = brackets[i] - 1
    if i >= 0 and tokens[i][0] in ("name", "string"):
        return ".".join([tokens[i][1].strip("\"'"), *parts]), i
    return ".".join(parts), i + 1


def _targets(tokens: list, i: int, brackets: dict[int, int]) -> list[str]:
    """The names that the sign at token i may assign to: the one before it, and one that has it as its type."""
    name, first = _name_before(tokens, i, brackets)
    names, kind = [name], name
    while kind and first > 1 and tokens[first - 1][1] == "|":
        kind, first = _name_before(tokens, first - 1, brackets)
    if kind and tokens[i][1] == "=" and first > 1 and tokens[first - 1][1] == ":":
        names.append(_name_before(tokens, first - 1, brackets)[0])
    return [name for name in names if name]


def assigned_literals(text: str) -> list[tuple[str, str, list[tuple[int, int]]]]:
    """(target name, joined value, literal positions) of every assignment, copies followed to their literals."""
    constants: dict[str, tuple[str, list[tuple[int, int]]]] = {}
    found = []
    tokens = list(_line_tokens(text))
    brackets = _brackets(tokens)
    for i, (kind, sign, _, _) in enumerate(tokens):
        if kind != "sign" or sign not in _SETTERS or _TYPE.match(text, tokens[i][3]) and sign == ":":
            continue
        targets = _targets(tokens, i, brackets)
        if not targets:
            continue
        value, places, j = "", [], i + 1
        while j < len(tokens):
            kind, part, start, end = tokens[j]
            if kind == "string":
                value, places = value + part[1:-1], places + [(start + 1, end - 1)]
            elif kind == "name" and part in constants:
                value, places = value + constants[part][0], places + constants[part][1]
            elif kind in ("name", "bare"):
                # unquoted settings values: glue the pieces that touch each other
                while j + 1 < len(tokens) and tokens[j + 1][2] == end and tokens[j + 1][0] in ("name", "bare"):
                    j += 1
                    end = tokens[j][3]
                value, places = value + text[start:end], places + [(start, end)]
            else:
                break
            if j + 1 >= len(tokens) or tokens[j + 1][1] != "+":
                break
            j += 2
        if places:
            for target in targets:
                constants[target] = (value, places)
                found.append((target, value, places))
    return found


def literal_spans(text: str, known: list[Span]) -> list[Span]:
    """Literals assigned to sensitive names that the patterns have not covered completely.

    Where a pattern has found the beginning of a literal without white space, the rest belongs to the secret.
    """
    if "=" not in text and ":" not in text:
        return []
    taken = bytearray(len(text))
    for start, _, end in known:
        taken[start:end] = b"\1" * (end - start)
    spans = set()
    for target, value, places in assigned_literals(text):
        if sensitivity(target) >= 1:
            whole = looks_secret(value)
            spans |= {Span(a, 3, b) for a, b in places
                      if 0 in taken[a:b] and (whole or 1 in taken[a:b] and not re.search(r"\s", text[a:b]))}
    return sorted(spans)


def secret_spans(text: str | None) -> list[Span]:
    """All spans of a text, by start and then kind."""
    if not text:
        return []
    known = pattern_spans(text)
    return sorted(known + literal_spans(text, known))


def redacted(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every span, overlapping ones joined, replaced by a mark."""
    out, done = [], 0
    for start, _, end in secret_spans(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def _joined(spans: list[Span]) -> str:
    return ",".join(map(str, spans))


def scanned_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's counts per kind, a digest of its pattern spans, and all spans."""

    def scan(batches):
        for batch in batches:
            spans = [secret_spans(t) for t in batch[text]]
            base = [[s for s in one if s.kind < 3] for one in spans]
            out = pd.DataFrame({doc_id: batch[doc_id]})
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"] = [sum(s.kind == k for s in one) for one in spans]
            out["base_sha256"] = [hashlib.sha256(_joined(one).encode()).hexdigest() for one in base]
            out["spans"] = [_joined(one) for one in spans]
            yield out

    kind = docs.schema[doc_id].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select(doc_id, text).mapInPandas(
        scan, f"`{doc_id}` {kind}, {counts}, base_sha256 string, spans string")


def redacted_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The same rows and columns with every secret in `text` replaced; `n_chars` follows the new text."""

    def redact(batches):
        for batch in batches:
            texts = [redacted(t) for t in batch.column(text).to_pylist()]
            yield batch.set_column(batch.schema.names.index(text), batch.schema.field(text),
                                   pa.array(texts, batch.schema.field(text).type))

    clean = docs.mapInArrow(redact, docs.schema)
    if n_chars not in docs.columns:
        return clean
    changed = F.length(text).cast(docs.schema[n_chars].dataType)
    return clean.withColumn(n_chars, F.when(F.col(n_chars).isNotNull(), F.coalesce(changed, F.col(n_chars))))
