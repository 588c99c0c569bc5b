"""Chat formatting with shared beginnings: conversations as branches of prefix trees.

Conversations are sorted by their turns, so those with the same initial turns
become neighbours and a walk over them visits a prefix tree depth first. Each
turn shared by neighbours is written once. The output is a table of packs; the
text of a pack holds the turns of its trees in order of the walk, and every turn
carries

- the position of its first character within its conversation or part,
- the intervals of the pack's text that it may attend to: its ancestors and itself,
- the interval under the loss mask (the text of an assistant's turn).

A pack closes after `max_chars` characters or `max_leaves` conversations, so even
a beginning shared by a third of all rows is spread over many packs and tasks; the
next pack writes the beginning anew. A conversation of more than `max_chars`
characters is cut between turns into parts, each a branch of its own whose positions
start anew and which attends to itself only. `parts` gives their order.

A turn is written as `<s>role`, a line feed, the text and `</s>`. Control strings
inside roles and texts get a backslash after their first character, one more if
they have some already, which reading back removes. Turns are ordered by their
number, nulls first, then by role and text; null roles and texts are empty;
repeated rows are repeated turns. Rows with a null id form one conversation.
"""

from __future__ import annotations

import bz2
import hashlib
import json
import re
from itertools import islice

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CHARS = 65_536
MAX_LEAVES = 1_000
PARTS_AT_A_TIME = 64

_CONTROL = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.S)

_PACKS = ("pack bigint, text string, starts array<int>, ends array<int>, positions array<int>, "
          "attends array<array<int>>, loss_starts array<int>, loss_ends array<int>, "
          "conversations array<{id}>, parts array<bigint>, complete array<boolean>, leaves array<int>")


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def formatted_turn(role: str, text: str) -> tuple[str, int]:
    """A turn as written, and where its text begins."""
    head = "<s>" + escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escaped(text) + "</s>", len(head)


def parsed_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    def role(name: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(name))

    return [(role(name), unescaped(text)) for name, text in _TURN.findall(formatted)]


class _Pack:
    """Turns of neighbouring conversations, each written once."""

    def __init__(self):
        self.parts, self.length = [], 0
        self.columns = {c: [] for c in ("starts", "ends", "positions", "attends", "loss_starts", "loss_ends")}
        self.path: list[tuple[tuple[str, str], int]] = []  # the turns of the latest conversation and their nodes
        self.branches, self.leaves = [], []

    def add(self, branch: list, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self._write(turn)
        self.branches.append(branch)
        self.leaves.append(self.path[-1][1])

    def _write(self, turn: tuple[str, str]) -> None:
        c = self.columns
        text, head = formatted_turn(*turn)
        start, end = self.length, self.length + len(text)
        position, attends = 0, []
        if self.path:
            parent = self.path[-1][1]
            position = c["positions"][parent] + c["ends"][parent] - c["starts"][parent]
            attends = c["attends"][parent]
        # Intervals as a flat list; one that ends where this turn starts is continued.
        c["attends"].append([*attends[:-1], end] if attends and attends[-1] == start else [*attends, start, end])
        c["starts"].append(start)
        c["ends"].append(end)
        c["positions"].append(position)
        learned = turn[0] == "assistant"
        c["loss_starts"].append(start + head if learned else start)
        c["loss_ends"].append(end - len("</s>") if learned else start)
        self.path.append((turn, len(c["starts"]) - 1))
        self.parts.append(text)
        self.length = end

    def row(self, number: int) -> dict:
        conversations, parts, complete = map(list, zip(*self.branches)) if self.branches else ([], [], [])
        return {"pack": number, "text": "".join(self.parts), **self.columns, "conversations": conversations,
                "parts": parts, "complete": complete, "leaves": self.leaves}


def _written(turns: list) -> bytes:
    return bz2.compress(json.dumps(turns, ensure_ascii=False).encode())


def _read(piece: bytes) -> list:
    return json.loads(bz2.decompress(piece))


def _cut(rows, number: int, max_chars: int):
    """(id, part, complete, turns) for rows (id, role, text) sorted by conversation and turn, parts numbered upwards.

    `complete` tells parts that surely hold their whole conversation. The first and the last conversation of the
    rows may go on elsewhere.
    """
    held, chars, current, begins = [], 0, None, False
    for conversation, role, text in rows:
        same = conversation == current
        if held and (chars >= max_chars or not same):
            yield current, number, begins and not same, held
            held, chars, number, begins = [], 0, number + 1, not same
        held.append((role, text))
        chars, current = chars + len(role) + len(text), conversation
    if held:
        yield current, number, False, held


def conversation_parts(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, max_chars: int) -> DataFrame:
    """One row per part of a conversation: id, place in it, its turns compressed, and their hashes one after another.

    All turns are sorted by conversation and turn over the cluster and cut as they stream by, so a long conversation
    lies in many tasks and no task holds more of it than one part.
    """
    by = turns.select(
        F.col(conv_id).alias("id"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = (by.repartitionByRange(partitions, "id", "turn", "role", F.substring("text", 1, 32))
                .sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text"))

    def cut(batches):
        def rows():
            for batch in batches:
                kinds.append(batch.schema.field("id").type)
                yield from zip(*(column.to_pylist() for column in batch.columns))

        kinds, parts = [], _cut(rows(), TaskContext.get().partitionId() << 32, max_chars)
        while block := list(islice(parts, PARTS_AT_A_TIME)):
            ids, numbers, complete, held = zip(*block)
            paths = [b"".join(xxhash.xxh3_64_digest(f"{r}\n{x}".encode()) for r, x in own) for own in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, kinds[0]), pa.array(numbers, pa.int64()), pa.array(complete, pa.bool_()),
                 pa.array(paths, pa.binary()), pa.array(map(_written, held), pa.binary())],
                ["id", "part", "complete", "path", "turns"])

    kind = turns.schema[conv_id].dataType.simpleString()
    return in_order.mapInArrow(cut, f"id {kind}, part bigint, complete boolean, path binary, turns binary")


def packed_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", max_chars: int = MAX_CHARS, max_leaves: int = MAX_LEAVES) -> DataFrame:
    """The packs of all conversations, given one row per turn."""
    # Hashes of one width: their order is a depth-first walk of the prefix tree.
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    walk = (conversation_parts(turns, conv_id, turn, role, text, max_chars)
            .repartitionByRange(partitions, F.substring("path", 1, 256), "id", "part")
            .sortWithinPartitions("path", "id", "part"))

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        current = _Pack()
        for batch in batches:
            rows = []
            ids = batch["id"].astype(object).where(batch["id"].notna(), None)
            for *branch, turns in zip(ids, batch["part"], batch["complete"], batch["turns"]):
                if current.length >= max_chars or len(current.leaves) >= max_leaves:
                    rows.append(current.row(number))
                    number, current = number + 1, _Pack()
                current.add(branch, [tuple(t) for t in _read(turns)])
            yield pd.DataFrame(rows, columns=list(current.row(0)))
        if current.leaves:
            yield pd.DataFrame([current.row(number)])

    kind = turns.schema[conv_id].dataType.simpleString()
    return walk.select("id", "part", "complete", "turns").mapInPandas(pack, _PACKS.replace("{id}", kind))


def read_back(packs: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Per conversation, what its branches of the packed text say: turns, text under the loss mask, and length.

    `turns_sha256` covers role, line feed, text and line feed of every turn. The parts of a long conversation
    follow each other as a sorted stream through one task, which keeps the running digests only.
    """

    def read(batches):
        for batch in batches:
            rows = []
            for pack in batch.itertuples(index=False):
                of_leaf = {}
                for conversation, part, complete, leaf in zip(pack.conversations, pack.parts, pack.complete, pack.leaves):
                    if leaf not in of_leaf:
                        of_leaf[leaf] = _branch(pack, leaf)
                    if complete:
                        rows.append((conversation, part, *_Figures().with_part(*of_leaf[leaf]).row(), None))
                    else:
                        rows.append((conversation, part, None, None, None, None, None, _written(of_leaf[leaf])))
            yield pd.DataFrame(rows, columns=["id", "part", *names, "said"])

    def join(batches):
        current, figures = None, None
        for batch in batches:
            rows = []
            ids = batch["id"].astype(object).where(batch["id"].notna(), None)
            for conversation, said, *known in zip(ids, batch["said"], *(batch[n] for n in names)):
                if figures and (said is None or conversation != current):
                    rows.append((current, *figures.row()))
                    figures = None
                if said is None:
                    rows.append((conversation, *known))
                else:
                    current, figures = conversation, (figures or _Figures()).with_part(*_read(said))
            yield pd.DataFrame(rows, columns=[conv_id, *names])
        if figures:
            yield pd.DataFrame([(current, *figures.row())], columns=[conv_id, *names])

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = packs.schema["conversations"].dataType.elementType.simpleString()
    figures = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return (packs.mapInPandas(read, f"id {kind}, part bigint, {figures}, said binary")
            .repartition("id").sortWithinPartitions("id", "part")
            .mapInPandas(join, f"`{conv_id}` {kind}, {figures}"))


class _Figures:
    """Counts and digests of a conversation, fed with one part after another."""

    def __init__(self):
        self.turns = self.loss_chars = self.formatted = 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def with_part(self, turns: int, said: str, loss: str, formatted: int) -> _Figures:
        self.turns, self.loss_chars, self.formatted = self.turns + turns, self.loss_chars + len(loss), self.formatted + formatted
        self.said.update(said.encode())
        self.loss.update(loss.encode())
        return self

    def row(self) -> tuple[int, str, int, str, int]:
        return self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted


def _branch(pack, leaf: int) -> tuple[int, str, str, int]:
    """Turns, what they say, the text under the loss mask and the length, from the intervals that the leaf attends to."""
    intervals = list(zip(pack.attends[leaf][::2], pack.attends[leaf][1::2]))
    formatted = "".join(pack.text[a:b] for a, b in intervals)
    turns = parsed_turns(formatted)
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    learned, node = [], 0
    for a, b in intervals:
        node = pack.starts.searchsorted(a)
        while node < len(pack.starts) and pack.starts[node] < b:
            learned.append(unescaped(pack.text[pack.loss_starts[node] : pack.loss_ends[node]]))
            node += 1
    return len(turns), said, "".join(learned), len(formatted)
