"""The trie of conversation beginnings: which first turns conversations share, and what sharing them saves.

A node is a distinct sequence of first turns; the root is the empty sequence. Conversations are dealt into
shards of neighbouring ids. Inside a shard every (position, turn) has a bitmap of the conversations that have
this turn there. A node's bitmap intersected with the bitmaps of the next position yields its children, their
sizes are bit counts, and the bits left over are the conversations that end at the node. Positions arrive in
order as a sorted stream of digests, so a shard needs memory for one position of its conversations only,
however long one of them is.

The nodes of all shards are then merged by the digest of their sequence. Sums over subtrees run the other way:
every node's share is credited to the shard of its smallest member and handed up to the root position by
position there; adding up the shards gives the whole. A beginning that very many conversations share
costs one row per shard.

Turns are ordered by `turn`, null first, then by their digest. Null roles and texts count as empty, rows without a
conversation id are left out, and a table without conversations gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfact.llm.tables import stored

SHARD_IDS = 8192  # conversation ids that share one shard's bitmaps
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

_LOCAL = ("node binary, parent binary, depth bigint, shard bigint, n_convs bigint, conv_id bigint, n_chars bigint, "
          "childless boolean, ends string")


def _rows(batches, columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def _members(bits: int) -> Iterator[int]:
    """The positions of the set bits, ascending."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes of every shard, from (shard, position, conv_id, digest, n_chars) sorted by shard and position.

    Rows at position 0 name conversations; they carry no turn.
    """
    for shard, own in groupby(turns, lambda t: t[0]):
        level = [(b"", None, 0, 0)]  # node, parent, its conversations, characters of its last turn
        depth = 0
        for position, rows in groupby(own, lambda t: t[1]):
            postings, turn_of, n_chars, present = {}, {}, {}, 0
            for _, _, conv_id, digest, length in rows:
                bit = 1 << (conv_id - shard)
                present |= bit
                postings[digest] = postings.get(digest, 0) | bit
                turn_of[conv_id - shard] = digest
                n_chars[digest] = length
            if depth == 0:  # position 0, or 1 where no conversation was named
                level = [(b"", None, level[0][2] | present, 0)]
            if position == 0:
                continue
            below = []
            for node, parent, bits, length in level:
                left = bits & present
                first_child = len(below)
                while left:
                    turn = turn_of[(left & -left).bit_length() - 1]
                    shared = bits & postings[turn]
                    left ^= shared
                    below.append((hashlib.blake2b(node + turn, digest_size=16).digest(), node, shared, n_chars[turn]))
                yield _local_node(node, parent, depth, shard, bits, length, len(below) == first_child, bits & ~present)
            level, depth = below, depth + 1
        for node, parent, bits, length in level:
            yield _local_node(node, parent, depth, shard, bits, length, True, bits)


def _local_node(node, parent, depth, shard, bits, n_chars, childless, ends) -> tuple:
    return (node, parent, depth, shard, bits.bit_count(), shard + (bits & -bits).bit_length() - 1, n_chars, childless,
            ",".join(str(shard + at) for at in _members(ends)) or None)


def subtree_sums(nodes: Iterator[tuple]) -> Iterator[tuple]:
    """(node, saved, leaves) summed over subtrees, from (shard, depth, node, parent, saved, leaves) deepest first."""
    for _, own in groupby(nodes, lambda n: n[0]):
        from_below = {}
        for _, level in groupby(own, lambda n: n[1]):
            upward = {}
            for _, _, node, parent, saved, leaves in level:
                more_saved, more_leaves = from_below.get(node, (0, 0))
                saved, leaves = saved + more_saved, leaves + more_leaves
                yield node, saved, leaves
                above = upward.get(parent, (0, 0))
                upward[parent] = above[0] + saved, above[1] + leaves
            from_below = upward


def id_list_digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    """(node, SHA-256 of its comma-joined ids), from (node, ids) sorted by node and shard."""
    for node, own in groupby(parts, lambda p: p[0]):
        digest = hashlib.sha256()
        for at, (_, ids) in enumerate(own):
            digest.update((("," if at else "") + ids).encode())
        yield node, digest.hexdigest()


def _streamed(df: DataFrame, function, schema: str) -> DataFrame:
    """`function` over the rows of every partition as one stream of tuples."""
    columns = df.columns
    arrow = pa.schema([(f.split()[0], {"binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_(),
                                       "string": pa.string()}[f.split()[1]]) for f in schema.split(", ")])
    return df.mapInArrow(lambda batches: _batches(function(_rows(batches, columns)), arrow), schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, for turns given as conv_id, turn, role and text.

    `conversations` may name further conversations (`conv_id`), for those without any turn. Columns: conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (characters that sharing saves in the subtree), ends_sha256 (digest of the ids that end here).
    """
    shard = F.col("conv_id") - F.pmod("conv_id", F.lit(SHARD_IDS))
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"),
                                        256), 1, 32))
    read = (turns.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
                    F.length(text).cast("long").alias("n_chars"))
            .withColumn("shard", shard).repartition("shard"))
    in_order = Window.partitionBy("shard", "conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    columns = ["shard", "position", "conv_id", "digest", "n_chars"]
    placed = read.withColumn("position", F.row_number().over(in_order).cast("long")).select(columns)
    if conversations is not None:
        named = (conversations.where(F.col("conv_id").isNotNull())
                 .select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                 .select(shard.alias("shard"), F.lit(0).cast("long").alias("position"), "conv_id",
                         F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("n_chars")))
        placed = placed.union(named).repartition("shard")
    local = stored(_streamed(placed.sortWithinPartitions("shard", "position"), shard_nodes, _LOCAL), "trie-shards")

    nodes = stored(local.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.min("n_chars").alias("n_chars"),
        F.every("childless").alias("childless")), "trie-nodes")
    # A node's own share counts once, in the shard of its smallest member.
    known = nodes.select("node", F.col("conv_id").alias("first"), F.col("childless").alias("leaf"),
                         F.col("n_convs").alias("members"))
    at_home = F.col("conv_id") == F.col("first")
    shares = local.join(known, "node").select(
        "shard", "depth", "node", "parent",
        F.when(at_home, (F.col("members") - 1) * F.col("n_chars")).otherwise(0).alias("saved"),
        F.when(at_home & F.col("leaf"), 1).otherwise(0).cast("long").alias("leaves"))
    totals = (_streamed(shares.repartition("shard").sortWithinPartitions("shard", F.col("depth").desc()), subtree_sums,
                        "node binary, saved bigint, leaves bigint")
              .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))
    ends = _streamed(local.where("ends is not null").select("node", "shard", "ends").repartition("node")
                     .sortWithinPartitions("node", "shard").select("node", "ends"), id_list_digests,
                     "node binary, ends_sha256 string")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(ends, "node", "left").join(children, "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")))
