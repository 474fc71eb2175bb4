"""Prefix trie of conversations by vertical bitmaps: which openings do conversations share, and what would sharing save?

A node is a distinct sequence of first turns; the conversations that begin with
it are its members. Conversations are taken in shards, in the order of their
ids. A shard indexes, for every place and turn, the set of its conversations
with that turn there, as a bitmap. The trie is then walked depth first: a node's
members are intersected with the sets of the turns that follow, which gives its
children, and the bits of a set count its members.

Nodes of different shards are the same if the hashes of their turns are. Counts
are summed over shards. Sums over whole subtrees need no second walk: a shard
numbers its nodes in the order of the walk, so a subtree is a range of numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from harbourline.sources.storage import new_run_dir, write_table

#: A shard ends with the conversation that brings it to either number.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000
ROOT = bytes(16)
NODE_SCHEMA = pa.schema([
    ("shard", pa.int64()), ("number", pa.int64()), ("after", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_chars", pa.int64()), ("ends", pa.string()),
])


def turn_code(role: Column, text: Column) -> Column:
    """A hash of who said what; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


class Shard:
    """The bitmaps of some conversations; the bits are in the order of their ids."""

    def __init__(self, number: int):
        self.number = number
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.n_turns = 0

    def add(self, conv_id: int) -> None:
        self.ids.append(conv_id)
        self.turns.append([])

    def add_turn(self, code: bytes, n_chars: int) -> None:
        self.turns[-1].append((code, n_chars))
        self.n_turns += 1

    def is_full(self) -> bool:
        return len(self.ids) >= SHARD_CONVERSATIONS or self.n_turns >= SHARD_TURNS

    def nodes(self) -> pa.RecordBatch:
        """All nodes in the order of a depth-first walk."""
        having, ending = defaultdict(int), defaultdict(int)
        for k, turns in enumerate(self.turns):
            for place, (code, _) in enumerate(turns):
                having[place, code] |= 1 << k
            ending[len(turns)] |= 1 << k
        found = []
        todo = [(0, ROOT, None, 0, (1 << len(self.ids)) - 1)]
        while todo:
            depth, node, parent, n_chars, members = todo.pop()
            ends = members & ending[depth]
            found.append((node, parent, depth, self.ids[_lowest(members)], members.bit_count(), n_chars, self._listed(ends)))
            rest = members ^ ends
            while rest:
                code, length = self.turns[_lowest(rest)][depth]
                child = rest & having[depth, code]
                todo.append((depth + 1, xxh3_128_digest(node + code), node, length, child))
                rest ^= child
        node, parent, depth, first, count, n_chars, ends = zip(*found)
        n = len(found)
        return pa.record_batch([np.full(n, self.number), np.arange(n), _after(depth), node, parent, depth, first, count, n_chars, ends], schema=NODE_SCHEMA)

    def _listed(self, members: int) -> str | None:
        ids = []
        while members:
            k = _lowest(members)
            ids.append(str(self.ids[k]))
            members ^= 1 << k
        return ",".join(ids) or None


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _after(depths: tuple[int, ...]) -> list[int]:
    """For each node of a walk the number after the last one of its subtree."""
    after, open_ = [len(depths)] * len(depths), []
    for number, depth in enumerate(depths):
        while open_ and depths[open_[-1]] >= depth:
            after[open_.pop()] = number
        open_.append(number)
    return after


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard after another, from turns in the order of conversations and places."""
    # Tasks have ascending ranges of ids, so shards are numbered in the order of their ids.
    shard = Shard(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for conv_id, place, code, n_chars in zip(*[c.to_pylist() for c in batch.columns]):
            if not shard.ids or conv_id != shard.ids[-1]:
                if shard.is_full():
                    yield shard.nodes()
                    shard = Shard(shard.number + 1)
                shard.add(conv_id)
            if place:
                shard.add_turn(code, n_chars)
    if shard.ids:
        yield shard.nodes()


def _subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """``saved`` and ``leaves`` of a shard's nodes, summed over their subtrees."""
    nodes = nodes.sort_values("number")
    sums = {"node": nodes["node"]}
    for name in ("saved", "leaves"):
        upto = np.concatenate([[0], np.cumsum(nodes[name].to_numpy())])
        sums[name] = upto[nodes["after"]] - upto[nodes["number"]]
    return pd.DataFrame(sums)


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, from its pieces in their order; only the hash is kept, however long the list."""
    last, state = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if node == last:
                state.update(b"," + ends.encode())
                continue
            if last is not None:
                nodes.append(last)
                hashes.append(state.hexdigest())
            last, state = node, sha256(ends.encode())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], names=["node", "ends_sha256"])
    if last is not None:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for every node of the trie over ``conv_id, place, role, text``.

    ``place`` counts a conversation's turns from 1; a row with place 0 only says
    that the conversation exists. Null roles and texts count as empty; rows
    without a conversation id belong to no conversation. A table without
    conversations has no node, any other one a root of depth 0.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``, members; ``n_children``; ``n_leaves``, nodes of the subtree
    without children; ``saved_tokens``, characters that need not be kept again
    when each node of the subtree is kept once; ``ends_sha256``, hash of the ids
    of conversations that end here, ascending and joined by commas.
    """
    folder = new_run_dir(turns.sparkSession, "conversation_trie")
    coded = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("place").cast("long").alias("place"), turn_code(F.col("role"), F.col("text")).alias("code"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    in_order = coded.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "place")
    schema = "shard long, number long, after long, node binary, parent binary, depth long, conv_id long, n_convs long, n_chars long, ends string"
    walked = write_table(in_order.mapInArrow(_walk, schema), f"{folder}/walked")

    nodes = write_table(walked.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("n_convs").alias("n_convs"),
        F.min("shard").alias("first_shard"), (F.max(F.col("after") - F.col("number")) == 1).alias("is_leaf")), f"{folder}/nodes")

    # Each node is kept in the first shard that has it; there one member less is saved, and there a leaf counts.
    kept_here = (F.col("shard") == F.col("first_shard")).cast("long")
    parts = walked.select("node", "shard", "number", "after", "n_convs", "n_chars").join(nodes.select("node", "first_shard", "is_leaf"), "node").select(
        "shard", "number", "after", "node", ((F.col("n_convs") - kept_here) * F.col("n_chars")).alias("saved"), (kept_here * F.col("is_leaf").cast("long")).alias("leaves"))
    sums = parts.groupBy("shard").applyInPandas(_subtree_sums, "node binary, saved long, leaves long")
    sums = sums.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    ends = walked.filter("ends IS NOT NULL").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = ends.mapInArrow(_end_hashes, "node binary, ends_sha256 string")
    below = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    described = nodes.join(sums, "node").join(ends, "node", "left").join(below, "node", "left").join(above, "parent", "left")
    return described.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
