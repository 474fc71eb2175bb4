"""SimHash near-duplicates: exact links between 64-bit fingerprints by vantage-point trees.

Two fingerprints link when they differ in few bits. Distances between random
64-bit fingerprints hardly vary, so a tree over whole fingerprints could prune
almost nothing. The bits are therefore cut into three blocks: of ``max_bits``
differing bits, at most a third lies in some block, and a tree over that block
only has to look that far around a query.

The upper levels of a tree are its shards. A level splits by the distance to
its vantage point; a fingerprint is stored on its own side and also asked on
the other when the triangle inequality cannot rule out a partner there. Each
shard is one group, searched by further vantage points down to small leaves,
where all 64 bits are compared. A shard passes on links that connect what it
has found, at most one a fingerprint, never all pairs. The number of levels
follows from the number of fingerprints, so shards stay of one size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from harbourline.sources.storage import new_run_dir, write_table

BLOCKS = ((0, 21), (21, 21), (42, 22))
SHARD_ROWS = 8192
LEAF_ROWS = 48
PAIRS_AT_ONCE = 1 << 20
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included: a bit is 1 if more than half of the hashes have it.

    Words are lower-cased from A to Z. Fewer words than a shingle make one
    shingle; null and empty texts have fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    bounds = zip(starts[: len(words) - span].tolist(), ends[span:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in bounds), np.uint64, len(words) - span)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` of every row; the fingerprint is a long with the same 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "utf-8").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def _vantage(block: int, level: int) -> int:
    """The vantage point of a tree level: fixed bits within the block."""
    first, width = BLOCKS[block]
    return (xxh64_intdigest(f"{block}:{level}", HASH_SEED) & ((1 << width) - 1)) << first


def _routes(values: np.ndarray, block: int, levels: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, shards and whether a row is at home there, for every shard that may hold partners of a value."""
    first, width = BLOCKS[block]
    mask = np.uint64(((1 << width) - 1) << first)
    rows, shard, home = np.arange(len(values)), np.zeros(len(values), np.int64), np.ones(len(values), bool)
    for level in range(levels):
        distance = np.bitwise_count((values[rows] & mask) ^ np.uint64(_vantage(block, level))).astype(np.int64)
        inner = distance < (width + 1) // 2
        gap = np.where(inner, (width + 1) // 2 - distance, distance - (width + 1) // 2 + 1)
        over = gap <= reach
        rows = np.concatenate([rows, rows[over]])
        shard = np.concatenate([2 * shard + inner, 2 * shard[over] + ~inner[over]])
        home = np.concatenate([home, np.zeros(over.sum(), bool)])
    return rows, shard, home


class _Links:
    """Groups of linked rows; each row points at the smallest row of its group."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.waiting.append(np.stack([a, b]))
        self.n_waiting += len(a)
        if self.n_waiting > PAIRS_AT_ONCE:
            self.join()

    def join(self) -> None:
        if not self.waiting:
            return
        a, b = np.concatenate(self.waiting, axis=1)
        self.waiting, self.n_waiting = [], 0
        while True:
            x, y = self.root[a], self.root[b]
            open_ = x != y
            if not open_.any():
                return
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _search(values: np.ndarray, asked: np.ndarray, stored: np.ndarray, mask: np.uint64, reach: int, max_bits: int, links: _Links) -> None:
    """Link every asked row with the stored rows at most ``max_bits`` away whose block differs in at most ``reach`` bits."""
    todo = [(asked, stored)]
    while todo:
        asked, stored = todo.pop()
        if not len(asked) or not len(stored):
            continue
        if len(stored) > LEAF_ROWS:
            distance = np.bitwise_count((values[stored] ^ values[stored[len(stored) // 2]]) & mask)
            # Rows up to this distance lie inside.
            radius = int(np.partition(distance, len(distance) // 2)[len(distance) // 2])
            radius -= radius == distance.max()
            inside = distance <= radius
            if 0 < inside.sum() < len(stored):
                d = np.bitwise_count((values[asked] ^ values[stored[len(stored) // 2]]) & mask).astype(np.int64)
                todo += [(asked[d <= radius + reach], stored[inside]), (asked[d > radius - reach], stored[~inside])]
                continue
        step = max(1, PAIRS_AT_ONCE // len(stored))
        for k in range(0, len(asked), step):
            near = np.bitwise_count(values[asked[k:k + step], None] ^ values[None, stored]) <= max_bits
            a, b = np.nonzero(near)
            a, b = asked[k:k + step][a], stored[b]
            links.add(a[a != b], b[a != b])
    links.join()


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart, directly or through others."""
    reach = max_bits // len(BLOCKS)
    levels = max(0, math.ceil(math.log2(max(1, fingerprints.count()) / SHARD_ROWS)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for block in range(len(BLOCKS)):
                rows, shard, home = _routes(values, block, levels, reach)
                yield pd.DataFrame({"block": np.int32(block), "shard": shard, "fingerprint": values[rows].view(np.int64), "home": home})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        first, width = BLOCKS[int(shard["block"].iloc[0])]
        links = _Links(len(values))
        _search(values, np.arange(len(values)), np.flatnonzero(shard["home"]), np.uint64(((1 << width) - 1) << first), reach, max_bits, links)
        linked = np.flatnonzero(links.root != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[links.root[linked]].view(np.int64)})

    routed = fingerprints.select("fingerprint").mapInPandas(route, "block int, shard long, fingerprint long, home boolean")
    return routed.groupBy("block", "shard").applyInPandas(search, "a long, b long")


def connect(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node of the links, with one root for each connected component.

    In each round every node follows its neighbour with the smallest random
    number if that is below its own, and the links are drawn again between the
    nodes they lead to. The random order changes by the round, so long chains
    shrink as fast as stars. Rounds are written to ``folder``.
    """
    spark = links.sparkSession
    links = write_table(links.filter("a <> b").distinct(), f"{folder}/links0")
    roots, step = None, 0
    while not links.isEmpty():
        step += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(step), c), c.alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("least"))
        follow = write_table(least.select(F.col("a").alias("node"), F.least("least", order(F.col("a")))["node"].alias("next")), f"{folder}/follow{step}")
        if roots is None:
            roots = follow.withColumnRenamed("next", "root")
        else:
            moved = follow.select(F.col("node").alias("root"), "next")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        roots = write_table(roots, f"{folder}/roots{step}")
        for end in ("a", "b"):
            links = links.join(follow.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("next", end)
        links = write_table(links.select("a", "b").filter("a <> b").distinct(), f"{folder}/links{step}")
    return roots if roots is not None else spark.createDataFrame([], "node long, root long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest id that is reachable over links between
    fingerprints at most ``max_bits`` apart, the row's own included. Ids that
    are null count only where a component has no other.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    rows = write_table(with_fingerprint(docs, id_col, text_col, shingle_words), f"{folder}/documents")
    distinct = write_table(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")), f"{folder}/fingerprints")
    roots = connect(fingerprint_links(distinct, max_bits), folder)
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rows.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")
