"""Merkle manifest of a table: one root hash for all rows, and a proof for each.

Every row has a leaf hash. The leaves of a run (the rows of one language, say)
are hashed in pairs, level by level, up to the run's own root; a node without a
neighbour is hashed alone. The roots of the runs are hashed in the same way up
to the root of the table.

A run is cut into aligned blocks of ``BLOCK_LEVELS`` levels. One task builds a
block, the roots of the blocks are the leaves of the next, much smaller table of
blocks, and so on until one is left. A block stores its nodes in van Emde Boas
order: the tree is split at half its height, the upper part comes first, then
each lower part, all of them in the same order again. ``address`` computes where
a node lies. Hashes that a proof needs together thus lie close together, and no
pointers are stored.

All hashes are SHA-256 of hexadecimal text, and so can be checked by other tools.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harbourline.sources.storage import new_run_dir, write_table

BLOCK_LEVELS = 12
CHECKED_FIELDS = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
BLOCK_SCHEMA = "run string, block long, run_length long, n_leaves long, root string, nodes binary"


def row_leaf(*fields: Column) -> Column:
    """Leaf hash of a row: of each field's length in bytes, a colon and its text, or of a dash for null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def joined_hash(*hashes: str) -> str:
    """Hash of the given hashes in a row."""
    return sha256("".join(hashes).encode()).hexdigest()


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes ``index`` of a ``depth`` below the root lie in a tree of ``levels`` levels in van Emde Boas order."""
    at = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        at += (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return at


def levels_above(run_length: int, block_levels: int) -> int:
    """Levels over the leaves of a block: all of a block's, fewer only if the whole run fits into one."""
    return min(block_levels, int(run_length - 1).bit_length())


def build_block(leaves: list[str], above: int) -> tuple[str, bytes]:
    """Root of the leaves, ``above`` levels up, and all nodes in van Emde Boas order."""
    nodes = np.zeros(((2 << above) - 1, 32), np.uint8)
    for level in range(above + 1):
        if level:
            leaves = [joined_hash(*leaves[k:k + 2]) for k in range(0, len(leaves), 2)]
        nodes[address(above - level, np.arange(len(leaves)), above + 1)] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
    return leaves[0], nodes.tobytes()


def block_paths(nodes: bytes, n_leaves: int, above: int) -> Iterator[list[str]]:
    """For every leaf of a block its way up: at each level the neighbour after ``<`` or ``>`` for its side, or ``-`` without one."""
    steps = []
    for level in range(above):
        width = -(-n_leaves >> level)
        places = address(above - level, np.arange(width), above + 1).tolist()
        own = [nodes[32 * p:32 * p + 32].hex() for p in places]
        steps.append([("<" if k % 2 else ">") + own[k ^ 1] if k ^ 1 < width else "-" for k in range(width)])
    for leaf in range(n_leaves):
        yield [steps[level][leaf >> level] for level in range(above)]


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its way up."""
    for step in path:
        leaf = joined_hash(step[1:], leaf) if step[0] == "<" else joined_hash(leaf, step[1:])
    return leaf


def ways_up(block: pd.DataFrame, block_levels: int) -> Iterator[list[str]]:
    """The way from each leaf of a block to the root of the table, given the ``path`` from the block's own root."""
    b = block.iloc[0]
    above = b["path"].split()
    for own in block_paths(b["nodes"], int(b["n_leaves"]), levels_above(int(b["run_length"]), block_levels)):
        yield [*own, *above]


def _placed(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """The leaves with their ``place`` in their run, in the given order, and the ``run_length``."""
    # Sorted over all tasks; the rows before each task's part of a run are added up from one count for each.
    sorted_ = leaves.repartitionByRange("run", *order).sortWithinPartitions("run", *order).withColumn("at", F.monotonically_increasing_id())
    rows = write_table(sorted_, f"{folder}/sorted").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("run", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    run = Window.partitionBy("run")
    before = F.sum("n").over(run.orderBy("part")) - F.col("n")
    parts = parts.select("run", "part", (F.col("first") - before).alias("first"), F.sum("n").over(run).alias("run_length"))
    return rows.join(parts, ["run", "part"]).withColumn("place", F.col("at") - F.col("first")).drop("at", "part", "first")


def _build(leaves: DataFrame, block_levels: int, folder: str) -> list[DataFrame]:
    """Tables of blocks over the leaves ``run, place, run_length, leaf``: the lowest blocks first, then those over their roots."""

    def build(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        length = int(first["run_length"])
        root, nodes = build_block(block.sort_values("place")["leaf"].tolist(), levels_above(length, block_levels))
        return pd.DataFrame([(first["run"], int(first["place"]) >> block_levels, length, len(block), root, nodes)])

    most = 1 << block_levels
    longest = leaves.agg(F.max("run_length")).first()[0] or 0
    heights = []
    while longest:
        blocks = leaves.select("run", "place", "run_length", "leaf").groupBy("run", F.shiftright("place", block_levels).alias("block"))
        heights.append(write_table(blocks.applyInPandas(build, BLOCK_SCHEMA), f"{folder}/blocks{len(heights)}"))
        leaves = heights[-1].filter(F.col("run_length") > most).select(
            "run", F.col("block").alias("place"), F.ceil(F.col("run_length") / most).alias("run_length"), F.col("root").alias("leaf"))
        longest = -(-longest // most) if longest > most else 0
    return heights


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first


def _with_paths(heights: list[DataFrame], run_paths: DataFrame, block_levels: int, folder: str) -> DataFrame:
    """The lowest blocks with the ``path`` from their roots to the table's root, given that of each run's root."""

    def descend(block: pd.DataFrame) -> pd.DataFrame:
        paths = [" ".join(path) for path in ways_up(block, block_levels)]
        return pd.DataFrame({"run": block["run"].iloc[0], "block": (int(block["block"].iloc[0]) << block_levels) + np.arange(len(paths)), "path": paths})

    most, below = 1 << block_levels, None
    for height in reversed(range(len(heights))):
        whole = heights[height].filter(F.col("run_length") <= most).join(run_paths, "run")
        blocks = whole if below is None else whole.unionByName(heights[height].filter(F.col("run_length") > most).join(below, ["run", "block"]).select(whole.columns))
        if height:
            below = write_table(blocks.groupBy("run", "block").applyInPandas(descend, "run string, block long, path string"), f"{folder}/paths{height}")
    return blocks


def check_rows(rows: DataFrame, id_col: str, run_col: str, fields: list[str], received: dict[str, str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check every row against it.

    The leaf of a row covers ``fields``. ``received`` names, for some of them,
    another column with the value as it was received, which is checked in place
    of the one the manifest was built from. Returns, for every row, ``id, leaf,
    subroot, root, proof_sha256, folded_root, verified``: ``proof_sha256`` is the
    hash of the neighbours on the row's way up, ``folded_root`` the root that
    follows from them and the received row.

    Rows of a run are ordered by id, null first, and by leaf where ids repeat;
    equal rows have leaves of their own. Rows with a null run form one run,
    which comes first. A table without rows has no root and gives no row.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "merkle_manifest")
    leaf = row_leaf(*[F.col(f) for f in fields])
    seen = row_leaf(*[F.col((received or {}).get(f, f)) for f in fields])
    changed = F.lit(False)
    for field, other in (received or {}).items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(other))
    # A mark before each name keeps the null run apart, and first.
    run = F.coalesce(F.concat(F.lit("="), F.col(run_col)), F.lit(""))
    leaves = write_table(rows.select(F.col(id_col).alias("id"), run.alias("run"), leaf.alias("leaf"), F.when(changed, seen).alias("received_leaf")), f"{folder}/leaves")
    placed = write_table(_placed(leaves, ["id", "leaf"], folder), f"{folder}/placed")
    heights = _build(placed, block_levels, f"{folder}/runs")
    if not heights:
        return spark.createDataFrame([], f"id {leaves.schema['id'].dataType.simpleString()}, {CHECKED_FIELDS}")

    subroots = write_table(_union([b.filter(F.col("run_length") <= 1 << block_levels).select("run", "root") for b in heights]), f"{folder}/subroots")
    listed = subroots.select(F.lit("").alias("run"), F.col("run").alias("name"), F.col("root").alias("leaf"))
    runs = write_table(_placed(listed, ["name"], f"{folder}/root"), f"{folder}/root/placed")
    over_runs = _build(runs, block_levels, f"{folder}/root")
    root = over_runs[-1].first()["root"]
    of_root = spark.createDataFrame([("", "")], "run string, path string")
    lowest = _with_paths(over_runs, of_root, block_levels, f"{folder}/root")

    def name_paths(names: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"run": names.sort_values("place")["name"].array, "path": [" ".join(path) for path in ways_up(block, block_levels)]})

    in_block = ["run", "block"]
    with_block = lambda table: table.withColumn("block", F.shiftright("place", block_levels)).groupBy(*in_block)
    run_paths = write_table(with_block(runs.select("run", "place", "name")).cogroup(lowest.groupBy(*in_block)).applyInPandas(name_paths, "run string, path string"), f"{folder}/run_paths")

    def check(own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        found = []
        for received_leaf, path in zip(own["received_leaf"].fillna(own["leaf"]), ways_up(block, block_levels)):
            found.append((joined_hash(*[step[1:] for step in path]), fold(received_leaf, path)))
        checked = own[["id", "leaf", "run"]].reset_index(drop=True)
        checked[["proof_sha256", "folded_root"]] = found
        return checked

    kind = leaves.schema["id"].dataType.simpleString()
    blocks = _with_paths(heights, run_paths, block_levels, f"{folder}/runs")
    checked = with_block(placed.select("id", "run", "place", "leaf", "received_leaf")).cogroup(blocks.groupBy(*in_block)).applyInPandas(
        check, f"id {kind}, leaf string, run string, proof_sha256 string, folded_root string")
    return checked.join(subroots.withColumnRenamed("root", "subroot"), "run").select(
        "id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
