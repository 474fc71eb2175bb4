"""Resharding that moves the fewest bytes.

Rows already lie in shards; the shards get new capacities. A minimum-cost flow
from the old sizes to the capacities says how many bytes go from which shard
to which, blocks of rows are picked to carry those bytes, and only shards that
gain or lose a block are written again.

Blocks are ranges of a group hash, so rows of one group (equal texts) lie in one
block and move together. A block that is large for a shard, such as a group of
copies that holds a third of all rows, is split into parts by a hash of the row
id; blocks below a part in ``WHOLE`` of a shard stay whole. The number of blocks depends on the number of shards alone, so the plan
made on the driver has the same size for any number of rows.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCKS_PER_SHARD = 4096
WHOLE = 64
BLOCK = ["old_shard", "block", "part"]
#: What a resharded row carries besides its own columns.
PLACED = [*BLOCK, "group_hash", "row_hash", "n_parts", "shard", "first_slot"]
BLOCK_SCHEMA = "old_shard int, block int, part int, shard int, first_slot long"


@dataclass
class ReshardPlan:
    """Where each block goes; ``transfers`` maps (old, new) shard to the bytes the flow sends."""

    parts: DataFrame
    blocks: DataFrame
    transfers: dict[tuple[int, int], int]
    affected: set[int]


def minimum_cost_flow(supplies: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, where staying is free and moving costs one a byte.

    Successive shortest augmenting paths; the capacities must add up to the
    supplies at least. Shards are matched by position.
    """
    if sum(capacities) < sum(supplies):
        raise ValueError("the capacities are smaller than the data")
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(supplies), list(capacities)
    while any(left):
        # Bellman-Ford from all old shards with bytes left; ("o", i) and ("n", j) are the nodes.
        cost = {("o", i): 0 for i, x in enumerate(left) if x}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for (side, k), c in list(cost.items()):
                if side == "o":
                    steps = [(("n", j), c + (k != j)) for j in range(len(room))]
                else:
                    steps = [(("o", i), c - (i != k)) for i in range(len(left)) if flow[i, k] > 0]
                for node, total in steps:
                    if total < cost.get(node, 1 << 60):
                        cost[node], came[node], changed = total, (side, k), True
        end = min((("n", j) for j, r in enumerate(room) if r), key=lambda n: (cost[n], n))
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        amount = min([left[path[0][1]], room[end[1]]] + [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "n"])
        for a, b in zip(path, path[1:]):
            if a[0] == "o":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def _pick_blocks(sizes: dict[tuple, int], transfers: dict[tuple[int, int], int]) -> dict[tuple, int]:
    """New shard of each block: the largest blocks first, to the receiver that still lacks most."""
    shard_of = {key: key[0] for key in sizes}
    lacking: dict[int, list] = defaultdict(list)
    for (old, new), amount in sorted(transfers.items()):
        if old != new:
            heapq.heappush(lacking[old], (-amount, new))
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        heap = lacking.get(key[0])
        if heap and 0 < sizes[key] <= -heap[0][0]:
            amount, new = heapq.heappop(heap)
            shard_of[key] = new
            heapq.heappush(heap, (amount + sizes[key], new))
    return shard_of


def with_block(rows: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Add ``block`` (by ``group_hash``) and ``part`` (by ``row_hash``, 0 for blocks that are not split)."""
    rows = rows.withColumn("block", F.pmod(F.hash("group_hash"), F.lit(BLOCKS_PER_SHARD)).cast("int"))
    if parts is None:
        return rows
    joined = rows.join(F.broadcast(parts), ["old_shard", "block"], "left")
    part = F.pmod(F.col("row_hash"), F.coalesce("n_parts", F.lit(1)).cast("long")).cast("int")
    return joined.withColumn("part", part).drop("n_parts")


def plan_reshard(spark: SparkSession, rows: DataFrame, capacities: list[int] | int) -> ReshardPlan:
    """Plan the transfers for ``rows`` of ``old_shard, group_hash, row_hash, size``.

    ``capacities`` lists the bytes of each new shard, or is their number, for
    equal ones. Old shards are numbered from 0. The plan has at most twice
    ``BLOCKS_PER_SHARD`` blocks a shard. No rows give an empty plan.
    """
    whole = with_block(rows).groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    total = sum(r["size"] for r in whole)
    if isinstance(capacities, int):
        count = capacities
        capacities = [total // count + (k < total % count) for k in range(count)]
    shards = max([len(capacities), *(r["old_shard"] + 1 for r in whole)])
    capacities = capacities + [0] * (shards - len(capacities))
    unit = max(1, total // (len(capacities) * BLOCKS_PER_SHARD))
    large = total // (len(capacities) * WHOLE)
    split = [(r["old_shard"], r["block"], min(r["n"], -(-r["size"] // unit))) for r in whole if r["n"] > 1 and r["size"] > large]
    parts = spark.createDataFrame(split, "old_shard int, block int, n_parts long")
    found = with_block(rows, parts).groupBy(*BLOCK).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {(r["old_shard"], r["block"], r["part"]): r["size"] for r in found}
    counts = {(r["old_shard"], r["block"], r["part"]): r["n"] for r in found}
    supplies = [0] * shards
    for key, size in sizes.items():
        supplies[key[0]] += size
    transfers = minimum_cost_flow(supplies, capacities)
    shard_of = _pick_blocks(sizes, transfers)
    filled: dict[int, int] = defaultdict(int)
    plan = []
    for key in sorted(sizes):
        plan.append((*key, shard_of[key], filled[shard_of[key]]))
        filled[shard_of[key]] += counts[key]
    moved = {k: s for k, s in shard_of.items() if k[0] != s}
    return ReshardPlan(parts, spark.createDataFrame(plan, BLOCK_SCHEMA), transfers, {k[0] for k in moved} | set(moved.values()))


def apply_reshard(rows: DataFrame, plan: ReshardPlan) -> DataFrame:
    """Add the new ``shard`` of each row; ``first_slot`` is where its block begins there."""
    return with_block(rows, plan.parts).join(F.broadcast(plan.blocks), BLOCK)


def write_shards(resharded: DataFrame, path: str) -> DataFrame:
    """Write rows as ``path/shard=N`` and return a scan of them; adaptive execution cuts each shard into files of even size."""
    resharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return resharded.sparkSession.read.schema(resharded.schema).parquet(path)


def rewrite_affected(resharded: DataFrame, plan: ReshardPlan, path: str) -> DataFrame:
    """Write only the shards that gained or lost a block; the files of the others stay valid as they are."""
    return write_shards(resharded.filter(F.col("shard").isin(sorted(plan.affected))), path)


def with_slot(resharded: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps; ties in ``order`` take either place."""
    place = F.row_number().over(Window.partitionBy(*BLOCK).orderBy(*order))
    return resharded.withColumn("slot", F.col("first_slot") + place - 1)
