"""Link documents whose sets of word shingles overlap: a join that treats small and large sets differently.

Small sets are joined by the subsets they have in common. Two sets of sizes a
and b are similar enough exactly if they share a subset of a size that follows
from a and b, so each small set sends a key for every subset of such a size,
and sets that meet at a key are linked without looking at them again.

The number of subsets grows quickly with the size. Larger sets are therefore
found by scanning inverted lists. Shingles are put into one order, rare ones
first, and a set is listed under its first ones only: similar sets share at
least one of these. The sets of a list are compared with a few of its members
at a time. Those already connected are not compared again, so thousands of
near copies need about one comparison each, yet no link between separate groups
is missed.

The lists are scanned twice. The first time, sets are compared by a sketch of
a few bits for each shingle, which tells how many shingles two sets differ in
at least. Only sets that may have a partner by that are compared in full.

The size from which sets count as large is the one with the least keys, list
entries and compared shingles to read in all.

Shingles and sets are told apart by 64-bit codes. Among ten billion different
sets, about three pairs would be taken for equal ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from harbourline.llm.simhash_links import connect
from harbourline.sources.storage import new_run_dir, write_table

#: Sets above this size always count as large: they have too many subsets.
MOST_ENUMERATED = 24
#: Places that count how common shingles are. Shingles may share one, which changes their order but no result.
PLACE_BITS = 20
PIECE = 1 << 14
#: By how much the members that a list is compared with grow in each round.
MORE_MEMBERS = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_codes(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Codes of the text's distinct shingles, sorted. Fewer words than a shingle make one; a text without words has none."""
    words = text.lower().split() if text else []
    size = min(shingle_words, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    codes = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        codes = codes * FACTOR + hashes[k:len(codes) + k]
    return np.unique(codes ^ (codes >> np.uint64(32)))


def set_code(codes: np.ndarray) -> int | None:
    """One code for a whole set, as a signed number; null for an empty one."""
    return int(np.uint64(xxh3_64_intdigest(codes.data)).view(np.int64)) if len(codes) else None


def least_shared(n: int, percent: int) -> int:
    """How many of its ``n`` shingles a set shares at least with any similar set."""
    return -(-percent * n // 100)


def similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common elements have a Jaccard similarity of ``percent`` at least."""
    return (100 + percent) * shared >= percent * (a + b)


def sketch(codes: np.ndarray) -> np.ndarray:
    """For each of four times as many classes as there are codes, or up to eight, whether it has an odd number of them."""
    size = max(64, 4 << int(len(codes) - 1).bit_length())
    odd = np.bincount((codes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def least_different(a: Column, b: Column) -> Column:
    """In how many elements two sets differ at least, by their sketches: classes with an odd number in only one of them."""
    xor = lambda x, y: x.bitwiseXOR(y)
    halved = lambda x: F.zip_with(F.slice(x, F.lit(1), F.size(x) / 2), F.slice(x, F.size(x) / 2 + 1, F.size(x) / 2), xor)
    fitted = lambda x, other: F.when(F.size(x) > F.size(other), halved(x)).otherwise(x)
    return F.aggregate(F.zip_with(fitted(a, b), fitted(b, a), xor), F.lit(0), lambda total, x: total + F.bit_count(x))


def _places(codes: np.ndarray) -> np.ndarray:
    return ((codes * FACTOR) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def count_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many shingles of all texts fall on each place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.zeros(1 << PLACE_BITS, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 256):
                codes = [shingle_codes(t, shingle_words) for t in batch.column(1).slice(k, 256).to_pylist()]
                np.add.at(places, _places(np.concatenate(codes)), 1)
        pieces = [zlib.compress(p.tobytes(), 1) for p in places.reshape(-1, PIECE)]
        yield pa.record_batch([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], names=["piece", "counts"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["piece"], batch["counts"]):
                total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        yield pd.DataFrame({"piece": list(total), "counts": [x.tobytes() for x in total.values()]})

    places = np.zeros((1 << PLACE_BITS) // PIECE * PIECE, np.int64).reshape(-1, PIECE)
    for r in texts.mapInArrow(count, "piece int, counts binary").repartition("piece").mapInPandas(add, "piece int, counts binary").collect():
        places[r["piece"]] = np.frombuffer(r["counts"], np.int64)
    return places.ravel()


def describe_sets(texts: DataFrame, places: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """``id, node, n, codes, entries, sketch`` of every text ``id, text``.

    ``node`` is the code of the set, null without shingles, and ``n`` its size.
    ``codes`` are the shingles under which it is listed, rare ones first, or
    all of a set that may count as small; they are null for a set that the same
    task has met before. ``entries`` estimates how long these lists are.
    """
    shared = texts.sparkSession.sparkContext.broadcast(places)
    usual = int(places.mean())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for k in range(0, len(batch), 1024):
                part = batch.slice(k, 1024)
                nodes, sizes, entries, listed, sketches = [], [], [], [], []
                for text in part.column(1).to_pylist():
                    codes = shingle_codes(text, shingle_words)
                    n = len(codes)
                    node = set_code(codes)
                    nodes.append(node)
                    sizes.append(n)
                    if not n or node in seen:
                        listed.append(None)
                        entries.append(0)
                        sketches.append(None)
                        continue
                    seen.add(node)
                    common = shared.value[_places(codes)]
                    order = np.lexsort((codes, common))
                    first = n - least_shared(n, percent) + 1
                    entries.append(int(np.maximum(common[order[:first]] - usual, 1).sum()))
                    listed.append(codes[order if n <= MOST_ENUMERATED else order[:first]].view(np.int64))
                    sketches.append(sketch(codes))
                yield pa.record_batch(
                    [part.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(listed, pa.list_(pa.int64())), pa.array(entries, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                    names=["id", "node", "n", "codes", "entries", "sketch"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, node long, n long, codes array<long>, entries long, sketch array<long>")


def n_subsets(n: int, percent: int) -> int:
    """How many keys a set of ``n`` shingles has as a small one."""
    return sum(comb(n, k) for k in range(n - least_shared(n, percent) + 1))


def largest_small(described: DataFrame, percent: int) -> int:
    """The boundary between small and large sets for which there is least to read."""
    sizes = described.filter((F.col("n") <= MOST_ENUMERATED) & F.col("codes").isNotNull()).groupBy("n").agg(F.count("*").alias("sets"), F.sum("entries").alias("entries"))
    by_size = {r["n"]: r for r in sizes.collect()}  # at most MOST_ENUMERATED rows
    # Sets this small are similar to equal ones only and need no key at all.
    alone = max(n for n in range(MOST_ENUMERATED + 1) if 100 * n < percent * (n + 1))

    def to_read(boundary: int) -> int:
        # What meets in a list has to be compared, which reads the whole set; what meets at a key does not.
        return sum(r["sets"] * n_subsets(n, percent) if n <= boundary else r["entries"] * n for n, r in by_size.items())

    return min(range(alone, MOST_ENUMERATED + 1), key=to_read)


def small_set_links(described: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets among those given, by the subsets they share."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each size of set: which elements a subset leaves out, by their number.
        left_out: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for node, codes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = len(codes)
                if n not in left_out:
                    most = n - least_shared(n, percent)
                    left_out[n] = [np.array(list(combinations(range(n), k)), np.int64).reshape(comb(n, k), k) for k in range(most + 1)]
                mixed = np.array(codes, np.int64).view(np.uint64) * FACTOR
                mixed ^= mixed >> np.uint64(29)
                keys = [(mixed.sum() - mixed[out].sum(axis=1, dtype=np.uint64)) * FACTOR + np.uint64(n - k) for k, out in enumerate(left_out[n])]
                size = np.repeat(n - np.arange(len(keys)), [len(k) for k in keys])
                keys = np.concatenate(keys).view(np.int64)
                yield pa.record_batch([pa.array(keys), pa.array(size), pa.array(np.full(len(keys), n)), pa.array(np.full(len(keys), node))], names=["key", "shared", "n", "node"])

    keys = described.select("node", "codes").mapInArrow(subsets, "key long, shared long, n long, node long")
    # All sets of a key that are similar to any other one there are similar to the smallest.
    smallest = Window.partitionBy("key").orderBy("n", "node")
    met = keys.withColumns({"b": F.first("node").over(smallest), "n_b": F.first("n").over(smallest)})
    return met.filter((F.col("node") != F.col("b")) & similar(F.col("shared"), F.col("n"), F.col("n_b"), percent)).select(F.col("node").alias("a"), "b").distinct()


def _shared_lists(described: DataFrame, boundary: int, percent: int) -> DataFrame:
    """``code, n, node, at``: the entries of all lists with two sets or more; ``at`` counts the rarer shingles of a set."""
    # Small sets are listed if a large one may be similar to them.
    listed = described.filter(100 * F.col("n") >= percent * (boundary + 1)).filter(F.col("codes").isNotNull())
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    entries = listed.select("n", "node", F.posexplode(F.slice("codes", F.lit(1), first.cast("int"))).alias("at", "code"))
    return _with_company(entries)


def _with_company(entries: DataFrame) -> DataFrame:
    """Entries of lists with two different sets or more, each once."""
    in_list = Window.partitionBy("code").orderBy("node")
    known = entries.withColumns({"before": F.lag("node").over(in_list), "head": F.first("node").over(in_list), "next": F.lead("node").over(in_list)})
    # The last entry of a set at the head stands for it; any other set keeps its first entry.
    kept = F.when(F.col("node") == F.col("head"), F.col("node") != F.col("next")).otherwise(F.col("node") != F.col("before"))
    return known.filter(kept).select("code", "n", "node", "at")


def _connected(lists: DataFrame, keep_similar: Callable[[DataFrame], DataFrame], percent: int, folder: str) -> DataFrame:
    """``node, root`` of all sets in the lists, with one root for sets that are connected by similar pairs.

    ``keep_similar`` takes pairs ``a, b, n_a, n_b`` and returns the similar ones.
    In each round every set meets some members of its lists, which are more
    every time, but only those it is not yet connected with.
    """
    groups = lists.select("node").distinct().withColumn("root", F.col("node"))
    compared, upto = 0, 1
    while True:
        step = f"{folder}/{upto}"
        grouped = lists.select("code", "n", "node", "at").join(groups, "node")
        apart = grouped.groupBy("code").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("length"))
        apart = apart.filter((F.col("low") != F.col("high")) & (F.col("length") > compared + 1)).select("code")
        place = F.row_number().over(Window.partitionBy("code").orderBy("n", "node")) - 1
        lists = write_table(grouped.join(apart, "code").withColumn("place", place), f"{step}/lists")
        if lists.isEmpty():
            return groups
        members = lists.filter(F.col("place").between(compared, upto - 1)).select(
            "code", F.col("n").alias("n_b"), F.col("node").alias("b"), F.col("root").alias("root_b"), F.col("place").alias("place_b"), F.col("at").alias("at_b"))
        # At the first shingle they share, neither of two similar sets has had too many that the other lacks.
        left = F.least(F.col("n") - F.col("at"), F.col("n_b") - F.col("at_b"))
        met = lists.join(members, "code").filter("place > place_b AND root <> root_b").filter(similar(left, F.col("n"), F.col("n_b"), percent))
        links = write_table(keep_similar(met.select(F.col("node").alias("a"), "b", F.col("n").alias("n_a"), "n_b").distinct()), f"{step}/links")
        for end in ("a", "b"):
            links = links.join(groups.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        moved = connect(links, step).select(F.col("node").alias("root"), F.col("root").alias("joined"))
        groups = write_table(groups.join(moved, "root", "left").select("node", F.coalesce("joined", "root").alias("root")), f"{step}/groups")
        compared, upto = upto, upto * MORE_MEMBERS


def _texts_of(texts: DataFrame, described: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, text``: a text of each of the given sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            wanted = []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # Texts that share an id may have other sets.
                wanted.append(node not in seen and node == set_code(shingle_codes(text, shingle_words)))
                if wanted[-1]:
                    seen.add(node)
            yield batch.filter(pa.array(wanted, pa.bool_()))

    chosen = described.select("id", "node").join(nodes, "node").groupBy("node").agg(F.min("id").alias("chosen"))
    return texts.join(chosen, F.col("id").eqNullSafe(F.col("chosen"))).select("node", "text").mapInArrow(run, "node long, text binary")


def _similar_texts(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts have similar sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar_ones, last, known = [], None, None
            for text_a, text_b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if text_b != last:
                    last, known = text_b, shingle_codes(text_b, shingle_words)
                own = shingle_codes(text_a, shingle_words)
                shared = len(np.intersect1d(own, known, assume_unique=True))
                similar_ones.append((100 + percent) * shared >= percent * (len(own) + len(known)))
            yield batch.select(["a", "b"]).filter(pa.array(similar_ones, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id that can be reached over links between
    documents whose sets of shingles have a Jaccard similarity of ``percent``
    at least, the row's own id included. Null and empty texts have no shingle
    and no link. Null ids count only where a component has no other.
    """
    folder = new_run_dir(docs.sparkSession, "jaccard_join")
    texts = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "utf-8").alias("text"))
    described = write_table(describe_sets(texts, count_shingles(texts, shingle_words), shingle_words, percent), f"{folder}/sets")
    boundary = largest_small(described, percent)

    sketches = write_table(described.filter("codes IS NOT NULL").groupBy("node").agg(F.first("sketch").alias("sketch")), f"{folder}/sketches")

    def may_be_similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("of_a")), "a")
        both = both.join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("of_b")), "b")
        size = F.col("n_a") + F.col("n_b")
        return both.filter((100 + percent) * (size - least_different(F.col("of_a"), F.col("of_b"))) >= 2 * percent * size).select("a", "b")

    lists = write_table(_shared_lists(described, boundary, percent), f"{folder}/lists")
    near = _connected(lists, may_be_similar, percent, f"{folder}/near")
    # Only what may be connected meets again.
    lists = write_table(_with_company(lists.join(near, "node").select(F.xxhash64("code", "root").alias("code"), "n", "node", "at")), f"{folder}/near_lists")
    compared = write_table(_texts_of(texts, described, lists.select("node").distinct(), shingle_words), f"{folder}/texts")
    groups = _connected(lists, lambda pairs: _similar_texts(may_be_similar(pairs), compared, shingle_words, percent), percent, f"{folder}/similar")

    small = described.filter((F.col("n") <= boundary) & F.col("codes").isNotNull()).filter(100 * F.col("n") >= percent * (F.col("n") + 1))
    links = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(small_set_links(small, percent))
    groups = connect(links, f"{folder}/all")

    rows = described.select("id", F.col("n").alias("n_shingles"), "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least_id"))
    joined = rows.join(least, "root", "left")
    return joined.select("id", "n_shingles", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least_id")).alias("component_id"))
