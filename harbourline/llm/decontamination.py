"""Find benchmark items in training text, edited copies included.

Every two neighbouring words of an item are a seed. An alignment that reaches
the wanted score can hold only so many edits, so it keeps a number of seeds that
follows from the item's length, at places that edits shift only so far. Passages
with that many are aligned with the item by the Smith-Waterman algorithm on
words, which scores copies with changed, added or missing words; no passage that
would reach the score is left out. The item is reported when the score reaches a
share of that of an exact copy. Short items are found as exact copies only.

The benchmark is the query set: it is taken in blocks of bounded size, and each
block meets every document. Documents are never joined with each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbourline.llm.text import plain_words

#: Shorter items consist of phrases whose parts any text may contain, so they are found as exact copies only.
MIN_EDITED_WORDS = 8
MIN_SCORE = 0.6
#: Words of benchmark items that a block holds, at most, unless one item has more.
BLOCK_WORDS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
FOUND_SCHEMA = "item_ids array<long>, score double, start_word long, end_word long"


@dataclass
class Seeds:
    """Runs of ``size`` words of items: their codes, sorted, and the item and offset of each."""

    size: int
    codes: np.ndarray
    item: np.ndarray
    offset: np.ndarray


@dataclass
class ItemBlock:
    """Items with different words; ``edited`` has the seeds of long items, ``exact`` the short items by their length.

    A copy of an item that reaches the score keeps ``kept`` seeds at least, and edits shift its parts by ``shift`` words at most.
    """

    ids: list[list]
    items: list[np.ndarray]
    word_number: dict[bytes, int]
    edited: Seeds
    exact: list[Seeds]
    width: np.ndarray
    kept: np.ndarray
    shift: np.ndarray


def item_blocks(items: DataFrame, id_col: str, text_col: str, min_score: float = MIN_SCORE) -> Iterator[ItemBlock]:
    """The benchmark in blocks; only one block is on the driver at a time. Items of equal words are one item with several ids."""

    def seeds(items: list[np.ndarray], size: int, chosen: list[int]) -> Seeds:
        codes = [run_codes(items[k], size) for k in chosen]
        item = np.repeat(np.array(chosen, np.int64), [len(c) for c in codes])
        offset = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, np.int64)])
        codes = np.concatenate(codes or [np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        return Seeds(size, codes[order], item[order], offset[order])

    def block(texts: dict[tuple, list]) -> ItemBlock:
        number: dict[bytes, int] = {}
        items = [np.array([number.setdefault(w, len(number) + 1) for w in words], np.int64) for words in texts]
        size = 2 if seeds_kept(MIN_EDITED_WORDS, 2, min_score) > 0 else 1
        width = np.array([len(item) for item in items], np.int64)
        short = sorted({n for n in width.tolist() if n < MIN_EDITED_WORDS})
        return ItemBlock([sorted(ids) for ids in texts.values()], items, number,
                         seeds(items, size, np.flatnonzero(width >= MIN_EDITED_WORDS).tolist()),
                         [seeds(items, n, np.flatnonzero(width == n).tolist()) for n in short],
                         width, np.maximum(1, seeds_kept(width, size, min_score)), max_shift(width, min_score))

    texts: dict[tuple, list] = {}
    size = 0
    for row in items.select(id_col, text_col).dropna().toLocalIterator():
        words = tuple(plain_words(row[1].encode()))
        if words:
            size += len(words) if words not in texts else 0
            texts.setdefault(words, []).append(row[0])
        if size >= BLOCK_WORDS:
            yield block(texts)
            texts, size = {}, 0
    if texts:
        yield block(texts)


def run_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for each ``size`` words in a row; different runs may, rarely, share one."""
    codes = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[k:len(codes) + k].astype(np.uint64)
    return codes


def seeds_kept(width: np.ndarray | int, size: int, min_score: float) -> np.ndarray:
    """How many seeds an alignment with an item of ``width`` words keeps at least if it reaches the score.

    With m matches and e edits the score is at most 2m - e. The e edits leave at
    most e + 1 runs of matches, so at least m - e - 1 matches follow another one.
    """
    share = min_score * np.asarray(width)
    return np.ceil((share if size == 1 else 2 * share - width - 1) - 1e-9).astype(np.int64)


def max_shift(width: np.ndarray | int, min_score: float) -> np.ndarray:
    """By how many words edits can shift parts of a copy that reaches the score: each costs a point of the 2 * ``width``."""
    return np.floor(2 * (1 - min_score) * np.asarray(width) + 1e-9).astype(np.int64)


def _hits(numbers: np.ndarray, seeds: Seeds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of seeds in a text, with the item and offset of each; a seed of several items counts for all."""
    codes = run_codes(numbers, seeds.size)
    at = np.flatnonzero((numbers[:len(codes)] > 0) & (numbers[len(numbers) - len(codes):] > 0))
    first = np.searchsorted(seeds.codes, codes[at])
    known = seeds.codes[np.minimum(first, len(seeds.codes) - 1)] == codes[at] if len(seeds.codes) else np.zeros(len(at), bool)
    at, first = at[known], first[known]
    times = np.searchsorted(seeds.codes, codes[at], "right") - first
    entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    return np.repeat(at, times), seeds.item[entry], seeds.offset[entry]


def _candidates(numbers: np.ndarray, block: ItemBlock) -> Iterator[tuple[int, np.ndarray]]:
    """Every item that the text may contain, and the diagonals (place less offset), in units of its width, where copies may begin."""
    place, item, offset = _hits(numbers, block.edited)
    diagonal = place - offset
    order = np.lexsort((diagonal, item))
    item, diagonal = item[order], diagonal[order]
    last = np.arange(len(item)) + block.kept[item] - 1
    first = np.flatnonzero(last < len(item))
    last = last[first]
    first = first[(item[last] == item[first]) & (diagonal[last] - diagonal[first] <= block.shift[item[first]])]
    cells = defaultdict(set)
    for k, cell in zip(item[first].tolist(), (diagonal[first] // block.width[item[first]]).tolist()):
        cells[k].add(cell)
    for k, own in cells.items():
        yield k, np.array(sorted(own), np.int64)


def shared_words(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """How many of the item's words each passage has, a repeated word as often as both have it."""
    words, times = np.unique(item, return_counts=True)
    at = np.minimum(np.searchsorted(words, passages), len(words) - 1)
    row, column = np.nonzero(words[at] == passages)
    counts = np.bincount(row * len(words) + at[row, column], minlength=len(passages) * len(words))
    return np.minimum(counts.reshape(len(passages), -1), times).sum(axis=1)


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of the item with each row of ``passages``, and the word at which the best alignment ends."""
    shift = np.arange(passages.shape[1] + 1) * -GAP
    last = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for word in item:
        score = np.maximum(0, last + GAP)
        score[:, 1:] = np.maximum(score[:, 1:], last[:, :-1] + np.where(passages == word, MATCH, MISMATCH))
        # A gap in the item: the best score to the left, less one gap for each word between.
        last = (np.maximum.accumulate(score + shift, axis=1) - shift).astype(np.int32)
        place = last.argmax(axis=1)
        top = last[np.arange(len(last)), place]
        end = np.where(top > best, place, end)
        best = np.maximum(best, top)
    return best, end


def find_items(text: bytes | None, block: ItemBlock, min_score: float) -> list[tuple[int, float, int, int]]:
    """``item, score, start, end`` of the best passage for every item of the block that the text contains."""
    words = plain_words(text)
    numbers = np.fromiter(map(block.word_number.get, words, repeat(0)), np.int64, len(words))
    found = []
    for seeds in block.exact:
        copies = {}
        for place, item, _ in zip(*(hit.tolist() for hit in _hits(numbers, seeds))):
            if item not in copies and np.array_equal(numbers[place:place + seeds.size], block.items[item]):
                copies[item] = (item, 1.0, place, place + seeds.size)
        found += copies.values()
    for item, cells in _candidates(numbers, block):
        words = block.items[item]
        width, shift = len(words), int(block.shift[item])
        # A copy that lacks its first words may begin before the text does.
        padded = np.concatenate([np.zeros(width + shift, np.int64), numbers, np.zeros(2 * width + shift, np.int64)])
        begins = cells * width - shift
        passages = padded[begins[:, None] + width + shift + np.arange(2 * (width + shift))]
        enough = shared_words(words, passages) >= min_score * width
        if not enough.any():
            continue
        score, end = align(words, passages[enough])
        best = int(score.argmax())
        if score[best] >= min_score * MATCH * width:
            stop = int(begins[enough][best] + end[best])
            found.append((item, score[best] / (MATCH * width), max(0, stop - width), stop))
    return found


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """One row for each document and benchmark item found in it: ``id, item_ids, score, start_word, end_word``.

    ``item_ids`` lists all items with these words. Items of fewer than
    ``MIN_EDITED_WORDS`` words are found where a text has exactly their words in a
    row. Null texts and ids of items, and items without a word, match nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "utf-8").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {FOUND_SCHEMA}"
    found = spark.createDataFrame([], schema)
    for block in item_blocks(items, item_id_col, item_text_col, min_score):
        found = found.unionByName(_search_block(rows, block, schema, min_score))
    return found


def _search_block(rows: DataFrame, block: ItemBlock, schema: str, min_score: float) -> DataFrame:
    every = rows.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, *f) for k, text in enumerate(batch.column(1).to_pylist()) for f in find_items(text, every.value, min_score)]
            row, item, score, start, end = zip(*found) if found else ((),) * 5
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array([every.value.ids[i] for i in item], pa.list_(pa.int64())),
                 pa.array(score, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                names=["id", "item_ids", "score", "start_word", "end_word"])

    return rows.mapInArrow(search, schema)
