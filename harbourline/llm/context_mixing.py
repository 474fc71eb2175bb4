"""Language model that mixes hashed-context bit predictors over running text.

A text is a sequence of words and one end. Words are coded byte by byte with a
space after each. A byte is a path in a binary tree, chosen by the byte before
it, in which frequent bytes take few steps. Several predictors guess every step,
each from its own context: the last three or five bytes, whatever words they
belong to, or the word so far together with the word before it. A predictor is a
table of counts at hashed places. The guesses are combined in the logistic domain
by weights that are chosen by how often the contexts were seen, and that are
learned online: what comes is first predicted from the text counted before it,
then corrects the weights and is counted. As each predictor tells only 64 states
of a place apart, the mixed guess of every combination is worked out once.

Within a document the model adapts after every word: what has occurred becomes
likelier. The probabilities of all texts add up to at most one.

For the score by word frequencies, documents are cut into blocks; each block sends
its distinct words once to have them counted.
"""

from __future__ import annotations

import functools
import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbourline.sources.storage import new_run_dir, write_table

ORDERS = (3, 5)
INPUTS = len(ORDERS) + 1
#: A predictor's table has about a place for every 16 bytes of training text, within these powers of two.
TABLE_BITS = (16, 22)
PRIOR = 0.4
#: A document's own words count as much as the corpus when it has this many.
CORPUS_WEIGHT = 2000
RATE = 0.5
#: Different words in a block of documents.
BLOCK_WORDS = 1_000_000
#: Texts are coded in stretches of about so many bytes; within a text, contexts begin anew after so many words.
STRETCH = 1 << 14
WORDS_AT_ONCE = 1 << 16
BYTES_AT_ONCE = 4096
#: Training text of a task, so that its tables are small beside it.
TASK_BYTES = 50_000_000
PIECE = 1 << 16
#: The number of the piece that holds the weights.
WEIGHTS = -1
SPACE, END = 32, 10
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)


def _hash(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + PRIOR) / (zeros + PRIOR)).astype(np.float32)


def _meanings() -> tuple[np.ndarray, np.ndarray]:
    """How many 0s and 1s each of the 64 states of a place stands for: exactly up to three, then by total and odds."""
    few = np.array([(total - ones, ones) for total in range(4) for ones in range(total + 1)], float)
    totals = np.repeat(TOTALS, STEPS)
    share = 1 / (1 + np.exp(-np.concatenate([np.linspace(-s, s, STEPS) for s in SPREADS])))
    ones = np.clip((totals + 2 * PRIOR) * share - PRIOR, 0, totals)
    return np.concatenate([few[:, 0], totals - ones]), np.concatenate([few[:, 1], ones])


#: Places seen more than three times: the least totals of the groups after the first, what a group's total counts as, and its log odds.
STEPS, GROUPS = 18, [12, 64]
TOTALS = [7.0, 28.0, 300.0]
SPREADS = np.array([3.4, 5.0, 8.0])
ZEROS, ONES = _meanings()
ODDS, LEVEL = _log_odds(ZEROS, ONES), np.searchsorted([0.5, 3.5, 31.5], ZEROS + ONES)
STATE_BITS = 6
#: A cell is a combination of the predictors' states and the bit that follows.
CELLS = 2 << STATE_BITS * INPUTS
GATES = 4 ** INPUTS
#: Steps that are counted at once. The states that predict are renewed whenever there are four times as many steps.
STEPS_AT_ONCE, STEPS_AT_FIRST = 1 << 20, 1 << 12


def _nearest(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    total = zeros + ones
    group = np.searchsorted(GROUPS, total, side="right")
    odds = np.clip(_log_odds(zeros, ones) / SPREADS[group], -1, 1)
    many = 10 + STEPS * group + np.rint((odds + 1) * (STEPS - 1) / 2)
    return np.where(total <= 3, total * (total + 1) // 2 + ones, many).astype(np.uint8)


#: The states of all counts below 256.
SMALL = _nearest(*np.divmod(np.arange(1 << 16), 256))


def states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The state that comes nearest to the counts of each place."""
    found = SMALL.take((zeros & 255) << 8 | ones & 255)
    large = np.flatnonzero((zeros | ones) > 255)
    found[large] = _nearest(zeros[large], ones[large])
    return found


class Paths:
    """For every byte after every other, its path in a binary tree; ``pairs`` counts them as 256 * before + byte.

    A step is twice the place of its node, relative to a context's place, plus its bit. The 16 most frequent
    nodes of a tree are neighbours, so that most steps of a byte find their places together in memory.
    """

    def __init__(self, pairs: np.ndarray, table_bits: int):
        self.table_bits = table_bits
        rank = np.arange(256, dtype=np.uint64)
        place = (_hash(rank >> np.uint64(4)) >> np.uint64(64 - table_bits)).astype(np.int64) & -16 | np.arange(256) & 15
        steps, self.lengths = [], np.zeros(1 << 16, np.int64)
        for before, counts in enumerate(pairs.reshape(256, 256)):
            least = 1 + int(counts.sum()) // (1 << 14)  # keeps the paths of rare bytes short
            heap = [(int(n) + least, k) for k, n in enumerate(counts)]
            heapq.heapify(heap)
            above = {}
            for node in range(256, 511):
                (n, left), (m, right) = heapq.heappop(heap), heapq.heappop(heap)
                above[left], above[right] = (node, 0), (node, 1)
                heapq.heappush(heap, (n + m, node))
            for byte in range(256):
                at, length = byte, 0
                while at in above:
                    at, bit = above[at]
                    steps.append(510 - at << 1 | bit)
                    length += 1
                self.lengths[before << 8 | byte] = length
        self.first = np.cumsum(self.lengths) - self.lengths
        steps = np.array(steps)
        self.steps = place[steps >> 1] << 1 | steps & 1


@dataclass
class Coded:
    """The bytes of some texts, each with the byte before it as in ``Paths``, and the hashes of their contexts.

    ``starts`` are the places where words and ends begin, ``words`` the hashes of these.
    """

    pairs: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    contexts: np.ndarray


@functools.lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    return np.cumprod(np.full(1 << bits, FACTOR)), np.cumprod(np.full(1 << bits, inverse))


def stretches(texts: list[list[bytes]]) -> Iterator[list[bytes]]:
    """The words of each text with a space after each, and a line feed, which no word has, as its end."""
    group, size = [], 0
    for words in texts:
        for k in range(0, len(words) + 1, WORDS_AT_ONCE):
            group.append(b" ".join([*words[k:k + WORDS_AT_ONCE], b"\n" if k + WORDS_AT_ONCE > len(words) else b""]))
            size += len(group[-1])
            if size >= STRETCH:
                yield group
                group, size = [], 0
    if group:
        yield group


def _openings(stretch: list[bytes]) -> np.ndarray:
    return np.cumsum([0, *map(len, stretch[:-1])])


def pair_bytes(stretch: list[bytes]) -> np.ndarray:
    """Every byte with the one before it; a text begins as if after a space."""
    joined = b" ".join([b"", b"".join(stretch)])
    pairs = np.ndarray(len(joined) - 1, ">u2", joined, 0, (1,)).astype(np.int64)
    opening = _openings(stretch)
    pairs[opening] = pairs[opening] & 255 | SPACE << 8
    return pairs


def code(stretch: list[bytes], table_bits: int) -> Coded:
    pairs, opening = pair_bytes(stretch), _openings(stretch)
    joined = b"".join([bytes(8), *stretch])
    data = np.frombuffer(joined, np.uint8, offset=8)
    ends = np.flatnonzero((data == SPACE) | (data == END))
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = np.diff(starts, append=len(data))
    # The eight bytes before each, the last one in the highest bits.
    past = np.ndarray(len(data), "<u8", joined, 0, (1,)).copy()
    for place in range(max(ORDERS)):  # the first bytes of a text have fewer before them
        at = opening + place
        past[at[at < len(data)]] &= np.uint64((1 << 64) - (1 << 64 - 8 * place))
    contexts = np.empty((len(data), INPUTS + 1), np.int64)
    down = np.uint64(64 - table_bits)
    for k, order in enumerate(ORDERS):
        contexts[:, k] = ((past >> np.uint64(64 - 8 * order)) * MIXER) >> down
    # The word so far: differences of running sums of byte times power, brought to the same power.
    power, inverse = _powers(max(len(data).bit_length(), 18))
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=summed[1:])
    begun, back = summed[starts], inverse[starts]
    whole = (summed[ends] - begun) * back
    last = np.concatenate([np.zeros(1, np.uint64), _hash(whole[:-1])])
    last[np.searchsorted(starts, opening)] = 0
    so_far = summed[:-1] * np.repeat(back, lengths)
    so_far += np.repeat(last - begun * back, lengths)
    contexts[:, INPUTS - 1] = (so_far * MIXER) >> down
    contexts <<= 1
    return Coded(pairs, starts, whole, contexts)


def _steps(coded: Coded, paths: Paths) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each part of the bytes: its beginning, where their steps begin, and twice the steps' places in every table plus their bits."""
    for k in range(0, len(coded.pairs), BYTES_AT_ONCE):
        pairs, rows = coded.pairs[k:k + BYTES_AT_ONCE], coded.contexts[k:k + BYTES_AT_ONCE]
        lengths = paths.lengths.take(pairs)
        begin = np.cumsum(lengths) - lengths
        rows[:, INPUTS] = paths.first.take(pairs) - begin
        rows = np.repeat(rows, lengths, axis=0)
        steps = paths.steps.take(rows[:, INPUTS] + np.arange(len(rows)))
        yield k, begin, [rows[:, n] ^ steps for n in range(INPUTS)]


def _cells(places: list[np.ndarray], tables: np.ndarray) -> np.ndarray:
    """The cell of each step: the states of its places, then its bit."""
    cells = (places[0] & 1).astype(np.int32)
    for k in range(INPUTS):
        cells |= tables[k].take(places[k] >> 1).astype(np.int32) << (1 + STATE_BITS * k)
    return cells


def _states_of(cells: np.ndarray) -> list[np.ndarray]:
    return [cells >> 1 + STATE_BITS * k & (1 << STATE_BITS) - 1 for k in range(INPUTS)]


def _gates(found: list[np.ndarray]) -> np.ndarray:
    """Which weights serve a cell: how often the place of each predictor was seen, in four levels."""
    return sum(LEVEL[s] << 2 * k for k, s in enumerate(found))


def equal_weights() -> np.ndarray:
    """The weights to begin with, a column for each gate."""
    return np.full((INPUTS, GATES), 1.0 / INPUTS)


def correct_weights(weights: np.ndarray, seen: np.ndarray) -> None:
    """Correct the weights by how often each cell was seen."""
    cells = np.flatnonzero(seen)
    n, bits, found = seen[cells], cells & 1, _states_of(cells)
    gate, inputs = _gates(found), [ODDS[s] for s in found]
    guess = 1 / (1 + np.exp(-sum(weights[k][gate] * inputs[k] for k in range(INPUTS))))
    size = sum(np.abs(x) for x in inputs)
    for k in range(INPUTS):
        bend = np.bincount(gate, n * guess * (1 - guess) * np.abs(inputs[k]) * size, GATES)
        weights[k] += RATE * np.bincount(gate, n * (bits - guess) * inputs[k], GATES) / (bend + 100)


class Learner:
    """Counts and weights learned from text: what comes is first predicted from what was counted before, then counted."""

    def __init__(self, paths: Paths):
        self.paths, self.weights = paths, equal_weights()
        self.counts = np.zeros((INPUTS, 2 << paths.table_bits), np.uint32)
        self.tables = np.zeros((INPUTS, 1 << paths.table_bits), np.uint8)
        self.waiting: list[list[np.ndarray]] = []
        self.steps = self.counted = self.renewed = 0

    def learn(self, coded: Coded) -> None:
        for _, _, places in _steps(coded, self.paths):
            self.waiting.append([_cells(places, self.tables), *(x.astype(np.uint32) for x in places)])
            self.steps += len(places[0])
            if self.steps >= min(max(4 * self.renewed, STEPS_AT_FIRST), self.counted + STEPS_AT_ONCE):
                self.count()

    def count(self) -> None:
        """Learn from the steps that wait; sorted, they reach the large tables in order."""
        if not self.waiting:
            return
        cells, *places = map(np.concatenate, zip(*self.waiting))
        correct_weights(self.weights, np.bincount(cells, minlength=CELLS))
        for counts, found in zip(self.counts, places):
            found.sort()
            np.add.at(counts, found.astype(np.int64), np.uint32(1))
        self.waiting, self.counted = [], self.steps
        if self.steps >= 4 * self.renewed:
            for piece, table in zip(self.counts.reshape(-1, PIECE), self.tables.reshape(-1, PIECE // 2)):
                if piece.any():
                    table[:] = states(piece[0::2], piece[1::2])
            self.renewed = self.steps


def cell_costs(weights: np.ndarray) -> np.ndarray:
    """Log10 probability of the bit of every cell, given its states."""
    cells = np.arange(CELLS)
    found = _states_of(cells)
    gate = _gates(found)
    odds = sum(weights[k][gate] * ODDS[s] for k, s in enumerate(found))
    return (-np.log1p(np.exp(np.clip(odds, -14, 14) * (1 - 2 * (cells & 1)))) / math.log(10)).astype(np.float32)


def score_words(coded: Coded, paths: Paths, tables: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Log10 probability of each word and end, given the text before it."""
    scores = np.zeros(len(coded.starts))
    for k, begin, places in _steps(coded, paths):
        # A part may begin within a word.
        first, last = np.searchsorted(coded.starts, [k, k + len(begin)])
        own = coded.starts[first:last] - k
        if not len(own) or own[0]:
            first, own = first - 1, np.concatenate([[0], own])
        scores[first:last] += np.add.reduceat(costs.take(_cells(places, tables)), begin[own])
    return scores


def score_texts(texts: list[list[bytes]], paths: Paths, tables: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Log10 probability of each text; words that it had before are likelier than the predictors say."""
    found = []
    for stretch in stretches(texts):
        coded = code(stretch, paths.table_bits)
        found.append((score_words(coded, paths, tables, costs), coded.words))
    new, words = map(np.concatenate, zip(*found))
    sizes = np.array([len(words) + 1 for words in texts])
    first = np.cumsum(sizes) - sizes
    words = words ^ np.repeat(_hash(np.arange(1, len(texts) + 1, dtype=np.uint64)), sizes)
    # The place of each word among its equals in the text.
    order = np.argsort(words, kind="stable")
    begins = np.flatnonzero(np.diff(words[order], prepend=~words[order[:1]]))
    before = np.empty(len(words))
    before[order] = np.arange(len(words)) - np.repeat(begins, np.diff(begins, append=len(words)))
    again = np.log10(CORPUS_WEIGHT * 10.0 ** new + np.maximum(before, 1))
    own = np.where(before > 0, again, math.log10(CORPUS_WEIGHT) + new)
    return np.add.reduceat(own - np.log10(CORPUS_WEIGHT + np.arange(len(words)) - np.repeat(first, sizes)), first)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Stretches of the texts in the first column."""
    for batch in batches:
        for k in range(0, len(batch), 256):
            yield from stretches([(text or b"").lower().split() for text in batch.column(0).slice(k, 256).to_pylist()])


def fit_paths(texts: DataFrame) -> tuple[Paths, int]:
    """The paths that suit the training texts, and how many bytes these have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for stretch in _texts(batches):
            total += np.bincount(pair_bytes(stretch), minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(total[found])], names=["pair", "n"])

    pairs = np.zeros(1 << 16, np.int64)
    for r in texts.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r["pair"]] = r["n"]
    size = int(pairs.sum())
    return Paths(pairs, min(max(size.bit_length() - 4, TABLE_BITS[0]), TABLE_BITS[1])), size


def fit_model(texts: DataFrame, paths: Paths) -> tuple[np.ndarray, np.ndarray]:
    """The states of all places after the training texts, and the cells' costs by the mean of the weights that the tasks learn.

    Tasks pass on whole tables in pieces; their size does not depend on the texts.
    """
    size = 1 << paths.table_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(paths)
        for stretch in _texts(batches):
            learner.learn(code(stretch, paths.table_bits))
        learner.count()
        # Thousandths, so that the sum does not depend on the order of the tasks.
        weights = np.rint(np.append(learner.weights, 1) * 1000 * learner.steps).astype(np.int64)
        for k, piece in [(WEIGHTS, weights), *enumerate(learner.counts.reshape(-1, PIECE))]:
            if piece.any():
                yield pa.record_batch([pa.array([k], pa.int32()), pa.array([zlib.compress(piece.tobytes(), 1)], pa.binary())], names=["piece", "counts"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["piece"], batch["counts"]):
                total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(counts), np.int64 if k == WEIGHTS else np.uint32).astype(np.int64)
        yield pd.DataFrame({"piece": list(total), "sums": [(x if k == WEIGHTS else states(x[0::2], x[1::2])).tobytes() for k, x in total.items()]})

    tables, weights = np.zeros((INPUTS * 2 * size // PIECE, PIECE // 2), np.uint8), equal_weights()
    for r in texts.mapInArrow(count, "piece int, counts binary").repartition("piece").mapInPandas(add, "piece int, sums binary").collect():
        if r["piece"] == WEIGHTS:
            *sums, steps = np.frombuffer(r["sums"], np.int64)
            weights = np.reshape(sums, weights.shape) / steps
        else:
            tables[r["piece"]] = np.frombuffer(r["sums"], np.uint8)
    return tables.reshape(INPUTS, size), cell_costs(weights)


def _blocks(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Documents ``id, held_out, text`` as word numbers within their block, and the blocks' words.

    A row with a ``word`` is a word of a block with its count in training documents;
    the others are documents, with their score and the numbers and counts of their words as bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = TaskContext.get().partitionId(), 0
        number: dict[bytes, int] = {}
        trained: list[tuple[np.ndarray, np.ndarray]] = []

        def closed() -> pa.RecordBatch:
            total = np.zeros(len(number), np.int64)
            for numbers, counts in trained:
                total[numbers] += counts
            n = len(number)
            return pa.record_batch(
                [pa.array(np.full(n, task << 24 | block), pa.int64()), pa.nulls(n, id_type), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), pa.nulls(n, pa.binary()),
                 pa.nulls(n, pa.binary()), pa.array(list(number), pa.binary()), pa.array(np.arange(n), pa.int32()), pa.array(total, pa.int64())], names=names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                held = part.column(1).to_pylist()
                texts = [(text or b"").lower().split() for text in part.column(2).to_pylist()]
                numbers, counts = [], []
                for out, words in zip(held, texts):
                    found = Counter(words)
                    numbers.append(np.fromiter((number.setdefault(w, len(number)) for w in found), np.int32, len(found)))
                    counts.append(np.fromiter(found.values(), np.int32, len(found)))
                    if not out:
                        trained.append((numbers[-1], counts[-1]))
                n = len(part)
                yield pa.record_batch(
                    [pa.array(np.full(n, task << 24 | block), pa.int64()), part.column(0), part.column(1), pa.array([len(t or b"") for t in part.column(2).to_pylist()], pa.int64()),
                     pa.array(score_texts(texts, *model.value)),
                     pa.array([x.tobytes() for x in numbers], pa.binary()), pa.array([x.tobytes() for x in counts], pa.binary()),
                     pa.nulls(n, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], names=names)
                if len(number) >= BLOCK_WORDS:
                    yield closed()
                    block += 1
                    number, trained = {}, []
        if number:
            yield closed()

    names = ["block", "id", "held_out", "n_bytes", "score", "numbers", "counts", "word", "number", "n"]
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"block long, id {kind}, held_out boolean, n_bytes long, score double, numbers binary, counts binary, word binary, number int, n long")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_col: str = "held_out") -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` of every document.

    The model learns from the rows that are not held out. ``base_score`` is that of
    smoothed word frequencies, ``score`` the mixed model's; both are log10
    probabilities of the whole text. Null texts count as empty and have only an
    end. ``bits_per_byte`` is null for them.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "context_mixing")
    rows = docs.select(F.col(id_col).alias("id"), F.col(held_out_col).alias("held_out"), F.encode(text_col, "utf-8").alias("text"))
    training = rows.filter("NOT held_out").select("text")
    paths, size = fit_paths(training)
    training = training.coalesce(1 + size // TASK_BYTES)
    model = spark.sparkContext.broadcast((paths, *fit_model(training, paths)))
    in_blocks = write_table(_blocks(rows, model).withColumn("is_word", F.col("word").isNotNull().cast("int")), f"{folder}/blocks", ["is_word"]).filter("is_word = 1")
    documents = spark.read.schema(in_blocks.schema).parquet(f"{folder}/blocks").filter("is_word = 0")
    counted = write_table(in_blocks.groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/words")
    sums = counted.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count("*")).first()
    ends = documents.filter("NOT held_out").count()
    tokens, types = (sums[0] or 0) + ends, (sums[1] or 0) + (ends > 0)
    answers = in_blocks.select("block", "number", "word").join(counted, "word").select("block", "number", "n")
    whole = math.log10(tokens + 0.5 * (types + 1))
    end_base = math.log10(ends + 0.5) - whole

    def finish(words: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        known, base = np.zeros(len(words)), np.zeros(len(words))
        at = words["number"].to_numpy()
        known[at] = words["n"] > 0
        base[at] = np.log10(words["n"] + 0.5) - whole
        out = []
        for numbers, counts in zip(found["numbers"], found["counts"]):
            k, n = np.frombuffer(numbers, np.int32), np.frombuffer(counts, np.int32)
            out.append((n.sum() + 1, int(n @ known[k]) + (ends > 0), n @ base[k] + end_base))
        totals = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score"])
        return pd.concat([found[["id", "held_out", "n_bytes", "score"]].reset_index(drop=True), totals], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    result = answers.groupBy("block").cogroup(documents.select("block", "id", "held_out", "n_bytes", "score", "numbers", "counts").groupBy("block")).applyInPandas(
        finish, f"id {kind}, held_out boolean, n_bytes long, score double, n_tokens long, n_known long, base_score double")
    bits = -F.col("score") * math.log2(10) / F.nullif(F.col("n_bytes"), F.lit(0))
    return result.withColumns({"train_tokens": F.lit(tokens).cast("long"), "bits_per_byte": bits}).select(
        "id", "held_out", "n_tokens", "n_known", "base_score", "score", "train_tokens", "bits_per_byte")
