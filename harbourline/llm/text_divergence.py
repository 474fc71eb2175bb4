"""Quality rules by the divergence of a text from its language.

For every language, all documents together give two reference distributions:
of character classes, and of the most common words. A document fails when the
Jensen-Shannon distance of its own distributions from those of the closest
language is too large. For words, what is too large follows from the distances
of the language's own documents, and a text without any common word always is.
Short texts vary by chance, so each distance only counts from a minimum length on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harbourline.llm.text import plain_words

COMMON_WORDS = 100
MIN_CHARS = 300
MIN_WORDS = 60
MAX_CHAR_DISTANCE = 0.3
#: The share of a language's documents whose word distances count as typical,
TYPICAL_SHARE = 0.99
#: as far as they stay below this part of the distance of a text without any common word.
MAX_OF_NO_COMMON_WORD = 0.95
DISTANCE_STEPS = 1000
#: A task passes its word counts on when it holds this many different words.
WORDS_AT_ONCE = 500_000
WINDOW_WORDS = 5

SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
CONTINUATION, SPACE, LOWER, UPPER, DIGIT, SYMBOL, PUNCTUATION, OTHER, BEYOND_ASCII = range(9)


def _char_class(byte: int) -> int:
    char = chr(byte)
    if byte >= 128:
        return BEYOND_ASCII if byte >= 192 else CONTINUATION
    if byte in SPACES:
        return SPACE
    if char.isalpha():
        return LOWER if char.islower() else UPPER
    if char.isdigit():
        return DIGIT
    return SYMBOL if byte in SYMBOLS else PUNCTUATION if char in ".,;:!?'\"()-" else OTHER


CLASSES = np.array([_char_class(b) for b in range(256)], np.uint8)


@dataclass
class References:
    """Distributions of each language: character classes without spaces, and common words with all others last.

    ``word_limits`` has each language's largest typical distance of words.
    """

    chars: np.ndarray
    words: np.ndarray
    word_number: dict[bytes, int]
    word_limits: np.ndarray


def char_counts(text: bytes) -> np.ndarray:
    """How many characters of each class the text has; bytes that continue a character stand apart."""
    return np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=9)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, of counts ``p`` from each row of distributions ``q``."""
    p = p / p.sum()
    m = (p + q) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -np.sum(x * np.log2(np.where(x > 0, x, 1)), axis=-1)

    return np.sqrt(np.maximum(0, entropy(m) - (entropy(p) + entropy(q)) / 2))


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words which the text has at least twice. Windows are compared by 64-bit hashes."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - size + 1 + k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int64)
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:len(starts)] += starts
    edge[size:size + len(starts)] -= starts
    return int((np.cumsum(edge) > 0).sum())


def build_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """Reference distributions of every language, over all documents that have a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        chars: dict[str, np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, found in words.items():
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                      names=["lang", "word", "n"])
            words.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(plain_words(text))
                chars[lang] = chars.get(lang, 0) + char_counts(text)
            if sum(map(len, words.values())) > WORDS_AT_ONCE:
                yield from passed_on()
        yield from passed_on()
        for lang, counts in chars.items():  # a class has a space before its number, which no word has
            yield pa.record_batch([pa.array([lang] * 9, pa.string()), pa.array([b" %d" % k for k in range(9)], pa.binary()), pa.array(counts, pa.int64())],
                                  names=["lang", "word", "n"])

    rows = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.encode(text_col, "utf-8").alias("text"))
    counts = rows.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    is_class = F.substring("word", 1, 1) == F.lit(b" ")
    counts = counts.withColumn("is_class", is_class)
    rank = F.row_number().over(Window.partitionBy("lang", "is_class").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS)
    total = counts.filter(~F.col("is_class")).groupBy("lang").agg(F.sum("n").alias("total"))
    found = top.join(total, "lang").collect()
    languages = sorted({r["lang"] for r in found})
    number = {w: k for k, w in enumerate(sorted({bytes(r["word"]) for r in found if not r["is_class"]}))}
    chars, words = np.zeros((len(languages), 9)), np.zeros((len(languages), len(number) + 1))
    for r in found:
        at = languages.index(r["lang"])
        if r["is_class"]:
            chars[at, int(r["word"])] = r["n"]
        else:
            words[at, number[bytes(r["word"])]] = r["n"]
            words[at, -1] = r["total"]
    words[:, -1] -= words[:, :-1].sum(axis=1)
    chars = chars[:, LOWER:]
    words /= np.maximum(1, words.sum(axis=1, keepdims=True))
    limits = MAX_OF_NO_COMMON_WORD * js_distance(np.eye(len(number) + 1)[-1], words)
    references = References(chars / np.maximum(1, chars.sum(axis=1, keepdims=True)), words, number, limits)
    return replace(references, word_limits=np.minimum(limits, _typical_distances(rows, references, languages)))


def word_distances(words: list[bytes], references: References) -> np.ndarray | None:
    """Distance of the text's words from those of each language; none where there are too few to tell."""
    if not len(references.words) or len(words) < MIN_WORDS:
        return None
    other = len(references.word_number)
    numbers = np.fromiter(map(references.word_number.get, words, repeat(other)), np.int64, len(words))
    return js_distance(np.bincount(numbers, minlength=other + 1), references.words)


def _typical_distances(rows: DataFrame, references: References, languages: list[str]) -> np.ndarray:
    """The word distance that ``TYPICAL_SHARE`` of each language's documents keep to; 1 for a language without long texts."""
    shared = rows.sparkSession.sparkContext.broadcast(references)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), DISTANCE_STEPS + 1), np.int64)
        place = {lang: k for k, lang in enumerate(languages)}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang in place and (distances := word_distances(plain_words(text), shared.value)) is not None:
                    seen[place[lang], int(np.ceil(min(1, distances[place[lang]]) * DISTANCE_STEPS))] += 1
        lang, step = np.nonzero(seen)
        yield pa.record_batch([pa.array(lang, pa.int64()), pa.array(step, pa.int64()), pa.array(seen[lang, step], pa.int64())], names=["lang", "step", "n"])

    seen = np.zeros((len(languages), DISTANCE_STEPS + 1))
    for r in rows.mapInArrow(count, "lang long, step long, n long").groupBy("lang", "step").agg(F.sum("n").alias("n")).collect():
        seen[r["lang"], r["step"]] = r["n"]
    total = seen.sum(axis=1)
    typical = (np.cumsum(seen, axis=1) >= TYPICAL_SHARE * total[:, None]).argmax(axis=1) / DISTANCE_STEPS
    return np.where(total > 0, typical, 1.0)


def measure(text: bytes | None, references: References) -> tuple:
    """Counts of the text, its distances from the closest language, and whether its words are too far from every language.

    A distance is null where a text is too short to tell.
    """
    text = text or b""
    words = text.split()
    classes = char_counts(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_chars = int(classes[LOWER:].sum())
    char_distance = word_distance = None
    if len(references.chars) and n_chars >= MIN_CHARS:
        char_distance = float(js_distance(classes[LOWER:], references.chars).min())
    strange = False
    if (distances := word_distances(plain_words(text), references)) is not None:
        word_distance = float(distances.min())
        strange = bool((distances > references.word_limits).all())
    return len(words), n_chars, int(classes[SYMBOL]), len(lines) - len(set(lines)), repeated_words(words), char_distance, word_distance, strange


def judge_quality(docs: DataFrame, references: References, id_col: str = "doc_id", text_col: str = "text",
                  max_char_distance: float = MAX_CHAR_DISTANCE) -> DataFrame:
    """One row per document: its counts, its distances and ``typical``, false if a distance is too large.

    Null and empty texts have no words; like other texts that are too short to
    compare they count as typical.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(measure(t, shared.value) for t in batch.column(1).to_pylist()))) or [[]] * 8
            columns = [pa.array(c, pa.int64()) for c in found[:5]] + [pa.array(c, pa.float64()) for c in found[5:7]] + [pa.array(found[7], pa.bool_())]
            yield pa.record_batch([batch.column(0), *columns], names=["id", *names, "char_distance", "word_distance", "strange"])

    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "utf-8").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in names)}, char_distance double, word_distance double, strange boolean"
    far = (F.coalesce("char_distance", F.lit(0.0)) > max_char_distance) | F.col("strange")
    return rows.mapInArrow(run, schema).withColumn("typical", ~far).drop("strange")
