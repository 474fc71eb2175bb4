"""Language identification by known words, with back-off to shorter and shorter character n-grams.

The model holds, for each language, the log frequency of every word seen in
labelled text. A word that no language knows is scored by its longest character
n-grams that are known, and by shorter ones where those are unknown too. A
text's score for a language is the sum over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONGEST_GRAM = 5
#: Labelled rows that the model is fitted on, at most; rows are chosen by a hash of their id.
TRAINING_ROWS = 20_000
SMOOTHING = 0.5
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
MEMORY_WORDS = 200_000


@dataclass
class Scores:
    """Log frequencies: ``number`` gives each key's row in ``table``, which has a column for each language."""

    number: dict[str, int]
    table: np.ndarray


class LanguageModel:
    """Predicts languages from the scores of words and, for words it does not know, of n-grams."""

    def __init__(self, languages: list[str], words: Scores, grams: Scores):
        self.languages, self.words, self.grams = languages, words, grams
        # Unknown words that were scored lately follow the known ones.
        self.table = np.concatenate([words.table, np.zeros((MEMORY_WORDS, len(languages)), np.float32)])
        self.memory: dict[str, int] = {}

    def _back_off(self, word: str) -> int:
        """Row of an unknown word: the mean of the longest known n-gram at each of its places."""
        if len(self.memory) >= MEMORY_WORDS:
            self.memory.clear()
        padded, rows = f" {word} ", []
        for at in range(len(padded)):
            for n in range(min(LONGEST_GRAM, len(padded) - at), 0, -1):
                if (row := self.grams.number.get(padded[at:at + n])) is not None:
                    rows.append(row)
                    break
        row = self.memory[word] = len(self.words.number) + len(self.memory)
        self.table[row] = self.grams.table[rows].mean(axis=0) if rows else 0
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share among all; ``und`` and 0 without a letter or a language."""
        counts = Counter(LETTERS.findall((text or "").lower()))
        # Signs such as ² or ½ are parts of words, but no letters.
        if not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNKNOWN, 0.0
        total, batch = np.zeros(len(self.languages)), list(counts)
        for k in range(0, len(batch), MEMORY_WORDS // 2):
            words = batch[k:k + MEMORY_WORDS // 2]
            if len(self.memory) + len(words) > MEMORY_WORDS:
                self.memory.clear()
            rows = list(map(self.words.number.get, words))
            for at, row in enumerate(rows):
                if row is None:
                    row = self.memory.get(words[at])
                    rows[at] = self._back_off(words[at]) if row is None else row
            total += np.fromiter(map(counts.get, words), np.float32, len(words)) @ self.table[rows]
        share = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _log_shares(counts: dict[str, Counter], languages: list[str]) -> Scores:
    """Log frequency of every key in each language, less the key's mean, so that unknown keys count zero."""
    number = {key: k for k, key in enumerate(dict.fromkeys(key for lang in languages for key in counts[lang]))}
    table = np.full((len(number), len(languages)), SMOOTHING)
    for at, lang in enumerate(languages):
        table[np.fromiter(map(number.get, counts[lang]), np.int64, len(counts[lang])), at] += np.fromiter(counts[lang].values(), np.int64, len(counts[lang]))
    logs = np.log(table / table.sum(axis=0))
    centre = logs.mean(axis=1, keepdims=True) if languages else 0
    return Scores(number, (logs - centre).astype(np.float32))


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``training_rows`` rows with a text and a language.

    Word counts are summed in Spark; words seen once say little about a
    language and are left to the n-grams.
    """
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    order = F.xxhash64(id_col)
    chosen = rows.select(order.alias("h")).sort("h").limit(training_rows).agg(F.max("h")).first()[0]
    if chosen is None:
        return LanguageModel([], _log_shares({}, []), _log_shares({}, []))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
        for lang, words in totals.items():
            yield pa.record_batch([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())],
                                  names=["lang", "word", "n"])

    counted = rows.filter(order <= chosen).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInArrow(count, "lang string, word string, n long")
    table = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    words: dict[str, Counter] = {}
    for lang, word, n in zip(*(table.column(k).to_pylist() for k in range(3))):
        words.setdefault(lang, Counter())[word] = n
    languages = sorted(words)
    grams = {lang: Counter() for lang in languages}
    for lang in languages:
        for word in words[lang]:
            padded = f" {word} "
            grams[lang].update(padded[at:at + size] for size in range(1, LONGEST_GRAM + 1) for at in range(len(padded) - size + 1))
    return LanguageModel(languages, _log_shares(words, languages), _log_shares(grams, languages))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the text alone; columns of these names are replaced.

    The model is small enough to broadcast because its training rows are bounded.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams))
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*shared.value)
        for batch in batches:
            found = [own.predict(t) for t in batch.column(columns.index(text_col)).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                  names=[*columns, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)
