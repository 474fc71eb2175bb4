"""Text rules shared by the corpus operators: words, sizes and stable random numbers.

A word is a run of characters other than the space and the control characters
tab to carriage return; upper and lower case differ only for A to Z. In Python
the same rules are ``bytes.split()`` and ``bytes.lower()`` on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters A to Z in lower case, ASCII punctuation as spaces, everything else as it is.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 33 <= c < 127 and not chr(c).isalnum() else c for c in range(256))

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def stable_uniform(*keys: Column, seed: int = 0) -> Column:
    """A number strictly between 0 and 1 that depends only on the keys and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of UTF-8 text without ASCII punctuation."""
    return text.translate(PLAIN).split() if text else []


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns and one struct, ``others``, of all other columns, whose names then clash with nothing."""
    others = [c for c in docs.columns if c not in used] or used[:1]
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))


def put_back(rows: DataFrame, columns: list[str], used: Iterable[str], *added: str) -> DataFrame:
    """Undo ``set_aside``: the documents' ``columns`` in their order, then the ``added`` ones, which replace columns of their names."""
    old = [F.col(c) if c in used else F.col(f"others.`{c}`").alias(c) for c in columns if c not in added]
    return rows.select(*old, *added)
