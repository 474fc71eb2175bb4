"""Sorted reports and top-k.

Sorts are applied to final, aggregated outputs only. ``top_k`` is planned as
``TakeOrderedAndProject``: each task keeps its own best ``k`` rows and only
those reach the final merge, so it never sorts the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(col: str, direction: str = "asc", nulls: str = "last") -> Column:
    """A sort key with explicit NULL placement (engines differ in their default)."""
    c = F.col(col)
    return {
        ("asc", "first"): c.asc_nulls_first(),
        ("asc", "last"): c.asc_nulls_last(),
        ("desc", "first"): c.desc_nulls_first(),
        ("desc", "last"): c.desc_nulls_last(),
    }[(direction, nulls)]


def order_report(df: DataFrame, order: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Sort by several ``(column, 'asc'|'desc', 'first'|'last')`` keys."""
    return df.orderBy(*[sort_key(*o) for o in order])


def top_k(df: DataFrame, order: Sequence[tuple[str, str, str]], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (ties are not extended; add tiebreak keys to fix them)."""
    return order_report(df, order).limit(k)
