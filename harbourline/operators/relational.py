"""Relational building blocks: payload projection, filters, lookups and joins.

All of them are ``DataFrame -> DataFrame`` functions made of Spark's own
operators, so Catalyst can push filters and prune columns through them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def payload_value(key: str, column: str = "payload") -> Column:
    """Text of one payload key; a missing key gives NULL. Keys are case-sensitive."""
    return F.col(column)[key]


def require_fields(df: DataFrame, cols: Sequence[str], non_blank: bool = False) -> DataFrame:
    """Drop rows where a required field is NULL or, optionally, blank after trimming."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if non_blank:
            cond = cond & (F.trim(F.col(c)) != "")
    return df.filter(cond)


def filter_has_key(df: DataFrame, key: str, column: str = "payload") -> DataFrame:
    """Keep records whose payload has ``key``, even when its value is NULL."""
    return df.filter(F.map_contains_key(F.col(column), key))


def trailing_months(df: DataFrame, col: str, months: int, as_of, anchor: str = "month") -> DataFrame:
    """Keep rows on or after ``months`` months before ``as_of``.

    ``anchor='month'`` counts from the first day of ``as_of``'s month,
    ``anchor='day'`` from ``as_of`` itself. There is no upper bound.
    """
    start = F.lit(as_of).cast("date")
    if anchor == "month":
        start = F.trunc(start, "month")
    elif anchor != "day":
        raise ValueError(f"unknown anchor {anchor!r}")
    return df.filter(F.col(col) >= F.add_months(start, -months))


def distinct_lookup(df: DataFrame, cols: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Distinct projection of ``cols`` with the ``required`` columns non-NULL."""
    return require_fields(df.select(*cols), list(required)).distinct()


def _sort_key(name: str, direction: str) -> Column:
    c = F.col(name)
    if direction == "asc":
        return c.asc_nulls_last()
    if direction == "desc":
        return c.desc_nulls_last()
    raise ValueError(f"unknown direction {direction!r}")


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key: the first row under ``order``, NULLs last in every column.

    ``order`` is a list of ``(column, 'asc' | 'desc')``. Rows tied on every
    order column are equal in those columns; pass all other columns to make
    the choice deterministic. NULL keys form one group.

    Planned as ``row_number() = 1`` over the key: Catalyst turns the filter into
    a ``WindowGroupLimit`` that runs before the shuffle as well as after it, so
    each map task sends only its best row per key. A key holding a large share
    of all rows (a huge host, or all records missing an id) therefore never
    gathers its rows in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[_sort_key(c, d) for c, d in order])
    rn = "__best_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Keep one row per key: the first under ``order``, then under all other columns ascending."""
    order = list(order or [])
    named = {c for c, _ in order}
    order += [(c, "asc") for c in df.columns if c not in keys and c not in named]
    return best_per_group(df, keys, order)


def crosswalk_join(df: DataFrame, name_col: str, codes: DataFrame, census: DataFrame,
                   census_cols: Sequence[str]) -> DataFrame:
    """Name -> integer code -> census values, and the code formatted as 'LGA' + 5 digits.

    ``codes`` has ``lga_code`` and ``lga_name``; a row's name must equal a code
    row's name exactly (case-sensitive). ``census`` has ``lga_code`` and
    ``census_cols``. Both lookups are left joins (each match a row) on tables
    bounded by the country's areas, broadcast behind a row-count check. Adds
    ``lga_code``, ``code_name``, ``lga_code_2016`` and the census columns.
    """
    from harbourline.functions.cleaning import area_code

    by_name = codes.select(F.col("lga_name").alias(name_col), "lga_code",
                                             F.col("lga_name").alias("code_name"))
    by_code = census.select("lga_code", *census_cols)
    joined = df.join(by_name, name_col, "left").join(by_code, "lga_code", "left")
    return joined.withColumn("lga_code_2016", F.when(F.col("lga_code").isNotNull(), area_code(F.col("lga_code"))))
