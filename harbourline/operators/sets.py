"""Set steps: labelled unions, row-count audits and category shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbourline.functions.measures import exact_round


def union_labelled(frames: Mapping[str, DataFrame], label: str | None = "source") -> DataFrame:
    """Stack row sets by column name, keeping duplicates and NULLs, optionally labelled."""
    out = None
    for name, df in frames.items():
        part = df.withColumn(label, F.lit(name)) if label else df
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("nothing to union")
    return out


def row_count_audit(frames: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row count per table; an empty table reports 0 (a global count always gives a row)."""
    counts = {name: df.agg(F.count(F.lit(1)).alias("row_count")) for name, df in frames.items()}
    return union_labelled(counts, name_col).select(name_col, "row_count")


def category_shares(tally: DataFrame, cols: Sequence[str], total: str, scale: int = 100) -> DataFrame:
    """Turn a one-row tally into ``(category, count, pct)`` rows; pct rounded to 2 decimals."""
    long = tally.unpivot(total, list(cols), "category", "count")
    return long.select("category", "count", exact_round(F.col("count"), F.col(total), scale).alias("pct"))
