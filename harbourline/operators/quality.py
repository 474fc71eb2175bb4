"""Table checks: uniqueness and not-null tests, reported as rows instead of exceptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each value (all ``cols`` non-NULL) seen more than once, with its count."""
    present = df.select(*cols).dropna(subset=list(cols))
    return present.groupBy(*cols).count().filter(F.col("count") > 1)


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows where any of ``cols`` is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def test_result(test_name: str, model: str, cols: Sequence[str], failures: DataFrame) -> DataFrame:
    """One row ``(test_name, model, columns, failures, status)`` for a check's failing rows."""
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test_name).alias("test_name"), F.lit(model).alias("model"), F.lit(",".join(cols)).alias("columns"),
        "failures", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
