"""Derivation steps over whole tables (``DataFrame -> DataFrame``): occupancy estimates and payload fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbourline.functions import measures as M


def estimate_occupancy(df: DataFrame, rule: str, availability: str = "availability_30", price: str = "price",
                       has_availability: str = "has_availability") -> DataFrame:
    """Add ``is_active``, ``booked_nights`` and ``est_revenue`` under one of three rules.

    With ``a`` = availability (NULL as 0):

    * ``kpi``: active when ``has_availability`` (a boolean); nights ``30 - a``
      unclamped, 0 when inactive; revenue nights times price (NULL as 0).
    * ``mart``: active when ``a > 0`` (a fully booked listing is inactive);
      nights ``30 - a`` clamped to 0..30; revenue price times ``max(0, 30 - a)``.
    * ``analysis``: active when ``has_availability`` is true; nights clamped to
      0..30; revenue nights times price, NULL when the price is NULL.

    The rules differ on purpose and must not be merged.
    """
    a = M.availability_or_zero(F.col(availability))
    p = F.col(price)
    if rule == "kpi":
        active = F.coalesce(F.col(has_availability), F.lit(False))
        nights = F.when(active, M.booked_nights_unclamped(F.col(availability))).otherwise(F.lit(0))
        revenue = nights * F.coalesce(p, F.lit(0))
    elif rule == "mart":
        active = a > 0
        nights = M.booked_nights_clamped(F.col(availability))
        revenue = p * F.greatest(F.lit(0), F.lit(30) - a)
    elif rule == "analysis":
        active = F.coalesce(F.col(has_availability), F.lit(False))
        nights = M.booked_nights_clamped(F.col(availability))
        revenue = nights * p
    else:
        raise ValueError(f"unknown occupancy rule {rule!r}")
    return df.withColumns({"is_active": active, "booked_nights": nights, "est_revenue": revenue})


def explode_payload(df: DataFrame, column: str = "payload") -> DataFrame:
    """One ``(key, value)`` row per field of each record, other columns carried along."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.col(column)).alias("key", "value"))


def field_by_pattern(df: DataFrame, regex: str, out: str, column: str = "payload") -> DataFrame:
    """Value of the first key matching an unanchored regex (keys by byte length, then bytes), else NULL."""
    matches = F.filter(F.map_entries(F.col(column)), lambda e: e["key"].rlike(regex))
    ordered = F.sort_array(F.transform(
        matches, lambda e: F.struct(F.octet_length(e["key"]).alias("n"), e["key"].alias("k"), e["value"].alias("v"))
    ))
    return df.withColumn(out, F.get(ordered, 0)["v"])
