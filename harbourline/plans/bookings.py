"""Bookings: the current state of each reservation, and how far estimates from availability are off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbourline.functions.cleaning import clean_text, iso_date_or_null, money_unsigned, month_start, readable_long
from harbourline.functions.measures import ratio
from harbourline.operators.relational import dedupe_by_key, payload_value as p
from harbourline.plans.gold import label_month

UPDATED_AT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def _whole_number(c: Column) -> Column:
    """Integer text as a long; missing or other text gives NULL."""
    return F.when(readable_long(c), F.trim(c).try_cast("bigint"))


def without_booking_id(raw_bookings: DataFrame) -> DataFrame:
    """Raw rows that name no readable booking; the fact leaves them out."""
    return raw_bookings.filter(_whole_number(p("BOOKING_ID")).isNull())


def booking_fact(raw_bookings: DataFrame) -> DataFrame:
    """One row per booking: its latest state, with the nights and revenue of a confirmed stay.

    The state updated last counts, then the one loaded last, then the smallest
    other columns. Unreadable values give NULL. Stays that are not confirmed or
    not longer than zero days have no nights.
    """
    updated_at = F.when(p("UPDATED_AT").rlike(UPDATED_AT_SHAPE), F.concat(p("UPDATED_AT"), F.lit(":00Z")).try_cast("timestamp"))
    lines = raw_bookings.select(
        _whole_number(p("BOOKING_ID")).alias("booking_id"),
        _whole_number(p("LISTING_ID")).alias("listing_id"),
        iso_date_or_null(p("CHECK_IN")).alias("check_in"),
        iso_date_or_null(p("CHECK_OUT")).alias("check_out"),
        money_unsigned(p("NIGHTLY_PRICE"), "decimal(10,2)", "null").alias("nightly_price"),
        F.lower(clean_text(p("STATUS"))).alias("status"),
        updated_at.alias("updated_at"),
        "ingested_at",
    ).filter(F.col("booking_id").isNotNull())
    current = dedupe_by_key(lines, ["booking_id"], [("updated_at", "desc"), ("ingested_at", "desc")]).drop("ingested_at")
    stay = F.datediff("check_out", "check_in")
    nights = F.when((F.col("status") == "confirmed") & (stay > 0), stay).otherwise(F.lit(0))
    return current.withColumn("nights", nights).withColumn("revenue", (F.col("nights") * F.col("nightly_price")).cast("decimal(20,2)"))


def booked_by_month(bookings: DataFrame) -> DataFrame:
    """Nights and their revenue per listing and month; a stay across months is split by night."""
    last_night = F.date_sub("check_out", 1)
    months = F.sequence(month_start(F.col("check_in")), month_start(last_night), F.expr("INTERVAL 1 MONTH"))
    stays = bookings.filter("nights > 0 AND listing_id IS NOT NULL").withColumn("month", F.explode(months))
    nights = F.datediff(F.least("check_out", F.add_months("month", 1)), F.greatest("check_in", "month"))
    return stays.groupBy("listing_id", "month").agg(
        F.sum(nights).alias("booked_nights"), F.sum(nights * F.col("nightly_price")).alias("booked_revenue"))


def occupancy_estimate_error(analysis: DataFrame, bookings: DataFrame) -> DataFrame:
    """Estimated and booked nights and revenue of active listings per neighbourhood and month.

    Listings are added up per group first, so the bookings of a listing with
    several rows count once there.
    """
    active = analysis.filter("is_active").withColumn("month", label_month())
    listings = active.groupBy("listing_neighbourhood", "month", "listing_id").agg(
        F.sum("booked_nights").alias("estimated_nights"), F.sum("est_revenue").alias("estimated_revenue"))
    groups = listings.join(booked_by_month(bookings), ["listing_id", "month"], "left").groupBy("listing_neighbourhood", "month").agg(
        F.count("listing_id").alias("active_listings"),
        F.sum("estimated_nights").cast("bigint").alias("estimated_nights"),
        F.coalesce(F.sum("booked_nights"), F.lit(0)).cast("bigint").alias("booked_nights"),
        F.sum("estimated_revenue").cast("decimal(38,2)").alias("estimated_revenue"),
        F.sum("booked_revenue").cast("decimal(38,2)").alias("booked_revenue"),
    )
    return groups.withColumn("nights_ratio", ratio(F.col("estimated_nights"), F.col("booked_nights")))


BOOKING_FACT_SQL = """
WITH lines AS (
  SELECT TRY_CAST(payload['BOOKING_ID'] AS BIGINT) AS booking_id, TRY_CAST(payload['LISTING_ID'] AS BIGINT) AS listing_id,
    TRY_CAST(payload['CHECK_IN'] AS DATE) AS check_in, TRY_CAST(payload['CHECK_OUT'] AS DATE) AS check_out,
    TRY_CAST(regexp_replace(payload['NIGHTLY_PRICE'], '[^0-9.]', '', 'g') AS DECIMAL(10,2)) AS nightly_price,
    nullif(lower(trim(payload['STATUS'])), '') AS status,
    TRY_CAST(payload['UPDATED_AT'] || ':00+00' AS TIMESTAMPTZ) AS updated_at, ingested_at
  FROM booking_records),
current AS (
  SELECT * FROM lines WHERE booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, ingested_at DESC,
    listing_id NULLS LAST, check_in NULLS LAST, check_out NULLS LAST, nightly_price NULLS LAST, status NULLS LAST) = 1),
stays AS (
  SELECT *, CASE WHEN status = 'confirmed' AND check_out > check_in THEN check_out - check_in ELSE 0 END AS stay FROM current)
SELECT booking_id, listing_id, check_in, check_out, nightly_price, status, updated_at,
  CAST(stay AS INTEGER) AS nights, CAST(stay * nightly_price AS DECIMAL(20,2)) AS revenue
FROM stays
"""
