"""Unified listings, exact-match facts, bookings and market reports on small made-up rows, and their laws on the test tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from harbourline import jobs, pipeline
from harbourline.plans import bookings, gold, marts, reports, silver
from harbourline.sources.raw import RAW_SCHEMA, RawTables
from harbourline.sources.storage import publish_table
from tests.compare import data_dir

MAY = dt.datetime(2021, 5, 3, 9, 0)
JUNE = dt.datetime(2021, 6, 3, 9, 0)

# Made-up lines, the same listing under both header spellings.
LOWER = {"id": "7", "last_scraped": "2021-05-02", "host_id": "3", "host_name": "Ann", "neighbourhood_cleansed": "Alpha",
         "room_type": "Shared", "price": "$90.00", "has_availability": "t", "availability_30": "10"}
UPPER = {"﻿LISTING_ID": "7", "SCRAPED_DATE": "2021-05-02", "HOST_ID": "3", "HOST_NAME": "Ann", "LISTING_NEIGHBOURHOOD": "Alpha",
         "ROOM_TYPE": "Shared", "PRICE": "$90.00", "HAS_AVAILABILITY": "t", "AVAILABILITY_30": "10"}


def raw(spark, *lines):
    return spark.createDataFrame([(p, "made-up.csv", at) for p, at in lines], RAW_SCHEMA)


def test_header_spelling_changes_nothing(spark):
    lower, upper = (silver.unified_listings(raw(spark, (p, MAY))).collect() for p in (LOWER, UPPER))
    assert lower == upper and lower[0]["listing_id"] == 7 and lower[0]["scraped_date"] == dt.date(2021, 5, 2)
    assert silver.unified_listings(raw(spark, (LOWER, MAY), (UPPER, MAY))).count() == 1
    both = silver.unified_listings(raw(spark, ({**UPPER, "host_id": None, "price": "$5"}, MAY))).first()
    assert (both["host_id"], both["price"]) == (3, Decimal("5.00"))


def test_upper_case_files_alone_fill_fact_and_marts(spark):
    staged = silver.unified_listings(raw(spark, (UPPER, MAY)))
    suburbs = spark.createDataFrame([("ALPHA", "Alpha")], "suburb_name string, lga_name string")
    codes = spark.createDataFrame([("Alpha", "10050")], "lga_name string, lga_code string")
    fact = gold.listing_fact(staged, silver.host_lookup(staged), suburbs, codes)
    assert [r["lga_code"] for r in fact.collect()] == ["10050"]
    assert marts.neighbourhood_mart(fact).count() == 1


def test_short_dates_are_refused(spark):
    with pytest.raises(Exception):
        silver.staged_listings(raw(spark, ({**LOWER, "last_scraped": "2021-05"}, MAY))).collect()


def test_every_lookup_matches_once(spark):
    raw_dir = data_dir("sf0.001")
    tables = RawTables(spark, raw_dir)
    priced = silver.staged_listings(tables.listings).filter("price IS NOT NULL").agg(F.count("*"), F.sum("price")).first()
    fact = jobs.listing_fact_unique_lookups(spark, raw_dir)
    assert fact.agg(F.count("*"), F.sum("price")).first() == priced
    suburbs, codes = silver.staged_suburbs(tables.suburbs), silver.staged_lga_codes(tables.lga_codes)
    no_hosts = spark.createDataFrame([], "host_id long, host_name string, host_is_superhost string")
    plain = gold.listing_fact(silver.staged_listings(tables.listings), no_hosts, suburbs, codes)
    assert jobs.listing_fact_as_of_host(spark, raw_dir).count() == plain.count()


def test_host_as_known_on_the_scrape_date(spark):
    days = ["2021-04-01", "2021-05-03", "2021-06-02", "2021-06-03"]
    staged = silver.staged_listings(raw(spark, *[({**LOWER, "last_scraped": d}, MAY) for d in days], ({**LOWER, "host_id": ""}, MAY)))
    loads = raw(spark, ({"LISTING_ID": "7", "HOST_ID": "3", "HOST_NAME": "Ann"}, MAY),
                ({"LISTING_ID": "7", "HOST_ID": "3", "HOST_NAME": "Anna", "HOST_IS_SUPERHOST": "t"}, JUNE))
    nothing = spark.createDataFrame([], "suburb_name string, lga_name string"), spark.createDataFrame([], "lga_name string, lga_code string")
    fact = gold.listing_fact_as_of_host(staged, silver.typed_listings(loads, keep_load=True), *nothing)
    got = [(r["host_name"], r["host_is_superhost"]) for r in fact.orderBy("scraped_date").collect() if r["host_id"]]
    assert got == [("Ann", "f"), ("Ann", "f"), ("Ann", "f"), ("Anna", "t")]
    assert [r["host_name"] for r in fact.filter("host_id IS NULL").collect()] == [None]


# Made-up bookings.
BOOKING = {"BOOKING_ID": "1", "LISTING_ID": "7", "CHECK_IN": "2021-04-29", "CHECK_OUT": "2021-05-03", "NIGHTLY_PRICE": "$100.00",
           "STATUS": "Confirmed ", "UPDATED_AT": "2021-01-01 10:00"}


def test_latest_booking_state_counts(spark):
    late = {**BOOKING, "CHECK_OUT": "2021-05-01", "UPDATED_AT": "2020-12-01 10:00"}
    rows = raw(spark, (BOOKING, MAY), (BOOKING, MAY), (late, JUNE), ({**BOOKING, "BOOKING_ID": "x"}, MAY),
               ({**BOOKING, "BOOKING_ID": "2", "STATUS": "cancelled", "NIGHTLY_PRICE": ""}, MAY))
    first, second = bookings.booking_fact(rows).orderBy("booking_id").collect()
    assert (first["nights"], first["revenue"], first["status"]) == (4, Decimal("400.00"), "confirmed")
    assert (second["nights"], second["revenue"]) == (0, None)
    assert bookings.without_booking_id(rows).count() == 1


def test_stays_are_split_by_night(spark):
    analysis = gold.analysis_listings(silver.staged_listings(raw(
        spark, (LOWER, MAY), ({**LOWER, "last_scraped": "2021-05-09"}, MAY), ({**LOWER, "last_scraped": "2021-06-09"}, MAY))))
    found = reports_by_month(bookings.occupancy_estimate_error(analysis, bookings.booking_fact(raw(spark, (BOOKING, MAY)))))
    may, june = found[dt.date(2021, 5, 1)], found[dt.date(2021, 6, 1)]
    assert (may["active_listings"], may["estimated_nights"], may["booked_nights"], may["booked_revenue"], may["nights_ratio"]) == (1, 40, 2, 200, 20.0)
    assert (june["booked_nights"], june["booked_revenue"], june["nights_ratio"]) == (0, None, None)


def reports_by_month(df):
    return {r["month"]: r for r in df.collect()}


def test_market_level_equals_monthly_kpis(spark):
    typed = silver.typed_listings(RawTables(spark, data_dir("sf0.001")).listings)
    columns = ["month", "total_listings", "active_listings", "total_hosts", "superhost_count"]
    market = reports.monthly_market_report(typed).filter("level = 'market'").select(*columns, "est_revenue").orderBy("month")
    assert market.collect() == gold.monthly_kpis(typed).select(*columns, F.col("est_revenue_active_listings").alias("est_revenue")).collect()


def test_amenity_premium(spark):
    lines = [({**LOWER, "amenities": '["Wifi ", "wifi", ""]'}, MAY), ({**LOWER, "amenities": '["TV"]'}, JUNE),
             ({**LOWER, "id": "8", "price": "$45.00", "amenities": "broken"}, MAY)]
    rows = raw(spark, *lines, *lines)
    got = {r["amenity"]: r for r in reports.amenity_revenue_premium(rows, silver.staged_listings(rows)).collect()}
    assert set(got) == {"wifi", "tv"}
    assert (got["tv"]["rows_with"], got["tv"]["rows_without"], got["tv"]["avg_revenue_with"], got["tv"]["premium_pct"]) == (1, 1, 1800.0, 100.0)


def test_feed_differences(spark):
    rows = raw(spark, (LOWER, MAY), ({**UPPER, "ROOM_TYPE": " SHARED", "PRICE": "$91"}, MAY), ({**LOWER, "id": "8"}, MAY))
    got = {r["field"]: r for r in reports.listing_feed_differences(rows).collect()}
    assert {f: r["differing"] for f, r in got.items()} == {c: int(c == "price") for c in reports.COMPARED_FIELDS}
    assert {(r["in_both"], r["extract_only"], r["export_only"]) for r in got.values()} == {(1, 0, 1)}


def test_stored_tables_are_found_by_name(spark):
    raw_dir = data_dir("sf0.001")
    first = pipeline.publish_tables(spark, raw_dir).collect()
    assert len(first) == 22 and pipeline.publish_tables(spark, raw_dir).collect() == first
    fact = spark.newSession().table("gold.listing_fact")
    assert fact.columns == gold.FACT_COLUMNS and fact.count() == {r["table_name"]: r["row_count"] for r in first}["listing_fact"]


def test_failed_run_leaves_the_last_table(spark):
    publish_table(spark.range(5), "trial", "numbers")
    with pytest.raises(Exception, match="no more"):
        publish_table(spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("no more"))).otherwise(F.col("id")).alias("id")), "trial", "numbers")
    assert spark.newSession().table("trial.numbers").count() == 5
    publish_table(spark.range(3).withColumn("name", F.lit("x")), "trial", "numbers")
    assert [r["name"] for r in spark.newSession().table("trial.numbers").collect()] == ["x"] * 3
