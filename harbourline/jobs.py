"""Runnable jobs: one function per published result, taking ``(spark, raw_dir)``.

``raw_dir`` is the folder holding the raw tables as
``<table>.parquet``. Each job reads only the raw tables, builds its result
with the layer functions of ``harbourline.plans``, writes the tables its step
is responsible for under the session's shared workspace
(``spark.checkpoint.dir``), and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harbourline import pipeline
from harbourline.plans import analyses, audits, bookings, gold, history, incremental, market, marts, reports, silver, summaries
from harbourline.sources import storage
from harbourline.sources.raw import RawTables


# --------------------------------------------------------------------------- silver


def written_staged(raw: RawTables) -> DataFrame:
    """The staged table, written partitioned by scrape month and read back.

    Jobs that use the staged rows more than once (the fact joins them to a host
    lookup built from them) read this written table, so the dedupe of the raw
    lines runs once and later stages prune columns and months.
    """
    staged = silver.staged_listings(raw.listings)
    return storage.write_by_month(staged, storage.new_run_dir(raw.spark, "staged_listings"), "scraped_date")


def staged_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged listings, written partitioned by scrape month."""
    return written_staged(RawTables(spark, raw_dir))


def unified_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged listings from files of either header spelling, written by month.

    Writes the listing fact over them too, and publishes its marts as views named ``unified_<mart>``.
    """
    raw = RawTables(spark, raw_dir)
    unified = storage.write_by_month(silver.unified_listings(raw.listings), storage.new_run_dir(spark, "unified_listings"), "scraped_date")
    fact = storage.write_by_month(build_fact(raw, unified), storage.new_run_dir(spark, "unified_listing_fact"), "scraped_date")
    storage.publish(marts.neighbourhood_mart(fact), "unified_neighbourhood_mart")
    storage.publish(marts.property_type_mart(fact), "unified_property_type_mart")
    storage.publish(marts.host_lga_mart(fact, silver.staged_suburbs(raw.suburbs)), "unified_host_lga_mart")
    return unified


def typed_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed listings, written as the silver listings table (partitioned by load month)."""
    typed = silver.typed_listings(RawTables(spark, raw_dir).listings)
    return storage.write_by_month(typed, storage.new_run_dir(spark, "typed_listings"), "scraped_date")


def _staged(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.staged_listings(RawTables(spark, raw_dir).listings)


def host_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.host_lookup(_staged(spark, raw_dir))


def property_type_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.property_type_lookup(_staged(spark, raw_dir))


def room_type_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.room_type_lookup(_staged(spark, raw_dir))


def calendar_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.calendar_months(_staged(spark, raw_dir))


def host_neighbourhood_lga(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return silver.host_neighbourhood_lga(silver.staged_listings(raw.listings), silver.staged_suburbs(raw.suburbs))


def staged_lga_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.staged_lga_codes(RawTables(spark, raw_dir).lga_codes)


def canonical_lga_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.canonical_lga_codes(RawTables(spark, raw_dir).lga_codes)


def lga_code_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.lga_code_conflicts(RawTables(spark, raw_dir).lga_codes)


def suburb_mapping(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.suburb_mapping(RawTables(spark, raw_dir).suburbs, ordered=True)


def staged_suburbs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.staged_suburbs(RawTables(spark, raw_dir).suburbs)


def census_population(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.census_population(RawTables(spark, raw_dir).census_g01)


def census_medians(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.census_medians(RawTables(spark, raw_dir).census_g02)


def lga_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return silver.lga_demographics(silver.canonical_lga_codes(raw.lga_codes), silver.census_medians(raw.census_g02))


# --------------------------------------------------------------------------- gold


def build_fact(raw: RawTables, staged: DataFrame | None = None) -> DataFrame:
    """The listing fact over the written staged table (or over given staged rows)."""
    staged = written_staged(raw) if staged is None else staged
    return gold.listing_fact(
        staged, silver.host_lookup(staged), silver.staged_suburbs(raw.suburbs), silver.staged_lga_codes(raw.lga_codes)
    )


def listing_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The listing fact, written partitioned by scrape month."""
    fact = build_fact(RawTables(spark, raw_dir))
    return storage.write_by_month(fact, storage.new_run_dir(spark, "listing_fact"), "scraped_date")


def listing_fact_unique_lookups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The listing fact with exactly one row per priced listing and date, written by scrape month."""
    raw = RawTables(spark, raw_dir)
    fact = gold.listing_fact_unique_lookups(written_staged(raw), silver.staged_suburbs(raw.suburbs), silver.staged_lga_codes(raw.lga_codes))
    return storage.write_by_month(fact, storage.new_run_dir(spark, "listing_fact_unique_lookups"), "scraped_date")


def listing_fact_as_of_host(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return gold.listing_fact_as_of_host(
        _staged(spark, raw_dir), _typed_with_load(spark, raw_dir), silver.staged_suburbs(raw.suburbs), silver.staged_lga_codes(raw.lga_codes))


def booking_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The booking fact, written; raw rows without a readable booking id are written to a table of their own."""
    raw = RawTables(spark, raw_dir)
    storage.write_table(bookings.without_booking_id(raw.bookings), storage.new_run_dir(spark, "bookings_without_id"))
    return storage.write_table(bookings.booking_fact(raw.bookings), storage.new_run_dir(spark, "booking_fact"))


def lga_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.lga_dimension(silver.staged_lga_codes(RawTables(spark, raw_dir).lga_codes))


def suburb_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.suburb_dimension(silver.staged_suburbs(RawTables(spark, raw_dir).suburbs))


def monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly KPIs, written as the KPI table (one small file per run)."""
    kpis = gold.monthly_kpis(silver.typed_listings(RawTables(spark, raw_dir).listings))
    written = storage.write_table(kpis.coalesce(1), storage.new_run_dir(spark, "monthly_kpis"))
    return written.orderBy("month")


def build_analysis(raw: RawTables) -> DataFrame:
    return gold.analysis_listings(written_staged(raw))


def analysis_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_analysis(RawTables(spark, raw_dir))


def build_metrics(raw: RawTables) -> DataFrame:
    return gold.lga_monthly_metrics(build_analysis(raw))


def lga_monthly_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Area-month metrics, written as the base table of the area analyses."""
    metrics = build_metrics(RawTables(spark, raw_dir))
    return storage.write_table(metrics, storage.new_run_dir(spark, "lga_monthly_metrics"))


# --------------------------------------------------------------------------- marts


def neighbourhood_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Neighbourhood mart, published as a view named ``neighbourhood_mart``."""
    mart = marts.neighbourhood_mart(build_fact(RawTables(spark, raw_dir)))
    return storage.publish(mart, "neighbourhood_mart", kind="view")


def property_type_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Property and room type mart, published as a view named ``property_type_mart``."""
    mart = marts.property_type_mart(build_fact(RawTables(spark, raw_dir)))
    return storage.publish(mart, "property_type_mart", kind="view")


def host_lga_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return marts.host_lga_mart(build_fact(raw), silver.staged_suburbs(raw.suburbs))


def price_by_area(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return marts.price_by_area(
        build_fact(raw),
        gold.suburb_dimension(silver.staged_suburbs(raw.suburbs)),
        gold.lga_dimension(silver.staged_lga_codes(raw.lga_codes)),
    )


def review_trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.review_trends(build_fact(RawTables(spark, raw_dir)))


def top_hosts(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    staged = written_staged(raw)
    return marts.top_hosts(build_fact(raw, staged), silver.host_lookup(staged))


# --------------------------------------------------------------------------- analyses


def _demographics(raw: RawTables) -> DataFrame:
    return silver.lga_demographics(silver.canonical_lga_codes(raw.lga_codes), silver.census_medians(raw.census_g02))


def lga_extremes_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return analyses.lga_extremes_profile(build_metrics(raw), _demographics(raw))


def lga_growth_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.lga_growth_ranking(build_metrics(RawTables(spark, raw_dir)))


def best_listing_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.best_listing_type(build_analysis(RawTables(spark, raw_dir)))


def host_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.host_concentration(build_analysis(RawTables(spark, raw_dir)))


def mortgage_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return analyses.mortgage_coverage(
        build_analysis(raw), silver.canonical_lga_codes(raw.lga_codes), silver.census_medians(raw.census_g02)
    )


def age_revenue_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return analyses.age_revenue_correlation(build_metrics(raw), _demographics(raw))


# --------------------------------------------------------------------------- market monitoring


def area_price_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.area_price_percentiles(build_analysis(RawTables(spark, raw_dir)))


def approx_area_median_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.approx_area_median_price(build_analysis(RawTables(spark, raw_dir)))


def approx_distinct_hosts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.approx_distinct_hosts(_staged(spark, raw_dir))


def monthly_top_areas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.monthly_top_areas(build_metrics(RawTables(spark, raw_dir)))


def listing_lifetimes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.listing_lifetimes(_staged(spark, raw_dir))


def listing_density_by_area(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return market.listing_density_by_area(
        build_metrics(raw), silver.canonical_lga_codes(raw.lga_codes), silver.census_population(raw.census_g01)
    )


def host_portfolio_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.host_portfolio_monthly(build_analysis(RawTables(spark, raw_dir)))


def listing_price_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.listing_price_changes(_staged(spark, raw_dir))


def listing_churn_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.listing_churn_monthly(written_staged(RawTables(spark, raw_dir)))


def area_occupancy_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.area_occupancy_monthly(_staged(spark, raw_dir))


def area_quarter_trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median price and distinct hosts of each month and the two before it, per area and for the market.

    The monthly summaries are stored first; the figures are read from them alone.
    """
    stored = summaries.MonthSummaries(spark, storage.new_run_dir(spark, "month_summaries"))
    stored.refresh(written_staged(RawTables(spark, raw_dir)))
    return stored.trailing()


def superhost_status_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return market.superhost_status_changes(silver.typed_listings(RawTables(spark, raw_dir).listings))


def monthly_market_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_market_report(silver.typed_listings(RawTables(spark, raw_dir).listings))


def amenity_revenue_premium(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return reports.amenity_revenue_premium(raw.listings, written_staged(raw))


def occupancy_estimate_error(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return bookings.occupancy_estimate_error(gold.analysis_listings(_staged(spark, raw_dir)), bookings.booking_fact(raw.bookings))


# --------------------------------------------------------------------------- audits


def listing_feed_differences(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.listing_feed_differences(RawTables(spark, raw_dir).listings)


def bronze_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.bronze_row_counts(RawTables(spark, raw_dir))


def payload_key_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.payload_key_profile(RawTables(spark, raw_dir))


def duplicate_raw_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.duplicate_raw_lines(RawTables(spark, raw_dir))


def listing_file_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.listing_file_lateness(RawTables(spark, raw_dir).listings)


def listing_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.listing_preview(RawTables(spark, raw_dir).listings)


def warehouse_data_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the four data tests and records their results, failing or not, as a table."""
    raw = RawTables(spark, raw_dir)
    staged = written_staged(raw)
    results = audits.warehouse_data_tests(staged, silver.host_lookup(staged), silver.typed_listings(raw.listings))
    return storage.write_table(results.coalesce(1), storage.new_run_dir(spark, "warehouse_data_tests"))


def unparseable_value_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Writes the quarantine table of unreadable raw listing values."""
    bad = audits.unparseable_value_quarantine(RawTables(spark, raw_dir).listings)
    return storage.write_table(bad, storage.new_run_dir(spark, "unparseable_value_quarantine"))


def host_lookup_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.host_lookup_duplicates(silver.host_lookup(_staged(spark, raw_dir)))


def suburb_mapping_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.suburb_mapping_conflicts(silver.staged_suburbs(RawTables(spark, raw_dir).suburbs))


def census_code_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return audits.census_code_coverage(
        silver.canonical_lga_codes(raw.lga_codes), silver.census_population(raw.census_g01),
        silver.census_medians(raw.census_g02),
    )


# --------------------------------------------------------------------------- history


def _typed_with_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.typed_listings(RawTables(spark, raw_dir).listings, keep_load=True)


def _written_history(spark: SparkSession, name: str, hist: DataFrame) -> DataFrame:
    return storage.write_table(hist, storage.new_run_dir(spark, name))


def host_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _written_history(spark, "host_history", history.host_history(_typed_with_load(spark, raw_dir)))


def lga_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _written_history(spark, "lga_history", history.lga_history(_typed_with_load(spark, raw_dir)))


def suburb_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _written_history(spark, "suburb_history", history.suburb_history(_typed_with_load(spark, raw_dir)))


def host_history_by_load_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    hist = history.host_history_by_load_date(_typed_with_load(spark, raw_dir))
    return _written_history(spark, "host_history_by_load_date", hist)


def current_host_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.current_host_dimension(history.host_history(_typed_with_load(spark, raw_dir)))


# --------------------------------------------------------------------------- incremental


def staged_listings_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merges the listing loads one by one, in load order, into a stored staged table."""
    raw = RawTables(spark, raw_dir)
    return incremental.upsert_staged_listings(spark, raw.listings, storage.new_run_dir(spark, "staged_listings_upsert"))


def listing_fact_month_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Applies the listing loads one by one, refreshing only the fact and mart months each changes."""
    raw = RawTables(spark, raw_dir)
    refresher = incremental.refresh_fact_by_month(
        spark, raw.listings, silver.staged_suburbs(raw.suburbs), silver.staged_lga_codes(raw.lga_codes),
        storage.new_run_dir(spark, "listing_fact_month_upsert"),
    )
    return refresher.fact_rows()


# --------------------------------------------------------------------------- whole warehouse


def published_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores every model as a table that outlives the session and counts its rows."""
    return pipeline.publish_tables(spark, raw_dir)


def warehouse_full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuilds every layer and lists what was published."""
    return pipeline.full_refresh(spark, raw_dir)

