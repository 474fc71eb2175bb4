"""Full refresh: rebuild the whole warehouse from the raw tables.

Layers are built in order and each large one is written before the next layer
reads it, which cuts the lineage (a lost executor recomputes from the written
files, not from the raw tables) and lets later layers prune by month. Small
lookups and marts are published as views over the written tables. Every object
is registered as a temporary view under its own name, and the returned
DataFrame lists what was published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from harbourline.plans import analyses, audits, gold, history, market, marts, silver
from harbourline.sources import storage
from harbourline.sources.raw import RawTables

#: Models whose rows are counted at the same time.
COUNTED_AT_ONCE = 4


def publish_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store every model as a table that outlives the session; returns (layer, table_name, row_count).

    A table is replaced only once its new rows are complete, and later models
    read the stored ones. Other sessions read them as ``gold.listing_fact`` and so on.
    """
    raw = RawTables(spark, raw_dir)
    report: list[tuple[str, str, int]] = []

    def store(layer: str, name: str, rows: DataFrame) -> DataFrame:
        stored = storage.publish_table(rows, layer, name)
        report.append((layer, name, stored.count()))
        return stored

    staged = store("silver", "staged_listings", silver.staged_listings(raw.listings))
    store("silver", "typed_listings", silver.typed_listings(raw.listings))
    hosts = store("silver", "host_lookup", silver.host_lookup(staged))
    store("silver", "property_type_lookup", silver.property_type_lookup(staged))
    store("silver", "room_type_lookup", silver.room_type_lookup(staged))
    store("silver", "calendar_months", silver.calendar_months(staged))
    suburbs = store("silver", "staged_suburbs", silver.staged_suburbs(raw.suburbs))
    codes = store("silver", "staged_lga_codes", silver.staged_lga_codes(raw.lga_codes))
    store("silver", "host_neighbourhood_lga", silver.host_neighbourhood_lga(staged, suburbs))

    fact = store("gold", "listing_fact", gold.listing_fact(staged, hosts, suburbs, codes))
    typed = silver.typed_listings(raw.listings, keep_load=True)
    store("gold", "monthly_kpis", gold.monthly_kpis(typed.drop("ingested_at")))
    lga_dim = store("gold", "lga_dimension", gold.lga_dimension(codes))
    suburb_dim = store("gold", "suburb_dimension", gold.suburb_dimension(suburbs))

    store("datamart", "neighbourhood_mart", marts.neighbourhood_mart(fact))
    store("datamart", "property_type_mart", marts.property_type_mart(fact))
    store("datamart", "host_lga_mart", marts.host_lga_mart(fact, suburbs))
    store("datamart", "price_by_area", marts.price_by_area(fact, suburb_dim, lga_dim))
    store("datamart", "review_trends", marts.review_trends(fact))
    store("datamart", "top_hosts", marts.top_hosts(fact, hosts))

    store("snapshots", "host_history", history.host_history(typed))
    store("snapshots", "lga_history", history.lga_history(typed))
    store("snapshots", "suburb_history", history.suburb_history(typed))
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


def full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild silver, gold, marts, history and analyses; returns (layer, name, kind, location, rows)."""
    raw = RawTables(spark, raw_dir)
    root = storage.new_run_dir(spark, "warehouse")
    published: list[tuple[str, str, str, str]] = []

    def table(layer: str, name: str, df: DataFrame, by_month: str | None = None) -> DataFrame:
        path = f"{root}/{layer}/{name}"
        written = storage.write_by_month(df, path, by_month) if by_month else storage.write_table(df, path)
        written.createOrReplaceTempView(name)
        published.append((layer, name, "table", path))
        return written

    def view(layer: str, name: str, df: DataFrame) -> DataFrame:
        storage.publish(df, name, kind="view")
        published.append((layer, name, "view", ""))
        return df

    # Silver.
    staged = table("silver", "staged_listings", silver.staged_listings(raw.listings), "scraped_date")
    typed = table("silver", "typed_listings", silver.typed_listings(raw.listings, keep_load=True), "scraped_date")
    hosts = table("silver", "host_lookup", silver.host_lookup(staged))
    view("silver", "property_type_lookup", silver.property_type_lookup(staged))
    view("silver", "room_type_lookup", silver.room_type_lookup(staged))
    view("silver", "calendar_months", silver.calendar_months(staged))
    suburbs = table("silver", "staged_suburbs", silver.staged_suburbs(raw.suburbs))
    view("silver", "suburb_mapping", silver.suburb_mapping(raw.suburbs))
    view("silver", "host_neighbourhood_lga", silver.host_neighbourhood_lga(staged, suburbs))
    codes = table("silver", "staged_lga_codes", silver.staged_lga_codes(raw.lga_codes))
    canonical = table("silver", "canonical_lga_codes", silver.canonical_lga_codes(raw.lga_codes))
    population = table("silver", "census_population", silver.census_population(raw.census_g01))
    medians = table("silver", "census_medians", silver.census_medians(raw.census_g02))
    demographics = view("silver", "lga_demographics", silver.lga_demographics(canonical, medians))

    # Gold.
    fact = table("gold", "listing_fact", gold.listing_fact(staged, hosts, suburbs, codes), "scraped_date")
    lga_dim = view("gold", "lga_dimension", gold.lga_dimension(codes))
    suburb_dim = view("gold", "suburb_dimension", gold.suburb_dimension(suburbs))
    table("gold", "monthly_kpis", gold.monthly_kpis(typed.drop("ingested_at")).coalesce(1))
    analysis = table("gold", "analysis_listings", gold.analysis_listings(staged))
    metrics = table("gold", "lga_monthly_metrics", gold.lga_monthly_metrics(analysis))

    # Marts.
    view("mart", "neighbourhood_mart", marts.neighbourhood_mart(fact))
    view("mart", "property_type_mart", marts.property_type_mart(fact))
    view("mart", "host_lga_mart", marts.host_lga_mart(fact, suburbs))
    view("mart", "price_by_area", marts.price_by_area(fact, suburb_dim, lga_dim))
    view("mart", "review_trends", marts.review_trends(fact))
    view("mart", "top_hosts", marts.top_hosts(fact, hosts))

    # History.
    host_hist = table("history", "host_history", history.host_history(typed))
    table("history", "lga_history", history.lga_history(typed))
    table("history", "suburb_history", history.suburb_history(typed))
    view("history", "current_host_dimension", history.current_host_dimension(host_hist))

    # Analyses.
    table("analysis", "lga_extremes_profile", analyses.lga_extremes_profile(metrics, demographics))
    table("analysis", "lga_growth_ranking", analyses.lga_growth_ranking(metrics))
    table("analysis", "best_listing_type", analyses.best_listing_type(analysis))
    table("analysis", "host_concentration", analyses.host_concentration(analysis))
    table("analysis", "mortgage_coverage", analyses.mortgage_coverage(analysis, canonical, medians))
    table("analysis", "age_revenue_correlation", analyses.age_revenue_correlation(metrics, demographics))
    view("analysis", "monthly_top_areas", market.monthly_top_areas(metrics))
    view("analysis", "listing_density_by_area", market.listing_density_by_area(metrics, canonical, population))

    # Monitoring.
    view("monitoring", "area_price_percentiles", market.area_price_percentiles(analysis))
    view("monitoring", "approx_area_median_price", market.approx_area_median_price(analysis))
    view("monitoring", "approx_distinct_hosts", market.approx_distinct_hosts(staged))
    view("monitoring", "listing_lifetimes", market.listing_lifetimes(staged))
    view("monitoring", "host_portfolio_monthly", market.host_portfolio_monthly(analysis))
    view("monitoring", "listing_price_changes", market.listing_price_changes(staged))
    view("monitoring", "listing_churn_monthly", market.listing_churn_monthly(staged))
    view("monitoring", "superhost_status_changes", market.superhost_status_changes(typed))
    view("monitoring", "area_occupancy_monthly", market.area_occupancy_monthly(staged))
    table("history", "host_history_by_load_date", history.host_history_by_load_date(typed))

    # Audits.
    table("audit", "warehouse_data_tests", audits.warehouse_data_tests(staged, hosts, typed).coalesce(1))
    table("audit", "unparseable_value_quarantine", audits.unparseable_value_quarantine(raw.listings))
    view("audit", "bronze_row_counts", audits.bronze_row_counts(raw))
    view("audit", "payload_key_profile", audits.payload_key_profile(raw))
    view("audit", "duplicate_raw_lines", audits.duplicate_raw_lines(raw))
    view("audit", "listing_file_lateness", audits.listing_file_lateness(raw.listings))
    view("audit", "host_lookup_duplicates", audits.host_lookup_duplicates(hosts))
    view("audit", "suburb_mapping_conflicts", audits.suburb_mapping_conflicts(suburbs))
    view("audit", "lga_code_conflicts", silver.lga_code_conflicts(raw.lga_codes))
    view("audit", "census_code_coverage", audits.census_code_coverage(canonical, population, medians))

    # Several at a time, so that one model's last tasks do not leave the other cores idle.
    with ThreadPoolExecutor(COUNTED_AT_ONCE) as pool:
        counts = list(pool.map(lambda model: spark.table(model[1]).count(), published))
    report = [(*model, rows) for model, rows in zip(published, counts)]
    return spark.createDataFrame(report, "layer string, name string, kind string, location string, rows bigint")
