"""Data marts over the listing fact.

Marts use their own active rule: a listing row is active when its
availability (NULL as 0) is above 0, so a fully booked listing counts as
inactive. Stays are ``30 - a`` clamped to 0..30; revenue is price times
``max(0, 30 - a)``. Each mart is one aggregation over the fact (partial
aggregates combine on the map side, the exact median keeps a value-count map
per group) followed by a window over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbourline.functions.cleaning import month_label, month_start
from harbourline.functions.measures import exact_round, mean_of, ratio
from harbourline.functions.steps import estimate_occupancy
from harbourline.operators.ordering import top_k
from harbourline.operators.windows import period_change
from harbourline.plans import gold

MART_SCALE = 11000


def mart_base(fact: DataFrame) -> DataFrame:
    """Fact rows with month keys and the mart's occupancy rule (active, nights, revenue)."""
    with_months = fact.select(
        "*",
        month_start(F.col("scraped_date")).alias("month_date"),
        month_label(F.col("scraped_date")).alias("month_year"),
        F.coalesce(F.col("host_is_superhost").cast("boolean"), F.lit(False)).alias("is_superhost"),
    )
    return estimate_occupancy(with_months, "mart")


def _supply_measures(scale: int, suffix: str) -> list[Column]:
    active = F.col("is_active")

    def when_active(c: str) -> Column:
        return F.when(active, F.col(c))

    def scaled(c: Column, name: str) -> Column:
        return (c * F.lit(scale) if scale != 1 else c).alias(name + suffix)

    return [
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(active).alias("active_listings"),
        scaled(ratio(F.count_if(active), F.count(F.lit(1))), "active_listings_rate"),
        F.min(when_active("price")).alias("min_price_active"),
        F.max(when_active("price")).alias("max_price_active"),
        F.percentile(when_active("price"), 0.5).alias("median_price_active"),
        mean_of(when_active("price")).alias("avg_price_active"),
        scaled(F.count_distinct("host_id"), "distinct_hosts"),
        scaled(mean_of(F.when(active, F.col("is_superhost").cast("int"))), "superhost_rate"),
        scaled(mean_of(when_active("review_scores_rating")), "avg_rating_active"),
        scaled(F.sum("booked_nights").cast("bigint"), "total_stays"),
        scaled(mean_of(when_active("est_revenue")), "avg_est_rev_per_active"),
    ]


def supply_measures(fact: DataFrame, keys: list[str], scale: int, suffix: str) -> DataFrame:
    """The per-month measures of a supply mart, before the month-on-month changes."""
    base = mart_base(fact)
    agg = base.groupBy(*keys, "month_date").agg(*_supply_measures(scale, suffix))
    return agg.select(*keys, "month_date", month_label(F.col("month_date")).alias("month_year"), *agg.columns[len(keys) + 1:])


def supply_mart(fact: DataFrame, keys: list[str], scale: int, suffix: str) -> DataFrame:
    """Monthly supply, price, host, rating, stay and revenue measures per key and month."""
    return add_supply_changes(supply_measures(fact, keys, scale, suffix), keys, scale, suffix)


def add_supply_changes(agg: DataFrame, keys: list[str], scale: int, suffix: str) -> DataFrame:
    """Changes of active and inactive rows against each key's previous present month."""
    agg = agg.withColumn("__inactive", F.col("total_listings") - F.col("active_listings"))
    changed = period_change(
        agg, keys, "month_date",
        {"pct_change_active" + suffix: "active_listings", "pct_change_inactive" + suffix: "__inactive"},
        scale=float(scale),
    )
    return changed.drop("__inactive")


def neighbourhood_mart(fact: DataFrame, scale: int = MART_SCALE) -> DataFrame:
    """Per listing neighbourhood (the fact's suburb) and month, measures scaled by 11000 where marked."""
    rows = fact.filter(F.col("suburb_name").isNotNull()).withColumnRenamed("suburb_name", "listing_neighbourhood")
    mart = supply_mart(rows, ["listing_neighbourhood"], scale, "_x11000")
    return mart.orderBy("listing_neighbourhood", "month_date")


def property_type_mart(fact: DataFrame) -> DataFrame:
    """Per (property_type, room_type) pair and month, unscaled; a NULL room type is a group."""
    rows = fact.filter(F.col("property_type").isNotNull())
    mart = supply_mart(rows, ["property_type", "room_type"], 1, "")
    return mart.orderBy(F.col("property_type"), F.col("room_type").asc_nulls_last(), "month_date")


def host_lga_mart(fact: DataFrame, suburbs: DataFrame, scale: int = MART_SCALE) -> DataFrame:
    """Hosts and revenue per LGA (the fact suburb mapped again) and month; unknown LGAs as UNKNOWN."""
    base = mart_base(fact.filter(F.col("suburb_name").isNotNull()).drop("lga_name"))
    mapping = suburbs.select(F.lower("suburb_name").alias("__k"), "lga_name")
    joined = base.withColumn("__k", F.lower("suburb_name")).join(mapping, "__k", "left")
    joined = joined.withColumn("host_neighbourhood_lga", F.coalesce(F.col("lga_name"), F.lit("UNKNOWN")))
    hosts = F.count_distinct("host_id")
    return (
        joined.groupBy("host_neighbourhood_lga", "month_year")
        .agg(
            (hosts * F.lit(scale)).alias("distinct_hosts_x11000"),
            (mean_of(F.when(F.col("is_active"), F.col("est_revenue"))) * F.lit(scale)).alias("avg_est_revenue_active_x11000"),
            (ratio(F.sum("est_revenue"), hosts) * F.lit(scale)).alias("est_revenue_per_host_x11000"),
        )
        .orderBy("host_neighbourhood_lga", "month_year")
    )


def price_by_area(fact: DataFrame, suburb_dim: DataFrame, lga_dim: DataFrame) -> DataFrame:
    """Average price and listing rows per (LGA, suburb) of the dimensions; highest price first."""
    sub = suburb_dim.select(
        F.lower("suburb_name").alias("__sk"), F.col("suburb_name").alias("dim_suburb"), F.lower("lga_name").alias("__lk")
    )
    lga = lga_dim.select(F.lower("lga_name").alias("__lk"), F.col("lga_name").alias("dim_lga"))
    joined = (
        fact.select("listing_id", "price", F.lower("suburb_name").alias("__sk"))
        .join(sub, "__sk", "left")
        .join(lga, "__lk", "left")
    )
    return (
        joined.groupBy(F.col("dim_lga").alias("lga_name"), F.col("dim_suburb").alias("suburb_name"))
        .agg(
            exact_round(F.sum("price"), F.count("price"), 1, 2, "decimal(12,2)").alias("avg_price"),
            F.count("listing_id").alias("total_listings"),
        )
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("lga_name").asc_nulls_last(), F.col("suburb_name").asc_nulls_last())
    )


def review_trends(fact: DataFrame) -> DataFrame:
    """Mean rating and rated listing rows per month (a count of rows, not of reviews)."""
    rated = fact.filter(F.col("review_scores_rating").isNotNull())
    return (
        rated.groupBy(month_start(F.col("scraped_date")).alias("month"))
        .agg(
            exact_round(F.sum("review_scores_rating"), F.count("review_scores_rating"), 1, 2, "decimal(7,2)").alias("avg_rating"),
            F.count("listing_id").alias("total_reviews"),
        )
        .orderBy("month")
    )


def top_hosts(fact: DataFrame, hosts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` host variants with the most reviews over all fact rows.

    The fact is joined to the host lookup again, so each fact row of a host
    with ``v`` variants counts once in each of its ``v`` groups. The fact is
    first reduced to one row per host id (combined map-side), so only one row
    per host meets the lookup. NULL review sums sort first.
    """
    per_host = fact.groupBy("host_id").agg(
        F.count("listing_id").alias("n"), F.sum("number_of_reviews").alias("r")
    )
    lookup = hosts.select(
        F.col("host_id").alias("h_id"), F.col("host_name").alias("h_name"), F.col("host_is_superhost").alias("h_flag")
    )
    joined = per_host.join(lookup, per_host["host_id"] == lookup["h_id"], "left")
    grouped = joined.groupBy(
        F.col("h_id").alias("host_id"), F.col("h_name").alias("host_name"), F.col("h_flag").alias("host_is_superhost")
    ).agg(F.sum("n").cast("bigint").alias("total_listings"), F.sum("r").cast("bigint").alias("total_reviews"))
    order = [("total_reviews", "desc", "first"), ("host_id", "asc", "last"),
             ("host_name", "asc", "last"), ("host_is_superhost", "asc", "last")]
    return top_k(grouped, order, k)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

MART_BASE_SQL = """
SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month_date, strftime(scraped_date, '%Y-%m') AS month_year,
  coalesce(availability_30, 0) > 0 AS is_active,
  greatest(0, least(30, 30 - coalesce(availability_30, 0))) AS stays,
  price * greatest(0, 30 - coalesce(availability_30, 0)) AS revenue,
  coalesce(CAST(host_is_superhost AS BOOLEAN), false) AS is_superhost
FROM listing_fact
"""


def _supply_sql(keys: str, where: str, scale: int, suffix: str) -> str:
    s = f" * {scale}" if scale != 1 else ""
    return f"""
WITH {gold.FACT_VIEWS_SQL}, base AS ({MART_BASE_SQL}),
agg AS (
  SELECT {keys}, month_date, strftime(month_date, '%Y-%m') AS month_year,
    CAST(count(*) AS BIGINT) AS total_listings,
    CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_listings,
    (CAST(count(*) FILTER (WHERE is_active) AS DOUBLE) / CAST(count(*) AS DOUBLE)){s} AS active_listings_rate{suffix},
    min(price) FILTER (WHERE is_active) AS min_price_active,
    max(price) FILTER (WHERE is_active) AS max_price_active,
    quantile_cont(CAST(price AS DOUBLE), 0.5) FILTER (WHERE is_active) AS median_price_active,
    CAST(sum(price) FILTER (WHERE is_active) AS DOUBLE) / count(price) FILTER (WHERE is_active) AS avg_price_active,
    CAST(count(DISTINCT host_id){s} AS BIGINT) AS distinct_hosts{suffix},
    (CAST(sum(CAST(is_superhost AS INTEGER)) FILTER (WHERE is_active) AS DOUBLE) / count(*) FILTER (WHERE is_active)){s} AS superhost_rate{suffix},
    (CAST(sum(review_scores_rating) FILTER (WHERE is_active) AS DOUBLE) / count(review_scores_rating) FILTER (WHERE is_active)){s} AS avg_rating_active{suffix},
    CAST(sum(stays){s} AS BIGINT) AS total_stays{suffix},
    (CAST(sum(revenue) FILTER (WHERE is_active) AS DOUBLE) / count(revenue) FILTER (WHERE is_active)){s} AS avg_est_rev_per_active{suffix}
  FROM base WHERE {where} GROUP BY {keys}, month_date),
lagged AS (
  SELECT *, lag(active_listings) OVER w AS pa, lag(total_listings - active_listings) OVER w AS pi
  FROM agg WINDOW w AS (PARTITION BY {keys} ORDER BY month_date))
SELECT * EXCLUDE (pa, pi),
  (CAST(active_listings - pa AS DOUBLE) / CAST(nullif(pa, 0) AS DOUBLE)){s} AS pct_change_active{suffix},
  (CAST((total_listings - active_listings) - pi AS DOUBLE) / CAST(nullif(pi, 0) AS DOUBLE)){s} AS pct_change_inactive{suffix}
FROM lagged
"""


NEIGHBOURHOOD_MART_SQL = _supply_sql("listing_neighbourhood", "listing_neighbourhood IS NOT NULL", MART_SCALE, "_x11000").replace(
    "base AS (", "base0 AS (", 1
).replace("FROM base WHERE", "FROM (SELECT *, suburb_name AS listing_neighbourhood FROM base0) WHERE", 1)

PROPERTY_TYPE_MART_SQL = _supply_sql("property_type, room_type", "property_type IS NOT NULL", 1, "")

HOST_LGA_MART_SQL = f"""
WITH {gold.FACT_VIEWS_SQL}, base AS ({MART_BASE_SQL}),
joined AS (
  SELECT coalesce(m.lga_name, 'UNKNOWN') AS host_neighbourhood_lga, b.month_year, b.host_id, b.is_active, b.revenue
  FROM base b LEFT JOIN staged_suburbs m ON lower(b.suburb_name) = lower(m.suburb_name)
  WHERE b.suburb_name IS NOT NULL)
SELECT host_neighbourhood_lga, month_year,
  CAST(count(DISTINCT host_id) * 11000 AS BIGINT) AS distinct_hosts_x11000,
  (CAST(sum(revenue) FILTER (WHERE is_active) AS DOUBLE) / count(revenue) FILTER (WHERE is_active)) * 11000 AS avg_est_revenue_active_x11000,
  (CAST(sum(revenue) AS DOUBLE) / CAST(nullif(count(DISTINCT host_id), 0) AS DOUBLE)) * 11000 AS est_revenue_per_host_x11000
FROM joined GROUP BY 1, 2
"""

PRICE_BY_AREA_SQL = f"""
WITH {gold.FACT_VIEWS_SQL},
suburb_dimension AS (SELECT DISTINCT suburb_name, lga_name FROM staged_suburbs),
lga_dimension AS (SELECT DISTINCT lga_name, lga_code FROM staged_lga_codes WHERE lga_name IS NOT NULL AND lga_code IS NOT NULL),
joined AS (
  SELECT l.lga_name, s.suburb_name, f.price, f.listing_id
  FROM listing_fact f
  LEFT JOIN suburb_dimension s ON lower(s.suburb_name) = lower(f.suburb_name)
  LEFT JOIN lga_dimension l ON lower(l.lga_name) = lower(s.lga_name))
SELECT lga_name, suburb_name, {gold.duck_exact_round("sum(price)", "count(price)", 1, "DECIMAL(12,2)")} AS avg_price,
  CAST(count(listing_id) AS BIGINT) AS total_listings
FROM joined GROUP BY 1, 2
"""

REVIEW_TRENDS_SQL = f"""
WITH {gold.FACT_VIEWS_SQL}
SELECT CAST(date_trunc('month', scraped_date) AS DATE) AS month,
  {gold.duck_exact_round("sum(review_scores_rating)", "count(review_scores_rating)", 1, "DECIMAL(7,2)")} AS avg_rating,
  CAST(count(listing_id) AS BIGINT) AS total_reviews
FROM listing_fact WHERE review_scores_rating IS NOT NULL GROUP BY 1
"""

TOP_HOSTS_SQL = f"""
WITH {gold.FACT_VIEWS_SQL}
SELECT h.host_id, h.host_name, h.host_is_superhost,
  CAST(count(f.listing_id) AS BIGINT) AS total_listings, CAST(sum(f.number_of_reviews) AS BIGINT) AS total_reviews
FROM listing_fact f LEFT JOIN host_lookup h ON f.host_id = h.host_id
GROUP BY 1, 2, 3
ORDER BY total_reviews DESC NULLS FIRST, host_id ASC NULLS LAST, host_name ASC NULLS LAST, host_is_superhost ASC NULLS LAST
LIMIT 10
"""
