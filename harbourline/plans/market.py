"""Market monitoring: price distributions, supply sketches, turnover and movements.

These extend the warehouse's marts with measures a pricing or supply team
tracks every month. Exact percentiles keep a value-count map per group
(combined map-side); the approximate variants use Spark's mergeable sketches
(``percentile_approx`` and HyperLogLog++), whose per-group state has a fixed
size however large the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harbourline.functions.cleaning import month_start
from harbourline.functions.measures import ratio
from harbourline.functions.steps import estimate_occupancy
from harbourline.plans import gold, silver

PRICE_PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
# Rank accuracy of the approximate percentiles: relative rank error 1/accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def _active_priced(analysis: DataFrame) -> DataFrame:
    return analysis.filter(F.col("is_active") & F.col("price").isNotNull()).select(
        "listing_neighbourhood", gold.label_month().alias("month"), "price"
    )


def area_price_percentiles(analysis: DataFrame) -> DataFrame:
    """Exact interpolated price percentiles of active listings per area and month."""
    rows = _active_priced(analysis)
    agg = rows.groupBy("listing_neighbourhood", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.percentile(F.col("price"), PRICE_PERCENTILES).alias("p")
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("listing_neighbourhood", "month", "listings", *[F.col("p")[i].alias(n) for i, n in enumerate(names)])


def approx_area_median_price(analysis: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile price per area and month, from a fixed-size sketch.

    Each value returned is a price present in the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    rows = _active_priced(analysis)
    agg = rows.groupBy("listing_neighbourhood", "month").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(F.col("price"), [0.5, 0.9], accuracy).alias("p"),
    )
    return agg.select(
        "listing_neighbourhood", "month", "listings",
        F.col("p")[0].cast("decimal(10,2)").alias("approx_p50"), F.col("p")[1].cast("decimal(10,2)").alias("approx_p90"),
    )


def approx_distinct_hosts(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct hosts and listings per area and month (HyperLogLog++)."""
    return staged.groupBy("listing_neighbourhood", month_start(F.col("scraped_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("host_id", rsd).alias("approx_hosts"),
        F.approx_count_distinct("listing_id", rsd).alias("approx_listings"),
    )


def monthly_top_areas(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` areas with the most revenue each month (ties share a rank), with their share.

    The window is partitioned by month and holds one row per area of that
    month, a number bounded by the areas of the market.
    """
    rows = metrics.filter(F.col("lga_name").isNotNull() & F.col("estimated_revenue").isNotNull())
    by_month = Window.partitionBy("month_year")
    ranked = rows.select(
        "month_year", "lga_name", "estimated_revenue", "active_listings",
        F.rank().over(by_month.orderBy(F.col("estimated_revenue").desc())).cast("int").alias("revenue_rank"),
        ratio(F.col("estimated_revenue"), F.sum("estimated_revenue").over(by_month)).alias("revenue_share"),
    )
    return ranked.filter(F.col("revenue_rank") <= k).orderBy("month_year", "revenue_rank", "lga_name")


def listing_lifetimes(staged: DataFrame) -> DataFrame:
    """First and last observation, months observed and months missing in between, per listing."""
    rows = staged.filter(F.col("listing_id").isNotNull()).select(
        "listing_id", "scraped_date", "listing_neighbourhood", "host_id",
        month_start(F.col("scraped_date")).alias("month"),
    )
    agg = rows.groupBy("listing_id").agg(
        F.min("scraped_date").alias("first_seen"),
        F.max("scraped_date").alias("last_seen"),
        F.count_distinct("month").cast("int").alias("months_seen"),
        F.min("month").alias("__first_month"),
        F.max("month").alias("__last_month"),
        # Latest date first, then the smallest non-NULL neighbourhood.
        F.min(F.struct(
            (-F.unix_date("scraped_date")).alias("d"),
            F.col("listing_neighbourhood").isNull().alias("n"),
            F.col("listing_neighbourhood").alias("v"),
        ))["v"].alias("last_neighbourhood"),
        F.count_distinct("host_id").alias("host_count"),
    )
    span = F.months_between(F.col("__last_month"), F.col("__first_month")).cast("int") + F.lit(1)
    return agg.select(
        "listing_id", "first_seen", "last_seen", "months_seen",
        (span - F.col("months_seen")).cast("int").alias("gap_months"),
        "last_neighbourhood", "host_count",
    )


def listing_density_by_area(metrics: DataFrame, codes: DataFrame, population: DataFrame) -> DataFrame:
    """Active listings per thousand residents per area and month, via the code mapping."""
    named = metrics.filter(F.col("lga_name").isNotNull())
    pop = (codes.join(population.filter(F.col("lga_code").isNotNull()), "lga_code", "inner")
                            .select("lga_name", "lga_code", F.col("tot_p_p").alias("population")))
    joined = named.join(pop, "lga_name", "inner")
    per_1000 = F.try_divide(
        F.col("active_listings").cast("double") * F.lit(1000.0), F.nullif(F.col("population"), F.lit(0)).cast("double")
    )
    return joined.select(
        "lga_name", "lga_code", "month_year", "active_listings", "population", per_1000.alias("listings_per_1000")
    )


def host_portfolio_monthly(analysis: DataFrame) -> DataFrame:
    """Listings, active listings, areas, booked nights and revenue per host and month.

    ``revenue_share`` divides by the month's total over all hosts, taken from a
    one-row-per-month aggregate that is broadcast back (bounded by the calendar).
    """
    rows = analysis.filter(F.col("host_id").isNotNull()).withColumn("month", gold.label_month())
    active = F.col("is_active")
    per_host = rows.groupBy("host_id", "month").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(active, F.col("listing_id"))).alias("active_listings"),
        F.count_distinct(F.when(active, F.col("listing_neighbourhood"))).alias("areas"),
        F.sum(F.when(active, F.col("booked_nights"))).cast("bigint").alias("booked_nights"),
        F.sum(F.when(active, F.col("est_revenue"))).cast("decimal(38,2)").alias("est_revenue"),
    )
    totals = rows.groupBy("month").agg(F.sum(F.when(active, F.col("est_revenue"))).alias("__total"))
    joined = per_host.join(F.broadcast(totals), "month", "left")
    return joined.select(
        "host_id", "month", "listings", "active_listings", "areas", "booked_nights", "est_revenue",
        ratio(F.col("est_revenue"), F.col("__total")).alias("revenue_share"),
    )


def listing_price_changes(staged: DataFrame) -> DataFrame:
    """Every change of a listing's price between consecutive observations."""
    rows = staged.filter(F.col("listing_id").isNotNull() & F.col("price").isNotNull()).select(
        "listing_id", "scraped_date", "price"
    )
    w = Window.partitionBy("listing_id").orderBy("scraped_date")
    lagged = rows.select(
        "listing_id", "scraped_date",
        F.lag("scraped_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    changed = lagged.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    pct = F.try_divide(
        (F.col("new_price") - F.col("old_price")).cast("double") * F.lit(100.0),
        F.nullif(F.col("old_price"), F.lit(0)).cast("double"),
    )
    return changed.select("listing_id", "scraped_date", "previous_date", "old_price", "new_price", pct.alias("pct_change"))


def listing_churn_monthly(staged: DataFrame) -> DataFrame:
    """Listings retained, added and removed per area against the previous calendar month.

    Each presence (listing, area, month) is emitted twice: as present in its
    month and as present-last-month in the following month. One aggregation per
    (area, month, listing) then tells the three cases apart without a join.
    """
    presence = staged.filter(F.col("listing_id").isNotNull()).select(
        "listing_id", "listing_neighbourhood", month_start(F.col("scraped_date")).alias("month")
    ).distinct()
    tagged = presence.select("*", F.lit(1).alias("cur"), F.lit(0).alias("prev")).unionByName(
        presence.select("listing_id", "listing_neighbourhood", F.add_months("month", 1).alias("month"),
                        F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    )
    per_listing = tagged.groupBy("listing_neighbourhood", "month", "listing_id").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )
    counts = per_listing.groupBy("listing_neighbourhood", "month").agg(
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 1)).alias("retained"),
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 0)).alias("added"),
        F.count_if((F.col("cur") == 0) & (F.col("prev") == 1)).alias("removed"),
    )
    # Months present anywhere, except the first: one row per calendar month.
    months = presence.select("month").distinct()
    first = F.min("month").over(Window.partitionBy())
    later_months = F.broadcast(months.select("month", first.alias("__first"))
                               .filter(F.col("month") > F.col("__first")).select("month"))
    kept = counts.join(later_months, "month", "left_semi")
    return kept.filter((F.col("retained") + F.col("added") + F.col("removed")) > 0).select(
        "listing_neighbourhood", "month", "retained", "added", "removed"
    )


def superhost_status_changes(typed: DataFrame) -> DataFrame:
    """Each change of a host's superhost status between consecutive load dates."""
    daily = typed.filter(F.col("host_id").isNotNull()).groupBy("host_id", "scraped_date").agg(
        F.max(F.col("host_is_superhost").cast("int")).alias("status")
    )
    w = Window.partitionBy("host_id").orderBy("scraped_date")
    lagged = daily.select(
        "host_id", "scraped_date", "status",
        F.lag("scraped_date").over(w).alias("previous_date"), F.lag("status").over(w).alias("previous_status"),
    )
    return lagged.filter(F.col("previous_status").isNotNull() & (F.col("status") != F.col("previous_status"))).select(
        "host_id", F.col("scraped_date").alias("change_date"), "previous_date", (F.col("status") == 1).alias("new_status")
    )


OCCUPANCY_RULES = ["kpi", "mart", "analysis"]


def area_occupancy_monthly(staged: DataFrame) -> DataFrame:
    """The three occupancy rules side by side per area and month.

    For each rule: active rows, booked nights and estimated revenue, over the
    same staged rows, so a reader sees how far the estimates behind the KPIs,
    the marts and the analyses differ. ``available_nights`` is the sum of
    availability (NULL as 0), clamped to 0..30 per row.
    """
    base = staged.select(
        "listing_neighbourhood", month_start(F.col("scraped_date")).alias("month"), "price", "availability_30",
        F.coalesce(F.col("has_availability") == "t", F.lit(False)).alias("has_availability"),
    )
    measures = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.greatest(F.lit(0), F.least(F.lit(30), F.coalesce(F.col("availability_30"), F.lit(0)))))
        .cast("bigint").alias("available_nights"),
    ]
    for rule in OCCUPANCY_RULES:
        base = estimate_occupancy(base, rule).withColumnsRenamed(
            {"is_active": f"{rule}_active", "booked_nights": f"{rule}_nights", "est_revenue": f"{rule}_revenue"}
        )
        measures += [
            F.count_if(f"{rule}_active").alias(f"{rule}_active_rows"),
            F.sum(F.when(F.col(f"{rule}_active"), F.col(f"{rule}_nights"))).cast("bigint").alias(f"{rule}_booked_nights"),
            F.sum(F.when(F.col(f"{rule}_active"), F.col(f"{rule}_revenue"))).cast("decimal(38,2)").alias(f"{rule}_revenue"),
        ]
    return base.groupBy("listing_neighbourhood", "month").agg(*measures)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results (exact queries only).
# ---------------------------------------------------------------------------

AREA_PRICE_PERCENTILES_SQL = f"""
WITH {gold.ANALYSIS_VIEWS_SQL}
SELECT listing_neighbourhood, CAST(strptime(month_label || '-01', '%Y-%m-%d') AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS listings,
  quantile_cont(CAST(price AS DOUBLE), 0.1) AS p10, quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75,
  quantile_cont(CAST(price AS DOUBLE), 0.9) AS p90
FROM analysis_listings WHERE is_active AND price IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_TOP_AREAS_SQL = f"""
WITH {gold.METRICS_VIEWS_SQL},
rows AS (SELECT * FROM lga_monthly_metrics WHERE lga_name IS NOT NULL AND estimated_revenue IS NOT NULL),
ranked AS (SELECT month_year, lga_name, estimated_revenue, active_listings,
  CAST(rank() OVER (PARTITION BY month_year ORDER BY estimated_revenue DESC) AS INTEGER) AS revenue_rank,
  CAST(estimated_revenue AS DOUBLE) / CAST(nullif(sum(estimated_revenue) OVER (PARTITION BY month_year), 0) AS DOUBLE) AS revenue_share
  FROM rows)
SELECT * FROM ranked WHERE revenue_rank <= 5
"""

LISTING_LIFETIMES_SQL = f"""
WITH staged_listings AS ({silver.STAGED_LISTINGS_SQL}),
rows AS (SELECT listing_id, scraped_date, listing_neighbourhood, host_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month
  FROM staged_listings WHERE listing_id IS NOT NULL),
agg AS (SELECT listing_id, min(scraped_date) AS first_seen, max(scraped_date) AS last_seen,
  CAST(count(DISTINCT month) AS INTEGER) AS months_seen, min(month) AS fm, max(month) AS lm,
  CAST(count(DISTINCT host_id) AS BIGINT) AS host_count FROM rows GROUP BY 1),
lastn AS (SELECT r.listing_id, min(r.listing_neighbourhood) AS last_neighbourhood FROM rows r
  JOIN agg a ON r.listing_id = a.listing_id AND r.scraped_date = a.last_seen GROUP BY 1)
SELECT a.listing_id, a.first_seen, a.last_seen, a.months_seen,
  CAST(date_diff('month', a.fm, a.lm) + 1 - a.months_seen AS INTEGER) AS gap_months,
  l.last_neighbourhood, a.host_count
FROM agg a JOIN lastn l ON a.listing_id = l.listing_id
"""

LISTING_DENSITY_BY_AREA_SQL = f"""
WITH {gold.METRICS_VIEWS_SQL}
SELECT m.lga_name, c.lga_code, m.month_year, m.active_listings, p.tot_p_p AS population,
  CAST(m.active_listings AS DOUBLE) * 1000.0 / CAST(nullif(p.tot_p_p, 0) AS DOUBLE) AS listings_per_1000
FROM lga_monthly_metrics m
JOIN ({silver.CANONICAL_LGA_CODES_SQL}) c ON m.lga_name = c.lga_name
JOIN ({silver.CENSUS_POPULATION_SQL}) p ON p.lga_code = c.lga_code
"""

HOST_PORTFOLIO_MONTHLY_SQL = f"""
WITH {gold.ANALYSIS_VIEWS_SQL},
rows AS (SELECT *, CAST(strptime(month_label || '-01', '%Y-%m-%d') AS DATE) AS month FROM analysis_listings WHERE host_id IS NOT NULL),
per_host AS (SELECT host_id, month, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings,
  CAST(count(DISTINCT listing_id) FILTER (WHERE is_active) AS BIGINT) AS active_listings,
  CAST(count(DISTINCT listing_neighbourhood) FILTER (WHERE is_active) AS BIGINT) AS areas,
  CAST(sum(booked_nights) FILTER (WHERE is_active) AS BIGINT) AS booked_nights,
  CAST(sum(est_revenue) FILTER (WHERE is_active) AS DECIMAL(38,2)) AS est_revenue FROM rows GROUP BY 1, 2),
totals AS (SELECT month, sum(est_revenue) FILTER (WHERE is_active) AS total FROM rows GROUP BY 1)
SELECT p.*, CAST(p.est_revenue AS DOUBLE) / CAST(nullif(t.total, 0) AS DOUBLE) AS revenue_share
FROM per_host p LEFT JOIN totals t ON p.month = t.month
"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH staged_listings AS ({silver.STAGED_LISTINGS_SQL}),
lagged AS (SELECT listing_id, scraped_date,
  lag(scraped_date) OVER w AS previous_date, lag(price) OVER w AS old_price, price AS new_price
  FROM staged_listings WHERE listing_id IS NOT NULL AND price IS NOT NULL
  WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_date))
SELECT *, (CAST(new_price - old_price AS DOUBLE) * 100.0) / CAST(nullif(old_price, 0) AS DOUBLE) AS pct_change
FROM lagged WHERE old_price IS NOT NULL AND old_price <> new_price
"""

LISTING_CHURN_MONTHLY_SQL = f"""
WITH staged_listings AS ({silver.STAGED_LISTINGS_SQL}),
presence AS (SELECT DISTINCT listing_id, listing_neighbourhood, CAST(date_trunc('month', scraped_date) AS DATE) AS month
  FROM staged_listings WHERE listing_id IS NOT NULL),
months AS (SELECT DISTINCT month FROM presence WHERE month > (SELECT min(month) FROM presence)),
pairs AS (
  SELECT coalesce(c.listing_neighbourhood, p.listing_neighbourhood) AS listing_neighbourhood,
    coalesce(c.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month,
    c.listing_id IS NOT NULL AS cur, p.listing_id IS NOT NULL AS prev
  FROM presence c FULL OUTER JOIN presence p
    ON c.listing_id = p.listing_id AND c.listing_neighbourhood IS NOT DISTINCT FROM p.listing_neighbourhood
    AND c.month = CAST(p.month + INTERVAL 1 MONTH AS DATE))
SELECT listing_neighbourhood, month,
  CAST(count(*) FILTER (WHERE cur AND prev) AS BIGINT) AS retained,
  CAST(count(*) FILTER (WHERE cur AND NOT prev) AS BIGINT) AS added,
  CAST(count(*) FILTER (WHERE prev AND NOT cur) AS BIGINT) AS removed
FROM pairs WHERE month IN (SELECT month FROM months)
GROUP BY 1, 2
HAVING count(*) > 0
"""

SUPERHOST_STATUS_CHANGES_SQL = f"""
WITH typed AS ({silver.TYPED_LISTINGS_SQL}),
daily AS (SELECT host_id, scraped_date, bool_or(host_is_superhost) AS status FROM typed WHERE host_id IS NOT NULL GROUP BY 1, 2),
lagged AS (SELECT *, lag(scraped_date) OVER w AS previous_date, lag(status) OVER w AS previous_status
  FROM daily WINDOW w AS (PARTITION BY host_id ORDER BY scraped_date))
SELECT host_id, scraped_date AS change_date, previous_date, status AS new_status
FROM lagged WHERE previous_status IS NOT NULL AND status <> previous_status
"""

AREA_OCCUPANCY_MONTHLY_SQL = f"""
WITH staged_listings AS ({silver.STAGED_LISTINGS_SQL}),
b AS (SELECT listing_neighbourhood, CAST(date_trunc('month', scraped_date) AS DATE) AS month, price,
        coalesce(availability_30, 0) AS a, coalesce(has_availability = 't', false) AS av FROM staged_listings)
SELECT listing_neighbourhood, month, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(greatest(0, least(30, a))) AS BIGINT) AS available_nights,
  CAST(count(*) FILTER (WHERE av) AS BIGINT) AS kpi_active_rows,
  CAST(sum(30 - a) FILTER (WHERE av) AS BIGINT) AS kpi_booked_nights,
  CAST(sum((30 - a) * coalesce(price, 0)) FILTER (WHERE av) AS DECIMAL(38,2)) AS kpi_revenue,
  CAST(count(*) FILTER (WHERE a > 0) AS BIGINT) AS mart_active_rows,
  CAST(sum(greatest(0, least(30, 30 - a))) FILTER (WHERE a > 0) AS BIGINT) AS mart_booked_nights,
  CAST(sum(price * greatest(0, 30 - a)) FILTER (WHERE a > 0) AS DECIMAL(38,2)) AS mart_revenue,
  CAST(count(*) FILTER (WHERE av) AS BIGINT) AS analysis_active_rows,
  CAST(sum(greatest(0, least(30, 30 - a))) FILTER (WHERE av) AS BIGINT) AS analysis_booked_nights,
  CAST(sum(greatest(0, least(30, 30 - a)) * price) FILTER (WHERE av) AS DECIMAL(38,2)) AS analysis_revenue
FROM b GROUP BY 1, 2
"""
