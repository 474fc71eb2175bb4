"""Gold layer: the listing fact, dimensions, market KPIs and the analysis base.

Join strategy: the host lookup grows with the data, so its join is left to
Spark (a sort-merge join, or a broadcast chosen at run time by adaptive
execution when it turns out small; the skew-join rule splits the partition of
a very large host). Suburb and LGA lookups come from fixed-size geography
tables; the planner broadcasts them by their size, so the fact does not shuffle
for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harbourline.functions.cleaning import month_label, month_start, text_flag_to_bool, utc_date
from harbourline.functions.measures import exact_round, ratio
from harbourline.functions.steps import estimate_occupancy
from harbourline.operators.relational import best_per_group, dedupe_by_key
from harbourline.operators.windows import truncated_quotient
from harbourline.plans import silver

FACT_COLUMNS = [
    "listing_id", "host_id", "property_type", "room_type", "price", "number_of_reviews",
    "review_scores_rating", "availability_30", "scraped_date", "host_name", "host_is_superhost",
    "property_type_name", "room_type_name", "suburb_name", "lga_name", "lga_code",
]


PRICED_COLUMNS = [*FACT_COLUMNS[:9], "listing_neighbourhood"]


def suburb_geography(suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Each staged suburb row with the LGA code of every code row matching its LGA name.

    Matches ignore case; a suburb whose LGA has no code keeps one row with a
    NULL code. Both inputs are small geography tables.
    """
    sub = suburbs.withColumn("__lga_key", F.lower("lga_name"))
    code_rows = codes.select(F.lower("lga_name").alias("__lga_key"), "lga_code")
    # Both sides are small geography tables; the planner's own size threshold
    # broadcasts this join, and the result is checked before it meets the fact.
    joined = sub.join(code_rows, "__lga_key", "left")
    return joined.select(F.lower("suburb_name").alias("__suburb_key"), "suburb_name", "lga_name", "lga_code")


def listing_fact(staged: DataFrame, hosts: DataFrame, suburbs: DataFrame, codes: DataFrame,
                 geography: DataFrame | None = None) -> DataFrame:
    """Priced staged listings with host, type, suburb and LGA lookups, one row per match.

    Host name and flag come from the host lookup, so a host with several name
    or flag variants multiplies its rows, as do suburbs listed under two LGAs
    and repeated code rows. The type lookups are the distinct non-NULL values
    of the staged table itself, so their join returns the row's own value:
    ``property_type_name`` and ``room_type_name`` are copied instead of joined.
    ``geography`` may pass a prepared ``suburb_geography`` for repeated use.
    """
    priced = staged.filter(F.col("price").isNotNull()).select(*PRICED_COLUMNS)
    with_host = priced.join(hosts.select("host_id", "host_name", "host_is_superhost"), "host_id", "left")
    return add_geography(with_host, suburb_geography(suburbs, codes) if geography is None else geography)


def add_geography(with_host: DataFrame, geography: DataFrame) -> DataFrame:
    """Fact rows from priced listings with their host's name and flag, one for each matching suburb and code."""
    with_geo = with_host.withColumn("__suburb_key", F.lower("listing_neighbourhood")).join(geography, "__suburb_key", "left")
    return with_geo.select(
        *FACT_COLUMNS[:11],
        F.col("property_type").alias("property_type_name"),
        F.col("room_type").alias("room_type_name"),
        "suburb_name", "lga_name", "lga_code",
    )


def listing_fact_unique_lookups(staged: DataFrame, suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """The listing fact with at most one match in every lookup, so each priced listing gives exactly one row.

    A host counts as last scraped; a suburb keeps the LGA first in binary order, an LGA its smallest code.
    """
    seen = staged.filter(F.col("host_id").isNotNull()).select("host_id", "host_name", "host_is_superhost", "scraped_date")
    hosts = dedupe_by_key(seen, ["host_id"], [("scraped_date", "desc")])
    one_lga = best_per_group(suburbs.withColumn("key", F.lower("suburb_name")), ["key"], [("lga_name", "asc"), ("suburb_name", "asc")])
    one_code = best_per_group(codes.withColumn("key", F.lower("lga_name")), ["key"], [("lga_code", "asc")])
    return listing_fact(staged, hosts, one_lga.drop("key"), one_code.drop("key"))


def listing_fact_as_of_host(staged: DataFrame, typed: DataFrame, suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """The listing fact with each host's name and flag as known on the scrape date.

    ``typed`` are the typed listings with ``ingested_at``. A host has one state per
    load, valid until its next one; dates before the first load take the first state.
    The states of a host, at most one a day, travel as one array, so listings meet
    them in an equality join and a large host's rows can be split.
    """
    states = typed.filter(F.col("host_id").isNotNull()).select(
        "host_id", "ingested_at", "host_name", F.col("host_is_superhost"), "host_neighbourhood")
    per_load = dedupe_by_key(states, ["host_id", "ingested_at"]).withColumn("day", utc_date(F.col("ingested_at")))
    per_day = best_per_group(per_load, ["host_id", "day"], [("ingested_at", "desc")])
    state = F.struct("day", "host_name", F.when(F.col("host_is_superhost"), "t").otherwise("f").alias("host_is_superhost"))
    known = per_day.groupBy("host_id").agg(F.sort_array(F.collect_list(state)).alias("states"))
    rows = staged.filter(F.col("price").isNotNull()).select(*PRICED_COLUMNS).join(known, "host_id", "left")
    so_far = F.size(F.filter("states", lambda s: s["day"] <= F.col("scraped_date")))
    at = rows.withColumn("state", F.get("states", F.greatest(so_far - 1, F.lit(0))))
    with_host = at.select(*PRICED_COLUMNS, "state.host_name", "state.host_is_superhost")
    return add_geography(with_host, suburb_geography(suburbs, codes))


def lga_dimension(codes: DataFrame) -> DataFrame:
    """Distinct raw (lga_name, lga_code) pairs with both present."""
    return codes.filter(F.col("lga_name").isNotNull() & F.col("lga_code").isNotNull()).distinct()


def suburb_dimension(suburbs: DataFrame) -> DataFrame:
    return suburbs.distinct()


KPI_SCALE_RATE = 1100
KPI_SCALE_REVENUE_PER_HOST = 11000


def market_totals(typed: DataFrame, keys: list[str]) -> DataFrame:
    """Listings, distinct hosts, prices and estimated revenue of each group of typed listings.

    Rows are added up per group and host first, which the map side combines before
    the shuffle, so distinct hosts and superhosts are plain counts afterwards.
    """
    per_host = estimate_occupancy(typed, "kpi").groupBy(*keys, "host_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("is_active").alias("active"),
        F.sum("price").alias("price"), F.count("price").alias("prices"),
        F.sum("booked_nights").alias("nights"), F.sum("est_revenue").alias("revenue"),
        F.max("host_is_superhost").alias("superhost"),
    )
    return per_host.groupBy(*keys).agg(
        F.sum("listings").alias("total_listings"),
        F.sum("active").alias("active_listings"),
        F.count("host_id").alias("total_hosts"),
        F.count_if(F.col("superhost") & F.col("host_id").isNotNull()).alias("superhost_count"),
        ratio(F.sum("price"), F.sum("prices")).alias("avg_price"),
        F.sum("nights").cast("bigint").alias("total_stays"),
        F.sum("revenue").cast("decimal(38,2)").alias("est_revenue_active_listings"),
    )


def monthly_kpis(typed: DataFrame) -> DataFrame:
    """Market-wide monthly KPIs from the typed listings, oldest month first.

    ``active`` is ``has_availability``. Stays and revenue use ``30 - a`` with no
    clamp (a = availability, NULL as 0); revenue reads a NULL price as 0.
    Rates are scaled by 1100 and revenue per host by 11000, rounded half away
    from zero to 2 decimals. ``pct_change_active_listings`` divides the two
    counts as integers, so any change strictly between -100% and +100% is 0.
    """
    kpis = market_totals(typed.withColumn("month", month_start(F.col("scraped_date"))), ["month"])
    kpis = kpis.select(
        "*",
        exact_round(F.col("active_listings"), F.col("total_listings"), KPI_SCALE_RATE).alias("active_listing_rate"),
        exact_round(F.col("superhost_count"), F.col("total_hosts"), KPI_SCALE_RATE).alias("superhost_rate"),
        exact_round(F.col("est_revenue_active_listings"), F.col("total_hosts"),
                    KPI_SCALE_REVENUE_PER_HOST).alias("est_revenue_per_host"),
    )
    return add_kpi_changes(kpis).orderBy("month")


def add_kpi_changes(kpis: DataFrame) -> DataFrame:
    """Month-on-month changes against the previous present month (one global window).

    Runs on one row per month, so the single-partition window is tiny.
    """
    w = Window.orderBy("month")
    prev_active = F.lag("active_listings").over(w)
    prev_rev = F.lag("est_revenue_active_listings").over(w)
    return kpis.select(
        "*",
        (truncated_quotient(F.col("active_listings") - prev_active, prev_active) * F.lit(KPI_SCALE_RATE))
        .cast("decimal(38,2)").alias("pct_change_active_listings"),
        exact_round(F.col("est_revenue_active_listings") - prev_rev, prev_rev, KPI_SCALE_RATE).alias("pct_change_revenue"),
    )


def analysis_listings(staged: DataFrame) -> DataFrame:
    """Staged listings with month label, clamped booked nights, revenue and active flag."""
    rows = staged.select(
        "listing_id", "host_id", "listing_neighbourhood", "property_type", "room_type", "accommodates",
        "price", text_flag_to_bool(F.col("has_availability")).alias("has_availability"), "availability_30",
        month_label(F.col("scraped_date")).alias("month_label"),
    )
    rows = estimate_occupancy(rows, "analysis")
    return rows.select(
        "listing_id", "host_id", "listing_neighbourhood", "property_type", "room_type", "accommodates",
        "price", "has_availability", "availability_30", "month_label",
        F.col("booked_nights").cast("int").alias("booked_nights"),
        F.col("est_revenue").cast("decimal(12,2)").alias("est_revenue"),
        "is_active",
    )


def label_month(label_col: str = "month_label") -> F.Column:
    """First day of the month named by a 'yyyy-MM' label."""
    return F.to_date(F.col(label_col), "yyyy-MM")


def lga_monthly_metrics(analysis: DataFrame) -> DataFrame:
    """Revenue of active rows and distinct active listings per neighbourhood and month."""
    active = F.col("is_active")
    return analysis.groupBy(
        F.col("listing_neighbourhood").alias("lga_name"), label_month().alias("month_year")
    ).agg(
        F.sum(F.when(active, F.col("est_revenue"))).cast("decimal(38,2)").alias("estimated_revenue"),
        F.count_distinct(F.when(active, F.col("listing_id"))).alias("active_listings"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

SILVER_VIEWS_SQL = f"""
staged_listings AS ({silver.STAGED_LISTINGS_SQL}),
host_lookup AS (SELECT DISTINCT host_id, host_name, host_is_superhost FROM staged_listings WHERE host_id IS NOT NULL),
staged_suburbs AS ({silver.STAGED_SUBURBS_SQL}),
staged_lga_codes AS ({silver.STAGED_LGA_CODES_SQL})
"""

FACT_BODY_SQL = """
SELECT s.listing_id, s.host_id, s.property_type, s.room_type, s.price, s.number_of_reviews,
  s.review_scores_rating, s.availability_30, s.scraped_date, h.host_name, h.host_is_superhost,
  pt.property_type AS property_type_name, rt.room_type AS room_type_name,
  sb.suburb_name, sb.lga_name, c.lga_code
FROM staged_listings s
LEFT JOIN host_lookup h ON s.host_id = h.host_id
LEFT JOIN (SELECT DISTINCT property_type FROM staged_listings WHERE property_type IS NOT NULL) pt ON s.property_type = pt.property_type
LEFT JOIN (SELECT DISTINCT room_type FROM staged_listings WHERE room_type IS NOT NULL) rt ON s.room_type = rt.room_type
LEFT JOIN staged_suburbs sb ON lower(sb.suburb_name) = lower(s.listing_neighbourhood)
LEFT JOIN staged_lga_codes c ON lower(c.lga_name) = lower(sb.lga_name)
WHERE s.price IS NOT NULL
"""

FACT_VIEWS_SQL = f"{SILVER_VIEWS_SQL}, listing_fact AS ({FACT_BODY_SQL})"

LISTING_FACT_SQL = f"WITH {FACT_VIEWS_SQL} SELECT * FROM listing_fact"

LGA_DIMENSION_SQL = f"""
SELECT DISTINCT lga_name, lga_code FROM ({silver.STAGED_LGA_CODES_SQL}) WHERE lga_name IS NOT NULL AND lga_code IS NOT NULL
"""

SUBURB_DIMENSION_SQL = f"SELECT DISTINCT suburb_name, lga_name FROM ({silver.STAGED_SUBURBS_SQL})"


def duck_exact_round(num: str, den: str, scale: int, out: str = "DECIMAL(38,2)") -> str:
    """Exact half-away-from-zero rounding of num/den*scale to 2 decimals, in integers.

    ``num`` and ``den`` hold at most two decimals, so times 100 they are integers.
    """
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((2 * abs({n}) * {scale} * 100 + abs({d})) // (2 * abs({d})))"
    signed = f"(sign({n}) * sign({d}) * {q})"
    return f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * 0.01 AS {out}) END"


MONTHLY_KPIS_SQL = f"""
WITH typed AS ({silver.TYPED_LISTINGS_SQL}),
agg AS (
  SELECT CAST(date_trunc('month', scraped_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS total_listings,
    CAST(count(*) FILTER (WHERE has_availability) AS BIGINT) AS active_listings,
    CAST(count(DISTINCT host_id) AS BIGINT) AS total_hosts,
    CAST(count(DISTINCT CASE WHEN host_is_superhost THEN host_id END) AS BIGINT) AS superhost_count,
    CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
    CAST(sum(CASE WHEN has_availability THEN 30 - coalesce(availability_30, 0) ELSE 0 END) AS BIGINT) AS total_stays,
    CAST(sum(CASE WHEN has_availability THEN (30 - coalesce(availability_30, 0)) * coalesce(price, 0) ELSE 0 END) AS DECIMAL(38,2)) AS est_revenue_active_listings
  FROM typed GROUP BY 1),
lagged AS (
  SELECT *, lag(active_listings) OVER (ORDER BY month) AS prev_active,
    lag(est_revenue_active_listings) OVER (ORDER BY month) AS prev_rev FROM agg)
SELECT month, total_listings, active_listings, total_hosts, superhost_count, avg_price, total_stays,
  est_revenue_active_listings,
  {duck_exact_round("active_listings", "total_listings", 1100)} AS active_listing_rate,
  {duck_exact_round("superhost_count", "total_hosts", 1100)} AS superhost_rate,
  {duck_exact_round("est_revenue_active_listings", "total_hosts", 11000)} AS est_revenue_per_host,
  CAST(CASE WHEN prev_active IS NULL OR prev_active = 0 THEN NULL
       ELSE ((active_listings - prev_active) // prev_active) * 1100 END AS DECIMAL(38,2)) AS pct_change_active_listings,
  {duck_exact_round("est_revenue_active_listings - prev_rev", "prev_rev", 1100)} AS pct_change_revenue
FROM lagged ORDER BY month
"""

ANALYSIS_BODY_SQL = """
SELECT listing_id, host_id, listing_neighbourhood, property_type, room_type, accommodates, price,
  CASE has_availability WHEN 't' THEN true WHEN 'f' THEN false END AS has_availability,
  availability_30,
  strftime(scraped_date, '%Y-%m') AS month_label,
  CAST(greatest(0, least(30, 30 - coalesce(availability_30, 0))) AS INTEGER) AS booked_nights,
  CAST(greatest(0, least(30, 30 - coalesce(availability_30, 0))) * price AS DECIMAL(12,2)) AS est_revenue,
  coalesce(has_availability = 't', false) AS is_active
FROM staged_listings
"""

ANALYSIS_VIEWS_SQL = f"staged_listings AS ({silver.STAGED_LISTINGS_SQL}), analysis_listings AS ({ANALYSIS_BODY_SQL})"

ANALYSIS_LISTINGS_SQL = f"WITH {ANALYSIS_VIEWS_SQL} SELECT * FROM analysis_listings"

METRICS_BODY_SQL = """
SELECT listing_neighbourhood AS lga_name, CAST(strptime(month_label || '-01', '%Y-%m-%d') AS DATE) AS month_year,
  CAST(sum(est_revenue) FILTER (WHERE is_active) AS DECIMAL(38,2)) AS estimated_revenue,
  CAST(count(DISTINCT listing_id) FILTER (WHERE is_active) AS BIGINT) AS active_listings
FROM analysis_listings GROUP BY 1, 2
"""

METRICS_VIEWS_SQL = f"{ANALYSIS_VIEWS_SQL}, lga_monthly_metrics AS ({METRICS_BODY_SQL})"

LGA_MONTHLY_METRICS_SQL = f"WITH {METRICS_VIEWS_SQL} SELECT * FROM lga_monthly_metrics"
