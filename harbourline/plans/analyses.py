"""Business analyses of the rental market.

All analyses start from the analysis base (``gold.analysis_listings``) or the
area-month metrics (``gold.lga_monthly_metrics``): both are already reduced to
one row per listing and date or per area and month, so the rankings and
windows here run on small aggregated inputs. Census and code lookups are
broadcast behind a row-count check.

Ratios of money to counts are kept as decimals with ten fractional digits, so
means over them do not depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harbourline.functions.measures import compound_annual_growth, exact_round
from harbourline.operators.relational import crosswalk_join, trailing_months
from harbourline.operators.sets import category_shares
from harbourline.operators.windows import rank_extremes
from harbourline.plans import gold, silver

AS_OF = "2021-04-15"
TRAILING_MONTHS = 112
EXTREME_AREAS = 13
TOP_NEIGHBOURHOODS = 15

RATIO_TYPE = "decimal(38,10)"


def money_per_count(money: Column, count: Column) -> Column:
    """``money / count`` as a decimal with ten fractional digits; NULL unless count > 0."""
    q = F.try_divide(money.cast("decimal(30,2)"), F.when(count > 0, count).cast("decimal(20,0)"))
    return F.round(q, 10).cast(RATIO_TYPE)


def decimal_mean(c: Column) -> Column:
    """Mean of non-NULL decimals, as a decimal with ten fractional digits."""
    return F.round(F.try_divide(F.sum(c), F.nullif(F.count(c), F.lit(0)).cast("decimal(20,0)")), 10).cast(RATIO_TYPE)


def rounded_mean(c: Column, digits: int = 2) -> Column:
    """Mean of non-NULL values rounded half away from zero, as decimal(38, digits)."""
    return F.round(F.try_divide(F.sum(c), F.nullif(F.count(c), F.lit(0)).cast("decimal(20,0)")), digits).cast(f"decimal(38,{digits})")


def area_ratio(metrics: DataFrame) -> DataFrame:
    """Pooled revenue per active listing per area: sum of revenue over sum of actives."""
    return metrics.groupBy("lga_name").agg(
        money_per_count(F.sum("estimated_revenue"), F.sum("active_listings")).alias("ratio")
    )


def lga_extremes_profile(metrics: DataFrame, demographics: DataFrame, as_of: str = AS_OF,
                         months: int = TRAILING_MONTHS, n: int = EXTREME_AREAS) -> DataFrame:
    """Demographics of the ``n`` best and ``n`` worst areas by revenue per active listing.

    Months from the first of ``as_of``'s month minus ``months`` months. Ranks
    run both ways with NULLs last and ties sharing a rank; each picked area is
    joined to every demographic row of the same name ignoring case.
    """
    recent = trailing_months(metrics, "month_year", months, as_of, anchor="month")
    top, bottom = f"TOP_{n}", f"BOTTOM_{n}"
    picked = rank_extremes(area_ratio(recent), "ratio", n, top, bottom)
    demo = demographics.select(F.lower("lga_name").alias("__k"), "median_age", "household_size")
    joined = picked.withColumn("__k", F.lower("lga_name")).join(demo, "__k", "left")
    return (
        joined.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("lga_count"),
            rounded_mean(F.col("ratio")).alias("avg_rev_per_active_listing"),
            exact_round(F.sum("median_age"), F.count("median_age")).alias("avg_median_age"),
            exact_round(F.sum("household_size"), F.count("household_size")).alias("avg_household_size"),
        )
        .orderBy(F.when(F.col("bucket") == top, 0).otherwise(1))
    )


def lga_growth_ranking(metrics: DataFrame, as_of: str = AS_OF, months: int = TRAILING_MONTHS) -> DataFrame:
    """Mean monthly revenue per active listing, this month's value, growth and rank per area.

    Months from ``as_of`` minus ``months`` months (same day). A month with no
    active listing counts as 0. Growth compounds from the first month with a
    positive value to the last month. Every area appears.
    """
    recent = trailing_months(metrics, "month_year", months, as_of, anchor="day")
    r = F.when(F.col("active_listings") > 0, money_per_count(F.col("estimated_revenue"), F.col("active_listings"))) \
        .otherwise(F.lit(0).cast(RATIO_TYPE))
    monthly = recent.select("lga_name", "month_year", r.alias("r"))
    this_month = F.trunc(F.lit(as_of).cast("date"), "month")
    p, v = F.col("month_year"), F.col("r")
    # One aggregation per area: mean, this month's value and both growth endpoints.
    summary = monthly.groupBy("lga_name").agg(
        decimal_mean(v).cast("double").alias("avg_rev_per_active_112m"),
        F.max(F.when(p == this_month, v)).cast("double").alias("latest_rev_per_active"),
        F.min(F.when(v > 0, F.struct(p.alias("p"), v.alias("v")))).alias("__first"),
        F.max(F.struct(p.alias("p"), v.alias("v"))).alias("__last"),
    )
    cagr = compound_annual_growth(
        F.col("__first.v").cast("double"), F.col("__last.v").cast("double"), F.col("__first.p"), F.col("__last.p")
    )
    joined = summary.select("lga_name", "avg_rev_per_active_112m", "latest_rev_per_active", cagr.alias("cagr"))
    w = Window.orderBy(F.col("avg_rev_per_active_112m").desc_nulls_last())
    return joined.withColumn("performance_rank", F.rank().over(w).cast("int")).orderBy("performance_rank", "lga_name")


def best_listing_type(analysis: DataFrame, k: int = TOP_NEIGHBOURHOODS) -> DataFrame:
    """The most-booked (property type, room type, capacity) in each of the top ``k`` neighbourhoods.

    Neighbourhoods are ranked by the mean over months of active revenue per
    distinct active listing; NULL means, which neighbourhoods without an active
    listing have too, sort first. Only the ``k`` kept neighbourhoods (a broadcast
    of ``k`` rows) meet the second aggregation.
    """
    active = analysis.filter(F.col("is_active"))
    monthly = analysis.groupBy("month_label", "listing_neighbourhood").agg(
        money_per_count(F.sum(F.when(F.col("is_active"), F.col("est_revenue"))),
                        F.count_distinct(F.when(F.col("is_active"), F.col("listing_id")))).alias("value")
    )
    ranked = monthly.groupBy("listing_neighbourhood").agg(decimal_mean(F.col("value")).alias("avg_dec"))
    kept = ranked.orderBy(F.col("avg_dec").desc_nulls_first(), F.col("listing_neighbourhood").asc_nulls_last()).limit(k)
    kept = F.broadcast(kept)  # at most k rows
    combos = (
        active.join(kept.select("listing_neighbourhood").filter(F.col("listing_neighbourhood").isNotNull()),
                    "listing_neighbourhood", "left_semi")
        .groupBy("listing_neighbourhood", "property_type", "room_type", "accommodates")
        .agg(F.sum("booked_nights").cast("bigint").alias("nights"))
    )
    best = combos.groupBy(F.col("listing_neighbourhood").alias("__hood")).agg(
        F.min(F.struct(
            (-F.col("nights")).alias("neg_nights"),
            F.col("property_type").isNull().alias("n1"), F.col("property_type").alias("property_type"),
            F.col("room_type").isNull().alias("n2"), F.col("room_type").alias("room_type"),
            F.col("accommodates").isNull().alias("n3"), F.col("accommodates").alias("accommodates"),
            F.col("nights").alias("nights"),
        )).alias("b")
    )
    out = kept.join(best, F.col("listing_neighbourhood").eqNullSafe(F.col("__hood")), "left").select(
        F.col("listing_neighbourhood").alias("neighbourhood"),
        F.col("avg_dec").cast("double").alias("avg_rev_per_active"),
        F.col("b.property_type").alias("property_type"),
        F.col("b.room_type").alias("room_type"),
        F.col("b.accommodates").alias("accommodates"),
        F.col("b.nights").alias("total_booked_nights_12m"),
        F.round(F.col("b.nights").cast("decimal(20,0)") / F.lit(3), 0).cast("decimal(12,0)").alias("est_stays"),
        F.lit(None).cast("int").alias("listings"),
        F.col("avg_dec"),
    )
    return out.orderBy(F.col("avg_dec").desc_nulls_first(), F.col("neighbourhood").asc_nulls_last()).drop("avg_dec")


def host_concentration(analysis: DataFrame) -> DataFrame:
    """Share of multi-listing hosts whose active listings sit in one area or in several."""
    rows = analysis.filter(F.col("is_active")).select(
        "host_id", "listing_id", F.col("listing_neighbourhood").alias("area")
    ).distinct()
    per_host = rows.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("n_listings"), F.count_distinct("area").alias("n_areas")
    ).filter(F.col("n_listings") > 1)
    totals = per_host.agg(
        F.sum((F.col("n_areas") == 1).cast("int")).cast("bigint").alias("concentrated_one_lga"),
        F.sum((F.col("n_areas") > 1).cast("int")).cast("bigint").alias("distributed_multi_lga"),
        F.sum(F.lit(1)).cast("bigint").alias("total"),
    )
    shares = category_shares(totals, ["concentrated_one_lga", "distributed_multi_lga"], "total")
    return shares.select("category", F.col("count").alias("hosts"), "pct").orderBy("category")


def mortgage_coverage(analysis: DataFrame, codes: DataFrame, medians: DataFrame) -> DataFrame:
    """Share of single-listing hosts per area whose revenue covers a year of the median mortgage.

    The area name must equal a canonical LGA name exactly to get its code;
    unmatched areas collapse into one NULL group. Unknown revenue or mortgage
    does not cover but still counts as a host.
    """
    active = analysis.filter(F.col("is_active"))
    revenue = active.groupBy("host_id", "listing_id", F.col("listing_neighbourhood").alias("area")).agg(
        F.sum(F.col("booked_nights") * F.col("price")).alias("revenue")
    )
    singles = (
        revenue.filter(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.count_distinct("listing_id").alias("n"))
        .filter(F.col("n") == 1)
        .select("host_id")
    )
    rows = revenue.join(singles, "host_id", "left_semi")
    yearly = medians.select("lga_code", (F.col("median_mortgage_repay_monthly") * F.lit(12)).alias("mortgage"))
    coded = crosswalk_join(rows, "area", codes, yearly, ["mortgage"]).select(
        "host_id", "code_name", "lga_code_2016",
        F.coalesce(F.col("revenue") >= F.col("mortgage"), F.lit(False)).alias("covers"),
    )
    out = coded.groupBy("lga_code_2016", "code_name").agg(
        F.count_distinct("host_id").alias("hosts"), F.count_if("covers").alias("covers")
    )
    return out.select(
        "lga_code_2016", F.col("code_name").alias("lga_name"), "hosts", "covers",
        exact_round(F.col("covers"), F.col("hosts"), 100).alias("pct_cover"),
    ).orderBy(F.col("pct_cover").desc_nulls_last(), F.col("lga_code_2016").asc_nulls_last())


def age_revenue_correlation(metrics: DataFrame, demographics: DataFrame) -> DataFrame:
    """Sample Pearson correlation across areas of median age and revenue per active listing."""
    ratios = area_ratio(metrics).withColumn("__k", F.lower("lga_name"))
    demo = demographics.select(F.lower("lga_name").alias("__k"), "median_age")
    pairs = ratios.join(demo, "__k", "inner").filter(F.col("ratio").isNotNull() & F.col("median_age").isNotNull())
    x, y = F.col("median_age").cast("double"), F.col("ratio").cast("double")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("areas"), F.covar_samp(x, y).alias("covariance"),
        F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"),
    )
    # NULL for fewer than two areas (no deviation) and when either side does not vary.
    return stats.select("areas", F.try_divide("covariance", F.col("sx") * F.col("sy")).alias("correlation"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------


def duck_ratio10(money: str, count: str) -> str:
    """money / count as an integer number of 1e-10 units, rounded half away from zero."""
    n = f"CAST(({money}) * 100 AS HUGEINT)"
    c = f"CAST(({count}) AS HUGEINT)"
    return f"CASE WHEN ({count}) > 0 AND ({money}) IS NOT NULL THEN sign({n}) * ((2 * abs({n}) * 100000000 + {c}) // (2 * {c})) END"


def duck_mean10(units: str) -> str:
    """Mean of 1e-10 unit integers, rounded half away from zero to 1e-10 units."""
    s, c = f"sum({units})", f"count({units})"
    return f"CASE WHEN {c} > 0 THEN sign({s}) * ((2 * abs({s}) + {c}) // (2 * {c})) END"


def duck_units_to_2dp(units: str) -> str:
    """1e-10 units to a decimal(38,2), rounded half away from zero."""
    return f"CAST(CAST(sign({units}) * ((abs({units}) + 50000000) // 100000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"


AREA_RATIO_SQL = f"SELECT lga_name, {duck_ratio10('sum(estimated_revenue)', 'sum(active_listings)')} AS ratio FROM recent GROUP BY lga_name"

LGA_EXTREMES_PROFILE_SQL = f"""
WITH {gold.METRICS_VIEWS_SQL},
recent AS (SELECT * FROM lga_monthly_metrics WHERE month_year >= DATE '2021-04-01' - INTERVAL 112 MONTH),
ratios AS ({AREA_RATIO_SQL}),
ranked AS (SELECT *, rank() OVER (ORDER BY ratio DESC NULLS LAST) AS rt, rank() OVER (ORDER BY ratio ASC NULLS LAST) AS rb FROM ratios),
picked AS (SELECT 'TOP_13' AS bucket, lga_name, ratio FROM ranked WHERE rt <= 13
           UNION ALL SELECT 'BOTTOM_13', lga_name, ratio FROM ranked WHERE rb <= 13),
demo AS ({silver.LGA_DEMOGRAPHICS_SQL}),
joined AS (SELECT p.bucket, p.ratio, d.median_age, d.household_size FROM picked p LEFT JOIN demo d ON lower(p.lga_name) = lower(d.lga_name)),
m AS (SELECT bucket, count(*) AS lga_count, {duck_mean10('ratio')} AS mean_units,
        sum(median_age) AS sa, count(median_age) AS ca, sum(household_size) AS sh, count(household_size) AS ch
      FROM joined GROUP BY bucket)
SELECT bucket, CAST(lga_count AS BIGINT) AS lga_count, {duck_units_to_2dp('mean_units')} AS avg_rev_per_active_listing,
  {gold.duck_exact_round('sa', 'ca', 1)} AS avg_median_age, {gold.duck_exact_round('sh', 'ch', 1)} AS avg_household_size
FROM m
"""

LGA_GROWTH_RANKING_SQL = f"""
WITH {gold.METRICS_VIEWS_SQL},
recent AS (SELECT * FROM lga_monthly_metrics WHERE month_year >= DATE '2021-04-15' - INTERVAL 112 MONTH),
monthly AS (SELECT lga_name, month_year,
  CASE WHEN active_listings > 0 THEN {duck_ratio10('estimated_revenue', 'active_listings')} ELSE 0 END AS r FROM recent),
summary AS (SELECT lga_name, CAST({duck_mean10('r')} AS DOUBLE) / 1e10 AS avg_rev_per_active_112m,
  CAST(max(r) FILTER (WHERE month_year = DATE '2021-04-01') AS DOUBLE) / 1e10 AS latest_rev_per_active
  FROM monthly GROUP BY lga_name),
firsts AS (SELECT lga_name, arg_min(r, month_year) AS fv, min(month_year) AS fp FROM monthly WHERE r > 0 GROUP BY lga_name),
lasts AS (SELECT m.lga_name, m.r AS lv, m.month_year AS lp FROM monthly m
  JOIN (SELECT lga_name, max(month_year) AS mx FROM monthly GROUP BY 1) x
  ON m.lga_name IS NOT DISTINCT FROM x.lga_name AND m.month_year = x.mx),
g AS (SELECT l.lga_name,
  CASE WHEN f.fv IS NOT NULL AND f.fv > 0 AND l.lv IS NOT NULL THEN
    pow((CAST(l.lv AS DOUBLE) / 1e10) / (CAST(f.fv AS DOUBLE) / 1e10),
        1.0 / (CAST(greatest(1, date_diff('month', f.fp, l.lp)) AS DOUBLE) / 12.0)) - 1.0 END AS cagr
  FROM lasts l LEFT JOIN firsts f ON l.lga_name IS NOT DISTINCT FROM f.lga_name)
SELECT s.lga_name, s.avg_rev_per_active_112m, s.latest_rev_per_active, g.cagr,
  CAST(rank() OVER (ORDER BY s.avg_rev_per_active_112m DESC NULLS LAST) AS INTEGER) AS performance_rank
FROM summary s LEFT JOIN g ON s.lga_name IS NOT DISTINCT FROM g.lga_name
"""

BEST_LISTING_TYPE_SQL = f"""
WITH {gold.ANALYSIS_VIEWS_SQL},
active AS (SELECT * FROM analysis_listings WHERE is_active),
monthly AS (SELECT month_label, listing_neighbourhood,
  {duck_ratio10('(sum(est_revenue) FILTER (WHERE is_active))', '(count(DISTINCT listing_id) FILTER (WHERE is_active))')} AS v
  FROM analysis_listings GROUP BY 1, 2),
ranked AS (SELECT listing_neighbourhood, {duck_mean10('v')} AS avg_units FROM monthly GROUP BY 1),
kept AS (SELECT * FROM ranked ORDER BY avg_units DESC NULLS FIRST, listing_neighbourhood ASC NULLS LAST LIMIT 15),
combos AS (SELECT a.listing_neighbourhood, a.property_type, a.room_type, a.accommodates, sum(a.booked_nights) AS nights
  FROM active a JOIN kept k ON a.listing_neighbourhood = k.listing_neighbourhood GROUP BY 1, 2, 3, 4),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_neighbourhood
    ORDER BY nights DESC, property_type ASC NULLS LAST, room_type ASC NULLS LAST, accommodates ASC NULLS LAST) AS rn FROM combos) WHERE rn = 1)
SELECT k.listing_neighbourhood AS neighbourhood, CAST(k.avg_units AS DOUBLE) / 1e10 AS avg_rev_per_active,
  b.property_type, b.room_type, b.accommodates, CAST(b.nights AS BIGINT) AS total_booked_nights_12m,
  CAST((b.nights + 1) // 3 AS DECIMAL(12,0)) AS est_stays, CAST(NULL AS INTEGER) AS listings
FROM kept k LEFT JOIN best b ON k.listing_neighbourhood = b.listing_neighbourhood
"""

HOST_CONCENTRATION_SQL = f"""
WITH {gold.ANALYSIS_VIEWS_SQL},
rows AS (SELECT DISTINCT host_id, listing_id, listing_neighbourhood AS area FROM analysis_listings WHERE is_active),
per_host AS (SELECT host_id, count(DISTINCT listing_id) AS n_listings, count(DISTINCT area) AS n_areas FROM rows GROUP BY host_id),
multi AS (SELECT * FROM per_host WHERE n_listings > 1),
t AS (SELECT sum(CASE WHEN n_areas = 1 THEN 1 ELSE 0 END) AS c1, sum(CASE WHEN n_areas > 1 THEN 1 ELSE 0 END) AS c2, sum(1) AS total FROM multi)
SELECT 'concentrated_one_lga' AS category, CAST(c1 AS BIGINT) AS hosts, {gold.duck_exact_round('c1', 'total', 100)} AS pct FROM t
UNION ALL
SELECT 'distributed_multi_lga', CAST(c2 AS BIGINT), {gold.duck_exact_round('c2', 'total', 100)} FROM t
"""

MORTGAGE_COVERAGE_SQL = f"""
WITH {gold.ANALYSIS_VIEWS_SQL},
revenue AS (SELECT host_id, listing_id, listing_neighbourhood AS area, sum(booked_nights * price) AS revenue
  FROM analysis_listings WHERE is_active GROUP BY 1, 2, 3),
singles AS (SELECT host_id FROM revenue WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(DISTINCT listing_id) = 1),
codes AS ({silver.CANONICAL_LGA_CODES_SQL}),
medians AS ({silver.CENSUS_MEDIANS_SQL}),
coded AS (
  SELECT r.host_id, c.lga_name AS code_name,
    CASE WHEN c.lga_code IS NOT NULL THEN 'LGA' || lpad(CAST(c.lga_code AS VARCHAR), 5, '0') END AS lga_code_2016,
    coalesce(r.revenue >= m.median_mortgage_repay_monthly * 12, false) AS covers
  FROM revenue r
  LEFT JOIN codes c ON r.area = c.lga_name
  LEFT JOIN medians m ON m.lga_code = c.lga_code
  WHERE r.host_id IN (SELECT host_id FROM singles)),
g AS (SELECT lga_code_2016, code_name AS lga_name, count(DISTINCT host_id) AS hosts, count(*) FILTER (WHERE covers) AS covers
  FROM coded GROUP BY 1, 2)
SELECT lga_code_2016, lga_name, CAST(hosts AS BIGINT) AS hosts, CAST(covers AS BIGINT) AS covers,
  {gold.duck_exact_round('covers', 'hosts', 100)} AS pct_cover
FROM g
"""

AGE_REVENUE_CORRELATION_SQL = f"""
WITH {gold.METRICS_VIEWS_SQL},
recent AS (SELECT * FROM lga_monthly_metrics),
ratios AS ({AREA_RATIO_SQL}),
pairs AS (SELECT CAST(d.median_age AS DOUBLE) AS x, CAST(r.ratio AS DOUBLE) / 1e10 AS y
  FROM ratios r JOIN ({silver.LGA_DEMOGRAPHICS_SQL}) d ON lower(r.lga_name) = lower(d.lga_name)
  WHERE r.ratio IS NOT NULL AND d.median_age IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS areas,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs
"""
