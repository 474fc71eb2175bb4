"""Stored monthly summaries from which figures over several months follow.

Medians and distinct hosts of a quarter do not follow from those of its months.
What is stored for each month and area can be merged without loss instead: how
often each price occurs, and bitmaps of the hosts. Any span of months, and the
whole market, is then answered from these tables; the listings are not read
again. A load only replaces the months it changes.

Host ids lie far apart, so that nearly every host would need a bitmap of its
own. Hosts are therefore numbered as they first appear, and bitmaps are of these
numbers, which lie close together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.cleaning import month_start
from harbourline.plans import silver
from harbourline.sources.storage import PartitionedTable, read_if_written

AREA = "listing_neighbourhood"
QUARTER = 3


class MonthSummaries:
    """Price counts and host bitmaps of each month and area, stored by month under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.prices = PartitionedTable(spark, root + "/price_counts", f"{AREA} string, price decimal(10,2), n bigint", {"month": "date"})
        self.spark = spark
        self.numbers_path = root + "/host_numbers"
        # A bitmap has one bit for each of the 32,768 host numbers of its bucket.
        self.hosts = PartitionedTable(spark, root + "/host_bitmaps", f"{AREA} string, bucket bigint, hosts binary", {"month": "date"})

    def refresh(self, listings: DataFrame, months: set | None = None) -> None:
        """Summarise the given months of ``listings`` anew (default: all it has rows for).

        A given month without rows loses its summaries. Months that are not given stay as stored.
        """
        rows = listings.select(month_start(F.col("scraped_date")).alias("month"), AREA, "price", "host_id")
        if months is None:
            months = {r[0] for r in rows.select("month").distinct().collect()}
        rows = rows.filter(F.col("month").isin(list(months)))
        parts = {(m,) for m in months}
        self.prices.replace(rows.groupBy("month", AREA, "price").agg(F.count(F.lit(1)).alias("n")), parts)
        present = rows.filter(F.col("host_id").isNotNull()).select("month", AREA, "host_id").distinct()
        known = present.join(self._number_hosts(present), "host_id").groupBy("month", AREA, F.bitmap_bucket_number("number").alias("bucket"))
        self.hosts.replace(known.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("hosts")), parts)

    def _number_hosts(self, present: DataFrame) -> DataFrame:
        """``host_id, number`` of all hosts so far; those new in ``present`` are added first, and a number never changes."""
        numbers = read_if_written(self.spark, self.numbers_path, "host_id bigint, number bigint")
        last = numbers.agg(F.max("number")).first()[0]
        # Spark numbers the rows of each task without gaps, from a multiple of 2^33.
        begin = 0 if last is None else ((last >> 33) + 1) << 33
        new = present.select("host_id").distinct().join(numbers, "host_id", "left_anti")
        new.withColumn("number", F.monotonically_increasing_id() + F.lit(begin)).write.mode("append").parquet(self.numbers_path)
        return read_if_written(self.spark, self.numbers_path, "host_id bigint, number bigint")

    def trailing(self, months: int = QUARTER) -> DataFrame:
        """Listings, exact median price and distinct hosts of each month together with those before it.

        One row for each area and month with listings, and one a month for the
        whole market (``scope``), which has no area name. ``months`` says how
        many calendar months count, the row's own included; months without
        listings add nothing. Listings without a price count, but have no part
        in the median.
        """
        prices = _by_scope(_spread(self.prices.read(), months)).agg(
            F.sum("n").alias("listings"), F.percentile("price", 0.5, F.col("n")).alias("median_price"), F.min("later").alias("nearest"))
        merged = _by_scope(_spread(self.hosts.read(), months), "bucket").agg(F.bitmap_or_agg("hosts").alias("hosts"))
        hosts = merged.groupBy("scope", "month", AREA).agg(F.sum(F.bitmap_count("hosts")).alias("hosts"))
        same = [F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("scope", "month", AREA)]
        joined = prices.filter("nearest = 0").alias("p").join(hosts.alias("h"), same, "left")
        return joined.select("p.scope", f"p.{AREA}", "p.month", "listings", "median_price", F.coalesce("hosts", F.lit(0)).alias("distinct_hosts"))


def _spread(summary: DataFrame, months: int) -> DataFrame:
    """Each row once for every month whose span it lies in; ``later`` is the distance to that month."""
    return summary.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))) \
        .withColumn("month", F.add_months("month", F.col("later")))


def _by_scope(summary: DataFrame, *keys: str):
    """Groups of each month's areas and of its whole market."""
    scopes = F.explode(F.array(F.lit("area"), F.lit("market")))
    rows = summary.withColumn("scope", scopes).withColumn(AREA, F.when(F.col("scope") == "area", F.col(AREA)))
    return rows.groupBy("scope", "month", AREA, *keys)


AREA_QUARTER_TRENDS_SQL = f"""
WITH staged AS ({silver.STAGED_LISTINGS_SQL}),
listings AS (SELECT CAST(date_trunc('month', scraped_date) AS DATE) AS month, {AREA}, price, host_id FROM staged),
areas AS (SELECT DISTINCT month, {AREA} FROM listings),
months AS (SELECT DISTINCT month FROM listings)
SELECT 'area' AS scope, a.{AREA}, a.month, count(*) AS listings,
  quantile_cont(CAST(l.price AS DOUBLE), 0.5) AS median_price, count(DISTINCT l.host_id) AS distinct_hosts
FROM areas a JOIN listings l ON l.{AREA} IS NOT DISTINCT FROM a.{AREA} AND l.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.{AREA}, a.month
UNION ALL
SELECT 'market', NULL, m.month, count(*), quantile_cont(CAST(l.price AS DOUBLE), 0.5), count(DISTINCT l.host_id)
FROM months m JOIN listings l ON l.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
GROUP BY m.month
"""
