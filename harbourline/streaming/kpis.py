"""Monthly KPIs kept current while listing loads stream in.

Each micro-batch of raw listing lines (any months, late loads included)
updates two state tables and replaces the KPI months that changed:

* batch sums: additive sums per month (rows, active rows, price sum and
  count, stays, revenue), one partition for each batch.
* month hosts: one row per (month, host) with whether any of its rows was
  flagged superhost - the exact distinct-host state, stored by month and hash
  bucket, of which a batch reads and replaces only those of its own hosts.

The KPI table has one row per month; a late month also changes the month after
it, whose month-on-month change moves. A batch replayed after a failure
replaces its own sums and finds its hosts already there, so it counts once.
With the stream's checkpoint, a restarted job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harbourline.functions.cleaning import month_start
from harbourline.functions.measures import booked_nights_unclamped, exact_round, ratio
from harbourline.plans import gold, silver
from harbourline.sources.raw import RAW_SCHEMA
from harbourline.sources.storage import PartitionedTable, cache_compactly

SUMS_SCHEMA = (
    "month date, total_listings bigint, active_listings bigint, price_sum decimal(38,2), price_count bigint, "
    "total_stays bigint, est_revenue_active_listings decimal(38,2)"
)
KPI_SCHEMA = (
    "total_listings bigint, active_listings bigint, total_hosts bigint, superhost_count bigint, "
    "avg_price double, total_stays bigint, est_revenue_active_listings decimal(38,2), "
    "active_listing_rate decimal(38,2), superhost_rate decimal(38,2), est_revenue_per_host decimal(38,2), "
    "pct_change_active_listings decimal(38,2), pct_change_revenue decimal(38,2)"
)
KPI_COLUMNS = ["month", *[f.split()[0] for f in KPI_SCHEMA.split(", ")]]
#: More buckets make a small batch cheaper, fewer make fewer files.
BUCKETS = 8


class MonthlyKpiState:
    """State and output tables of the streaming KPI job under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.sums = PartitionedTable(spark, f"{root}/batch_sums", SUMS_SCHEMA, {"batch_id": "bigint"})
        self.hosts = PartitionedTable(spark, f"{root}/month_hosts", "host_id bigint, superhost boolean", {"month": "date", "bucket": "int"})
        self.kpis = PartitionedTable(spark, f"{root}/kpis", KPI_SCHEMA, {"month": "date"})

    def apply(self, raw_batch: DataFrame, batch_id: int) -> list:
        """Fold one micro-batch of raw listing lines into the state; returns the KPI months replaced."""
        typed = silver.typed_listings(raw_batch).withColumn("month", month_start(F.col("scraped_date"))).persist()
        months = [r[0] for r in typed.select("month").distinct().collect()]  # bounded by the calendar
        if not months:
            typed.unpersist()
            return []
        self._add_hosts(typed)
        self.sums.replace(_month_sums(typed).withColumn("batch_id", F.lit(batch_id).cast("bigint")), {(batch_id,)})
        typed.unpersist()

        sums = self.sums.read().drop("batch_id")
        totals = sums.groupBy("month").agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums.schema if f.name != "month"])
        in_batch = F.col("month").isin(months)
        recounted = self.hosts.read().filter(in_batch).groupBy("month").agg(
            F.count(F.lit(1)).alias("total_hosts"), F.count_if("superhost").alias("superhost_count"))
        counts = self.kpis.read().filter(~in_batch).select("month", "total_hosts", "superhost_count").unionByName(recounted)
        kpis = cache_compactly(kpis_from_totals(totals.join(counts, "month", "left")))
        changed = self.kpis.replace_differing(kpis)
        kpis.unpersist()
        return sorted(month for month, in changed)

    def _add_hosts(self, typed: DataFrame) -> None:
        key = ["month", "bucket", "host_id"]
        rows = typed.filter(F.col("host_id").isNotNull()).withColumn("bucket", F.pmod(F.hash("host_id"), F.lit(BUCKETS)))
        batch = rows.groupBy(*key).agg(F.max("host_is_superhost").alias("superhost"))
        touched = {tuple(r) for r in rows.select("month", "bucket").distinct().collect()}
        known = self.hosts.read(touched).unionByName(batch)
        self.hosts.replace(known.groupBy(*key).agg(F.max("superhost").alias("superhost")), touched)

    def read_kpis(self) -> DataFrame:
        return self.kpis.read().select(*KPI_COLUMNS).orderBy("month")


def _month_sums(typed: DataFrame) -> DataFrame:
    active = F.col("has_availability")
    nights = booked_nights_unclamped(F.col("availability_30"))
    return typed.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(active).alias("active_listings"),
        F.sum("price").cast("decimal(38,2)").alias("price_sum"),
        F.count("price").alias("price_count"),
        F.sum(F.when(active, nights).otherwise(0)).cast("bigint").alias("total_stays"),
        F.sum(F.when(active, nights * F.coalesce(F.col("price"), F.lit(0))).otherwise(0))
        .cast("decimal(38,2)").alias("est_revenue_active_listings"),
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """KPI rows from month totals, with the same definitions as ``gold.monthly_kpis``."""
    base = totals.select(
        "month", "total_listings", "active_listings",
        F.coalesce("total_hosts", F.lit(0)).cast("bigint").alias("total_hosts"),
        F.coalesce("superhost_count", F.lit(0)).cast("bigint").alias("superhost_count"),
        ratio(F.col("price_sum"), F.col("price_count")).alias("avg_price"),
        "total_stays", "est_revenue_active_listings",
    )
    rated = base.select(
        "*",
        exact_round(F.col("active_listings"), F.col("total_listings"), gold.KPI_SCALE_RATE).alias("active_listing_rate"),
        exact_round(F.col("superhost_count"), F.col("total_hosts"), gold.KPI_SCALE_RATE).alias("superhost_rate"),
        exact_round(F.col("est_revenue_active_listings"), F.col("total_hosts"),
                    gold.KPI_SCALE_REVENUE_PER_HOST).alias("est_revenue_per_host"),
    )
    return gold.add_kpi_changes(rated).select(*KPI_COLUMNS)


def start_monthly_kpis(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                       files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Stream raw listing files (Parquet, raw schema) from ``landing`` into the KPI state."""
    state = MonthlyKpiState(spark, state_root)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda df, bid: state.apply(df, bid)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
