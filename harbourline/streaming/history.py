"""Host history maintained load by load as listing loads stream in.

For each arriving load (one distinct ``ingested_at``), one snapshot run is
applied to the stored history. The run reads the typed listings of all loads
so far, reduced to one row per host; instead of re-reading every earlier
load, the job keeps each host's best row so far as state and combines it with
the new load, which gives the same reduced row. Only hosts present in the load
can change, so only they meet the merge. The runs of all loads of a micro-batch
are made and merged in order by the same few Spark jobs.

State lives in two Parquet tables partitioned by a hash bucket of the host. A
batch reads and replaces only the buckets of its own hosts, so its cost follows
the batch and not the history. An append-only log names the applied loads: a load
already applied - replayed after a failure or a restart - is skipped, and those
of a batch that was stopped half-way are applied again, which changes nothing
that had been done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harbourline.operators.history import best_so_far, reduce_run, scd2_merge
from harbourline.plans import silver
from harbourline.plans.history import HOST_ATTRS, HOST_HISTORY_COLUMNS
from harbourline.sources.raw import RAW_SCHEMA
from harbourline.sources.storage import cache_compactly, read_if_written, replace_partitions

BEST_SCHEMA = "host_id bigint, host_name string, host_is_superhost boolean, host_neighbourhood string, updated_at date"
HISTORY_SCHEMA = (
    "host_id bigint, host_name string, host_is_superhost boolean, host_neighbourhood string, updated_at date, "
    "valid_from date, valid_to date, scd_id string"
)
APPLIED_SCHEMA = "ingested_at timestamp, batch_id bigint"


#: More buckets make a small load cheaper, fewer make fewer files.
BUCKETS = 64


class HostHistoryState:
    """The stored history and the best row so far of every host, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.best_path = f"{root}/host_best"
        self.history_path = f"{root}/host_history"
        self.applied_path = f"{root}/applied_loads"

    def _read(self, path: str, schema: str) -> DataFrame:
        return read_if_written(self.spark, path, schema + ", bucket int")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.hash("host_id"), F.lit(self.buckets)))

    def applied_loads(self) -> set:
        """Loads already applied, as microseconds since the epoch (time-zone free)."""
        log = read_if_written(self.spark, self.applied_path, APPLIED_SCHEMA)
        return {r[0] for r in log.select(F.unix_micros("ingested_at")).collect()}

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one snapshot run for every load of a micro-batch, in ``ingested_at`` order, skipping loads already applied."""
        found = {r[0] for r in batch.select(F.unix_micros("ingested_at")).distinct().collect()}  # loads in this batch
        loads = sorted(found - self.applied_loads())
        if not loads:
            return
        new = batch.filter(F.unix_micros("ingested_at").isin(loads))
        typed = silver.typed_listings(new, keep_load=True).select(
            "host_id", F.col("host_since").alias("updated_at"), *HOST_ATTRS, "ingested_at")
        per_load = cache_compactly(self._bucketed(reduce_run(typed, "host_id", "updated_at", HOST_ATTRS, group_extra=["ingested_at"])))
        touched = [r[0] for r in per_load.select("bucket").distinct().collect()]  # at most one for each bucket
        in_touched = F.col("bucket").isin(touched)
        old_best = self._read(self.best_path, BEST_SCHEMA).filter(in_touched).drop("bucket")
        runs = cache_compactly(best_so_far(old_best, per_load.drop("bucket"), "host_id", "ingested_at", "updated_at", HOST_ATTRS))
        stored = self._read(self.history_path, HISTORY_SCHEMA).filter(in_touched).drop("bucket")
        # The best rows are stored last: until then the same runs can be made again.
        merged = scd2_merge(stored, runs.filter("ingested_at IS NOT NULL"), "host_id", "updated_at", HOST_ATTRS, run="ingested_at")
        replace_partitions(self._bucketed(merged), self.history_path, "bucket")
        replace_partitions(self._bucketed(reduce_run(runs, "host_id", "updated_at", HOST_ATTRS)), self.best_path, "bucket")
        self.spark.createDataFrame([(load, batch_id) for load in loads], "micros bigint, batch_id bigint").select(
            F.timestamp_micros("micros").alias("ingested_at"), "batch_id"
        ).coalesce(1).write.mode("append").parquet(self.applied_path)
        runs.unpersist()
        per_load.unpersist()

    def read_history(self) -> DataFrame:
        return self._read(self.history_path, HISTORY_SCHEMA).select(
            "host_id", "host_name", F.col("updated_at").alias("host_since"), "host_is_superhost",
            "host_neighbourhood", "updated_at", "valid_from", "valid_to", "scd_id",
        ).select(*HOST_HISTORY_COLUMNS)


def start_host_history(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                       files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Stream raw listing files (Parquet, raw schema, arriving in load order) into the host history."""
    state = HostHistoryState(spark, state_root)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda df, bid: state.apply_batch(df, bid)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
