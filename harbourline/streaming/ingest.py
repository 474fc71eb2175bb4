"""Incremental ingest of landing files as they arrive, surviving stops and restarts.

The landing folder is read as a stream of file names (``binaryFile`` source,
without the contents); each batch reads its files as lines. The stream's checkpoint is the durable record of files already seen: after a
restart with the same checkpoint only new files are loaded, and none twice.
Each micro-batch is written by one job into its own folder named by the batch
id, so a batch replayed after a failure replaces its own output instead of
adding to it, and a file's rows appear all at once or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harbourline.sources.ingest import DEFAULT_ROUTES, read_csv_payload, route_tables
from harbourline.sources.raw import RAW_SCHEMA
from harbourline.sources.storage import read_if_written

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_landing_ingest(spark: SparkSession, landing_root: str, raw_root: str, checkpoint: str,
                         routes=DEFAULT_ROUTES, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the present files are loaded."""
    reader = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(landing_root).select("path")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        loaded_at = dt.datetime.now(dt.timezone.utc)
        paths = [r["path"] for r in batch.distinct().collect()]  # one for each file of the batch
        records = read_csv_payload(spark, paths, landing_root)
        rows = records.select(
            "payload", "src_file", F.lit(loaded_at).cast("timestamp").alias("ingested_at"),
            route_tables(F.col("src_file"), routes).alias("table_name"),
        ).filter(F.col("table_name").isNotNull())
        rows.write.mode("overwrite").partitionBy("table_name").parquet(f"{raw_root}/batch_id={batch_id}")

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, raw_root: str) -> DataFrame:
    """All rows loaded by the ingest stream, with their ``table_name``."""
    schema = RAW_SCHEMA + ", batch_id bigint, table_name string"
    return read_if_written(spark, raw_root, schema).drop("batch_id")
