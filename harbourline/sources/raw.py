"""Access to the raw landing tables.

Each raw table has one row per data line of one landing file:
``payload map<string,string>`` (header -> cell text), ``src_file`` and
``ingested_at`` (one timestamp per load of a file). Tables are stored as
Parquet under a raw folder, one ``<table>.parquet`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_records"
LGA_CODES = "lga_code_records"
SUBURBS = "suburb_records"
CENSUS_G01 = "census_g01_records"
CENSUS_G02 = "census_g02_records"
BOOKINGS = "booking_records"

RAW_TABLES = [LISTINGS, CENSUS_G01, CENSUS_G02, LGA_CODES, SUBURBS]

# Names the warehouse's audit reports use for each raw table.
BRONZE_NAMES = {
    LISTINGS: "airbnb_data",
    CENSUS_G01: "census_g01",
    CENSUS_G02: "census_g02",
    LGA_CODES: "lga_mapping",
    SUBURBS: "lga_suburb",
}

RAW_SCHEMA = "payload map<string,string>, src_file string, ingested_at timestamp"


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw table; the schema is fixed, never inferred from data."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path(raw_dir, table))


class RawTables:
    """The raw tables of one warehouse, read lazily by name."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, table)

    @property
    def listings(self) -> DataFrame:
        return self[LISTINGS]

    @property
    def bookings(self) -> DataFrame:
        return self[BOOKINGS]

    @property
    def lga_codes(self) -> DataFrame:
        return self[LGA_CODES]

    @property
    def suburbs(self) -> DataFrame:
        return self[SUBURBS]

    @property
    def census_g01(self) -> DataFrame:
        return self[CENSUS_G01]

    @property
    def census_g02(self) -> DataFrame:
        return self[CENSUS_G02]
