"""Audits of the raw and staged tables: counts, header drift, duplicates, lateness,
data tests, unreadable values and mapping conflicts.

Raw-table audits explode or group the payload maps directly; every grouping
is keyed by file (or file and key), so partial aggregates combine on the map
side and a huge file or key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harbourline.functions.cleaning import (
    iso_date_or_null,
    money_signed,
    read_number,
    readable_day_first,
    readable_decimal,
    readable_int,
    readable_iso_date,
    readable_long,
    utc_date,
)
from harbourline.functions.steps import explode_payload
from harbourline.operators.quality import check_not_null, check_unique, test_result
from harbourline.operators.relational import payload_value as p
from harbourline.operators.sets import row_count_audit, union_labelled
from harbourline.plans import silver
from harbourline.sources.raw import BRONZE_NAMES, RAW_TABLES, RawTables


def bronze_row_counts(raw: RawTables) -> DataFrame:
    """Row count of each raw table under its warehouse name; empty tables report 0."""
    return row_count_audit({BRONZE_NAMES[t]: raw[t] for t in RAW_TABLES})


def payload_key_profile(raw: RawTables) -> DataFrame:
    """Per table, file and key: rows carrying the key, NULL values and blank values."""
    frames = {}
    for table in RAW_TABLES:
        entries = explode_payload(raw[table].select("src_file", "payload"))
        frames[table] = entries.groupBy("src_file", "key").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(F.col("value").isNotNull() & (F.trim(F.col("value")) == "")).alias("blank_values"),
        )
    return union_labelled(frames, "table_name").select(
        "table_name", "src_file", "key", "records", "null_values", "blank_values"
    )


def _record_digest(payload: Column) -> Column:
    """SHA-256 of a record's entries in the order of their keys; NULL and empty values differ."""
    return F.unhex(F.sha2(F.to_json(F.array_sort(F.map_entries(payload))), 256))


def duplicate_raw_lines(raw: RawTables) -> DataFrame:
    """Loads of a file that contain the same record more than once.

    Records compare as sets of (key, value) pairs: the entries are sorted, and
    their SHA-256 is grouped by, so that no record itself is shuffled. Rows of
    different loads are never compared, so a reloaded file alone gives no row.
    """
    frames = {}
    for table in RAW_TABLES:
        records = raw[table].select("src_file", "ingested_at", _record_digest(F.col("payload")).alias("record"))
        per_record = records.groupBy("src_file", "ingested_at", "record").agg(F.count(F.lit(1)).alias("n"))
        per_load = per_record.groupBy("src_file", "ingested_at").agg(
            F.count_if(F.col("n") > 1).alias("repeated_records"),
            F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
        )
        frames[table] = per_load.filter(F.col("repeated_records") > 0)
    return union_labelled(frames, "table_name").select(
        "table_name", "src_file", "ingested_at", "repeated_records", "extra_rows"
    )


def listing_file_lateness(raw_listings: DataFrame) -> DataFrame:
    """Per listing file load: rows, scrape-date range, load date, days late and load number."""
    scrape = F.coalesce(
        iso_date_or_null(p("last_scraped")), iso_date_or_null(p("scraped_date")), iso_date_or_null(p("SCRAPED_DATE"))
    )
    loads = raw_listings.select("src_file", "ingested_at", scrape.alias("d")).groupBy("src_file", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min("d").alias("min_scraped_date"), F.max("d").alias("max_scraped_date")
    )
    load_date = utc_date(F.col("ingested_at"))
    number = F.dense_rank().over(Window.partitionBy("src_file").orderBy("ingested_at")).cast("int")
    return loads.select(
        "src_file", "ingested_at", "rows", "min_scraped_date", "max_scraped_date",
        load_date.alias("load_date"),
        F.datediff(load_date, F.col("max_scraped_date")).cast("int").alias("days_late"),
        number.alias("load_number"),
    ).withColumn("is_reload", F.col("load_number") > 1)


def listing_preview(raw_listings: DataFrame, n: int = 20) -> DataFrame:
    """A few raw listing records with some fields read out (which records is unspecified)."""
    return raw_listings.limit(n).select(
        read_number(p("HOST_ID"), "bigint").alias("host_id"),
        p("HOST_NAME").alias("host_name"),
        p("ROOM_TYPE").alias("room_type"),
        money_signed(p("PRICE"), "decimal(10,2)").alias("price"),
        read_number(p("NUMBER_OF_REVIEWS"), "int").alias("num_reviews"),
        read_number(p("REVIEW_SCORES_RATING"), "decimal(10,2)").alias("rating"),
        p("LISTING_NEIGHBOURHOOD").alias("listing_neighbourhood"),
        p("HOST_NEIGHBOURHOOD").alias("host_neighbourhood"),
        "src_file", "ingested_at",
    )


def warehouse_data_tests(staged: DataFrame, hosts: DataFrame, typed: DataFrame) -> DataFrame:
    """The warehouse's four declared tests, one row each with its failure count and status."""
    results = [
        test_result("not_null", "staged_listings", ["listing_id"], check_not_null(staged, ["listing_id"])),
        test_result("unique", "staged_listings", ["listing_id", "scraped_date"],
                    check_unique(staged, ["listing_id", "scraped_date"])),
        test_result("unique", "host_lookup", ["host_id"], check_unique(hosts, ["host_id"])),
        test_result("not_null", "typed_listings", ["listing_id"], check_not_null(typed, ["listing_id"])),
    ]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# Readability rule of each quarantined listing key.
LONG_KEYS = ["LISTING_ID", "HOST_ID", "id", "host_id"]
INT_KEYS = ["ACCOMMODATES", "AVAILABILITY_30", "NUMBER_OF_REVIEWS", "accommodates", "availability_30", "number_of_reviews"]
RATING_KEYS = ["REVIEW_SCORES_RATING", "review_scores_rating"]
ISO_DATE_KEYS = ["last_scraped", "scraped_date"]
QUARANTINE_KEYS = LONG_KEYS + INT_KEYS + RATING_KEYS + ["PRICE", "price"] + ISO_DATE_KEYS + ["HOST_SINCE"]


def _readable(field: F.Column, value: F.Column) -> F.Column:
    trimmed = F.trim(value)
    extract_price = F.regexp_replace(value, "[$, ]", "")
    export_price = F.regexp_replace(value, "[^0-9.]", "")
    return (
        F.when(field.isin(LONG_KEYS), readable_long(value))
        .when(field.isin(INT_KEYS), readable_int(value))
        .when(field.isin(RATING_KEYS), readable_decimal(trimmed, 5, 2))
        .when(field == "PRICE", (extract_price == "") | readable_decimal(extract_price, 12, 2))
        .when(field == "price", (export_price == "") | readable_decimal(export_price, 10, 2))
        .when(field.isin(ISO_DATE_KEYS), readable_iso_date(value))
        .when(field == "HOST_SINCE", readable_day_first(value))
        .otherwise(F.lit(True))
    )


def unparseable_value_quarantine(raw_listings: DataFrame) -> DataFrame:
    """Raw listing values the typed layers cannot read, one row per line and field."""
    keys = F.array(*[F.lit(k) for k in QUARANTINE_KEYS])
    ruled = F.map_filter("payload", lambda k, v: F.array_contains(keys, k))
    entries = raw_listings.select("src_file", "ingested_at", F.explode(ruled).alias("field", "raw_value"))
    present = entries.filter(F.col("raw_value").isNotNull() & (F.col("raw_value") != ""))
    return present.filter(~F.coalesce(_readable(F.col("field"), F.col("raw_value")), F.lit(False)))


def host_lookup_duplicates(hosts: DataFrame) -> DataFrame:
    """Hosts with more than one (name, flag) variant in the host lookup."""
    return hosts.groupBy("host_id").agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") > 1)


def suburb_mapping_conflicts(suburbs: DataFrame) -> DataFrame:
    """Suburbs (ignoring case) mapped to several LGAs, or to none in some row."""
    grouped = suburbs.groupBy(F.lower("suburb_name").alias("suburb_key")).agg(
        F.count_distinct(F.lower("lga_name")).alias("lga_names"),
        F.max(F.col("lga_name").isNull()).alias("has_missing_lga"),
    )
    return grouped.filter((F.col("lga_names") > 1) | F.col("has_missing_lga"))


def census_code_coverage(codes: DataFrame, population: DataFrame, medians: DataFrame) -> DataFrame:
    """Which integer LGA codes appear in the code mapping and in each census table."""
    def flags(df: DataFrame, which: str) -> DataFrame:
        return df.filter(F.col("lga_code").isNotNull()).select(
            "lga_code",
            F.lit(which == "mapping").alias("in_mapping"),
            F.lit(which == "population").alias("in_population"),
            F.lit(which == "medians").alias("in_medians"),
        )

    stacked = flags(codes, "mapping").unionByName(flags(population, "population")).unionByName(flags(medians, "medians"))
    present = stacked.groupBy("lga_code").agg(
        F.max("in_mapping").alias("in_mapping"), F.max("in_population").alias("in_population"),
        F.max("in_medians").alias("in_medians"),
    )
    return present.join(codes.select("lga_code", "lga_name"), "lga_code", "left").select(
        "lga_code", "lga_name", "in_mapping", "in_population", "in_medians"
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

BRONZE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{BRONZE_NAMES[t]}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_TABLES
)

PAYLOAD_KEY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, src_file, e.key AS key, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE e.value IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE e.value IS NOT NULL AND trim(e.value) = '') AS BIGINT) AS blank_values
FROM (SELECT src_file, unnest(map_entries(payload)) AS e FROM {t}) GROUP BY src_file, e.key"""
    for t in RAW_TABLES
)

DUPLICATE_RAW_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, src_file, ingested_at,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_records, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT src_file, ingested_at, list_sort(map_entries(payload)) AS entries, count(*) AS n FROM {t} GROUP BY ALL)
GROUP BY src_file, ingested_at HAVING count(*) FILTER (WHERE n > 1) > 0"""
    for t in RAW_TABLES
)


def _duck_iso(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"


LISTING_FILE_LATENESS_SQL = f"""
WITH loads AS (
  SELECT src_file, ingested_at, CAST(count(*) AS BIGINT) AS rows,
    min(d) AS min_scraped_date, max(d) AS max_scraped_date
  FROM (SELECT src_file, ingested_at,
    coalesce({_duck_iso("payload['last_scraped']")}, {_duck_iso("payload['scraped_date']")}, {_duck_iso("payload['SCRAPED_DATE']")}) AS d
    FROM listing_records) GROUP BY 1, 2)
SELECT src_file, ingested_at, rows, min_scraped_date, max_scraped_date,
  CAST(timezone('UTC', ingested_at) AS DATE) AS load_date,
  CAST(date_diff('day', max_scraped_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS days_late,
  CAST(dense_rank() OVER (PARTITION BY src_file ORDER BY ingested_at) AS INTEGER) AS load_number,
  dense_rank() OVER (PARTITION BY src_file ORDER BY ingested_at) > 1 AS is_reload
FROM loads
"""

WAREHOUSE_DATA_TESTS_SQL = f"""
WITH staged_listings AS ({silver.STAGED_LISTINGS_SQL}),
host_lookup AS (SELECT DISTINCT host_id, host_name, host_is_superhost FROM staged_listings WHERE host_id IS NOT NULL),
typed AS ({silver.TYPED_LISTINGS_SQL}),
r AS (
  SELECT 'not_null' AS test_name, 'staged_listings' AS model, 'listing_id' AS columns,
    (SELECT count(*) FROM staged_listings WHERE listing_id IS NULL) AS failures
  UNION ALL SELECT 'unique', 'staged_listings', 'listing_id,scraped_date',
    (SELECT count(*) FROM (SELECT listing_id, scraped_date FROM staged_listings
      WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'unique', 'host_lookup', 'host_id',
    (SELECT count(*) FROM (SELECT host_id FROM host_lookup WHERE host_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'typed_listings', 'listing_id', (SELECT count(*) FROM typed WHERE listing_id IS NULL))
SELECT test_name, model, columns, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""

HOST_LOOKUP_DUPLICATES_SQL = f"""
SELECT host_id, CAST(count(*) AS BIGINT) AS variants FROM ({silver.HOST_LOOKUP_SQL}) GROUP BY host_id HAVING count(*) > 1
"""

SUBURB_MAPPING_CONFLICTS_SQL = f"""
SELECT lower(suburb_name) AS suburb_key, CAST(count(DISTINCT lower(lga_name)) AS BIGINT) AS lga_names,
  bool_or(lga_name IS NULL) AS has_missing_lga
FROM ({silver.STAGED_SUBURBS_SQL}) GROUP BY 1
HAVING count(DISTINCT lower(lga_name)) > 1 OR bool_or(lga_name IS NULL)
"""

CENSUS_CODE_COVERAGE_SQL = f"""
WITH c AS ({silver.CANONICAL_LGA_CODES_SQL}),
p AS (SELECT DISTINCT lga_code FROM ({silver.CENSUS_POPULATION_SQL}) WHERE lga_code IS NOT NULL),
m AS (SELECT DISTINCT lga_code FROM ({silver.CENSUS_MEDIANS_SQL}) WHERE lga_code IS NOT NULL),
codes AS (SELECT lga_code FROM c UNION SELECT lga_code FROM p UNION SELECT lga_code FROM m)
SELECT k.lga_code, c.lga_name,
  k.lga_code IN (SELECT lga_code FROM c) AS in_mapping,
  k.lga_code IN (SELECT lga_code FROM p) AS in_population,
  k.lga_code IN (SELECT lga_code FROM m) AS in_medians
FROM codes k LEFT JOIN c ON k.lga_code = c.lga_code
"""


def _duck_decimal(x: str, precision: int, scale: int) -> str:
    stripped = f"regexp_replace({x}, '^([+-]?)0+([0-9])', '\\1\\2')"
    shape = f"'[+-]?([0-9]{{0,{precision - scale}}}(\\.[0-9]{{0,{scale}}})?)'"
    return f"(regexp_full_match({stripped}, {shape}) AND regexp_matches({x}, '[0-9]'))"


def _duck_list(keys: list[str]) -> str:
    return "(" + ", ".join(f"'{k}'" for k in keys) + ")"


_EXTRACT_PRICE = "regexp_replace(raw_value, '[$, ]', '', 'g')"
_EXPORT_PRICE = "regexp_replace(raw_value, '[^0-9.]', '', 'g')"

UNPARSEABLE_VALUE_QUARANTINE_SQL = f"""
WITH entries AS (
  SELECT src_file, ingested_at, e.key AS field, e.value AS raw_value
  FROM (SELECT src_file, ingested_at, unnest(map_entries(payload)) AS e FROM listing_records)
  WHERE e.key IN {_duck_list(QUARANTINE_KEYS)} AND e.value IS NOT NULL AND e.value <> '')
SELECT src_file, ingested_at, field, raw_value FROM entries
WHERE NOT coalesce(CASE
  WHEN field IN {_duck_list(LONG_KEYS)} THEN regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') AND try_cast(trim(raw_value) AS BIGINT) IS NOT NULL
  WHEN field IN {_duck_list(INT_KEYS)} THEN regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') AND try_cast(trim(raw_value) AS INTEGER) IS NOT NULL
  WHEN field IN {_duck_list(RATING_KEYS)} THEN {_duck_decimal("trim(raw_value)", 5, 2)}
  WHEN field = 'PRICE' THEN {_EXTRACT_PRICE} = '' OR {_duck_decimal(_EXTRACT_PRICE, 12, 2)}
  WHEN field = 'price' THEN {_EXPORT_PRICE} = '' OR {_duck_decimal(_EXPORT_PRICE, 10, 2)}
  WHEN field IN {_duck_list(ISO_DATE_KEYS)} THEN regexp_full_match(raw_value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(raw_value, '%Y-%m-%d') IS NOT NULL
  WHEN field = 'HOST_SINCE' THEN NOT regexp_full_match(raw_value, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') OR try_strptime(raw_value, '%d/%m/%Y') IS NOT NULL
  ELSE true END, false)
"""
