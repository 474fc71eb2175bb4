"""Silver layer: typed, cleaned tables read out of the raw payload maps.

Two listing paths exist side by side because the listing feed arrives in two
header spellings: the staged path reads the lower-case full export and keeps
one row per listing and scrape date; the typed path reads the upper-case
extract, keeps every line and dates each row by its load. Geography and census
tables are small and are cleaned here too.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
tables; the tests compare the Spark result with it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbourline.functions.cleaning import (
    cast_as,
    clean_text,
    day_first_date,
    digits_to_int,
    flag_as_text,
    flag_is_true,
    iso_date,
    money_symbols,
    money_unsigned,
    month_start,
    read_number,
    utc_date,
)
from harbourline.functions.steps import field_by_pattern
from harbourline.operators.relational import dedupe_by_key, distinct_lookup, filter_has_key, payload_value as p

STAGED_COLUMNS = [
    "listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_is_superhost",
    "host_neighbourhood", "listing_neighbourhood", "property_type", "room_type", "accommodates",
    "price", "has_availability", "availability_30", "number_of_reviews", "review_scores_rating", "rn",
]

STAGED_SCHEMA = (
    "listing_id bigint, scrape_id bigint, scraped_date date, host_id bigint, host_name string, "
    "host_is_superhost string, host_neighbourhood string, listing_neighbourhood string, "
    "property_type string, room_type string, accommodates int, price decimal(10,2), "
    "has_availability string, availability_30 int, number_of_reviews int, "
    "review_scores_rating decimal(5,2), rn bigint"
)


# Upper-case headers that are more than the upper-case form of the lower-case one.
UPPER_CASE_HEADERS = {"id": "LISTING_ID", "last_scraped": "SCRAPED_DATE", "neighbourhood_cleansed": "LISTING_NEIGHBOURHOOD"}
BYTE_ORDER_MARK = "\ufeff"


def any_spelling(key: str) -> Column:
    """Text of a payload field under its lower-case or upper-case header; the lower-case one counts first.

    Either may follow a byte-order mark, as the first header of a file does.
    """
    headers = [key, UPPER_CASE_HEADERS.get(key), key.upper()]
    known = [h for h in headers if h and (h == UPPER_CASE_HEADERS.get(key) or h not in UPPER_CASE_HEADERS.values())]
    return F.coalesce(*[p(mark + h) for h in known for mark in ("", BYTE_ORDER_MARK)])


def staged_listing_lines(raw_listings: DataFrame, on_error: str = "raise", read: Callable[[str], Column] = p,
                         extra: Sequence[Column] = ()) -> DataFrame:
    """Every raw listing line read by lower-case keys, before the dedupe.

    ``read`` finds a field in the payload; ``any_spelling`` also takes upper-case keys.
    ``extra`` columns are read along.

    Carries ``ingested_at`` for the dedupe order. Lines written with other
    key spellings give NULL fields but still count. With ``on_error='null'``
    unreadable text gives NULL instead of failing (see the quarantine audit).
    """
    e = on_error
    return raw_listings.select(
        read_number(read("id"), "bigint", e).alias("listing_id"),
        F.lit(None).cast("bigint").alias("scrape_id"),
        F.coalesce(
            iso_date(read("last_scraped"), e), iso_date(read("scraped_date"), e), utc_date(F.col("ingested_at"))
        ).alias("scraped_date"),
        read_number(read("host_id"), "bigint", e).alias("host_id"),
        clean_text(read("host_name")).alias("host_name"),
        flag_as_text(read("host_is_superhost")).alias("host_is_superhost"),
        clean_text(read("host_neighbourhood")).alias("host_neighbourhood"),
        F.coalesce(clean_text(read("neighbourhood_cleansed")), clean_text(read("neighbourhood"))).alias("listing_neighbourhood"),
        clean_text(read("property_type")).alias("property_type"),
        read("room_type").alias("room_type"),
        read_number(read("accommodates"), "int", e).alias("accommodates"),
        money_unsigned(read("price"), "decimal(10,2)", e).alias("price"),
        flag_as_text(read("has_availability")).alias("has_availability"),
        read_number(read("availability_30"), "int", e).alias("availability_30"),
        read_number(read("number_of_reviews"), "int", e).alias("number_of_reviews"),
        read_number(read("review_scores_rating"), "decimal(5,2)", e).alias("review_scores_rating"),
        F.col("ingested_at"),
        *extra,
    )


def unified_listings(raw_listings: DataFrame) -> DataFrame:
    """Staged listings from files of either header spelling, one row per (listing_id, scraped_date) across both."""
    winners = keep_winning_lines(staged_listing_lines(raw_listings, read=any_spelling))
    return winners.withColumn("rn", F.lit(1).cast("bigint")).select(*STAGED_COLUMNS)


def keep_winning_lines(lines: DataFrame) -> DataFrame:
    """One line per (listing_id, scraped_date): latest load, then smallest other columns.

    NULL listing ids form one group per date. Works on any set of staged lines,
    so the incremental merge applies the same choice between stored and new rows.
    """
    winners = dedupe_by_key(lines, ["listing_id", "scraped_date"], [("ingested_at", "desc")])
    return winners


def staged_listings(raw_listings: DataFrame, on_error: str = "raise") -> DataFrame:
    """Staged silver listings: one typed row per (listing_id, scraped_date).

    Keeps the line of the latest load; among lines of that load, the smallest
    other columns in output order, NULLs last. ``scrape_id`` is always NULL and
    ``rn`` always 1. Unreadable text fails the job under ANSI mode.
    """
    winners = keep_winning_lines(staged_listing_lines(raw_listings, on_error))
    return winners.withColumn("rn", F.lit(1).cast("bigint")).select(*STAGED_COLUMNS)


def typed_listings(raw_listings: DataFrame, keep_load: bool = False, on_error: str = "raise") -> DataFrame:
    """Typed silver listings from upper-case keys, one row per line with a LISTING_ID.

    No dedupe: repeated lines and reloads stay. ``scraped_date`` is the UTC
    date of the load, not a date from the payload. ``keep_load=True`` also
    carries ``ingested_at``, which the history and streaming jobs order loads by.
    """
    load = [F.col("ingested_at")] if keep_load else []
    e = on_error
    return raw_listings.filter(p("LISTING_ID").isNotNull()).select(
        cast_as(p("LISTING_ID"), "bigint", e).alias("listing_id"),
        cast_as(p("HOST_ID"), "bigint", e).alias("host_id"),
        p("HOST_NAME").alias("host_name"),
        day_first_date(p("HOST_SINCE"), e).alias("host_since"),
        flag_is_true(p("HOST_IS_SUPERHOST")).alias("host_is_superhost"),
        p("HOST_NEIGHBOURHOOD").alias("host_neighbourhood"),
        p("LISTING_NEIGHBOURHOOD").alias("listing_neighbourhood"),
        p("PROPERTY_TYPE").alias("property_type"),
        p("ROOM_TYPE").alias("room_type"),
        money_symbols(p("PRICE"), "decimal(12,2)", e).alias("price"),
        flag_is_true(p("HAS_AVAILABILITY")).alias("has_availability"),
        read_number(p("AVAILABILITY_30"), "int", e).alias("availability_30"),
        read_number(p("NUMBER_OF_REVIEWS"), "int", e).alias("number_of_reviews"),
        read_number(p("REVIEW_SCORES_RATING"), "decimal(5,2)", e).alias("review_scores_rating"),
        utc_date(F.col("ingested_at")).alias("scraped_date"),
        *load,
    )


def host_lookup(staged: DataFrame) -> DataFrame:
    """Distinct (host_id, host_name, host_is_superhost) with a host id; not unique per host."""
    return distinct_lookup(staged, ["host_id", "host_name", "host_is_superhost"], required=["host_id"])


def property_type_lookup(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("property_type").isNotNull()).select("property_type").distinct()


def room_type_lookup(staged: DataFrame) -> DataFrame:
    """Distinct room types as delivered: padded and empty spellings are separate rows."""
    return staged.filter(F.col("room_type").isNotNull()).select("room_type").distinct()


def calendar_months(staged: DataFrame) -> DataFrame:
    """Observed months only; gaps are not filled."""
    months = staged.filter(F.col("scraped_date").isNotNull()).select(month_start(F.col("scraped_date")).alias("month_date")).distinct()
    return months.select(
        "month_date", F.year("month_date").alias("year"), F.month("month_date").alias("month")
    )


def staged_lga_codes(raw_codes: DataFrame) -> DataFrame:
    """Raw (lga_name, lga_code) text pairs as delivered; no trim, no dedupe."""
    return raw_codes.filter(F.col("payload").isNotNull()).select(
        p("LGA_NAME").alias("lga_name"), p("LGA_CODE").alias("lga_code")
    )


def _coded_names(raw_codes: DataFrame) -> DataFrame:
    """Rows of the code mapping with an integer code and a non-empty trimmed name."""
    rows = raw_codes.select(
        digits_to_int(p("LGA_CODE")).alias("lga_code"), F.trim(p("LGA_NAME")).alias("lga_name")
    )
    return rows.filter(F.col("lga_code").isNotNull() & F.col("lga_name").isNotNull() & (F.col("lga_name") != ""))


def canonical_lga_codes(raw_codes: DataFrame) -> DataFrame:
    """One name per integer code: the smallest trimmed name in binary order."""
    return _coded_names(raw_codes).groupBy("lga_code").agg(F.min("lga_name").alias("lga_name"))


def lga_code_conflicts(raw_codes: DataFrame) -> DataFrame:
    """Codes carrying more than one distinct name, with the name kept."""
    return (
        _coded_names(raw_codes)
        .groupBy("lga_code")
        .agg(F.count_distinct("lga_name").alias("name_count"), F.min("lga_name").alias("kept_name"))
        .filter(F.col("name_count") > 1)
    )


# Header names of the LGA field differ between suburb files; the field is the
# first key matching this pattern, keys taken by byte length, then bytes.
LGA_NAME_KEY_PATTERN = "(?i)lga.*name"


def suburb_mapping(raw_suburbs: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct (trimmed suburb_name, untrimmed lga_name) of records with a SUBURB_NAME key."""
    with_lga = field_by_pattern(filter_has_key(raw_suburbs, "SUBURB_NAME"), LGA_NAME_KEY_PATTERN, "lga_name")
    rows = with_lga.select(F.trim(p("SUBURB_NAME")).alias("suburb_name"), "lga_name").distinct()
    return rows.orderBy(F.col("suburb_name").asc_nulls_last(), F.col("lga_name").asc_nulls_last()) if ordered else rows


def staged_suburbs(raw_suburbs: DataFrame) -> DataFrame:
    """Suburb-to-LGA rows with a suburb name; lga_name may be NULL."""
    return suburb_mapping(raw_suburbs).filter(F.col("suburb_name").isNotNull())


def census_population(raw_g01: DataFrame) -> DataFrame:
    """Integer population totals per census row; no dedupe."""
    return raw_g01.select(
        digits_to_int(p("LGA_CODE_2016")).alias("lga_code"),
        digits_to_int(p("Tot_P_M"), "int", "\\-").alias("tot_p_m"),
        digits_to_int(p("Tot_P_F"), "int", "\\-").alias("tot_p_f"),
        digits_to_int(p("Tot_P_P"), "int", "\\-").alias("tot_p_p"),
    )


# Census G02 keys, in output order, with the decimal places kept.
CENSUS_MEDIAN_FIELDS = [
    ("Median_age_persons", 0),
    ("Median_mortgage_repay_monthly", 0),
    ("Median_tot_prsnl_inc_weekly", 0),
    ("Median_rent_weekly", 0),
    ("Median_tot_fam_inc_weekly", 0),
    ("Average_num_psns_per_bedroom", 2),
    ("Median_tot_hhd_inc_weekly", 0),
    ("Average_household_size", 2),
]


def census_medians(raw_g02: DataFrame) -> DataFrame:
    """Distinct typed rows of census medians; medians whole, averages to 2 decimals."""
    cols = [digits_to_int(p("LGA_CODE_2016")).alias("lga_code")]
    for key, scale in CENSUS_MEDIAN_FIELDS:
        number = digits_to_int(p(key), "decimal(30,10)", ".")
        cols.append(F.round(number, scale).cast(f"decimal(10,{scale})").alias(key.lower()))
    return raw_g02.select(*cols).distinct()


def lga_demographics(codes: DataFrame, medians: DataFrame) -> DataFrame:
    """Canonical LGA names with median age and household size, matched by integer code."""
    return codes.join(medians, "lga_code", "inner").select(
        "lga_name", "lga_code",
        F.col("median_age_persons").alias("median_age"),
        F.col("average_household_size").alias("household_size"),
    )


def host_neighbourhood_lga(staged: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Each distinct host neighbourhood with the LGA of every suburb matching it ignoring case."""
    hoods = staged.filter(F.col("host_neighbourhood").isNotNull()).select("host_neighbourhood").distinct()
    sub = suburbs.select(F.lower("suburb_name").alias("__k"), F.col("lga_name").alias("host_neighbourhood_lga"))
    return (
        hoods.withColumn("__k", F.lower("host_neighbourhood"))
        .join(sub, "__k", "left")
        .select("host_neighbourhood", "host_neighbourhood_lga")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables by name.
# ---------------------------------------------------------------------------

DUCK_FLAG = "CASE WHEN lower({x}) IN ('t','true','1','y','yes') THEN {t} ELSE {f} END"


def _duck_flag_text(x: str) -> str:
    return DUCK_FLAG.format(x=x, t="'t'", f="'f'")


def _duck_flag_bool(x: str) -> str:
    return DUCK_FLAG.format(x=x, t="true", f="false")


STAGED_LINES_SQL = f"""
SELECT
  CAST(nullif(payload['id'], '') AS BIGINT) AS listing_id,
  CAST(NULL AS BIGINT) AS scrape_id,
  coalesce(CAST(payload['last_scraped'] AS DATE), CAST(payload['scraped_date'] AS DATE),
           CAST(timezone('UTC', ingested_at) AS DATE)) AS scraped_date,
  CAST(nullif(payload['host_id'], '') AS BIGINT) AS host_id,
  nullif(trim(payload['host_name']), '') AS host_name,
  {_duck_flag_text("payload['host_is_superhost']")} AS host_is_superhost,
  nullif(trim(payload['host_neighbourhood']), '') AS host_neighbourhood,
  coalesce(nullif(trim(payload['neighbourhood_cleansed']), ''), nullif(trim(payload['neighbourhood']), '')) AS listing_neighbourhood,
  nullif(trim(payload['property_type']), '') AS property_type,
  payload['room_type'] AS room_type,
  CAST(nullif(payload['accommodates'], '') AS INTEGER) AS accommodates,
  CAST(nullif(regexp_replace(payload['price'], '[^0-9.]', '', 'g'), '') AS DECIMAL(10,2)) AS price,
  {_duck_flag_text("payload['has_availability']")} AS has_availability,
  CAST(nullif(payload['availability_30'], '') AS INTEGER) AS availability_30,
  CAST(nullif(payload['number_of_reviews'], '') AS INTEGER) AS number_of_reviews,
  CAST(nullif(payload['review_scores_rating'], '') AS DECIMAL(5,2)) AS review_scores_rating,
  ingested_at
FROM listing_records
"""

STAGED_LISTINGS_SQL = f"""
WITH lines AS ({STAGED_LINES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY listing_id, scraped_date
    ORDER BY ingested_at DESC, scrape_id ASC NULLS LAST, host_id ASC NULLS LAST, host_name ASC NULLS LAST,
      host_is_superhost ASC NULLS LAST, host_neighbourhood ASC NULLS LAST, listing_neighbourhood ASC NULLS LAST,
      property_type ASC NULLS LAST, room_type ASC NULLS LAST, accommodates ASC NULLS LAST, price ASC NULLS LAST,
      has_availability ASC NULLS LAST, availability_30 ASC NULLS LAST, number_of_reviews ASC NULLS LAST,
      review_scores_rating ASC NULLS LAST) AS rn
  FROM lines)
SELECT {", ".join(STAGED_COLUMNS[:-1])}, CAST(rn AS BIGINT) AS rn FROM ranked WHERE rn = 1
"""

TYPED_LISTINGS_SQL = f"""
SELECT
  CAST(payload['LISTING_ID'] AS BIGINT) AS listing_id,
  CAST(payload['HOST_ID'] AS BIGINT) AS host_id,
  payload['HOST_NAME'] AS host_name,
  CASE WHEN regexp_full_match(payload['HOST_SINCE'], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN CAST(strptime(payload['HOST_SINCE'], '%d/%m/%Y') AS DATE) END AS host_since,
  {_duck_flag_bool("payload['HOST_IS_SUPERHOST']")} AS host_is_superhost,
  payload['HOST_NEIGHBOURHOOD'] AS host_neighbourhood,
  payload['LISTING_NEIGHBOURHOOD'] AS listing_neighbourhood,
  payload['PROPERTY_TYPE'] AS property_type,
  payload['ROOM_TYPE'] AS room_type,
  CASE WHEN trim(payload['PRICE']) <> '' THEN CAST(regexp_replace(payload['PRICE'], '[$, ]', '', 'g') AS DECIMAL(12,2)) END AS price,
  {_duck_flag_bool("payload['HAS_AVAILABILITY']")} AS has_availability,
  CAST(nullif(payload['AVAILABILITY_30'], '') AS INTEGER) AS availability_30,
  CAST(nullif(payload['NUMBER_OF_REVIEWS'], '') AS INTEGER) AS number_of_reviews,
  CAST(nullif(payload['REVIEW_SCORES_RATING'], '') AS DECIMAL(5,2)) AS review_scores_rating,
  CAST(timezone('UTC', ingested_at) AS DATE) AS scraped_date
FROM listing_records
WHERE payload['LISTING_ID'] IS NOT NULL
"""

HOST_LOOKUP_SQL = f"""
WITH staged_listings AS ({STAGED_LISTINGS_SQL})
SELECT DISTINCT host_id, host_name, host_is_superhost FROM staged_listings WHERE host_id IS NOT NULL
"""

PROPERTY_TYPE_LOOKUP_SQL = f"""
WITH staged_listings AS ({STAGED_LISTINGS_SQL})
SELECT DISTINCT property_type FROM staged_listings WHERE property_type IS NOT NULL
"""

ROOM_TYPE_LOOKUP_SQL = f"""
WITH staged_listings AS ({STAGED_LISTINGS_SQL})
SELECT DISTINCT room_type FROM staged_listings WHERE room_type IS NOT NULL
"""

CALENDAR_MONTHS_SQL = f"""
WITH staged_listings AS ({STAGED_LISTINGS_SQL})
SELECT DISTINCT CAST(date_trunc('month', scraped_date) AS DATE) AS month_date,
  CAST(year(scraped_date) AS INTEGER) AS year, CAST(month(scraped_date) AS INTEGER) AS month
FROM staged_listings WHERE scraped_date IS NOT NULL
"""

STAGED_LGA_CODES_SQL = """
SELECT payload['LGA_NAME'] AS lga_name, payload['LGA_CODE'] AS lga_code
FROM lga_code_records WHERE payload IS NOT NULL
"""

CODED_NAMES_SQL = """
SELECT * FROM (
  SELECT CAST(nullif(regexp_replace(payload['LGA_CODE'], '[^0-9]', '', 'g'), '') AS INTEGER) AS lga_code,
         trim(payload['LGA_NAME']) AS lga_name
  FROM lga_code_records)
WHERE lga_code IS NOT NULL AND lga_name IS NOT NULL AND lga_name <> ''
"""

CANONICAL_LGA_CODES_SQL = f"""
SELECT lga_code, min(lga_name) AS lga_name FROM ({CODED_NAMES_SQL}) GROUP BY lga_code
"""

LGA_CODE_CONFLICTS_SQL = f"""
SELECT lga_code, CAST(count(DISTINCT lga_name) AS BIGINT) AS name_count, min(lga_name) AS kept_name
FROM ({CODED_NAMES_SQL}) GROUP BY lga_code HAVING count(DISTINCT lga_name) > 1
"""

SUBURB_MAPPING_SQL = """
SELECT DISTINCT trim(payload['SUBURB_NAME']) AS suburb_name,
  list_sort(list_transform(
    list_filter(map_entries(payload), lambda e: regexp_matches(e.key, 'lga.*name', 'i')),
    lambda e: {'n': strlen(e.key), 'k': e.key, 'v': e.value}))[1].v AS lga_name
FROM suburb_records
WHERE map_contains(payload, 'SUBURB_NAME')
"""

STAGED_SUBURBS_SQL = f"""
SELECT suburb_name, lga_name FROM ({SUBURB_MAPPING_SQL}) WHERE suburb_name IS NOT NULL
"""

CENSUS_POPULATION_SQL = """
SELECT
  CAST(nullif(regexp_replace(payload['LGA_CODE_2016'], '[^0-9]', '', 'g'), '') AS INTEGER) AS lga_code,
  CAST(nullif(regexp_replace(payload['Tot_P_M'], '[^0-9-]', '', 'g'), '') AS INTEGER) AS tot_p_m,
  CAST(nullif(regexp_replace(payload['Tot_P_F'], '[^0-9-]', '', 'g'), '') AS INTEGER) AS tot_p_f,
  CAST(nullif(regexp_replace(payload['Tot_P_P'], '[^0-9-]', '', 'g'), '') AS INTEGER) AS tot_p_p
FROM census_g01_records
"""

CENSUS_MEDIANS_SQL = "SELECT DISTINCT CAST(nullif(regexp_replace(payload['LGA_CODE_2016'], '[^0-9]', '', 'g'), '') AS INTEGER) AS lga_code, " + ", ".join(
    f"CAST(round(CAST(nullif(regexp_replace(payload['{k}'], '[^0-9.]', '', 'g'), '') AS DECIMAL(30,10)), {s}) AS DECIMAL(10,{s})) AS {k.lower()}"
    for k, s in CENSUS_MEDIAN_FIELDS
) + " FROM census_g02_records"

LGA_DEMOGRAPHICS_SQL = f"""
SELECT c.lga_name, c.lga_code, m.median_age_persons AS median_age, m.average_household_size AS household_size
FROM ({CANONICAL_LGA_CODES_SQL}) c JOIN ({CENSUS_MEDIANS_SQL}) m ON c.lga_code = m.lga_code
"""

HOST_NEIGHBOURHOOD_LGA_SQL = f"""
WITH staged_listings AS ({STAGED_LISTINGS_SQL}),
hoods AS (SELECT DISTINCT host_neighbourhood FROM staged_listings WHERE host_neighbourhood IS NOT NULL)
SELECT h.host_neighbourhood, s.lga_name AS host_neighbourhood_lga
FROM hoods h LEFT JOIN ({STAGED_SUBURBS_SQL}) s ON lower(s.suburb_name) = lower(h.host_neighbourhood)
"""
