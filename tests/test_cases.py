"""Hand-computed cases: small made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from harbourline.functions import cleaning as C
from harbourline.functions.measures import compound_annual_growth
from harbourline.operators.quality import check_not_null, check_unique
from harbourline.plans import analyses, gold, marts, silver
from harbourline.sources.raw import RAW_SCHEMA
from harbourline.sources.storage import write_by_month

TS = dt.datetime(2021, 1, 15, 10, 0, 0)


def raw(spark, payloads, src="made-up/file.csv", ts=TS):
    """Raw rows built from made-up payloads (not real listings)."""
    return spark.createDataFrame([(p, src, ts) for p in payloads], RAW_SCHEMA)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_flags(spark):
    df = one_col(spark, ["YES", "1", " t", "no", None])
    assert [r[0] for r in df.select(C.flag_is_true(F.col("x"))).collect()] == [True, True, False, False, False]


@pytest.mark.parametrize(
    "fn, expected",
    [
        (C.money_unsigned, [Decimal("1234.50"), Decimal("5.00"), Decimal("9.00"), None]),
        (C.money_signed, [Decimal("1234.50"), Decimal("-5.00"), Decimal("9.00"), None]),
    ],
)
def test_money_styles(spark, fn, expected):
    df = one_col(spark, ["$1,234.50", "-$5", "AUD 9", "$"])
    assert [r[0] for r in df.select(fn(F.col("x"))).collect()] == expected


@pytest.mark.parametrize("fn", [C.money_unsigned, C.money_signed])
def test_money_rejects_two_dots(spark, fn):
    with pytest.raises(Exception):
        one_col(spark, ["1.2.3"]).select(fn(F.col("x"))).collect()


def test_money_symbols(spark):
    df = one_col(spark, ["$1,234.50", "-$5"])
    assert [r[0] for r in df.select(C.money_symbols(F.col("x"))).collect()] == [Decimal("1234.50"), Decimal("-5.00")]
    for bad in ["AUD 9", "$", "1.2.3"]:
        with pytest.raises(Exception):
            one_col(spark, [bad]).select(C.money_symbols(F.col("x"))).collect()


def test_digits(spark):
    df = one_col(spark, ["LGA10050", "n/a"])
    assert [r[0] for r in df.select(C.digits_to_int(F.col("x"))).collect()] == [10050, None]


def test_day_first_dates(spark):
    df = one_col(spark, ["3/4/2015", "2015-04-03"])
    assert [r[0] for r in df.select(C.day_first_date(F.col("x"))).collect()] == [dt.date(2015, 4, 3), None]
    with pytest.raises(Exception):
        one_col(spark, ["31/02/2015"]).select(C.day_first_date(F.col("x"))).collect()


def test_area_code(spark):
    df = one_col(spark, [50, None], "int")
    assert [r[0] for r in df.select(C.area_code(F.col("x"))).collect()] == ["LGA00050", "LGA"]


def test_annual_growth(spark):
    df = spark.createDataFrame([(100.0, 121.0, dt.date(2019, 1, 1), dt.date(2021, 1, 1))], "a double, b double, s date, e date")
    got = df.select(compound_annual_growth(F.col("a"), F.col("b"), F.col("s"), F.col("e"))).first()[0]
    assert got == pytest.approx(0.10)


def _typed_rows(spark, availabilities, price="$100.00"):
    # Made-up extract lines: one host, available, fixed price.
    return raw(spark, [
        {"LISTING_ID": str(i + 1), "HOST_ID": "7", "HAS_AVAILABILITY": "t", "PRICE": price,
         "AVAILABILITY_30": str(a), "HOST_IS_SUPERHOST": "f"}
        for i, a in enumerate(availabilities)
    ])


def test_occupancy_rule_kpi(spark):
    kpi = gold.monthly_kpis(silver.typed_listings(_typed_rows(spark, [0, 10, 35]))).first()
    assert kpi["active_listings"] == 3
    assert kpi["total_stays"] == 45
    assert kpi["est_revenue_active_listings"] == Decimal("4500.00")


def _fact(spark, availabilities):
    rows = [(1, 7, 100, a, dt.date(2021, 1, 5)) for a in availabilities]
    df = spark.createDataFrame(rows, "listing_id bigint, host_id bigint, price int, availability_30 int, scraped_date date")
    return df.select(
        "listing_id", "host_id", F.col("price").cast("decimal(10,2)").alias("price"), "availability_30", "scraped_date",
        F.lit("f").alias("host_is_superhost"), F.lit(None).cast("decimal(5,2)").alias("review_scores_rating"),
    )


def test_occupancy_rule_mart(spark):
    base = marts.mart_base(_fact(spark, [0, 10, 35])).orderBy("availability_30").collect()
    assert [r["is_active"] for r in base] == [False, True, True]
    assert [r["est_revenue"] for r in base] == [Decimal("3000.00"), Decimal("2000.00"), Decimal("0.00")]


def test_occupancy_rule_analysis(spark):
    staged = spark.createDataFrame(
        [(i, a, "t") for i, a in enumerate([0, 10, 35])], "listing_id bigint, availability_30 int, has_availability string"
    ).select(
        "listing_id", F.lit(7).cast("bigint").alias("host_id"), F.lit("A").alias("listing_neighbourhood"),
        F.lit("P").alias("property_type"), F.lit("R").alias("room_type"), F.lit(2).alias("accommodates"),
        F.lit(100).cast("decimal(10,2)").alias("price"), "has_availability", "availability_30",
        F.lit(dt.date(2021, 1, 5)).alias("scraped_date"),
    )
    rows = gold.analysis_listings(staged).orderBy("listing_id").collect()
    assert [r["is_active"] for r in rows] == [True, True, True]
    assert [r["booked_nights"] for r in rows] == [30, 20, 0]
    assert [r["est_revenue"] for r in rows] == [Decimal("3000.00"), Decimal("2000.00"), Decimal("0.00")]


def test_lga_field_by_pattern(spark):
    # Made-up supplement line with two spellings of the LGA header.
    df = raw(spark, [{"SUBURB_NAME": "X", "LGA_NAME_2016": "A", "lga_name": "B"}])
    assert silver.suburb_mapping(df).first()["lga_name"] == "B"


def test_median_of_active(spark):
    rows = [(1, 7, 100, 5), (2, 7, 201, 5), (3, 7, 900, 0)]
    df = spark.createDataFrame(rows, "listing_id bigint, host_id bigint, price int, availability_30 int").select(
        "listing_id", "host_id", F.col("price").cast("decimal(10,2)").alias("price"), "availability_30",
        F.lit(dt.date(2021, 1, 5)).alias("scraped_date"), F.lit("f").alias("host_is_superhost"),
        F.lit(None).cast("decimal(5,2)").alias("review_scores_rating"), F.lit("S").alias("suburb_name"),
        F.lit("P").alias("property_type"), F.lit("R").alias("room_type"),
    )
    assert marts.neighbourhood_mart(df).first()["median_price_active"] == 150.5


def test_kpi_change_divides_integers(spark):
    rows = [(dt.date(2021, m, 1), a, Decimal("1.00")) for m, a in zip(range(1, 6), [10, 15, 30, 0, 4])]
    df = spark.createDataFrame(rows, "month date, active_listings bigint, est_revenue_active_listings decimal(38,2)")
    got = [r["pct_change_active_listings"] for r in gold.add_kpi_changes(df).orderBy("month").collect()]
    assert got == [None, Decimal("0.00"), Decimal("1100.00"), Decimal("-1100.00"), None]


def test_host_variants_multiply_fact_and_top_hosts(spark):
    # One made-up listing in two months whose host flag changes.
    lines = raw(spark, [
        {"id": "1", "host_id": "7", "host_name": "H", "host_is_superhost": "t", "price": "$10.00",
         "number_of_reviews": "5", "last_scraped": "2021-01-05"},
        {"id": "1", "host_id": "7", "host_name": "H", "host_is_superhost": "f", "price": "$10.00",
         "number_of_reviews": "5", "last_scraped": "2021-02-05"},
    ])
    staged = silver.staged_listings(lines)
    hosts = silver.host_lookup(staged)
    empty_suburbs = spark.createDataFrame([], "suburb_name string, lga_name string")
    empty_codes = spark.createDataFrame([], "lga_name string, lga_code string")
    fact = gold.listing_fact(staged, hosts, empty_suburbs, empty_codes)
    assert fact.count() == 4
    top = marts.top_hosts(fact, hosts).collect()
    assert len(top) == 2
    assert all(r["total_listings"] == 4 and r["total_reviews"] == 20 for r in top)


def test_top_hosts_put_unknown_reviews_first(spark):
    fact = spark.createDataFrame([(1, 1, 7), (2, 2, None)], "listing_id bigint, host_id bigint, number_of_reviews int")
    hosts = spark.createDataFrame([(1, "a", "t"), (2, "b", "f")], "host_id bigint, host_name string, host_is_superhost string")
    assert [r["host_id"] for r in marts.top_hosts(fact, hosts).collect()] == [2, 1]


HISTORY_SCHEMA = "k string, a string, u date, valid_from date, valid_to date, scd_id string"


def _analysis_rows(spark, rows):
    schema = "host_id bigint, listing_id bigint, listing_neighbourhood string, price decimal(10,2), booked_nights int"
    return spark.createDataFrame(rows, schema).select(
        "*", F.lit(True).alias("is_active"), (F.col("booked_nights") * F.col("price")).cast("decimal(12,2)").alias("est_revenue"),
    )


def test_host_concentration_categories(spark):
    rows = [(1, 10, "A", Decimal(1), 1), (1, 11, "A", Decimal(1), 1),
            (2, 20, "A", Decimal(1), 1), (2, 21, "B", Decimal(1), 1),
            (3, 30, None, Decimal(1), 1), (3, 31, None, Decimal(1), 1)]
    got = {r["category"]: (r["hosts"], r["pct"]) for r in analyses.host_concentration(_analysis_rows(spark, rows)).collect()}
    assert got == {"concentrated_one_lga": (1, Decimal("33.33")), "distributed_multi_lga": (1, Decimal("33.33"))}


def test_mortgage_coverage_threshold(spark):
    rows = [(1, 10, "Area", Decimal("800.00"), 30), (2, 20, "Area", Decimal("799.97"), 30), (3, 30, "Area", None, 30)]
    codes = spark.createDataFrame([(100, "Area")], "lga_code int, lga_name string")
    medians = spark.createDataFrame([(100, Decimal(2000))], "lga_code int, median_mortgage_repay_monthly decimal(10,0)")
    got = analyses.mortgage_coverage(_analysis_rows(spark, rows), codes, medians).collect()
    assert [(r["lga_code_2016"], r["hosts"], r["covers"], r["pct_cover"]) for r in got] == [("LGA00100", 3, 1, Decimal("33.33"))]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    assert check_unique(df, ["id"]).count() == 0
    assert check_not_null(df, ["id"]).count() == 1
    assert check_not_null(df.filter(F.col("id") == 1), ["id"]).count() == 0


def test_unreadable_text_fails_or_reads_as_null(spark):
    # Made-up lines with deliberately unreadable values.
    lines = raw(spark, [
        {"LISTING_ID": "12", "HOST_ID": "x7", "HOST_SINCE": "31/02/2015", "PRICE": "$1.2.3", "AVAILABILITY_30": "3.5"},
        {"id": "9", "host_id": "h", "price": "1.2.3", "last_scraped": "2020-13-45", "accommodates": "two"},
    ])
    with pytest.raises(Exception):
        silver.typed_listings(lines).collect()
    with pytest.raises(Exception):
        silver.staged_listings(lines).collect()
    typed = silver.typed_listings(lines, on_error="null").first()
    assert (typed["listing_id"], typed["host_id"], typed["host_since"], typed["price"], typed["availability_30"]) == (
        12, None, None, None, None)
    staged = silver.staged_listings(lines, on_error="null").filter(F.col("listing_id") == 9).first()
    assert (staged["host_id"], staged["price"], staged["accommodates"], staged["scraped_date"]) == (
        None, None, None, TS.date())


def test_best_listing_type_keeps_neighbourhoods_without_active_listings(spark):
    rows = [
        ("2021-01", "Idle", False, Decimal("90.00"), 1, "House", "Entire", 2, 9),
        ("2021-01", "Busy", True, Decimal("60.00"), 2, "Flat", "Private", 2, 7),
        ("2021-01", "Busy", True, Decimal("40.00"), 3, "House", "Entire", 4, 3),
        ("2021-01", None, False, Decimal("10.00"), 4, "Flat", "Private", 1, 1),
    ]
    schema = ("month_label string, listing_neighbourhood string, is_active boolean, est_revenue decimal(12,2), listing_id long, "
              "property_type string, room_type string, accommodates int, booked_nights int")
    got = analyses.best_listing_type(spark.createDataFrame(rows, schema)).collect()
    assert [(r["neighbourhood"], r["avg_rev_per_active"], r["property_type"], r["total_booked_nights_12m"]) for r in got] == [
        ("Idle", None, None, None), (None, None, None, None), ("Busy", 50.0, "Flat", 7)]


def test_host_concentration_counts_an_empty_category_as_zero(spark):
    rows = [(1, 10, "A", True), (1, 11, "A", True), (2, 20, "B", True)]
    df = spark.createDataFrame(rows, "host_id long, listing_id long, listing_neighbourhood string, is_active boolean")
    assert [tuple(r) for r in analyses.host_concentration(df).collect()] == [
        ("concentrated_one_lga", 1, Decimal("100.00")), ("distributed_multi_lga", 0, Decimal("0.00"))]
    assert [tuple(r)[1:] for r in analyses.host_concentration(df.filter("host_id = 2")).collect()] == [(None, None)] * 2


def test_correlation_is_null_when_all_ages_are_equal(spark):
    month = dt.date(2021, 1, 1)
    metrics = spark.createDataFrame([("A", month, Decimal("10.00"), 1), ("B", month, Decimal("30.00"), 1)],
                                    "lga_name string, month_year date, estimated_revenue decimal(12,2), active_listings long")
    same = spark.createDataFrame([("a", 40), ("b", 40)], "lga_name string, median_age int")
    assert tuple(analyses.age_revenue_correlation(metrics, same).first()) == (2, None)
    rising = spark.createDataFrame([("a", 30), ("b", 40)], "lga_name string, median_age int")
    assert analyses.age_revenue_correlation(metrics, rising).first()["correlation"] == pytest.approx(1.0)


def test_empty_table_reads_back_by_month(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, day date")
    written = write_by_month(empty, f"{tmp_path}/empty", "day")
    assert written.columns == ["id", "day"] and written.count() == 0


# Made-up geography and listing loads; a listing line is id, host, host name, scrape month, price.
def refresh_inputs(spark):
    def load(day, *listings):
        lines = [{"id": str(listing), "last_scraped": f"2021-0{month}-03", "host_id": str(host), "host_name": name,
                  "host_is_superhost": "t", "neighbourhood_cleansed": "Area", "neighbourhood": "Area", "property_type": "Flat",
                  "room_type": "Private", "price": price, "has_availability": "t", "availability_30": "10", "number_of_reviews": "0"}
                 for listing, host, name, month, price in listings]
        return raw(spark, lines, ts=dt.datetime(2021, day, 15))

    suburbs = spark.createDataFrame([("Area", "Area")], "suburb_name string, lga_name string")
    codes = spark.createDataFrame([("Area", "10000")], "lga_name string, lga_code string")
    return suburbs, codes, [
        load(1, (1, 7, "Ann", 1, "$50.00"), (2, 8, "Bo", 1, "$60.00")),
        load(2, (3, 7, "Anna", 2, "$50.00")),  # a second name of host 7 also changes January
        load(3, (3, 9, "Cy", 2, "$50.00")),  # the listing moves to another host, and the second name goes with it
        load(4, (3, 9, "Cy", 2, ""), (2, 8, "Bo", 1, "$60.00")),  # February's only price goes; the other line is as before
    ]


def assert_equals_rebuild(refresher, loads, suburbs, codes):
    lines = loads[0]
    for more in loads[1:]:
        lines = lines.unionByName(more)
    staged = silver.staged_listings(lines)
    fact = gold.listing_fact(staged, silver.host_lookup(staged), suburbs, codes)
    for got, want in ((refresher.fact_rows(), fact), (refresher.mart_rows(), marts.neighbourhood_mart(fact))):
        assert sorted(got.collect(), key=str) == sorted(want.select(*got.columns).collect(), key=str)
