"""The generic operators on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from harbourline.operators import ordering as O
from harbourline.operators import relational as R
from harbourline.operators.sets import category_shares, row_count_audit, union_labelled
from harbourline.sources.ingest import ingest_manifest
from harbourline.sources.storage import new_run_dir


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up area-month rows.
    rows = [("A", dt.date(2021, 1, 1), 100, 2), ("A", dt.date(2021, 2, 1), 0, 0),
            ("B", dt.date(2021, 1, 1), 30, 3), ("B", dt.date(2021, 2, 1), 90, 1)]
    return spark.createDataFrame(rows, "area string, month date, revenue int, actives int")


def test_ordering(sales):
    order = [("revenue", "desc", "last"), ("area", "asc", "last")]
    assert [r["revenue"] for r in O.top_k(sales, order, 2).collect()] == [100, 90]


def test_crosswalk(spark, sales):
    codes = spark.createDataFrame([(10050, "A")], "lga_code int, lga_name string")
    census = spark.createDataFrame([(10050, 7)], "lga_code int, v int")
    got = R.crosswalk_join(sales, "area", codes, census, ["v"]).filter(F.col("month") == dt.date(2021, 1, 1))
    rows = {r["area"]: (r["lga_code_2016"], r["v"]) for r in got.collect()}
    assert rows == {"A": ("LGA10050", 7), "B": (None, None)}


def test_sets(spark, sales):
    both = union_labelled({"x": sales, "y": sales}, "src")
    assert both.count() == 8
    counts = {r["table_name"]: r["row_count"] for r in row_count_audit({"s": sales, "e": sales.limit(0)}).collect()}
    assert counts == {"s": 4, "e": 0}
    tally = spark.createDataFrame([(1, 2, 3)], "a long, b long, total long")
    shares = {r["category"]: r["pct"] for r in category_shares(tally, ["a", "b"], "total").collect()}
    assert shares == {"a": Decimal("33.33"), "b": Decimal("66.67")}


def test_ingest_manifest_loads_each_file_once(spark):
    root = new_run_dir(spark, "test_manifest")
    import os

    os.makedirs(f"{root}/landing/raw/mapping", exist_ok=True)
    # Made-up code mapping file.
    with open(f"{root}/landing/raw/mapping/lga_codes.csv", "w") as fh:
        fh.write("LGA_CODE,LGA_NAME\n10050,Alpha\n")
    tables = ingest_manifest(spark, f"{root}/landing", {"raw/mapping/lga_codes.csv": "lga_code_records",
                                                        "raw/mapping/missing.csv": "suburb_records"},
                             f"{root}/raw", dt.datetime(2021, 5, 3, 9, 0))
    assert tables.filter(F.col("table_name") == "lga_code_records").count() == 1
    assert tables.filter(F.col("table_name") == "suburb_records").count() == 0


def test_relational_steps(spark, sales):
    assert R.trailing_months(sales, "month", 1, "2021-02-15", anchor="month").count() == 4
    assert R.trailing_months(sales, "month", 1, "2021-02-15", anchor="day").count() == 2
    # Made-up payload rows.
    raw = spark.createDataFrame([({"K": " a ", "N": "1"},), ({"K": "", "N": None},)], "payload map<string,string>")
    typed = raw.select(R.payload_value("K").alias("k"), R.payload_value("N").cast("int").alias("n"))
    assert R.require_fields(typed, ["k"], non_blank=True).count() == 1
    assert R.distinct_lookup(typed.union(typed), ["k", "n"], required=["n"]).count() == 1
