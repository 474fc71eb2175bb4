"""Stored monthly summaries answer for several months what the listings themselves would."""

from datetime import date
from decimal import Decimal

from harbourline.plans.summaries import MonthSummaries

SCHEMA = "scraped_date date, listing_neighbourhood string, price decimal(10,2), host_id bigint"
JANUARY = [(date(2021, 1, 5), "North", Decimal(10), 1), (date(2021, 1, 9), "North", Decimal(10), 40_000), (date(2021, 1, 9), None, Decimal(70), 5)]
FEBRUARY = [(date(2021, 2, 5), "North", Decimal(30), 1), (date(2021, 2, 6), "North", None, None), (date(2021, 2, 7), "South", Decimal(50), 0)]
MAY = [(date(2021, 5, 1), "North", None, -1)]


def trailing(stored, months=3):
    return {(r[0], r[1], r[2].month): tuple(r[3:]) for r in stored.trailing(months).collect()}


def test_spans_of_months_are_exact(spark, tmp_path):
    stored = MonthSummaries(spark, str(tmp_path))
    stored.refresh(spark.createDataFrame(JANUARY + FEBRUARY + MAY, SCHEMA))
    assert trailing(stored) == {
        ("area", "North", 1): (2, 10.0, 2), ("area", None, 1): (1, 70.0, 1), ("market", None, 1): (3, 10.0, 3),
        ("area", "North", 2): (4, 10.0, 2), ("area", "South", 2): (1, 50.0, 1), ("market", None, 2): (6, 30.0, 4),
        ("area", "North", 5): (1, None, 1), ("market", None, 5): (1, None, 1),
    }
    assert trailing(stored, 1)["area", "North", 2] == (2, 30.0, 1)


def test_refreshed_months_equal_a_rebuild(spark, tmp_path):
    stored, rebuilt = MonthSummaries(spark, str(tmp_path / "a")), MonthSummaries(spark, str(tmp_path / "b"))
    stored.refresh(spark.createDataFrame(JANUARY + FEBRUARY + MAY, SCHEMA))
    now = spark.createDataFrame(JANUARY + FEBRUARY[1:], SCHEMA)
    stored.refresh(now, {date(2021, 2, 1), date(2021, 5, 1)})
    rebuilt.refresh(now)
    assert trailing(stored) == trailing(rebuilt)


def test_no_listings(spark, tmp_path):
    stored = MonthSummaries(spark, str(tmp_path))
    stored.refresh(spark.createDataFrame([], SCHEMA))
    assert trailing(stored) == {}


def test_hosts_with_distant_ids_share_a_bitmap(spark, tmp_path):
    stored = MonthSummaries(spark, str(tmp_path))
    hosts = [(date(2021, 1, 5), "North", Decimal(10), k * 10**9) for k in range(50)]
    stored.refresh(spark.createDataFrame(hosts, SCHEMA).coalesce(1))
    assert stored.hosts.read().count() <= spark.sparkContext.defaultParallelism
    stored.refresh(spark.createDataFrame([(date(2021, 2, 5), "North", Decimal(10), k * 10**9) for k in range(40, 60)], SCHEMA))
    assert trailing(stored)["market", None, 2] == (70, 10.0, 60)
