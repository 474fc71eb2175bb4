"""Laws the operators keep, plan shapes, and the approximate and sampled queries."""

import math

import pytest
from pyspark.sql import functions as F

from harbourline import jobs
from harbourline.plans import  market, silver
from harbourline.sources.raw import RawTables
from tests.compare import data_dir, diff_multisets, spark_rows


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("sf0.001"))


def test_dedupe_ignores_partitioning_and_is_idempotent(spark, raw):
    once = silver.staged_listings(raw.listings)
    shuffled = silver.staged_listings(raw.listings.repartition(7, F.rand(seed=3)))
    assert diff_multisets(spark_rows(once), spark_rows(shuffled)) == ""
    lines = silver.staged_listing_lines(raw.listings)
    winners = silver.keep_winning_lines(lines)
    again = silver.keep_winning_lines(winners)
    assert diff_multisets(spark_rows(winners), spark_rows(again)) == ""


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["listing_fact", "neighbourhood_mart", "mortgage_coverage", "best_listing_type", "monthly_kpis"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_fact_broadcasts_geography(spark, raw):
    fact = jobs.build_fact(raw)
    fact.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in _plan(fact)


def _null_safe_full_join(exact, approx):
    """Join per (neighbourhood, month); the NULL neighbourhood is a group of its own."""
    a = approx.withColumnRenamed("listing_neighbourhood", "a_hood").withColumnRenamed("month", "a_month")
    cond = exact["listing_neighbourhood"].eqNullSafe(a["a_hood"]) & (exact["month"] == a["a_month"])
    return exact.join(a, cond, "full_outer")


def test_approximate_percentiles_are_close_in_rank(spark):
    analysis = jobs.build_analysis(RawTables(spark, data_dir("sf0.01")))
    approx = market.approx_area_median_price(analysis)
    prices = analysis.filter(F.col("is_active") & F.col("price").isNotNull()).select(
        "listing_neighbourhood", F.to_date("month_label", "yyyy-MM").alias("month"), "price"
    )
    groups = prices.groupBy("listing_neighbourhood", "month").agg(F.sort_array(F.collect_list("price")).alias("v"))
    joined = _null_safe_full_join(groups, approx).collect()
    for r in joined:
        n = len(r["v"])
        assert r["listings"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["approx_p50"]), (0.9, r["approx_p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(r["v"]) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tol


def test_approximate_distinct_counts_are_close(spark):
    staged = silver.staged_listings(RawTables(spark, data_dir("sf0.01")).listings)
    approx = market.approx_distinct_hosts(staged)
    exact = staged.groupBy("listing_neighbourhood", F.trunc("scraped_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("host_id").alias("h"), F.count_distinct("listing_id").alias("l")
    )
    for r in _null_safe_full_join(exact, approx).collect():
        assert r["rows"] == r["n"]
        for got, want in ((r["approx_hosts"], r["h"]), (r["approx_listings"], r["l"])):
            assert abs(got - want) <= (0.05 * want if want >= 100 else 5)


def test_preview_rows_come_from_raw_rows(spark, raw):
    preview = jobs.listing_preview(spark, data_dir("sf0.001"))
    rows = preview.collect()
    assert len(rows) == min(20, raw.listings.count())
    from harbourline.plans import audits

    everything = audits.listing_preview(raw.listings, n=10 ** 9)
    assert preview.exceptAll(everything).count() == 0


def test_quarantine_sets_aside_unreadable_values(spark):
    # Made-up extract and export lines with deliberately broken values.
    payloads = [
        {"LISTING_ID": "12x", "PRICE": "$1,2.345", "HOST_SINCE": "31/02/2015", "AVAILABILITY_30": "3"},
        {"id": "99999999999999999999", "price": "1.2.3", "last_scraped": "2020-13-01", "review_scores_rating": "1000"},
        {"LISTING_ID": "5", "PRICE": "", "HOST_SINCE": "2015-04-03", "REVIEW_SCORES_RATING": "99.5"},
    ]
    df = spark.createDataFrame([(p, "made-up.csv", None) for p in payloads], "payload map<string,string>, src_file string, ingested_at timestamp")
    from harbourline.plans import audits

    got = sorted((r["field"], r["raw_value"]) for r in audits.unparseable_value_quarantine(df).collect())
    assert got == [
        ("HOST_SINCE", "31/02/2015"), ("LISTING_ID", "12x"), ("PRICE", "$1,2.345"),
        ("id", "99999999999999999999"), ("last_scraped", "2020-13-01"), ("price", "1.2.3"),
        ("review_scores_rating", "1000"),
    ]


def test_dedupe_limits_each_group_before_the_shuffle(spark, raw):
    staged = silver.staged_listings(raw.listings)
    staged.write.format("noop").mode("overwrite").save()
    plan = _plan(staged)
    limits = [i for i, line in enumerate(plan.splitlines()) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(plan.splitlines()) if "Exchange hashpartitioning" in line]
    # The tree prints parents first: a limit below (after) the exchange runs on the map side.
    assert limits and exchanges and max(limits) > min(exchanges)
