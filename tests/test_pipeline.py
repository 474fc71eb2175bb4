"""The full refresh builds and publishes every layer."""

from harbourline.pipeline import full_refresh
from tests.compare import data_dir


def test_full_refresh_publishes_every_layer(spark):
    report = {r["name"]: r for r in full_refresh(spark, data_dir("sf0.001")).collect()}
    assert {r["layer"] for r in report.values()} == {"silver", "gold", "mart", "history", "analysis", "monitoring", "audit"}
    for name in ["staged_listings", "listing_fact", "monthly_kpis", "neighbourhood_mart", "host_history",
                 "mortgage_coverage", "area_occupancy_monthly", "warehouse_data_tests"]:
        assert report[name]["rows"] > 0, name
    assert report["listing_fact"]["kind"] == "table" and report["neighbourhood_mart"]["kind"] == "view"
    assert spark.table("neighbourhood_mart").count() == report["neighbourhood_mart"]["rows"]
