"""Monthly KPIs folded batch by batch equal those computed in one pass."""

import datetime as dt

from harbourline.plans import gold, silver
from harbourline.sources.raw import RAW_SCHEMA
from harbourline.streaming.kpis import KPI_COLUMNS, MonthlyKpiState


def test_late_and_repeated_batches(spark, tmp_path):
    def batch(*lines):  # made-up listing lines: month, host, superhost, price
        return spark.createDataFrame([
            ({"LISTING_ID": "1", "HOST_ID": host, "HOST_IS_SUPERHOST": flag, "PRICE": price, "HAS_AVAILABILITY": "t", "AVAILABILITY_30": "10"},
             "made-up.csv", dt.datetime(2021, month, 3, 9)) for month, host, flag, price in lines], RAW_SCHEMA)

    first = batch((1, "7", "f", "$50"), (1, "8", "f", "$70"), (2, "7", "f", "$60"))
    late = batch((1, "7", "t", "$90"), (1, None, "f", None))
    state = MonthlyKpiState(spark, str(tmp_path))
    assert [m.month for m in state.apply(first, 0)] == [1, 2]
    assert [m.month for m in state.apply(late, 1)] == [1, 2]  # February's change against January moves
    assert MonthlyKpiState(spark, str(tmp_path)).apply(late, 1) == []
    whole = gold.monthly_kpis(silver.typed_listings(first.unionByName(late)))
    assert state.read_kpis().collect() == whole.select(*KPI_COLUMNS).orderBy("month").collect()
