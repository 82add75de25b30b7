"""The demand forecast: its error on known weeks, and that it doesn't look ahead."""

import datetime as dt
from collections import defaultdict

import pytest

from ordermart import jobs
from ordermart.plans import forecast

SCHEMA = "order_purchase_date date, product_category_name_english string"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_better_than_the_last_known_week(spark, data_root, folder):
    rows = jobs.category_demand_forecast(spark, f"{data_root}/{folder}").collect()
    sold = jobs.fct_order_items(spark, f"{data_root}/{folder}").where("order_purchase_date IS NOT NULL").groupBy(
        "product_category_name_english", "order_purchase_date").count().collect()
    last = max(r.order_purchase_date for r in sold)
    weeks = defaultdict(int)
    for r in sold:
        weeks[r[0], last - dt.timedelta(days=(last - r[1]).days // 7 * 7 + 6)] += r["count"]
    starts = [last - dt.timedelta(days=7 * k + 6) for k in range(7, -9, -1)]
    assert sorted({r.week_start for r in rows}) == starts and len(rows) == 16 * len({r[0] for r in sold})
    known = [r for r in rows if r.week_start <= last]
    assert all(r.actual_items == weeks[r[0], r.week_start] for r in known)
    assert all((r.actual_items is None) == (r.week_start > last) and r.predicted_items >= 0 for r in rows)
    naive = sum((r.actual_items - weeks[r[0], starts[0] - dt.timedelta(days=7)]) ** 2 for r in known)
    assert sum((r.actual_items - r.predicted_items) ** 2 for r in known) <= 0.9 * naive


def test_known_weeks_are_forecast_from_earlier_rows(spark):
    days = [dt.date(2023, 12, 31) - dt.timedelta(days=k) for k in range(800)]
    earlier = [(d, c) for d in days[56:] for c in ("a", "a", None)]
    late = [(d, "a") for d in days[:56] for _ in range(50)]

    def known(rows):
        out = forecast.category_demand_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
        return {(r[0], r.week_start): r.predicted_items for r in out if r.actual_items is not None}

    few = known(earlier + [(days[0], "a"), (None, "a")])
    assert few == pytest.approx(known(earlier + late))  # sums in another order
    assert few["a", dt.date(2023, 12, 25)] == pytest.approx(14, rel=0.01)
    assert few[None, dt.date(2023, 12, 25)] == pytest.approx(7, rel=0.01)
    assert known([]) == {} and len(known([(days[0], "a")])) == 8
