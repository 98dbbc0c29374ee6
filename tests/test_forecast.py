"""The demand forecast against repeating the last week, and against changed later sales."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from raw_tables import data_dir
from starmart.plans.forecast import category_demand, weekly_units
from starmart.plans.warehouse import Warehouse, read_parquet_exports

ORIGIN = date(2018, 7, 30)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_squared_error_is_well_below_that_of_the_last_week(spark, folder):
    wh = Warehouse.from_parquet(spark, data_dir(folder))
    forecast = {(r[0], r[1]): r[2] for r in category_demand(wh, ORIGIN).collect()}
    sold = {}
    rows = (wh.fact_sales.join(wh.dim_products, "product_id")
            .select("category_name_english", F.trunc("purchased_date", "week").alias("week"), "purchased_date").collect())
    before = {r.category_name_english for r in rows if r.purchased_date < ORIGIN}
    for r in rows:
        sold[r.category_name_english, r.week] = sold.get((r.category_name_english, r.week), 0) + 1
    weeks = [ORIGIN + timedelta(weeks=k) for k in range(8)]
    assert set(forecast) == {(c, w) for c in before for w in weeks}
    assert all(0 <= v < float("inf") for v in forecast.values())
    error = sum((v - sold.get(k, 0)) ** 2 for k, v in forecast.items())
    naive = sum((sold.get((c, ORIGIN - timedelta(weeks=1)), 0) - sold.get((c, w), 0)) ** 2 for c, w in forecast)
    assert error <= 0.9 * naive


def test_later_sales_change_nothing(spark, sf0001):
    raw = read_parquet_exports(spark, sf0001)
    late = F.col("order_purchase_timestamp") >= str(ORIGIN)
    cut = raw | {"shop_orders": raw["shop_orders"].where(~late)}
    assert (sorted(map(tuple, category_demand(Warehouse(raw), ORIGIN).collect()))
            == sorted(map(tuple, category_demand(Warehouse(cut), ORIGIN).collect())))


def test_weeks_without_sales_count_as_zero(spark, sf0001):
    weeks = weekly_units(Warehouse.from_parquet(spark, sf0001), ORIGIN)
    per_category = weeks.groupBy("category_name_english").agg(F.count("*").alias("n"), F.min("age"), F.max("age")).collect()
    assert len({tuple(r)[1:] for r in per_category}) == 1 and per_category[0][2] == 1
