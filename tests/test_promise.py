"""Promised delivery dates: what they cost, and that later events don't bear on them."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from raw_tables import RAW_TABLES, data_dir
from starmart.plans.promise import best_grouping, delivery_promises
from starmart.plans.warehouse import Warehouse, read_parquet_exports

ORIGIN = date(2018, 7, 1)


def _cost(promised, delivered):
    days = (delivered - promised).days
    return 9 * days if days > 0 else -days


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_promises_cost_less_than_estimates(spark, folder):
    wh = Warehouse.from_parquet(spark, data_dir(folder))
    promised = dict(map(tuple, delivery_promises(wh, ORIGIN).collect()))
    orders = [r for r in wh.stg_orders.collect() if r.purchased_at.date() >= ORIGIN]
    assert set(promised) == {r.order_id for r in orders}
    assert all(promised[r.order_id] >= r.purchased_at.date() for r in orders)
    done = [r for r in orders if r.delivered_to_customer_at]
    ours = sum(_cost(promised[r.order_id], r.delivered_to_customer_at.date()) for r in done)
    shops = sum(_cost(r.estimated_delivery_at.date(), r.delivered_to_customer_at.date()) for r in done)
    assert ours <= 0.9 * shops


def test_later_events_change_no_promise(spark, sf001):
    raw = read_parquet_exports(spark, sf001, RAW_TABLES)
    before = delivery_promises(Warehouse(raw), ORIGIN).collect()
    steps = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    changed = raw["shop_orders"].withColumns(
        {c: F.when(F.col(c) < "2018-07-01", F.col(c)) for c in steps} | {"order_status": F.lit("shipped")})
    after = delivery_promises(Warehouse(raw | {"shop_orders": changed}), ORIGIN).collect()
    assert sorted(before) == sorted(after)


def test_without_past_deliveries_the_estimate_is_promised(spark, sf001):
    raw = read_parquet_exports(spark, sf001, RAW_TABLES)
    new = raw["shop_orders"].where("order_purchase_timestamp >= '2018-07-01'")
    wh = Warehouse(raw | {"shop_orders": new})
    want = {r.order_id: max(r.estimated_delivery_at, r.purchased_at).date() for r in wh.stg_orders.collect()}
    assert dict(map(tuple, delivery_promises(wh, ORIGIN).collect())) == want


@pytest.mark.parametrize("days, grouping", [
    (lambda to, sender: 12, ()),
    (lambda to, sender: 30 if to == "AM" else 5, ("customer_state",)),
    (lambda to, sender: 5 if to == sender else 30, ("customer_state", "seller_state"))])
def test_orders_are_grouped_by_what_delivery_depends_on(spark, days, grouping):
    """Made-up orders, one a day for each route."""
    rows = [(to, sender, day, day + timedelta(days=days(to, sender)))
            for day in (date(2017, 6, 1) + timedelta(days=k) for k in range(360))
            for to in ("AM", "SP") for sender in ("AM", "SP")]
    past = spark.createDataFrame(rows, "customer_state string, seller_state string, bought date, delivered date")
    assert best_grouping(past.withColumn("estimated", F.lit(None).cast("date")), ORIGIN) == grouping
