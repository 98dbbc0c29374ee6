"""Approximate reports against exact brute-force answers, within their stated errors."""

from __future__ import annotations

import math

import pytest
from raw_tables import data_dir
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.reports import order_delivery_times, person_orders
from starmart.plans.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_monthly_buyers_within_error(spark, folder):
    path = data_dir(folder)
    wh = Warehouse.from_parquet(spark, path)
    exact = {r.month: r.n for r in person_orders(wh.stg_orders, wh.dim_customers)
             .where(F.col("purchased_at").isNotNull())
             .groupBy(F.trunc(F.to_date("purchased_at"), "month").alias("month"))
             .agg(F.countDistinct("customer_unique_id").alias("n")).collect()}
    est = {r.month: r.n_persons_est for r in jobs.approx_monthly_buyers(spark, path).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert abs(est[month] - n) <= 1, month
        else:
            assert abs(est[month] - n) <= 0.05 * n, month


def test_delivery_quantiles_within_rank_error(spark):
    path = data_dir("sf0.1")
    wh = Warehouse.from_parquet(spark, path)
    rows = (order_delivery_times(wh.stg_orders)
            .join(wh.stg_orders.select("order_id", "customer_id"), "order_id")
            .join(wh.dim_customers.where(F.col("customer_state").isNotNull())
                  .select("customer_id", "customer_state"), "customer_id")
            .select("customer_state", "delivery_days").collect())
    values: dict[str, list[float]] = {}
    for r in rows:
        values.setdefault(r.customer_state, []).append(r.delivery_days)
    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, path).collect()}
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state].n_orders == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[state], name)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (state, name)
