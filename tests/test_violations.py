"""Checks and times on a few rows whose right results are plain to see."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.columns import wall_clock, wall_clock_sql
from starmart.operators.checks import total_amount_mismatches
from starmart.plans.suite import Check, failed_check_rows


@pytest.mark.parametrize("text", ["2018", "2018-01-02", "2018-01-02 03:04:05+05:00", "2018-01-02 03:04:05\n",
                                  "2018-02-30 00:00:00", ""])
def test_other_forms_of_time_fail(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    for read in (wall_clock("t"), F.expr(wall_clock_sql("t"))):
        with pytest.raises(Exception, match="not a wall-clock time"):
            df.select(read).collect()


def test_times_and_null_are_read(spark):
    df = spark.createDataFrame([("2018-01-02 03:04:05",), (None,)], "t string")
    for read in (wall_clock("t"), F.expr(wall_clock_sql("t"))):
        assert [str(r[0]) for r in df.select(read).collect()] == ["2018-01-02 03:04:05", "None"]


def test_total_that_differs_is_found(spark):
    rows = [("a-1", "a", 1, Decimal("10.00"), Decimal("2.50"), Decimal("12.50")),
            ("b-1", "b", 1, Decimal("10.00"), Decimal("2.50"), Decimal("12.51")),
            ("c-1", "c", 1, Decimal("10.00"), None, None)]
    fact = spark.createDataFrame(rows, "sales_key string, order_id string, order_item_id long, "
                                       "price decimal(18,2), freight_value decimal(18,2), total_amount decimal(19,2)")
    assert [(r.sales_key, r.expected_total) for r in total_amount_mismatches(fact).collect()] == [
        ("b-1", Decimal("12.50"))]


def test_failed_rows_name_check_and_key(spark):
    orders = spark.createDataFrame([("a", "c1", "shipped"), ("a", None, "lost, maybe"), ("b", "c2", "shipped")],
                                   "order_id string, customer_id string, order_status string")
    items = spark.createDataFrame([("a", 1, None), ("a", 1, None), (None, 7, 2.0), ("b", None, 1.0)],
                                  "order_id string, order_item_id bigint, price double")
    suite = [Check("stg_orders", "unique", "order_id"), Check("stg_orders", "not_null", "customer_id"),
             Check("stg_orders", "not_null", "order_id"),
             Check("stg_orders", "accepted_values", "order_status", values=("shipped",)),
             Check("stg_order_items", "unique_combination", "order_id,order_item_id"),
             Check("stg_order_items", "not_null", "price"), Check("stg_order_items", "not_null", "order_id"),
             Check("stg_order_items", "not_null", "order_item_id")]
    found = failed_check_rows(spark, {"stg_orders": orders, "stg_order_items": items}, suite)
    assert sorted((r.test, r.column_name, r.row_key) for r in found.collect()) == [
        ("accepted_values", "order_status", "lost, maybe"), ("not_null", "customer_id", "a"),
        ("not_null", "order_id", ",7"), ("not_null", "order_item_id", "b,"),
        ("not_null", "price", "a,1"), ("not_null", "price", "a,1"),
        ("unique", "order_id", "a"), ("unique_combination", "order_id,order_item_id", "a,1")]


def test_every_failure_of_the_report_has_its_row(spark, sf0001):
    failures = {tuple(r)[:3]: r.failures for r in jobs.check_suite(spark, sf0001).where("failures > 0").collect()}
    rows = jobs.failed_check_rows(spark, sf0001).groupBy("model", "test", "column_name").count().collect()
    assert {tuple(r)[:3]: r["count"] for r in rows} == failures and failures
