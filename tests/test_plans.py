"""The physical plans have the shape the design relies on, and results do not
depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io

from raw_tables import data_dir
from helpers import assert_same_rows

from starmart import jobs
from starmart.plans.warehouse import Warehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_date_dimension_scans_orders_once(spark, sf001):
    plan = plan_text(jobs.dim_date(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_category_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(jobs.dim_products(spark, sf001))


def test_review_dedup_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.stg_reviews(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_core_plans_stay_in_the_jvm(spark, sf001):
    wh = Warehouse.from_parquet(spark, sf001)
    for df in (wh.fact_sales, wh.dim_products, wh.dim_date, jobs.monthly_sales(spark, sf001),
               jobs.seller_scorecard(spark, sf001), jobs.customer_rfm(spark, sf001)):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(Warehouse.from_parquet(spark, sf001).fact_sales)
    orders_scan = [line for line in plan.splitlines() if "ReadSchema" in line and
                   "order_purchase_timestamp" in line]
    assert orders_scan and all("order_approved_at" not in line for line in orders_scan)


def test_results_do_not_depend_on_partition_count(spark):
    path = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append([tuple(r) for name in ("monthly_sales", "customer_rfm", "seller_scorecard",
                                              "review_response_times")
                        for r in getattr(jobs, name)(spark, path).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1])
