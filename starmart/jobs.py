"""Runnable jobs: each takes a SparkSession and the folder of raw exports.

The folder holds one Parquet file per raw table (``<table>.parquet``).  Every
job returns a lazy DataFrame; jobs whose purpose is to publish something
(a mart table, a view) do so and return the published object read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import checks as C
from starmart.plans import models, quarantine
from starmart.plans import refresh as refresh_plan
from starmart.plans import reports
from starmart.plans.forecast import category_demand
from starmart.plans.profile import profile_tables
from starmart.plans.promise import delivery_promises
from starmart.plans.suite import ORDER_STATUSES, run_checks
from starmart.plans.suite import failed_check_rows as suite_failed_rows
from starmart.plans.warehouse import MART_MODELS, STAGING_MODELS, Warehouse
from starmart.session import ensure_checkpoint_dir
from starmart.sources.publish import attach_table, publish_table
from starmart.sources.schemas import RAW_TABLES

ANALYTICS_DB = "analytics"
STAGING_DB = "staging"
RAW_DB = "raw"


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_parquet(spark, folder)


# Staging models.
def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with the zip column renamed."""
    return _wh(spark, folder).stg_customers


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the five text times as zone-less timestamps."""
    return _wh(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items with the shipping limit as a timestamp and two-place money."""
    return _wh(spark, folder).stg_order_items


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, a plain projection."""
    return _wh(spark, folder).stg_payments


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, one row per review_id (the latest creation date wins)."""
    return _wh(spark, folder).stg_reviews


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with clean column names."""
    return _wh(spark, folder).stg_products


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with the zip column renamed."""
    return _wh(spark, folder).stg_sellers


def stg_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Zip geolocation points with short names."""
    return _wh(spark, folder).stg_geolocation


def stg_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """The category lookup with clean names."""
    return _wh(spark, folder).stg_category_translation


# Marts.
def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension."""
    return _wh(spark, folder).dim_customers


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension."""
    return _wh(spark, folder).dim_sellers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with English category names."""
    return _wh(spark, folder).dim_products


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of the dates orders use."""
    return _wh(spark, folder).dim_date


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact, publish it as ``analytics.fact_sales``, read it back."""
    table = publish_table(_wh(spark, folder).fact_sales, "fact_sales", ANALYTICS_DB)
    return spark.table(table)


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """One location per zip prefix."""
    return _wh(spark, folder).dim_geography


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fact."""
    return _wh(spark, folder).fact_payments


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Dense calendar from the first to the last order date."""
    return _wh(spark, folder).date_spine


# Data-quality checks.
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Order items whose freight value is missing."""
    return C.not_null(_wh(spark, folder).stg_order_items, "freight_value")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """review_id values that occur on more than one raw review row."""
    return C.unique(_wh(spark, folder).raw("order_reviews"), "review_id")


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """(order_id, order_item_id) pairs that occur more than once."""
    return C.unique_combination(_wh(spark, folder).stg_order_items, ["order_id", "order_item_id"])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order statuses outside the known list."""
    return C.accepted_values(_wh(spark, folder).stg_orders, "order_status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Order items whose order is missing."""
    wh = _wh(spark, folder)
    return C.relationships(wh.stg_order_items, "order_id", wh.stg_orders, "order_id")


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose length is not positive."""
    return C.expression_is_true(_wh(spark, folder).stg_products, "length_cm > 0")


def check_approved_after_purchased(spark: SparkSession, folder: str) -> DataFrame:
    """Orders approved before they were purchased."""
    return C.approved_after_purchased(_wh(spark, folder).stg_orders)


def suite_models(wh: Warehouse) -> dict[str, DataFrame]:
    """The staging models and marts the check suite reads."""
    return {name: wh.model(name) for name in STAGING_MODELS + MART_MODELS}


def _built_once(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The suite's models; those that join or de-duplicate are built once for all checks."""
    models = suite_models(_wh(spark, folder))
    ensure_checkpoint_dir(spark)
    return models | {name: models[name].checkpoint() for name in ("fact_sales", "dim_date")}


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 74-check report over the models built from the raw exports."""
    return run_checks(spark, _built_once(spark, folder))


def failed_check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row or value that fails a check of the suite, with the check and the row's key."""
    return suite_failed_rows(spark, _built_once(spark, folder))


# Reports.

def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, items, merchandise value, freight and total."""
    return reports.monthly_sales(_wh(spark, folder))

def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders and money per English product category."""
    return reports.category_sales(_wh(spark, folder))

def seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-seller sales summary with state and first and last sale date."""
    return reports.seller_sales(_wh(spark, folder))

def top_sellers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten sellers by merchandise revenue within each seller state."""
    return reports.top_sellers_by_state(_wh(spark, folder))

def customer_state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers and money per customer state."""
    return reports.customer_state_sales(_wh(spark, folder))

def category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories bought together, by number of orders."""
    return reports.category_pairs(_wh(spark, folder))

def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals rolled up from month to quarter to year to all."""
    return reports.sales_rollup(_wh(spark, folder))

def daily_revenue_running(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals with running and trailing seven-day totals."""
    return reports.daily_revenue_running(_wh(spark, folder))

def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by units sold within each category."""
    return reports.top_products_by_category(_wh(spark, folder))

def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Seller revenue per month against the previous month."""
    return reports.seller_monthly_revenue(_wh(spark, folder))

def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with two or more orders."""
    return reports.repeat_customers(_wh(spark, folder))

def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention cohorts of persons."""
    return reports.customer_cohorts(_wh(spark, folder))

def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per person."""
    return reports.customer_rfm(_wh(spark, folder))

def city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer city with spelling variants merged."""
    return reports.city_sales(_wh(spark, folder))

def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivered orders, late share and delivery time."""
    return reports.delivery_performance(_wh(spark, folder))

def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per status: orders reaching approval, carrier, delivery, with items."""
    return reports.order_status_funnel(_wh(spark, folder))

def seller_shipping_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: items handed to the carrier after their shipping limit."""
    return reports.seller_shipping_sla(_wh(spark, folder))

def order_approval_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Approval delay per purchase month and main payment type."""
    return reports.order_approval_delays(_wh(spark, folder))

def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per month with median and maximum hours to answer."""
    return reports.review_response_times(_wh(spark, folder))

def review_scores_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average review score per English category."""
    return reports.review_scores_by_category(_wh(spark, folder))

def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Seller sales, review scores and late-delivery share."""
    return reports.seller_scorecard(_wh(spark, folder))

def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per method: count, orders, value, installments."""
    return reports.payment_mix(_wh(spark, folder))

def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments and item totals disagree."""
    return reports.order_payment_reconciliation(_wh(spark, folder))

def freight_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Freight per seller-state to customer-state route."""
    return reports.freight_by_route(_wh(spark, folder))

def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Seller-to-customer distance for every item sold."""
    return reports.seller_customer_distance(_wh(spark, folder))

def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per purchase month."""
    return reports.approx_monthly_buyers(_wh(spark, folder))

def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery-day percentiles per customer state."""
    return reports.approx_delivery_quantiles(_wh(spark, folder))

def seller_handover_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: median, 90th percentile and maximum hours to carrier handover."""
    return reports.seller_handover_times(_wh(spark, folder))


def geolocation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation points more than 100 km from their zip prefix's median point."""
    return reports.geolocation_outliers(_wh(spark, folder))


def approx_heavy_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers holding at least 1% of all item rows."""
    return reports.heavy_sellers(_wh(spark, folder))


def order_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered order: delivery days, days against the estimate, lateness."""
    return reports.order_delivery_times(_wh(spark, folder).stg_orders)


def open_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Undelivered and overdue orders at the end of each day."""
    return reports.open_orders_daily(_wh(spark, folder))


def review_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words of reviews with the scores that go with them."""
    return reports.review_words(_wh(spark, folder))


# Publishing.
def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild ``analytics.dim_sellers`` in full and read it back."""
    table = publish_table(_wh(spark, folder).dim_sellers, "dim_sellers", ANALYTICS_DB)
    return spark.table(table)


def register_raw_tables(spark: SparkSession, folder: str, database: str = RAW_DB) -> None:
    """Register the nine raw Parquet exports of ``folder`` as the raw tables.

    The files are attached in place (external tables), not copied.
    """
    for table in RAW_TABLES:
        attach_table(spark, f"{folder.rstrip('/')}/{table}.parquet", table, database)


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables, publish the staging views and the mart tables."""
    register_raw_tables(spark, folder, RAW_DB)
    return refresh_plan.build_models(spark, RAW_DB, STAGING_DB, ANALYTICS_DB)


def quarantine_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the sound rows of the raw tables; report kept rows and rows set aside."""
    register_raw_tables(spark, folder, RAW_DB)
    return quarantine.quarantine_refresh(spark, RAW_DB)


def profile_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, distinct values, most frequent value and range of every raw column."""
    wh = _wh(spark, folder)
    return profile_tables(spark, {table: wh.raw(table) for table in RAW_TABLES})


def seller_buyer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected trading communities of persons and sellers."""
    return reports.seller_buyer_components(_wh(spark, folder))


# Predictive scores.
def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each delivered order arrives after its estimate."""
    return models.late_delivery_scores(_wh(spark, folder))


def low_review_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each reviewed order gets a score of 1 or 2."""
    return models.low_review_scores(_wh(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str, origin: date = date(2018, 7, 30)) -> DataFrame:
    """Units that each category will sell in each of the eight weeks from ``origin`` on."""
    return category_demand(_wh(spark, folder), origin)


def delivery_promise(spark: SparkSession, folder: str, origin: date = date(2018, 7, 1)) -> DataFrame:
    """The delivery date to promise for every order bought on or after ``origin``."""
    return delivery_promises(_wh(spark, folder), origin)
