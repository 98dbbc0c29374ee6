"""Edge cases of the staging models and marts, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from raw_tables import data_dir
from helpers import assert_same_rows

from starmart.plans import marts, staging
from starmart.plans.reports import order_delivery_times
from starmart.plans.warehouse import Warehouse
from starmart.sources.schemas import RAW_SCHEMAS


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def _order(order_id, purchase="2018-01-07 10:00:00", delivered=None, estimate="2018-01-20 00:00:00",
           status="delivered", approved=None):
    return (order_id, "c1", status, purchase, approved, None, delivered, estimate)


def test_money_rounds_halves_away_from_zero(spark):
    items = _raw(spark, "order_items", [
        ("o1", 1, "p", "s", "2018-01-01 00:00:00", 1.005, 2.675),
        ("o1", 2, "p", "s", "2018-01-01 00:00:00", -0.125, None)])
    got = [(r.price, r.freight_value) for r in staging.stg_order_items(items).orderBy("order_item_id").collect()]
    assert got == [(Decimal("1.01"), Decimal("2.68")), (Decimal("-0.13"), None)]


def test_money_overflow_fails(spark):
    items = _raw(spark, "order_items", [("o1", 1, "p", "s", "2018-01-01 00:00:00", 1e16, 1.0)])
    with pytest.raises(Exception):
        staging.stg_order_items(items).collect()


def test_bad_time_text_fails(spark):
    orders = _raw(spark, "shop_orders", [_order("o1", purchase="junk")])
    with pytest.raises(Exception):
        staging.stg_orders(orders).collect()


def test_wall_clock_times_ignore_session_zone(spark):
    # 2017-10-15 00:30 does not exist in Sao Paulo local time (clock moved forward).
    orders = _raw(spark, "shop_orders", [_order("o1", purchase="2017-10-15 00:30:00",
                                                delivered="2017-10-16 00:30:00")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = order_delivery_times(staging.stg_orders(orders)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.purchased_at == dt.datetime(2017, 10, 15, 0, 30)
    assert row.delivery_days == 1.0


def test_results_do_not_depend_on_session_zone(spark):
    path = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        wh = Warehouse.from_parquet(spark, path)
        results.append([tuple(r) for r in order_delivery_times(wh.stg_orders).collect()]
                       + [tuple(r) for r in wh.dim_date.collect()])
    spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(results[0], results[1])


def test_latest_review_wins_and_undated_counts_as_latest(spark):
    reviews = _raw(spark, "order_reviews", [
        ("r1", "o1", 5, None, "old", "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        ("r1", "o2", 1, None, "new", "2018-02-01 00:00:00", "2018-02-02 00:00:00"),
        ("r2", "o3", 4, None, "dated", "2018-03-01 00:00:00", "2018-03-02 00:00:00"),
        ("r2", "o4", 2, None, "undated", None, "2018-03-05 00:00:00"),
        (None, "o5", 3, None, "a", "2018-01-01 00:00:00", "2018-01-01 10:00:00"),
        (None, "o6", 3, None, "b", "2018-01-01 00:00:00", "2018-01-01 10:00:00")])
    got = {r.review_id: r.comment_message for r in staging.stg_reviews(reviews).collect()}
    assert got["r1"] == "new" and got["r2"] == "undated"
    assert len(got) == 3 and None in got


def test_category_fallbacks(spark):
    products = staging.stg_products(_raw(spark, "products", [
        ("p1", "toys", *[1.0] * 7), ("p2", "blank", *[1.0] * 7), ("p3", "nolookup ", *[1.0] * 7),
        ("p4", None, *[1.0] * 7), ("p5", "  ", *[1.0] * 7), ("p6", " x", *[1.0] * 7)]))
    lookup = staging.stg_category_translation(_raw(spark, "category_translation", [
        ("toys", " toys "), ("blank", "   "), ("x", "ex")]))
    got = {r.product_id: (r.category_name, r.category_name_english)
           for r in marts.dim_products(products, lookup).collect()}
    assert got == {"p1": ("toys", "toys"), "p2": ("blank", "blank"),
                   "p3": ("nolookup ", "nolookup"), "p4": (None, "Uncategorized"),
                   "p5": ("  ", "Uncategorized"), "p6": (" x", "x")}


def test_date_dimension_example_and_roles(spark):
    orders = staging.stg_orders(_raw(spark, "shop_orders", [
        _order("o1", purchase="2018-01-07 10:00:00", estimate="2018-01-20 00:00:00",
               approved="2018-01-08 09:00:00")]))
    rows = {r.date_day: r for r in marts.dim_date(orders).collect()}
    assert set(rows) == {dt.date(2018, 1, 7), dt.date(2018, 1, 20)}
    sunday = rows[dt.date(2018, 1, 7)]
    assert (sunday.day_of_week, sunday.quarter, sunday.is_weekend) == (0, 1, True)
    assert (sunday.day_name, sunday.month_name) == ("Sunday   ", "January  ")


def test_fact_keeps_canceled_and_propagates_nulls(spark):
    orders = staging.stg_orders(_raw(spark, "shop_orders", [
        _order("o1", status="canceled"), _order("o2")]))
    items = staging.stg_order_items(_raw(spark, "order_items", [
        ("o1", 1, "p", "s", "2018-01-01 00:00:00", 10.0, None),
        ("o2", None, "p", "s", "2018-01-01 00:00:00", 10.0, 1.0),
        ("o9", 1, "p", "s", "2018-01-01 00:00:00", 10.0, 1.0)]))
    got = {r.order_id: r for r in marts.fact_sales(items, orders).collect()}
    assert set(got) == {"o1", "o2"}
    assert got["o1"].order_status == "canceled" and got["o1"].total_amount is None
    assert got["o1"].sales_key == "o1-1" and got["o2"].sales_key is None


def test_unpadded_names(spark):
    orders = staging.stg_orders(_raw(spark, "shop_orders", [_order("o1")]))
    row = marts.dim_date(orders, pad_names=False).where("date_day = '2018-01-07'").first()
    assert (row.day_name, row.month_name) == ("Sunday", "January")
