"""Refreshing a warehouse from dirty rows, made up for the test."""

from __future__ import annotations

from starmart.plans.quarantine import quarantine_refresh
from starmart.session import unique_name
from starmart.sources.publish import publish_table, qualified
from starmart.sources.schemas import RAW_SCHEMAS

DAY, LATER = "2018-01-01 10:00:00", "2018-01-02 10:00:00"


def _order(key, customer, status="delivered", approved=LATER):
    return key, customer, status, DAY, approved, None, None, LATER


def _item(order, number=1, product="p1", seller="s1", price=5.0, freight=1.0):
    return order, number, product, seller, LATER, price, freight


def _product(key, weight=1.0, width=1.0):
    return key, "toys", 1.0, 1.0, 1.0, weight, 1.0, 1.0, width


# Each row with the reason why it has to go, or None.
ROWS = {
    "customers": [(("c1", "u1", 1, "x", "SP"), None), ((None, "u2", 1, "x", "SP"), "not_null customer_id")],
    "shop_orders": [
        (_order("o1", "c1"), None), (_order("o2", "c1", approved=None), None), (_order("o3", "c1", status=None), None),
        (_order("o4", "gone"), "no customer_id in customers"),
        (_order("o5", "c1", status="Delivered"), "accepted_values order_status"),
        (_order("o6", "c1", approved="2017-12-31 00:00:00"), "approved_after_purchased"),
        (_order("o7", None), "not_null customer_id"),
        (_order("o8", "c1", approved="yesterday"), "unreadable order_approved_at"),
        (_order("o9", "c1", approved="2018-02-30 10:00:00"), "unreadable order_approved_at")],
    "products": [(_product("p1"), None), (_product("p2", weight=None), None), (_product("p2", weight=None), "repeated product_id"),
                 (_product("p3", width=0.0), "expression_is_true width_cm")],
    "sellers": [(("s1", 1, "x", "SP"), None)],
    "order_items": [
        (_item("o1"), None), (_item("o1"), "repeated order_id, order_item_id"), (_item("o1", 2, "p2"), None),
        (_item("o4"), "no order_id in shop_orders"), (_item("o2", product="p3"), "no product_id in products"),
        (_item("o2", seller="s9"), "no seller_id in sellers"), (_item("o2", price=float("nan")), "unreadable price"),
        (_item("o2", price=None), "not_null price"),
        (_item("o2", freight=-0.01), "expression_is_true freight_value"),
        (_item("o2", freight=-0.001), None)],  # rounded to 0.00
    "order_payments": [
        (("o1", 1, "boleto", 1, 6.0), None), (("lost", 1, None, None, 0.0), None),
        (("o1", 2, "cash", 1, 6.0), "accepted_values payment_type")],
    "order_reviews": [
        (("r1", "o1", 5, None, None, DAY, DAY), None), (("r1", "o1", 5, None, None, DAY, DAY), None),
        (("r2", "o1", 6, None, None, DAY, DAY), "accepted_values review_score")],
    "geolocation": [((1, 0.0, 0.0, "x", "SP"), None), ((None, 0.0, 0.0, "x", "SP"), "not_null zip_code_prefix")],
    "category_translation": [(("toys", "Toys"), None)],
}


def _names(prefix):
    return [unique_name(f"{prefix}_{kind}_") for kind in ("accepted", "quarantine", "staging", "analytics")]


def _rows(spark, database, table):
    return sorted((repr(tuple(r)) for r in spark.table(qualified(database, table)).collect()))


def test_broken_rows_and_those_that_need_them_go(spark):
    raw = unique_name("raw_")
    for table, rows in ROWS.items():
        publish_table(spark.createDataFrame([r for r, _ in rows], RAW_SCHEMAS[table]), table, raw)
    accepted, quarantine, staging, analytics = _names("first")
    report = {r[0]: (r[1], r[2]) for r in quarantine_refresh(
        spark, raw, accepted, quarantine, staging, analytics).collect()}
    for table, rows in ROWS.items():
        kept = [r for r, reason in rows if reason is None]
        aside = [(*r, reason) for r, reason in rows if reason is not None]
        assert report[table] == (len(kept), len(aside)), table
        assert _rows(spark, accepted, table) == sorted(map(repr, kept))
        assert _rows(spark, quarantine, table) == sorted(map(repr, aside))
    checks = spark.table(qualified(quarantine, "check_report"))
    assert checks.count() == 74 and checks.where("status <> 'pass'").isEmpty()
    assert spark.table(qualified(analytics, "fact_sales")).count() == 3

    again = quarantine_refresh(spark, accepted, *_names("second")).collect()
    assert {r[0]: (r[1], r[2]) for r in again} == {t: (n, 0) for t, (n, _) in report.items()}
