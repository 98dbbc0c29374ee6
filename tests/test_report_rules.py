"""Reports on a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from helpers import assert_same_rows

from starmart.plans import reports
from starmart.plans.warehouse import Warehouse
from starmart.sources.schemas import RAW_SCHEMAS

CUSTOMERS = [
    ("c1", "u1", 1000, " São Paulo", "SP"), ("c2", "u1", 1000, "sao paulo ", "SP"),
    ("c3", "u2", 2000, "SAO PAULO", "RJ"), ("c4", "u3", 3000, None, "SP"),
]
# order, customer, status, purchase, approval, carrier, customer delivery, estimate
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-31 23:00:00", "2018-02-01 01:00:00", "2018-02-01 23:00:00",
     "2018-02-05 10:00:00", "2018-02-10 00:00:00"),
    ("o2", "c2", "delivered", "2018-02-01 00:00:00", None, "2018-02-01 12:00:00", None, None),
    ("o3", "c3", "DELIVERED", "2018-02-02 00:00:00", None, None, None, None),
    ("o4", "c4", "canceled", "2018-02-03 00:00:00", None, "2018-02-07 00:00:00", None, None),
    ("o5", "missing", "canceled", "2018-02-03 00:00:00", None, None, None, None),
]
# order, item, product, seller, shipping limit, price, freight
ITEMS = [
    ("o1", 1, "p1", "s1", "2018-02-01 23:00:00", 10.0, 1.0),
    ("o1", 1, "p1", "s1", "2018-02-01 23:00:00", 10.0, 1.0),
    ("o2", 1, "p1", "s1", "2018-02-01 11:59:59", 20.0, None),
    ("o3", 1, "p1", "s2", "2018-02-05 00:00:00", 0.0, 3.0),
    ("o4", 1, "p1", "s1", None, 5.0, 0.5),
    ("o5", 1, "p1", "s3", "2018-02-05 00:00:00", 7.0, 1.0),
    ("no order", 1, "p1", "s1", "2018-02-05 00:00:00", 99.0, 1.0),
]
SELLERS = [("s1", 1000, "x", "SP"), ("s2", 1000, "x", "SP"), ("s3", 1000, "x", None)]
REVIEWS = [
    ("r1", "o1", 5, None, None, "2018-02-01 00:00:00", "2018-02-01 10:00:00"),
    ("r1", "o1", 5, None, None, "2018-02-01 00:00:00", "2018-02-01 10:00:00"),
    ("r1", "o2", 5, None, None, "2018-02-01 00:00:00", "2018-02-01 10:00:00"),
    ("r2", "o2", 1, None, None, "2018-02-28 00:00:00", "2018-03-01 16:00:00"),
    ("r3", "o3", 1, None, None, "2018-02-03 00:00:00", "2018-02-03 20:00:00"),
    ("r4", "o4", 1, None, None, "2018-02-03 00:00:00", None),
    ("r5", "o4", 1, None, None, "2018-03-03 00:00:00", "2018-03-03 01:30:00"),
]
JAN, FEB, MAR = (dt.date(2018, m, 1) for m in (1, 2, 3))

EXPECTED = {
    "city_sales": [("SP", "sao paulo", 2, D("22")), ("RJ", "sao paulo", 1, D("3")),
                   ("SP", None, 1, D("5.5"))],
    "monthly_sales": [(JAN, 1, 2, D("20"), D("2"), D("22")),
                      (FEB, 4, 4, D("32"), D("4.5"), D("16.5"))],
    "order_status_funnel": [("delivered", 2, 1, 2, 1, 2, 0.4), ("DELIVERED", 1, 0, 0, 0, 1, 0.2),
                            ("canceled", 2, 0, 1, 0, 2, 0.4)],
    "freight_by_route": [("SP", "SP", 4, 2.5 / 3, 0.1), ("SP", "RJ", 1, 3.0, None)],
    "seller_shipping_sla": [("s1", 4, 4, 1, 0.25), ("s2", 1, 0, 0, None), ("s3", 1, 0, 0, None)],
    "seller_handover_times": [("s1", 3, 24.0, 96.0, 96.0)],
    "top_sellers_by_state": [("SP", 1, "s1", D("45")), ("SP", 2, "s2", D("0"))],
    "repeat_customers": [("u1", 2, dt.datetime(2018, 1, 31, 23), dt.datetime(2018, 2, 1), D("22"))],
    "review_response_times": [(FEB, 4, 15.0, 40.0), (MAR, 1, 1.5, 1.5)],
}


@pytest.fixture(scope="module")
def warehouse(spark):
    rows = {"customers": CUSTOMERS, "shop_orders": ORDERS, "order_items": ITEMS,
            "sellers": SELLERS, "order_reviews": REVIEWS}
    return Warehouse({name: spark.createDataFrame(rows.get(name, []), schema)
                      for name, schema in RAW_SCHEMAS.items()})


@pytest.mark.parametrize("name", EXPECTED)
def test_report(warehouse, name):
    assert_same_rows([tuple(r) for r in getattr(reports, name)(warehouse).collect()],
                     [tuple(r) for r in EXPECTED[name]])


def test_words_are_letters_with_their_marks(spark):
    reviews = [
        ("r1", "o1", 1, "Rápido", "muy RÁPIDO! 2x rapido\r\nno-llega😀ya", None, None),
        ("r1", "o1", 1, "Rápido", "muy RÁPIDO! 2x rapido\r\nno-llega😀ya", None, None),
        ("r1", "o2", 4, None, "muy él", None, None), ("r2", "o3", 5, " ", None, None, None),
    ]
    table = spark.createDataFrame(reviews, RAW_SCHEMAS["order_reviews"])
    found = {r.word: tuple(r)[1:] for r in reports.review_words(Warehouse({"order_reviews": table})).collect()}
    once = (1, 1, 1.0)
    assert found == {"rápido": once, "rapido": once, "muy": (2, 1, 2.5), "x": once, "no": once, "llega": once,
                     "ya": once, "él": (1, 0, 4.0)}
