"""Erasing persons, also when a run stops after any of the tables."""

from __future__ import annotations

import pytest

from starmart.plans import erasure
from starmart.session import unique_name
from starmart.sources.publish import publish_table, qualified

# Two persons; p1 has two customer ids.  Made-up rows without known order or customer stay.
TABLES = {
    "customers": ("customer_id string, customer_unique_id string", [("c1", "p1"), ("c2", "p1"), ("c3", "p2"), ("c4", None)]),
    "shop_orders": ("order_id string, customer_id string", [("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "gone")]),
    "order_items": ("order_id string, order_item_id bigint", [("o1", 1), ("o1", 1), ("o3", 1), ("lost", 1), (None, 1)]),
    "order_payments": ("order_id string, payment_sequential bigint", [("o2", 1), ("o4", 1)]),
    "order_reviews": ("review_id string, order_id string", [("r1", "o1"), ("r1", "o3")]),
}
LEFT = {
    "customers": [("c3", "p2"), ("c4", None)], "shop_orders": [("o3", "c3"), ("o4", "gone")],
    "order_items": [("o3", 1), ("lost", 1), (None, 1)], "order_payments": [("o4", 1)], "order_reviews": [("r1", "o3")],
}


@pytest.fixture()
def database(spark):
    name = unique_name("raw_")
    for table, (schema, rows) in TABLES.items():
        publish_table(spark.createDataFrame(rows, schema), table, name)
    return name


def _left(spark, database):
    return {t: sorted(map(tuple, spark.table(qualified(database, t)).collect()), key=str) for t in TABLES}


@pytest.fixture()
def persons(spark):
    return spark.createDataFrame([("p1",), ("p1",), ("unknown",), (None,)], "customer_unique_id string")


def test_report_and_rows_left(spark, database, persons):
    report = {r.table_name: (r.n_erased, r.n_kept) for r in erasure.erase_persons(spark, persons, database).collect()}
    assert report == {"customers": (2, 2), "shop_orders": (2, 2), "order_items": (2, 3), "order_payments": (1, 1),
                      "order_reviews": (1, 1)}
    expected = {t: sorted(rows, key=str) for t, rows in LEFT.items()}
    assert _left(spark, database) == expected
    again = erasure.erase_persons(spark, persons, database).collect()
    assert [r.n_erased for r in again] == [0] * 5 and _left(spark, database) == expected


@pytest.mark.parametrize("done", range(5))
def test_a_stopped_run_is_finished_by_the_next(spark, database, persons, monkeypatch, done):
    publish, calls = erasure.publish_table, []

    def stop_after(df, table, db):
        if len(calls) == done:
            raise OSError("stopped")
        calls.append(table)
        return publish(df, table, db)

    with monkeypatch.context() as broken:
        broken.setattr(erasure, "publish_table", stop_after)
        with pytest.raises(OSError):
            erasure.erase_persons(spark, persons, database)
    erasure.erase_persons(spark, persons, database)
    assert _left(spark, database) == {t: sorted(rows, key=str) for t, rows in LEFT.items()}
