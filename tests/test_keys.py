"""Few keys are sent to the rows, so that large tables are not shuffled."""

from __future__ import annotations

import pytest

from starmart.operators import keys
from starmart.plans import erasure
from starmart.plans.quarantine import split_rows
from starmart.session import unique_name
from starmart.sources.publish import publish_table
from starmart.sources.schemas import RAW_SCHEMAS


@pytest.fixture()
def only_hinted_broadcasts(spark):
    """Joins as for large tables, which Spark does not broadcast by itself."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _shuffles(df) -> bool:
    return "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("few", [0, 10])
def test_few_keys_are_broadcast(spark, monkeypatch, only_hinted_broadcasts, few):
    monkeypatch.setattr(keys, "FEW_KEYS", few)
    left = spark.range(100).join(keys.few_or_many(spark.range(95, 99)), "id", "left_anti")
    assert _shuffles(left) == (few == 0)
    assert left.count() == 96


def test_rows_are_split_without_shuffling_them(spark, only_hinted_broadcasts):
    time = "2018-01-01 10:00:00"  # made-up orders, o2 twice and o3 without a customer
    orders = [(o, c, "delivered", time, None, None, None, time)
              for o, c in (("o1", "c1"), ("o2", "c1"), ("o2", "c1"), ("o3", "gone"))]
    accepted = unique_name("accepted_")
    publish_table(spark.createDataFrame([("c1", "p1", 1, "x", "SP")], RAW_SCHEMAS["customers"]), "customers", accepted)
    kept, aside = split_rows("stg_orders", spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]), accepted)
    assert not _shuffles(kept) and not _shuffles(aside)
    assert sorted(r.order_id for r in kept.collect()) == ["o1", "o2"]
    assert sorted((r.order_id, r.reason) for r in aside.collect()) == [
        ("o2", "repeated order_id"), ("o3", "no customer_id in customers")]


def test_tables_are_not_shuffled_to_erase_rows(spark, monkeypatch, only_hinted_broadcasts):
    database, shuffled = unique_name("raw_"), {}
    rows = {"customers": [("c1", "p1"), ("c2", "p2")], "shop_orders": [("o1", "c1"), ("o2", "c2")]}
    columns = {"customers": ["customer_id", "customer_unique_id"], "shop_orders": ["order_id", "customer_id"]}
    for table in ("customers", "shop_orders", "order_items", "order_payments", "order_reviews"):
        data = spark.createDataFrame(rows.get(table, [("o1", 1), ("o2", 1)]), columns.get(table, ["order_id", "n"]))
        publish_table(data, table, database)

    def watched(df, table, db):
        shuffled[table] = _shuffles(df)
        return publish_table(df, table, db)

    monkeypatch.setattr(erasure, "publish_table", watched)
    report = erasure.erase_persons(spark, spark.createDataFrame([("p1",)], ["customer_unique_id"]), database)
    assert [(r.n_erased, r.n_kept) for r in report.collect()] == [(1, 1)] * 5
    assert shuffled == dict.fromkeys(shuffled, False) and len(shuffled) == 5
