"""Marts brought up to date from newer exports, compared with marts built in full."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from raw_tables import RAW_TABLES
from starmart.plans import mart_changes
from starmart.plans.mart_changes import update_marts
from starmart.plans.warehouse import MART_MODELS, Warehouse, read_parquet_exports
from starmart.session import unique_name
from starmart.sources.publish import qualified


@pytest.fixture()
def exports(spark, sf0001):
    """Raw tables, and newer ones: one order moved to another month, one gone, a category renamed, a seller repeated."""
    old = read_parquet_exports(spark, sf0001, RAW_TABLES)
    sold = old["shop_orders"].join(old["order_items"], "order_id", "left_semi")
    moved, gone = [r.order_id for r in sold.where("order_purchase_timestamp LIKE '2018-03%'").orderBy("order_id").head(2)]
    orders = old["shop_orders"].where(F.col("order_id") != gone).withColumn(
        "order_purchase_timestamp", F.when(F.col("order_id") == moved, "2018-05-01 00:00:00")
        .otherwise(F.col("order_purchase_timestamp")))
    renamed = old["category_translation"].withColumn("product_category_name_english", F.lit("all"))
    return old, old | {"shop_orders": orders, "category_translation": renamed,
                       "sellers": old["sellers"].union(old["sellers"].orderBy("seller_id").limit(1))}


def _stored(spark, database, model, columns):
    return Counter(map(tuple, spark.table(qualified(database, model)).select(*columns).collect()))


def _assert_equal(spark, database, wh):
    for name in MART_MODELS:
        model = wh.model(name)
        assert _stored(spark, database, name, model.columns) == Counter(map(tuple, model.collect())), name


def _files(spark, database):
    """The files of the fact by month."""
    found = {}
    for r in (spark.table(qualified(database, "fact_sales"))
              .select("purchased_month", F.input_file_name().alias("file")).distinct().collect()):
        found.setdefault(r.purchased_month, set()).add(r.file)
    return found


def test_only_changed_months_are_written(spark, exports):
    old, new = map(Warehouse, exports)
    db = unique_name("marts_")
    update_marts(spark, old, db)
    _assert_equal(spark, db, old)
    before = _files(spark, db)
    report = {r.model: r for r in update_marts(spark, new, db).collect()}
    _assert_equal(spark, db, new)
    after = _files(spark, db)
    assert {m for m in before | after if before.get(m) != after.get(m)} == {201803, 201805}
    for name in MART_MODELS:
        a, b = (Counter(map(tuple, wh.model(name).collect())) for wh in (old, new))
        assert tuple(report[name])[1:] == ((b - a).total(), (a - b).total(), b.total()), name
    assert report["dim_sellers"].n_added == 1 and report["dim_sellers"].n_removed == 0

    again = update_marts(spark, new, db).collect()
    assert all(r.n_added == r.n_removed == 0 for r in again)
    assert _files(spark, db) == after


def test_a_stopped_run_is_finished_by_the_next(spark, exports, monkeypatch):
    old, new = map(Warehouse, exports)
    db = unique_name("marts_")
    update_marts(spark, old, db)
    run_sql, calls = type(spark).sql, []

    def stop_after_first_month(self, text, *args, **kwargs):
        if "SET LOCATION" in text and "PARTITION" in text:
            calls.append(text)
            if len(calls) == 2:
                raise RuntimeError("stopped")
        return run_sql(self, text, *args, **kwargs)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stop_after_first_month)
        with pytest.raises(RuntimeError, match="stopped"):
            update_marts(spark, new, db)
    update_marts(spark, new, db)
    _assert_equal(spark, db, new)


def test_months_without_rows_and_rows_without_date(spark):
    rows = [("k1", None, 1), ("k2", "2018-01-05", None), ("k2", "2018-01-05", None)]
    fact = spark.createDataFrame(rows, "sales_key string, day string, n int").select(
        *[F.lit(None).cast("string").alias(c) if c not in ("sales_key", "purchased_date")
          else F.col("day").cast("date").alias(c) if c == "purchased_date" else F.col(c)
          for c in mart_changes.FACT_SALES_COLUMNS])
    db = unique_name("marts_")
    spark.sql(f"CREATE DATABASE {db}")
    for part, changes in ((fact, (3, 0)), (fact.where("sales_key = 'k1'"), (0, 2)), (fact.limit(0), (0, 1)),
                          (fact.distinct(), (2, 0))):
        assert mart_changes._update_fact(spark, part, db) == changes
        assert _stored(spark, db, "fact_sales", fact.columns) == Counter(map(tuple, part.collect()))
