"""Erasing persons from the raw tables.

A person's rows are found by following keys: person to customers, customers to orders, orders
to items, payments and reviews.  They are removed in the opposite order.  Whenever a run
is stopped, the rows that lead to what is left are still there, so the next run finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import few_or_many
from starmart.sources.publish import publish_table, qualified

# Each table with the key by which its rows are found, in the order in which they go.
_STEPS = (("order_items", "order_id"), ("order_payments", "order_id"), ("order_reviews", "order_id"),
          ("shop_orders", "customer_id"), ("customers", "customer_id"))
REPORT = "table_name string, n_erased bigint, n_kept bigint"


def _remove(spark: SparkSession, database: str, table: str, key: str, keys: DataFrame) -> tuple[str, int, int]:
    """Remove the rows of one table that have one of ``keys``; rows without a key stay."""
    name = qualified(database, table)
    rows = spark.table(name)
    before = rows.count()  # Parquet footers answer both counts
    if rows.join(keys, key, "left_semi").isEmpty():
        return table, 0, before
    publish_table(rows.join(keys, key, "left_anti").select(rows.columns), table, database)
    kept = spark.table(name).count()
    return table, before - kept, kept


def erase_persons(spark: SparkSession, persons: DataFrame, database: str) -> DataFrame:
    """Remove every row held about ``persons`` (customer_unique_id) from the five raw tables of ``database``.

    Returns (table_name, n_erased, n_kept) for each table.  Rows whose order or customer is unknown
    stay.  A table without rows to erase is not written.  Tables switch to new
    folders; the former ones still hold the erased rows until the storage's retention removes them.
    """
    # Stored, since the tables that they come from change on the way.
    customers = few_or_many(spark.table(qualified(database, "customers"))
                            .join(persons.select("customer_unique_id"), "customer_unique_id", "left_semi")
                            .select("customer_id").distinct())
    orders = few_or_many(spark.table(qualified(database, "shop_orders")).join(customers, "customer_id", "left_semi")
                         .select("order_id").distinct())
    report = [_remove(spark, database, table, key, orders if key == "order_id" else customers)
              for table, key in _STEPS]
    return spark.createDataFrame(report, REPORT)
