"""Where the test tables lie, and a DuckDB view of them."""

from __future__ import annotations

import os

import duckdb

RAW_TABLES = ("customers", "shop_orders", "order_items", "order_payments", "order_reviews",
              "products", "sellers", "geolocation", "category_translation")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
