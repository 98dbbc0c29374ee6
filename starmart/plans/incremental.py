"""Incremental maintenance of the sales fact and the raw orders table.

Instead of rebuilding, new rows are merged into the existing table by key
(see ``starmart.operators.merge``): the next version of the table is
computed in one plan and the table switches to it atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import latest_per_key, upsert
from starmart.sources.publish import publish_table, qualified

FACT_KEY = "sales_key"


def merge_fact_rows(spark: SparkSession, new_rows: DataFrame, table: str, database: str,
                    position: str) -> str:
    """Merge new fact rows into ``database.table`` by sales_key.

    Both the stored and the new rows carry ``position``, the load position
    of the item row they come from.  Per non-NULL sales_key a new row replaces
    the stored one, whatever their positions: each export may count from 0.
    Among new rows, and among stored ones, the latest position wins; rows with
    a NULL key are all kept.
    """
    current = spark.table(qualified(database, table))
    both = (current.withColumn("__new", F.lit(0))
            .unionByName(new_rows.select(*current.columns).withColumn("__new", F.lit(1))))
    keyed = latest_per_key(both.where(F.col(FACT_KEY).isNotNull()), [FACT_KEY],
                           [F.col("__new").desc(), F.col(position).desc()])
    merged = keyed.unionByName(both.where(F.col(FACT_KEY).isNull())).drop("__new")
    return publish_table(merged, table, database)


def upsert_rows(spark: SparkSession, newer: DataFrame, table: str, database: str,
                keys: list[str]) -> str:
    """Apply a newer export: replace matching rows whole, insert new ones, keep the rest."""
    current = spark.table(qualified(database, table))
    return publish_table(upsert(current, newer, keys), table, database)
