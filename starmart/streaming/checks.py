"""Running data-quality counts over the order-item stream.

Two streaming aggregations keep the nine item checks current:

* a global aggregate (one row of state) sums the row-level checks -- the six
  not-null checks and the two non-negative checks -- over every row so far;
* a keyed aggregate counts each (order_id, order_item_id) tuple, NULLs
  grouping together, and every tuple seen twice or more is recorded once in
  a small table of repeated tuples, however far apart its rows arrive.

Both write with idempotent merges, so replayed batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.merge import upsert
from starmart.plans import staging
from starmart.sources.publish import publish_table, qualified, table_exists
from starmart.streaming.sources import csv_stream, run_to_completion

NOT_NULL = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
NON_NEGATIVE = ("price", "freight_value")
PAIR = ("order_id", "order_item_id")

RESULT_SCHEMA = T.StructType([
    T.StructField("test", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
])


def _row_level(items: DataFrame) -> DataFrame:
    sums = [F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in NOT_NULL]
    sums += [F.count_if(F.col(c) < 0).alias(f"expression_is_true|{c}") for c in NON_NEGATIVE]
    return items.agg(*sums)


def run_item_checks(spark: SparkSession, items_folder: str, database: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Bring the running check tables of ``database`` up to date with the stream."""
    def items() -> DataFrame:
        return staging.stg_order_items(csv_stream(spark, items_folder, "order_items",
                                                  max_files_per_trigger))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, "item_check_totals", database)

    totals = (_row_level(items()).writeStream.outputMode("complete")
              .foreachBatch(write_totals)
              .option("checkpointLocation", f"{checkpoint}/totals")
              .queryName("item_check_totals").trigger(availableNow=True).start())
    run_to_completion(totals)

    pair_counts = items().groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_records"))

    def write_repeats(batch: DataFrame, batch_id: int) -> None:
        # Kept while the batch is written: reading it again would repeat the counting.
        repeated = batch.where(F.col("n_records") > 1).persist()
        try:
            merged = repeated
            if table_exists(spark, database, "item_repeated_pairs"):
                if repeated.isEmpty():
                    return
                current = spark.table(qualified(database, "item_repeated_pairs"))
                merged = upsert(current, repeated, PAIR, null_safe=True)
            publish_table(merged, "item_repeated_pairs", database)
        finally:
            repeated.unpersist()

    repeats = (pair_counts.writeStream.outputMode("update")
               .foreachBatch(write_repeats)
               .option("checkpointLocation", f"{checkpoint}/pairs")
               .queryName("item_repeated_pairs").trigger(availableNow=True).start())
    run_to_completion(repeats)


def item_check_results(spark: SparkSession, database: str) -> DataFrame:
    """The current counts: one row per check (test, column_name, failures)."""
    totals = spark.table(qualified(database, "item_check_totals"))
    entries = [F.struct(F.lit(name.split("|")[0]).alias("test"),
                        F.lit(name.split("|")[1]).alias("column_name"),
                        F.col(f"`{name}`").cast("long").alias("failures"))
               for name in totals.columns]
    row_level = totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    pairs = spark.table(qualified(database, "item_repeated_pairs")).agg(
        F.lit("unique_combination").alias("test"), F.lit(",".join(PAIR)).alias("column_name"),
        F.count(F.lit(1)).alias("failures"))
    return row_level.unionByName(pairs)
