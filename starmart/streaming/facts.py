"""The sales fact built incrementally from an order stream and an item stream.

Items and orders may arrive in either order and with any lag, so the two
streams meet in a stream-stream inner join on order_id that keeps both sides
in the state store: an item is emitted once, as soon as its order is there
(or the moment the order arrives).  The joined rows go through exactly the
same expressions as the batch fact, and the Parquet file sink commits them
exactly once across restarts.

Because any lag is allowed, no watermark can bound the join state; it grows
with the number of orders and items.  On a cluster, run it with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``), which keeps
that state on local disk and checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.plans import marts, staging
from starmart.streaming.sources import csv_stream, run_to_completion


def build_fact_stream(spark: SparkSession, orders_folder: str, items_folder: str,
                      target_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Append fact rows for every item whose order has arrived, until caught up."""
    orders = staging.stg_orders(csv_stream(spark, orders_folder, "shop_orders",
                                           max_files_per_trigger))
    items = staging.stg_order_items(csv_stream(spark, items_folder, "order_items",
                                               max_files_per_trigger))
    fact = marts.fact_sales(items, orders)
    query = (fact.writeStream.format("parquet")
             .option("path", target_path)
             .option("checkpointLocation", checkpoint)
             .queryName("fact_sales_stream")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    run_to_completion(query)
