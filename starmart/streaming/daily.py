"""Live count of orders per purchase date, with a three-day allowance.

Event time is the order's wall-clock purchase time.  The stream keeps one
counter per day in the state store; the watermark (latest purchase time seen,
minus the allowance) decides when a day is final and lets Spark drop rows
that arrive later than that and forget the day's state.  Each micro-batch's
updated day counts are merged into a small table keyed by date; replaying a
batch after a failure writes the same counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import wall_clock_seconds
from starmart.operators.merge import upsert
from starmart.plans import staging
from starmart.sources.publish import publish_table, qualified, table_exists
from starmart.streaming.sources import csv_stream, run_to_completion

COUNT_SCHEMA = T.StructType([T.StructField("purchase_date", T.DateType(), True),
                             T.StructField("n_orders", T.LongType(), True)])


def _day_of(window_start: str) -> F.Column:
    return F.date_from_unix_date((F.unix_seconds(F.col(window_start)) / 86400).cast("int"))


def count_orders_per_day(spark: SparkSession, orders_folder: str, table: str, database: str,
                         checkpoint: str, allowance: str = "3 days",
                         max_files_per_trigger: int | None = None) -> None:
    """Keep ``database.table`` (purchase_date, n_orders) current from the order stream."""
    orders = staging.stg_orders(csv_stream(spark, orders_folder, "shop_orders",
                                           max_files_per_trigger))
    # The wall-clock time read as if it were UTC: zone-free epoch seconds.
    events = orders.select(F.timestamp_seconds(wall_clock_seconds("purchased_at"))
                           .alias("event_time"))
    counts = (events.withWatermark("event_time", allowance)
              .groupBy(F.window("event_time", "1 day"))
              .agg(F.count(F.lit(1)).alias("n_orders")))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(_day_of("window.start").alias("purchase_date"), "n_orders")
        if table_exists(spark, database, table):
            current = spark.table(qualified(database, table))
        else:
            current = spark.createDataFrame([], COUNT_SCHEMA)
        # The merge reads the updates twice; without this the counting would run twice.
        updates.persist()
        try:
            publish_table(upsert(current, updates, ["purchase_date"]), table, database)
        finally:
            updates.unpersist()

    query = (counts.writeStream.outputMode("update")
             .foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint)
             .queryName("daily_orders_stream")
             .trigger(availableNow=True)
             .start())
    run_to_completion(query)
