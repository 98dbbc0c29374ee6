"""Keep a reviews table current from the review stream (merge on read).

Rewriting a large keyed table on every micro-batch would cost the whole
table each time.  Instead each micro-batch is reduced to one row per
review_id (the staging rule: latest creation date, an undated row counting
as the latest) and written, by itself, to its own folder of pending
changes.  A replayed batch overwrites its own folder, so restarts neither
lose nor double updates.  Folders and progress are kept per stream, since a
stream with a new checkpoint numbers its batches from 0 again.

``compact`` folds the pending batches into the table in one pass: per
review_id the stored row is replaced only by a row with a later creation
time, or an undated row while the stored one is dated; on a tie the earlier
row stays.  The table property ``compacted_through`` records the last batch
folded in; folding a batch twice changes nothing, so a crash between the two
catalog updates is harmless.  ``current_reviews`` gives the up-to-date view
(table plus pending batches) between compactions.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import latest_per_key, merge_latest
from starmart.plans import staging
from starmart.sources.publish import (
    database_location,
    hadoop_path,
    ensure_database,
    publish_table,
    qualified,
    table_exists,
)
from starmart.streaming.sources import csv_stream, run_to_completion

MARKER = "compacted_through."


def _newer_first() -> list:
    return [F.col("created_at").desc_nulls_first()]


def changes_location(spark: SparkSession, database: str, table: str) -> str:
    return f"{database_location(spark, database)}/_changes/{table}"


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it first used this checkpoint."""
    text = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return json.loads(text)["id"]


def _progress(spark: SparkSession, database: str, table: str) -> dict[str, int]:
    """The last batch of each stream that is part of the table."""
    if not table_exists(spark, database, table):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()
    return {r.key.removeprefix(MARKER): int(r.value) for r in rows if r.key.startswith(MARKER)}


def _pending(spark: SparkSession, database: str, table: str) -> DataFrame | None:
    location = changes_location(spark, database, table)
    path, fs = hadoop_path(spark, location)
    if not fs.exists(path) or not any(s.getPath().getName().startswith("stream_id=")
                                      for s in fs.listStatus(path)):
        return None
    changes = spark.read.parquet(location)
    for stream, done in _progress(spark, database, table).items():
        changes = changes.where((F.col("stream_id") != stream) | (F.col("batch_id") > done))
    return changes


def _fold(current: DataFrame | None, pending: DataFrame) -> DataFrame:
    # Among pending rows the earlier batch wins a tie, as if applied in order.
    newest = latest_per_key(pending, ["review_id"], [*_newer_first(), F.col("batch_id").asc(), F.col("stream_id").asc()])
    newest = newest.drop("batch_id", "stream_id")
    if current is None:
        return newest
    return merge_latest(current, newest, ["review_id"], _newer_first())


def current_reviews(spark: SparkSession, table: str, database: str) -> DataFrame:
    """The table with every pending batch applied."""
    current = (spark.table(qualified(database, table))
               if table_exists(spark, database, table) else None)
    pending = _pending(spark, database, table)
    if pending is None:
        return current
    return _fold(current, pending)


def compact(spark: SparkSession, table: str, database: str) -> None:
    """Fold the pending batches into the table and advance the marker."""
    pending = _pending(spark, database, table)
    if pending is None:
        return
    rows = pending.groupBy("stream_id").agg(F.max("batch_id").alias("through")).collect()
    if not rows:
        return
    progress = _progress(spark, database, table) | {r.stream_id: r.through for r in rows}
    current = (spark.table(qualified(database, table))
               if table_exists(spark, database, table) else None)
    publish_table(_fold(current, pending), table, database)
    markers = ", ".join(f"'{MARKER}{stream}' = '{int(batch)}'" for stream, batch in progress.items())
    spark.sql(f"ALTER TABLE {qualified(database, table)} SET TBLPROPERTIES ({markers})")


def upsert_review_stream(spark: SparkSession, reviews_folder: str, table: str, database: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         compact_every: int = 20) -> None:
    """Apply every new review file to ``database.table`` keyed by review_id.

    Each micro-batch costs only its own rows; every ``compact_every``
    batches, and when the run has caught up, the pending batches are folded
    into the table.
    """
    ensure_database(spark, database)
    location = changes_location(spark, database, table)
    rows = csv_stream(spark, reviews_folder, "order_reviews", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = staging.stg_reviews(batch)
        latest.write.mode("overwrite").parquet(
            f"{location}/stream_id={_stream_id(spark, checkpoint)}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, table, database)

    query = (rows.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .queryName("review_upsert_stream")
             .trigger(availableNow=True)
             .start())
    run_to_completion(query)
    compact(spark, table, database)
