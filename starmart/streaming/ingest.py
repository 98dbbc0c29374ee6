"""Continuous ingest of export files into a raw table, exactly once.

The file source remembers which files it has read and the Parquet file sink
commits each micro-batch's files through its own log, so a query stopped at
any moment and restarted from the same checkpoint neither skips nor repeats
a file.  Batch readers of the table see only committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.sources.publish import ensure_database, hadoop_path, qualified, table_exists, table_location
from starmart.streaming.sources import csv_stream, run_to_completion


def ingest_files(spark: SparkSession, landing: str, table: str, target_path: str,
                 checkpoint: str, database: str | None = None,
                 max_files_per_trigger: int | None = None) -> None:
    """Append the rows of every new file in ``landing`` to the table at ``target_path``.

    Runs until the files present now are processed (available-now trigger),
    in micro-batches of ``max_files_per_trigger`` files.  With ``database``,
    the folder is also registered as table ``database.table``.  If that table
    exists with another folder, such as one that a full load made, the stream
    could not add rows to it: it is refused before any file is read.
    """
    if database is not None:
        ensure_database(spark, database)
        if table_exists(spark, database, table):
            stored = hadoop_path(spark, table_location(spark, database, table))[0].toUri().getPath()
            if stored != hadoop_path(spark, target_path)[0].toUri().getPath():
                raise ValueError(f"{database}.{table} reads {stored}, not {target_path}")
    rows = csv_stream(spark, landing, table, max_files_per_trigger)
    query = (rows.writeStream.format("parquet")
             .option("path", target_path)
             .option("checkpointLocation", checkpoint)
             .queryName(f"ingest_{table}")
             .trigger(availableNow=True)
             .start())
    run_to_completion(query)
    if database is not None:
        if not table_exists(spark, database, table):
            spark.sql(f"CREATE TABLE {qualified(database, table)} USING parquet "
                      f"LOCATION '{target_path}'")
        else:
            spark.sql(f"REFRESH TABLE {qualified(database, table)}")
