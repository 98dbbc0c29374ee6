"""Streaming sources and sinks shared by the streaming jobs.

Export files landing in a folder are read with Spark's file source, which
records every file it has processed in the query's checkpoint: a restarted
query skips what it already read and never reads a file twice.  Each file is
parsed exactly as a batch load would parse it (header, quotes, NULL tokens,
FAILFAST) and conformed to the table's declared schema.  A stream takes columns by
position, so a file whose header names other columns, or in another order, fails it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.session import shared_root
from starmart.sources.csv import conform, csv_options, null_tokens_to_null
from starmart.sources.schemas import RAW_SCHEMAS


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def csv_stream(spark: SparkSession, folder: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the export files of ``table`` landing in ``folder``."""
    schema = RAW_SCHEMAS[table]
    reader = (spark.readStream.schema(text_schema(schema))
              .options(**csv_options())
              .option("multiLine", True)
              .option("enforceSchema", False)
              .option("mode", "FAILFAST")
              .option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(null_tokens_to_null(reader.csv(folder)), schema)


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """The checkpoint folder of a named streaming job, on shared storage."""
    return f"{shared_root(spark)}/streams/{name}"


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
