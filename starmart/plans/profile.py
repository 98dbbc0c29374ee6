"""Profiles of tables: what every column holds, before models and checks are written.

Every value becomes a (column, value) pair, and equal pairs are counted on the map side first.  A
value that fills a third of a column, or a column of NULLs, thus reaches the shuffle as one row for
each task, and no single task gathers a column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.suite import union_all

_COLUMNS = "table_name string, column_name string, is_text boolean"


def _is_text(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StringType):
        return True
    if isinstance(dtype, T.NumericType):
        return False
    raise TypeError(f"only text and number columns can be profiled, not {dtype.simpleString()}")


def _values(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, text, number) of every value; both are NULL where the value is.

    Whole numbers and decimals also have a text, which tells apart those that are equal as doubles.
    """
    entries = []
    for field in table.schema.fields:
        value = table[field.name]
        floating = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        number = F.lit(None) if _is_text(field.dataType) else value
        entries.append(F.struct(F.lit(field.name).alias("column_name"),
                                (F.lit(None) if floating else value).cast("string").alias("text"),
                                number.cast("double").alias("number")))
    return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each table and column: rows, gaps, distinct values, the most frequent one and the range.

    Blank are texts without any character but spaces.  Of equally frequent values the greatest is named.
    Text is compared by code points; NaN is greater than all numbers.  Columns of an empty table have zeros.
    """
    columns = spark.createDataFrame(
        [(name, f.name, _is_text(f.dataType)) for name, df in tables.items() for f in df.schema.fields], _COLUMNS)
    counted = (union_all([_values(name, df) for name, df in tables.items()])
               .groupBy("table_name", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("n")))
    value = F.coalesce("text", F.col("number").cast("string"))
    found = counted.withColumn("value", value).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(F.col("number").isNull() & (F.trim("text") == ""), F.col("n"))).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.max(F.when(F.col("value").isNotNull(), F.struct("n", "value"))).alias("top"),
        F.min("text").alias("min_text"), F.max("text").alias("max_text"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"))

    def count(c: str):
        return F.coalesce(c, F.lit(0)).cast("long").alias(c.split(".")[-1])
    return columns.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", count("n_rows"), count("n_null"), count("n_blank"), count("n_distinct"),
        count("top.n").alias("n_top"), F.col("top.value").alias("top_value"),
        F.when(F.col("is_text"), F.col("min_text")).alias("min_text"),
        F.when(F.col("is_text"), F.col("max_text")).alias("max_text"), "min_number", "max_number")
