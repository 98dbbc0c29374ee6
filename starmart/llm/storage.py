"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import shared_root, unique_name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a folder in shared storage that no other run uses."""
    return f"{shared_root(spark)}/{unique_name(prefix)}"


def stored(df: DataFrame, prefix: str = "table-") -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Cuts the lineage: later steps read finished files, so a lost executor
    never makes them repeat the steps before.
    """
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
