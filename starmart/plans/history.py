"""A table of row versions, kept from successive full exports.

Each export is compared with the versions that still hold: a row whose values differ, or that is
missing, ends its version on the export's date, and new values begin one.  Versions that
have ended never change again, so they are only added to, one folder for each export; what is
written anew is the set of versions that still hold, which is as large as the export itself.

The set of current versions carries the date of the last export.  Ended versions count only up to
that date, so readers see an export's effect all at once, when the current set is switched.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.publish import (database_location, ensure_database, publish_table, qualified,
                                      table_exists)

EXPORTED_ON = "exported_on"


class ExportRefused(ValueError):
    """An export is empty, or does not follow the one that the history was last brought up to."""


def _ended_location(spark: SparkSession, table: str, database: str) -> str:
    return f"{database_location(spark, database)}/_ended/{table}"


def _last_export(current: DataFrame) -> date:
    return current.select(EXPORTED_ON).first()[0]


def _compared(held: DataFrame, new: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Held and new rows side by side, as structs ``old`` and ``new``, and whether they are ``same``.

    Both sides are shuffled once, on the key.
    """
    old = held.select(F.col(key).alias("old_key"), F.struct(*columns, "valid_from").alias("old"))
    fresh = new.select(F.col(key).alias("new_key"), F.struct(*columns, "valid_from").alias("new"))
    same = F.struct(*[F.col("old")[c] for c in columns]).eqNullSafe(F.struct(*[F.col("new")[c] for c in columns]))
    return (old.join(fresh, F.col("old_key") == F.col("new_key"), "full")
            .withColumn("same", F.col("old").isNotNull() & F.col("new").isNotNull() & same))


def apply_export(spark: SparkSession, export: DataFrame, exported_on: date, table: str, database: str,
                 key: str) -> None:
    """Bring the history of ``table`` up to a full export, with one row for each ``key``.

    Exports are applied in the order of their dates.  Applying the latest again changes nothing.
    Refused are an older export, another one of the same date, and an empty one, which
    would end every version.  Values are compared exactly, and NULL equals NULL.
    """
    if export.isEmpty():
        raise ExportRefused(f"the export of {exported_on} has no rows")
    ensure_database(spark, database)
    new = export.withColumn("valid_from", F.lit(exported_on))
    ended, current = new.limit(0), new
    if table_exists(spark, database, table):
        held = spark.table(qualified(database, table))
        last = _last_export(held)
        both = _compared(held, new, export.columns, key)
        if last == exported_on and both.where("NOT same").isEmpty():
            return
        if last >= exported_on:
            raise ExportRefused(f"{table} already holds another export of {last}")
        ended = both.where("old IS NOT NULL AND NOT same").select("old.*")
        current = both.where("new IS NOT NULL").select(F.when(F.col("same"), F.col("old")).otherwise(F.col("new")).alias("row")).select("row.*")
    # Not visible until the current versions carry this date; a run that was stopped writes it again.
    ended.write.mode("overwrite").parquet(f"{_ended_location(spark, table, database)}/valid_to={exported_on}")
    publish_table(current.withColumn(EXPORTED_ON, F.lit(exported_on)), table, database)


def read_history(spark: SparkSession, table: str, database: str) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to``, which is NULL while the version holds."""
    current = spark.table(qualified(database, table))
    ended = (spark.read.parquet(_ended_location(spark, table, database))
             .withColumn("valid_to", F.col("valid_to").cast("date"))
             .where(F.col("valid_to") <= F.lit(_last_export(current))))
    return current.drop(EXPORTED_ON).withColumn("valid_to", F.lit(None).cast("date")).unionByName(ended)
