"""Marts brought up to date from newer exports by writing only what changed.

What the exports now say is compared with what is stored, so it doesn't matter why a row differs: a late
order update, a changed lookup or a row that is gone.  A run that stopped anywhere is finished
by the next one in the same way, and one with nothing to do writes nothing.

* The sales fact is stored by purchase month.  Months are compared by row counts and sums of row hashes,
  which needs no shuffle of whole rows; only months that differ are compared row by row and written.
* Dimensions are compared row by row.  New rows are appended; a table is written anew
  only if it lost rows, as a changed row does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.marts import FACT_SALES_COLUMNS
from starmart.plans.warehouse import MART_MODELS, Warehouse
from starmart.session import ensure_checkpoint_dir
from starmart.sources.publish import publish_table, qualified, table_exists, write_version

FACT = "fact_sales"
MONTH = "purchased_month"
REPORT = "model string, n_added bigint, n_removed bigint, n_rows bigint"


def changed_rows(held: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that occur more often in ``new`` (``_more`` > 0) or in ``held`` (< 0); NULL equals NULL."""
    both = held.withColumn("_more", F.lit(-1)).unionByName(new.withColumn("_more", F.lit(1)))
    return both.groupBy(*held.columns).agg(F.sum("_more").alias("_more")).where("_more != 0")


def _added_and_removed(changes: DataFrame) -> tuple[int, int]:
    more = F.col("_more")
    return tuple(changes.agg(F.coalesce(F.sum(F.greatest(more, F.lit(0))), F.lit(0)),
                             F.coalesce(F.sum(F.greatest(-more, F.lit(0))), F.lit(0))).first())


def _update_dimension(spark: SparkSession, new: DataFrame, name: str, database: str) -> tuple[int, int]:
    table = qualified(database, name)
    if not table_exists(spark, database, name):
        publish_table(new, name, database)
        return spark.table(table).count(), 0
    changes = changed_rows(spark.table(table), new).checkpoint()
    added, removed = _added_and_removed(changes)
    if removed:
        publish_table(new, name, database)
    elif added:
        repeats = changes.withColumn("_more", F.explode(F.sequence(F.lit(1), F.col("_more").cast("int"))))
        repeats.drop("_more").write.insertInto(table)
    return added, removed


def _by_month(fact: DataFrame) -> DataFrame:
    """The fact with its purchase month as a number like 201807; 0 without a purchase date."""
    day = F.col("purchased_date")
    return fact.withColumn(MONTH, F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)))


def _fingerprints(fact: DataFrame, side: str) -> DataFrame:
    """One value for each month, which differs if any row does: the number of rows and two sums of 64-bit hashes."""
    # Hashes skip NULLs, so where they stand is hashed too.
    columns = [x for c in FACT_SALES_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return fact.groupBy(MONTH).agg(F.struct(F.count(F.lit(1)), *sums).alias(side))


def _update_fact(spark: SparkSession, fact: DataFrame, database: str) -> tuple[int, int]:
    table = qualified(database, FACT)
    new = _by_month(fact)
    if not table_exists(spark, database, FACT) or MONTH not in spark.table(table).columns:
        publish_table(new.hint("rebalance", MONTH), FACT, database, partition_by=[MONTH])
        return spark.table(table).count(), 0
    held = spark.table(table)
    months = (_fingerprints(held, "held").join(_fingerprints(new, "new"), MONTH, "full")
              .where("NOT held <=> new").select(MONTH, F.col("new").isNotNull().alias("has_rows")).collect())
    if not months:
        return 0, 0
    changed = F.col(MONTH).isin([m[MONTH] for m in months])
    location = write_version(new.where(changed).hint("rebalance", MONTH), database, FACT, [MONTH])
    written = spark.read.schema(held.schema).parquet(location)
    added, removed = _added_and_removed(changed_rows(held.where(changed), written))
    for m in months:
        part = f"PARTITION ({MONTH} = {m[MONTH]})"
        if m["has_rows"]:
            folder = f"LOCATION '{location}/{MONTH}={m[MONTH]}'"
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} {folder}")
            spark.sql(f"ALTER TABLE {table} {part} SET {folder}")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {part}")
    spark.sql(f"REFRESH TABLE {table}")
    return added, removed


def update_marts(spark: SparkSession, wh: Warehouse, database: str) -> DataFrame:
    """Make the five marts of ``database`` equal to the models of ``wh``; marts that don't exist are built.

    Returns (model, n_added, n_removed, n_rows): the rows that a mart has beyond its earlier ones, the
    earlier ones that it no longer has, and its rows now.  Each repeat of a row counts, and a changed row
    counts in both.  The stored fact has a column more, ``purchased_month``.
    """
    ensure_checkpoint_dir(spark)
    report = []
    for name in MART_MODELS:
        new = wh.model(name)
        added, removed = (_update_fact(spark, new, database) if name == FACT
                          else _update_dimension(spark, new, name, database))
        report.append((name, added, removed, spark.table(qualified(database, name)).count()))
    return spark.createDataFrame(report, REPORT)
