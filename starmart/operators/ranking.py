"""Exact positions in a total order, computed without a single-partition sort.

A window with no ``PARTITION BY`` moves every row into one task.  Here the
rows are range-partitioned and sorted within each partition instead; each
partition then counts its rows, a running sum over those counts (one row per
partition, a few thousand at most) gives each partition's offset, and a
row's position is its partition's offset plus its index inside the
partition.  The offsets table is bounded by the partition count, so joining
it back is a broadcast of known size.

The tagged rows are checkpointed before they are counted: range boundaries
come from a sample, and two separate evaluations could draw different
boundaries, so counts and rows must come from one materialization.  The
checkpoint also cuts the lineage, so a lost executor re-reads the written
rows instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

_ID_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_positions(df: DataFrame, order_by: Sequence[Column], position: str = "position",
                     total: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the order ``order_by``.

    ``order_by`` must be a total order (end with a unique column) for the
    positions to be repeatable.  With ``total``, also add the row count.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    ensure_checkpoint_dir(spark)
    tagged = (ranged.withColumn("__pid", F.spark_partition_id())
              .withColumn("__idx", F.monotonically_increasing_id() -
                          F.shiftleft(F.col("__pid").cast("long"), _ID_SHIFT))
              .checkpoint(eager=True))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"))
    out = tagged.join(F.broadcast(offsets), "__pid").withColumn(
        position, F.col("__offset") + F.col("__idx") + 1)
    if total:
        out = out.withColumnRenamed("__total", total)
    return out.drop("__pid", "__idx", "__offset", "__total")


def quantile_score(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position: 1 + floor(buckets * (i - 1) / n)."""
    return (F.lit(1) + F.floor(F.lit(buckets) * (position - 1) / total)).cast("int")


def order_statistics(df: DataFrame, group: str, value: str, stats: dict[str, float | None],
                     rows: str | None = None) -> DataFrame:
    """Exact order statistics of ``value`` per ``group``.

    ``stats`` maps an output column to ``None`` for the median (mean of the
    two middle values for an even count) or to ``q`` for the nearest-rank
    quantile, the value at rank ceil(q * n); 1.0 is the maximum.  NULL values
    have no rank.  ``rows`` adds the group's number of rows, NULL values
    included.  A group without a value, and the NULL group, are left out.

    Equal values are counted before anything is sorted, and a group spreads
    over as many range partitions as its distinct values fill, so neither a
    large group nor an often-repeated value gathers in one task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [F.col(group), F.col(value).asc_nulls_last()]
    counted = (df.where(F.col(group).isNotNull()).groupBy(group, value)
               .agg(F.count(F.lit(1)).alias("__n"))
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
               .withColumn("__pid", F.spark_partition_id())
               .checkpoint(eager=True))
    # One row per group and partition: how many values lie in the partitions before.
    ranked = F.when(F.col(value).isNotNull(), F.col("__n")).otherwise(0)
    whole = Window.partitionBy(group)
    before = whole.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    shares = (counted.groupBy(group, "__pid")
              .agg(F.sum(ranked).alias("__here"), F.sum("__n").alias("__rows"))
              .select(group, "__pid",
                      F.coalesce(F.sum("__here").over(before), F.lit(0)).alias("__before"),
                      F.sum("__here").over(whole).alias("__known"),
                      F.sum("__rows").over(whole).alias("__rows")))
    so_far = Window.partitionBy(group, "__pid").orderBy(F.col(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (counted.where(F.col(value).isNotNull()).join(shares, [group, "__pid"])
              .withColumn("__last", F.col("__before") + F.sum("__n").over(so_far)))

    def at(rank: Column) -> Column:
        return (F.col("__last") - F.col("__n") < rank) & (rank <= F.col("__last"))

    n = F.col("__known")
    aggs = [F.first("__rows").alias(rows)] if rows else []
    wanted = F.lit(False)
    for name, q in stats.items():
        ranks = ([F.floor((n + 1) / 2), F.ceil((n + 1) / 2)] if q is None
                 else [F.greatest(F.lit(1), F.ceil(F.lit(q) * n))])
        found = [F.max(F.when(at(rank), F.col(value))) for rank in ranks]
        aggs.append((found[0] if q is not None else (found[0] + found[1]) / 2).alias(name))
        for rank in ranks:
            wanted = wanted | at(rank)
    return placed.where(wanted).groupBy(group).agg(*aggs)
