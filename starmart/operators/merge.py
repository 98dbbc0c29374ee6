"""Keyed merges (upserts) into immutable Parquet tables.

Parquet tables have no in-place update, so a merge computes the table's next
version as one relational plan -- the stored rows whose key is not being
replaced, plus the winning new rows -- and the table then switches to that
version atomically (see ``starmart.sources.publish``).  Both sides are
shuffled once on the key; rows with a NULL key never match and are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (put the winner first).

    Spark keeps only the top row per key in each partition before the
    shuffle, so a key repeated many times costs little.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           null_safe: bool = False) -> DataFrame:
    """Rows of ``updates`` replace ``target`` rows with equal keys; new keys are
    inserted; other target rows are kept.  ``updates`` should hold one row
    per key.  By default a NULL key matches nothing, so such rows are
    appended; with ``null_safe`` NULL keys match each other."""
    renamed = updates.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).distinct()
    if null_safe:
        cond = [target[k].eqNullSafe(renamed[f"__k{i}"]) for i, k in enumerate(keys)]
    else:
        cond = [target[k] == renamed[f"__k{i}"] for i, k in enumerate(keys)]
    kept = target.join(renamed, on=cond, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def merge_latest(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                 newer_first: Sequence[Column]) -> DataFrame:
    """Keep, per key, the best of the stored row and the arriving rows.

    ``newer_first`` orders candidate rows so that the row to keep comes
    first; on a tie the stored row stays, which makes replaying the same
    updates a no-op.  Rows with a NULL key form one group like any other key.
    """
    both = (target.withColumn("__stored", F.lit(0))
            .unionByName(updates.select(*target.columns).withColumn("__stored", F.lit(1))))
    return latest_per_key(both, keys, [*newer_first, F.col("__stored").asc()]).drop("__stored")
