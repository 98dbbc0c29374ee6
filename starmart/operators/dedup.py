"""Exact distinct rows without shuffling whole rows.

``df.distinct()`` shuffles every column of every row, including long free
text.  Here only a 64-bit hash of each row is shuffled first: a row whose
hash occurs once is distinct as it stands, and only the rows that share a
hash with another row (exact repeats, or the rare hash collision) go through
an exact full-row ``distinct``.  The result is exact; the saving is that the
bulky columns of the unique rows never cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows of ``df``, projected onto ``keep`` (default: all).

    The projection is taken after de-duplication, so two distinct rows that
    agree on ``keep`` both appear.
    """
    cols = list(keep) if keep is not None else df.columns
    hashed = df.withColumn("__row_hash", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    shared = (hashed.groupBy("__row_hash").agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).select("__row_hash"))
    single = hashed.join(shared, "__row_hash", "left_anti").select(*cols)
    repeated = (hashed.join(shared, "__row_hash", "left_semi").drop("__row_hash")
                .distinct().select(*cols))
    return single.unionByName(repeated)
