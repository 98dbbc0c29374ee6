"""Sets of keys that rows of large tables are looked up in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

FEW_KEYS = 1_000_000


def few_or_many(keys: DataFrame) -> DataFrame:
    """Store ``keys``; joins send up to ``FEW_KEYS`` of them to every task, so that the other side is not shuffled.

    More keys are joined as Spark plans it.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    stored = keys.checkpoint()
    return F.broadcast(stored) if stored.count() <= FEW_KEYS else stored
