"""Exact distinct rows via row hashes, against Spark's own distinct."""

from __future__ import annotations

from raw_tables import data_dir

from starmart.operators.dedup import distinct_rows
from starmart.plans.warehouse import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_matches_distinct_on_reviews_with_repeats(spark):
    reviews = Warehouse.from_parquet(spark, data_dir("odd")).raw("order_reviews")
    assert _rows(distinct_rows(reviews)) == _rows(reviews.distinct())
    kept = ["order_id", "review_score"]
    assert _rows(distinct_rows(reviews, kept)) == _rows(reviews.distinct().select(*kept))


def test_nulls_and_projection_keep_distinct_rows(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", None, 1), ("a", "x", 1), (None, None, None), (None, None, None)],
        "k string, t string, v int")
    assert _rows(distinct_rows(df)) == _rows(df.distinct())
    assert _rows(distinct_rows(df, ["k", "v"])) == [("a", 1), ("a", 1), (None, None)]
