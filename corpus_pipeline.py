"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept; ``run`` writes every result but the last to shared storage and reads it again,
so that a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontaminate, line_dedup, near_join, quality, queries
from starmart.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; take boilerplate lines out of the others."""
    return quality.passing_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of several lines that an earlier document has; drop emptied documents."""
    return line_dedup.distinct_passages(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_join.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *first, (_, last) = STAGES
    for _, stage in first:
        docs = stored(stage(spark, docs, folder), "stage-")
    return last(spark, docs, folder)
