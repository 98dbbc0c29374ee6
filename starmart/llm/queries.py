"""Each operator of this package over its whole table in a folder of Parquet tables.

Every function takes (spark, folder), reads ``<folder>/<table>.parquet`` and returns
one row per document, page or piece.  Tokenizer files are looked for in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontaminate, html_text, licenses, line_dedup, near_join, packing, quality,
                          suffix_dedup, token_files, toxicity, url_filter)
from starmart.llm.storage import new_folder

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the longest URL rule that fits, and block or allow."""
    rules = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("verdict")) for k, v in URL_RULES.items()])
    return url_filter.judge_urls(_table(spark, folder, "pages"), spark.range(1).select(F.inline(rules)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and its place."""
    return decontaminate.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without 50-byte strings that earlier documents have."""
    cut = suffix_dedup.remove_repeated_substrings(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw a fifth of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(documents, labels)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what the files say about each."""
    files = new_folder(spark, "tokens-")
    manifest = token_files.write_token_files(
        _table(spark, folder, "documents"), files, _tokenizer("word_bpe_49k.json"), FILE_END_ID)
    return token_files.read_token_files(spark, files, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents name licenses or hold their notices."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of up to 2048 ids."""
    return packed(_table(spark, folder, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    """The pieces of ``documents`` with a checksum in place of their ids."""
    pieces = packing.pack_documents(documents, _tokenizer("byte_bpe_50k.json"), SEQUENCE_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "step_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages of several lines that earlier ones have cut out."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics, whether the quality rules keep it, and its text without boilerplate."""
    return quality.quality_rules(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their 3-word shingles, directly or through others."""
    return near_join.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what surrounds the article."""
    return html_text.extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
