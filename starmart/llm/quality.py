"""Quality rules: text statistics, and lines that many documents of a source repeat.

The text statistics are judged per document.  The method's own verdict looks
across documents: lines are lower-cased, trimmed and hashed, the distinct documents that
carry each line are counted per source, lines above the limit are taken out,
and a document of which too little is left is rejected.

Copies of one document must not make its own lines look like boilerplate.  Exact copies in a source
count once.  Near copies share nearly all their words, while documents that only share
a menu or footer have words of their own.  So for each frequent line, the documents that carry it are compared by
min-hashes of their word shingles: the share of different min-hashes is about the share of
words that they don't have in common.  A line whose carriers are near copies is left in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import indexes, let, none_of, total
from starmart.llm.storage import stored

WORD = none_of(" \t\n\v\f\r") + "+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line is boilerplate when more than this share of a source's distinct
# documents carry it, and more than a handful.
MAX_LINE_SHARE = 0.02
HANDFUL = 5
# Near copies have at least 0.8 of all their shingles in common, so at most 0.11 are a document's own.
NEAR_COPY_SHARE = 0.12
SHINGLE = 5
# Arbitrary constants; each gives the shingles' hashes another order.
_ORDERS = [k * 0x9E3779B97F4A7C15 % 2**63 for k in range(1, 9)]
# A document is depleted when less than this share of its characters is left.
MIN_CHARACTERS_LEFT = 0.3


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice, from the windows' hashes."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(p: Column) -> Column:
        twice = F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))).cast("bigint")))

    any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(any_repeat, let(let(placed, repeats), covered)).otherwise(F.lit(0).cast("bigint"))


def _line_keys(lines: Column) -> Column:
    """What tells lines apart: the hash of each, lower-cased and trimmed; null for blank lines."""
    def key(line: Column) -> Column:
        return let(F.trim(F.lower(line)), lambda x: F.when(x != "", F.xxhash64(x)))

    return F.transform(lines, key)


def _text_statistics(text: Column) -> Column:
    """The statistics of a text that is not null."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))

    def window_hashes(hashes: Column) -> Column:
        return F.transform(indexes(F.size(hashes) - (WINDOW - 1)),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return let(words, lambda w: let(let(F.transform(w, lambda x: F.xxhash64(x)), window_hashes), lambda h: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(h).alias("n_repeat_words"))))


def _frequent_lines(documents: DataFrame) -> DataFrame:
    """(source, line, documents): the keys of lines that too many distinct texts of a source carry."""
    text = F.coalesce("text", F.lit(""))
    keys = F.array_distinct(F.filter(_line_keys(F.split(text, "\n", -1)), lambda x: x.isNotNull()))
    # The null line stands for the text itself, so its count is that of the source's texts.
    counts = stored(documents.select(
        F.coalesce("source", F.lit("")).alias("source"), F.xxhash64(text).alias("text_hash"),
        F.explode(F.concat(F.array(F.lit(None).cast("bigint")), keys)).alias("line")).distinct()
        .groupBy("source", "line").agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("line").isNull() | (F.col("documents") > HANDFUL)))
    sources = counts.where("line is null").select("source", F.col("documents").alias("all_documents"))
    return (counts.where("line is not null").join(sources, "source")
            .where(F.col("documents") > MAX_LINE_SHARE * F.col("all_documents"))
            .select("source", "line", "documents"))


def _min_hashes(text: Column) -> Column:
    """The smallest shingle hash of a text in each of several orders."""
    def shingles(hashes: Column) -> Column:
        return F.transform(indexes(F.greatest(F.size(hashes) - (SHINGLE - 1), F.lit(1))),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE)]))

    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return let(let(F.transform(words, lambda x: F.xxhash64(x)), shingles), lambda h: F.array(*[
        F.array_min(F.transform(h, lambda x, order=order: x.bitwiseXOR(F.lit(order)))) for order in _ORDERS]))


def boilerplate_lines(documents: DataFrame) -> DataFrame:
    """Per source, the keys of the lines that too many different documents carry.

    A line in over 2 % of a source's documents: there are at most 50 times as many as a document has lines.
    """
    frequent = stored(_frequent_lines(documents))
    candidates = stored(frequent.groupBy("source").agg(F.collect_list("line").alias("lines")))
    text = F.coalesce("text", F.lit(""))
    carriers = (documents.select(F.coalesce("source", F.lit("")).alias("source"), text.alias("text"))
                .join(candidates, "source")
                .select("source", "text", F.array_intersect(_line_keys(F.split("text", "\n", -1)), "lines").alias("lines"))
                .where(F.size("lines") > 0).select("source", "lines", _min_hashes(F.col("text")).alias("hashes")))
    different = (carriers.select("source", F.explode("lines").alias("line"), "hashes")
                 .select("source", "line", F.posexplode("hashes").alias("order", "hash")).distinct()
                 .groupBy("source", "line").agg((F.count(F.lit(1)) / len(_ORDERS)).alias("different")))
    return (frequent.join(different, ["source", "line"])
            .where(F.col("different") > 1 + NEAR_COPY_SHARE * (F.col("documents") - 1))
            .groupBy("source").agg(F.collect_list("line").alias("lines")))


def _without_boilerplate(text: Column, boilerplate: Column) -> Column:
    """What is left of a text, the lines taken out, and the characters before and after."""
    def cut(lines: Column, keys: Column, hits: Column) -> Column:
        kept = F.filter(lines, lambda x, i: ~F.coalesce(F.array_contains(hits, F.get(keys, i)), F.lit(False)))
        return let(kept, lambda k: F.struct(
            F.when(F.size(hits) > 0, F.array_join(k, "\n")).otherwise(text).alias("text"),
            (F.size(lines) - F.size(k)).cast("bigint").alias("n_lines"),
            _visible(lines).alias("characters"), _visible(k).alias("left")))

    return let(F.split(text, "\n", -1), lambda lines: let(_line_keys(lines), lambda keys: let(
        F.array_intersect(keys, F.coalesce(boilerplate, F.array().cast("array<bigint>"))),
        lambda hits: cut(lines, keys, hits))))


def _visible(lines: Column) -> Column:
    """The characters of all lines without the spaces around them."""
    return total(F.transform(lines, lambda x: F.length(F.trim(x)).cast("bigint")))


def _judged(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as the struct ``row``, with ``cut``, ``statistics``, ``base_failed`` and ``kept``."""
    # Stored, so that Spark knows how small the list is before it plans the join.
    common = stored(boilerplate_lines(documents))
    text = F.coalesce("row.text", F.lit(""))
    parts = (documents.select(F.struct("*").alias("row"), F.coalesce("source", F.lit("")).alias("source"))
             .join(common, "source", "left")
             .select("row", _text_statistics(text).alias("statistics"),
                     _without_boilerplate(text, F.col("lines")).alias("cut")))
    base_failed = ((F.col("statistics.n_words") < MIN_WORDS)
                   | (100 * F.col("statistics.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("statistics.n_words")))
    depleted = F.col("cut.left") < MIN_CHARACTERS_LEFT * F.col("cut.characters")
    return parts.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~depleted})


def _text_left() -> Column:
    return F.when(F.col("row.text").isNotNull(), F.col("cut.text"))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: its statistics, ``base_failed``, ``kept`` and the ``text`` without boilerplate.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    8-word windows.  ``kept`` is false for those and for depleted documents.
    The statistics are those of the whole text.  A null source is a source of
    its own; rows may repeat a doc_id.
    """
    return _judged(documents).select(
        "row.doc_id", "statistics.*", "base_failed", "kept", F.col("cut.n_lines").alias("n_boilerplate_lines"),
        _text_left().alias("text"))


def passing_documents(documents: DataFrame) -> DataFrame:
    """The rows that ``quality_rules`` keeps, their texts without boilerplate; rows without doc_id are judged too."""
    return _judged(documents).where("kept").select(*[
        _text_left().alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
