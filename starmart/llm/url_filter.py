"""URL rules checked by a cascade of Bloom filters: exact, and without a join.

The first filter holds the listed keys.  The second holds every other key of the
corpus that the first takes for a listed one, the third the listed keys that the
second takes for others, and so on until no key is mistaken.  Because every key
of the corpus was tried while the cascade was built, its answers for that corpus
are exact, though it takes only about ten bits per listed key.

Filters travel inside the query plan as constants, so checking is a scan with
built-in expressions.  ``MAX_BITS`` bounds each filter; a longer list is refused
with an error that says so.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import let
from starmart.llm.storage import stored

MAX_BITS = 1 << 25
FIRST_ERROR_RATE = 0.01
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class BloomFilter:
    words: str
    bits: int
    seeds: list[int]

    def may_contain(self, key: Column) -> Column:
        table = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded into one constant
        test = F.lit(True)
        for seed in self.seeds:
            at = _position(key, seed, self.bits)
            bit = F.getbit(F.get(table, (at / 64).cast("int")), (at % 64).cast("int"))
            test = test & (bit == 1)
        return test


def _position(key: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(bits))


def build_filter(keys: DataFrame, count: int, error_rate: float, seed: int) -> BloomFilter:
    """A filter of the ``count`` values in column ``key``."""
    per_key = math.log2(1 / error_rate)
    bits = 64 * math.ceil(max(1, count) * per_key / math.log(2) / 64)
    if bits > MAX_BITS:
        raise ValueError(f"{count} keys need {bits} bits, over the {MAX_BITS} that a filter may take")
    seeds = [seed * 64 + k for k in range(max(1, round(per_key)))]
    at = keys.select(F.explode(F.array(*[_position(F.col("key"), s, bits) for s in seeds])).alias("at"))
    one = F.lit(1).cast("bigint")
    rows = (at.groupBy((F.col("at") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", one, (F.col("at") % 64).cast("int"))).alias("value"))
            .collect())  # at most MAX_BITS / 64
    table = {r["word"]: r["value"] for r in rows}
    return BloomFilter(",".join(str(table.get(k, 0)) for k in range(bits // 64)), bits, seeds)


@dataclass
class Cascade:
    filters: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key of the universe."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.filters[level].may_contain(key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for the keys ``listed`` among all keys of ``universe`` (column ``key``)."""
    inside = stored(listed.select("key").distinct())
    filters = [build_filter(inside, inside.count(), FIRST_ERROR_RATE, 0)]
    mistaken = universe.where(filters[0].may_contain(F.col("key"))).select("key").distinct()
    outside = stored(mistaken.join(inside, "key", "left_anti"))
    while count := outside.count():
        filters.append(build_filter(outside, count, 0.5, len(filters)))
        inside, outside = outside, stored(inside.where(filters[-1].may_contain(F.col("key"))))
    return Cascade(filters)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Path: from there up to ``?``, ``#`` or the end.  Both are empty without ``://``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def _keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every rule that could fit: host and parent domains with each leading part of the path."""
    def domains(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                           lambda k: F.array_join(F.slice(parts, -k, k), "."))

    def folders(parts: Column) -> Column:
        return F.when(F.size(parts) > 1, F.transform(
            F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(depth))),
            lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))))

    every = let(let(F.split(path, "/"), folders), lambda ps: F.flatten(F.transform(
        let(F.split(host, "\\."), domains), lambda d: F.transform(ps, lambda p: F.concat(d, p)))))
    return F.coalesce(F.when(host != "", every), F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, the longest rule that fits, and the verdict.

    ``rules`` has ``key`` (host and path, ending in ``/``) and ``verdict`` (``block`` or
    ``allow``); where a key is listed twice, ``block`` holds.  A rule fits its host and
    all subdomains if the path starts with the rule's.  URLs that no rule fits are
    allowed, and so are null URLs and text without ``://``.
    """
    rules = stored(rules.select("key", "verdict"))
    bounds = rules.agg(F.max(F.size(F.split(F.split("key", "/")[0], "\\."))).alias("labels"),
                       F.max(F.size(F.split("key", "/")) - 1).alias("depth"),
                       F.count_if(~F.coalesce(F.col("key").endswith("/") & F.col("verdict").isin("block", "allow"),
                                              F.lit(False))).alias("wrong")).first()
    if bounds["wrong"]:
        raise ValueError("every rule needs a key that ends in / and the verdict block or allow")
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    keys = _keys(F.col("host"), F.col("path"), bounds["labels"] or 1, bounds["depth"] or 1)

    listed = build_cascade(rules, parts.select(F.explode(keys).alias("key")))
    blocked = build_cascade(rules.where("verdict = 'block'"), rules)
    fitting = F.filter(keys, lambda k: listed.contains(k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(
        F.length(k).alias("length"), F.length(F.substring_index(k, "/", 1)).alias("host"), k.alias("key"))))
    rule = F.col("rule")
    verdict = F.when(rule.isNotNull() & blocked.contains(rule), "block").otherwise("allow")
    return (parts.withColumn("rule", longest["key"])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict")))
