"""License scan: exact phrases, and an exact containment join with notice templates.

The join finds every passage that holds at least ``THRESHOLD`` of a template's
distinct words.  Template words are ordered by how many documents of the
corpus have them, rarest first.  A passage that reaches the threshold must have
one of the template's first ``size - needed + 1`` words (prefix filter), must be
long enough (length filter), and the words from the first shared one on must
suffice (positional filter).  Only texts that have enough words of some template
anywhere are cut into passages; nearly all others are settled by one look.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import indexes, let, none_of
from starmart.llm.storage import stored

# Words are ASCII letters and digits and all other characters beyond ASCII.
WORD = none_of("".join(chr(c) for c in range(128) if not chr(c).isalnum())) + "+"
THRESHOLD = 0.9

# Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of the notices that licenses ask to be put into a work.
TEMPLATES = {
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file "
                     "except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of "
                  "the gnu general public license as published by the free software foundation",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files the software to deal in the software without restriction",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def rarest_first(hits: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` by the number of documents that have each word; ties in text order."""
    counted = hits.select(F.explode("hits").alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}  # one row per template word at most
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _at(words: Column, start: Column, phrase: str) -> Column:
    """Whether the phrase's words stand at ``start``."""
    test = F.lit(True)
    for k, word in enumerate(phrase.split()):
        test = test & (F.get(words, start + k) == word)
    return F.coalesce(test, F.lit(False))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``documents``: where phrases stand, labels, and the best containment.

    Words are runs of ASCII letters, digits and non-ASCII characters in lower
    case; places count words from 0.  ``score`` is 1 where a phrase stands, else
    the largest share of a template found in a passage if that reaches
    ``threshold``, else 0.  Null and empty texts have no words and no labels.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    vocabulary = sorted({w for s in sets.values() for w in s})
    needed = {label: max(1, math.ceil(threshold * len(s) - 1e-9)) for label, s in sets.items()}
    # Any passage as long as the longest template lies within one window of twice that length.
    step = max([len(t.split()) for t in templates.values()], default=1)

    def places(words: Column) -> Column:
        first_words = _strings(sorted({p.split()[0] for p in phrases}))

        def hit(i: Column) -> Column:
            test = F.lit(False)
            for phrase in phrases:
                test = test | _at(words, i, phrase)
            return test
        return F.when(F.arrays_overlap(words, first_words), F.filter(indexes(F.size(words)), hit)).otherwise(
            F.array().cast("array<int>"))

    def label_at(words: Column, at: Column, phrase: str) -> Column:
        return F.when(F.exists(at, lambda i: _at(words, i, phrase)), F.lit(phrases[phrase]))

    def labels_at(words: Column, at: Column) -> Column:
        return F.array_compact(F.array(*[label_at(words, at, phrase) for phrase in phrases]))

    def could_match(hits: Column) -> Column:
        """Whether the whole text has enough words of any template."""
        test = F.lit(False)
        for label, s in sets.items():
            test = test | (F.size(F.array_intersect(hits, _strings(s))) >= needed[label])
        return test

    def judged(words: Column) -> Column:
        return let(places(words), lambda at: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.size(at).cast("bigint").alias("n_base"),
            F.get(at, F.lit(0)).cast("bigint").alias("first_word"),
            F.when(F.size(at) > 0, F.element_at(at, -1)).cast("bigint").alias("last_word"),
            F.array_sort(F.array_distinct(labels_at(words, at))).alias("phrase_labels"),
            let(F.array_intersect(words, _strings(vocabulary)), lambda hits: F.struct(
                hits.alias("hits"), F.when(could_match(hits), words).alias("words"))).alias("x")))

    text = F.coalesce("text", F.lit(""))
    scanned = stored(documents.select("doc_id", let(_words(text), judged).alias("found"))
                     .select("doc_id", "found.*").select("*", "x.*").drop("x"))

    order = {w: k for k, w in enumerate(rarest_first(scanned, vocabulary))}
    prefixes = {label: sorted(s, key=order.__getitem__)[:len(s) - needed[label] + 1]
                for label, s in sets.items()}

    def contained(window: Column, label: str) -> Column:
        """The share of the template in a window, if it reaches the threshold."""
        template = sorted(sets[label], key=order.__getitem__)
        common = F.array_intersect(_strings(template), window)
        # From the first shared word on, enough words of the template must be left.
        left = len(template) - F.array_position(_strings(template), F.get(common, F.lit(0))) + 1
        return F.when((F.size(window) >= needed[label])
                      & F.arrays_overlap(window, _strings(prefixes[label]))
                      & (left >= needed[label]) & (F.size(common) >= needed[label]),
                      F.size(common) / F.lit(float(len(template))))

    def best(windows: Column, label: str) -> Column:
        share = F.array_max(F.transform(windows, lambda w: contained(w, label)))
        return F.struct(F.lit(label).alias("label"), share.alias("share"))

    windows = F.transform(indexes(F.ceil(F.size("words") / F.lit(step)).cast("int")),
                          lambda i: F.array_distinct(F.slice("words", i * step + 1, 2 * step)))
    matches = F.array().cast("array<struct<label:string,share:double>>")
    if templates:
        matches = F.when(F.col("words").isNotNull(), F.filter(
            let(windows, lambda ws: F.array(*[best(ws, label) for label in templates])),
            lambda x: x["share"].isNotNull())).otherwise(matches)
    found = scanned.withColumn("matches", matches)
    every = F.array_sort(F.array_union("phrase_labels", F.col("matches.label")))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.share"), F.lit(0.0)))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join(every, ",").alias("labels"), score.alias("score"))
