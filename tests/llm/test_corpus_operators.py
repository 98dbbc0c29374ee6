"""Corpus operators on small made-up rows, held against plain Python versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (decontaminate, licenses, line_dedup, near_join, packing, quality, suffix_array,
                          suffix_dedup, token_files, toxicity, url_filter)

SCHEMA = "doc_id bigint, text string, source string, number string"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


LONG = _words(1, 400)
# The column ``number`` clashes with names that operators use for themselves.
ROWS = [(1, LONG, "a", "x"), (2, LONG, "a", "x"), (3, LONG.replace(LONG[:5], "edit", 1), None, None),
        (4, None, "b", "x"), (5, "", "b", "x"), (6, "Two words", "b", "x"), (7, _words(2, 30), "b", None),
        (8, "  \n\n ", None, "x"), (8, "  \n\n ", None, "x"), (9, "é" * 40 + "\n" + LONG[:120], "c", "x"),
        (None, LONG, "a", "x")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_share_the_smallest_id(documents, empty):
    groups = {r.doc_id: r.component_id for r in near_join.near_duplicate_groups(documents).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, None: None}
    assert near_join.near_duplicate_groups(empty).count() == 0
    kept = near_join.keep_one_per_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(ROWS) - 2


def test_signature_tree_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 120, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(90, 120), replace=False),
                                      rng.integers(0, 2**63, rng.integers(0, 12), dtype=np.uint64)]))
            for _ in range(150)]
    sets.sort(key=len)

    def groups(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return [label.index(x) for x in label]

    every = []
    for a, x in enumerate(sets):
        for b in range(a):
            common = len(np.intersect1d(x, sets[b]))
            if 100 * common >= 85 * (len(x) + len(sets[b]) - common):
                every.append((a, b))
    assert every and groups(near_join.linked_pairs(sets, 85)) == groups(every)


@pytest.mark.parametrize("direct", [1_000_000, 4])
def test_suffixes_are_sorted_also_by_recursion(monkeypatch, direct):
    monkeypatch.setattr(suffix_array, "DIRECT_SORT", direct)
    monkeypatch.setattr(suffix_array.SuffixQueue.__init__, "__defaults__", (20,))  # queues go to disk
    rng = np.random.default_rng(5)
    for _ in range(40):
        text = np.append(rng.integers(1, 4, rng.integers(1, 60)), 0)
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array.suffix_order(text, 100).tolist() == expected


def test_substrings_of_earlier_documents_go(documents, empty):
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_substrings(documents).collect()}
    assert (found[1].n_removed, found[2].n_removed, found[2].n_spans) == (0, len(LONG), 1)
    assert bytes(found[9].kept) == ("é" * 40 + "\n").encode()
    assert bytes(found[None].kept) == LONG.encode() and found[4].n_bytes == 0
    assert suffix_dedup.remove_repeated_substrings(empty).count() == 0


def test_repeated_lines_go_from_later_documents(spark, empty):
    lines = [_words(k, 8) for k in range(40)]
    rows = [(1, "\n".join(lines), "a", "x"), (2, "\n".join(["new start", *lines, "new end"]), "a", "x"),
            (3, None, "a", "x"), (4, lines[0], "a", None), (None, "\n".join(lines), "a", "x")]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    text = {r.doc_id: r.text for r in cut.collect()}
    assert text[1] == text[None] == "\n".join(lines) and text[3] is None and text[4] == lines[0]
    assert len(text[2]) < len(rows[1][1]) / 3 and text[2].startswith("new start") and text[2].endswith("new end")
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_passages_go_whole(spark):
    rows, expected = [], {}
    for size in (2, 3, 4, 5, 6):
        for k in range(6):
            seed = 1000 * size + 100 * k
            passage = [_words(seed + i, 8) for i in range(size)]
            for copy in (0, 1):
                own = [_words(seed + 20 + 10 * copy + i, 8) for i in range(4)]
                rows.append((len(rows), "\n".join([*own[:2], *passage, *own[2:]]), "a", "x"))
                expected[len(rows) - 1] = "\n".join(own) if copy else rows[-1][1]
    long = _words(5, 60)
    rows += [(100, f"one\n{long}\ntwo", "a", "x"), (101, f"three\n{long}", "a", "x"), (102, "so\nso\nso", "a", "x")]
    expected |= {100: rows[-3][1], 101: "three\n", 102: "so\nso\nso"}
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in cut} == expected


def test_benchmark_passages_are_found(spark, documents, empty):
    item = " ".join(LONG.split()[50:90])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, _words(99, 30))],
                                      "item_id bigint, text string")
    rows = decontaminate.find_benchmark_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in rows} == {(d, 7, 50) for d in (1, 2, 3, None)}
    assert decontaminate.find_benchmark_passages(empty, benchmark).count() == 0
    assert decontaminate.find_benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_cut_off_benchmark_items_are_found(spark):
    item = _words(11, 104).split()
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    # 86 and 70 of the item's 100 shingles.
    rows = spark.createDataFrame([(1, " ".join(item[:90]), "a", "x"), (2, " ".join(item[:74]), "a", "x")], SCHEMA)
    found = decontaminate.find_benchmark_passages(rows, benchmark).collect()
    assert [(r.doc_id, r.similarity) for r in found] == [(1, 0.86)]


def test_fingerprint_index_finds_all_within_the_radius():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 500, dtype=np.uint64)
    index = decontaminate.FingerprintIndex(prints, 24)
    for query in prints[:20] ^ np.uint64(0x8421):
        expected = np.flatnonzero(np.bitwise_count(prints ^ query) <= 24)
        assert index.near(int(query)).tolist() == expected.tolist()


def test_packing_holds_every_id_once():
    rng = random.Random(4)
    lengths = [rng.choice((1, 7, 300, 2048, 5000)) for _ in range(200)]
    windows = packing.pack(lengths)
    held = sorted((d, s + k) for w in windows for n, d, s in w for k in range(n))
    assert held == [(d, k) for d, n in enumerate(lengths) for k in range(n)]
    totals = [sum(p[0] for p in w) for w in windows]
    assert all(t & (t - 1) == 0 and t <= 2048 for t in totals) and totals.count(2048) > len(totals) / 2


def test_token_files_hold_what_the_tokenizer_says(spark, documents, scratch_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(20, "it's  odd\t \n\n spaced\u00a0 text\u2003, 3.5%!", "a", "x"), (21, "e\u0301 \u0130K", "a", "x")]
    rows = documents.unionByName(spark.createDataFrame(odd, SCHEMA))
    manifest = token_files.write_token_files(rows, f"{scratch_dir}/tokens", path, 2)
    got = token_files.read_token_files(spark, f"{scratch_dir}/tokens", manifest).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {r[0]: r[1] or "" for r in [*ROWS, *odd]}
    for r in sorted(got, key=lambda r: r.start):
        expected = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)
    assert len(got) == len(ROWS) + 2


def test_url_rules(spark):
    urls = ["https://A.Example.net/en/x", "http://example.net/de", "x://net", "http://b.org/fr/?q=/", "no scheme", None]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "block")],
                                  "key string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.net", "example.net/en/", "allow"), 1: ("example.net", "net/", "block"),
                   2: ("net", None, "allow"), 3: ("b.org", "org/fr/", "block"), 4: ("", None, "allow"),
                   5: ("", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_quality_rules(spark, documents, empty):
    repeated = spark.createDataFrame([(30, " ".join([_words(5, 10)] * 4), "a", "x")], SCHEMA)
    got = {r.doc_id: r for r in quality.quality_rules(documents.unionByName(repeated)).collect()}
    assert got[1].kept and got[7].kept and got[30].n_repeat_words == 40 and got[30].base_failed
    assert not got[4].kept and got[8].n_words == 0
    assert quality.quality_rules(empty).count() == 0
    assert {r.doc_id for r in quality.passing_documents(documents).collect()} == {1, 2, 3, 7, 9, None}


def test_documents_that_share_most_words_count_one_by_one(spark):
    menu = _words(7, 80)
    rows = [(k, f"{_words(100 + k, 20)}\n{menu}", "a", "x") for k in range(30)]
    copies = [(100 + k, f"{_words(8, 20)}\n{_words(9, 20)}", "b", "x") for k in range(30)]
    got = {r.doc_id: r for r in quality.quality_rules(spark.createDataFrame(rows + copies, SCHEMA)).collect()}
    assert all(got[k].n_boilerplate_lines == 1 and not got[k].kept for k in range(30))
    assert all(got[100 + k].n_boilerplate_lines == 0 and got[100 + k].kept for k in range(30))


def test_a_footer_of_few_documents_is_boilerplate(spark):
    footer = _words(7, 80)
    rows = [(k, _words(100 + k, 25) + ("\n" + footer if k < 8 else ""), "a", "x") for k in range(200)]
    got = {r.doc_id: r for r in quality.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k for k, r in got.items() if r.n_boilerplate_lines} == {k for k, r in got.items() if not r.kept} == set(range(8))


@pytest.mark.parametrize("n_copies", [8, 60])
def test_near_copies_are_no_boilerplate(spark, n_copies):
    """Copies with another word here and there stay, while a footer of different documents goes."""
    lines = [_words(300 + k, 20) for k in range(10)]
    footer = "Imprint | Contact | " + _words(6, 5)

    def copy(k: int) -> str:
        edited = list(lines)
        edited[k % 10] = edited[k % 10].replace(edited[k % 10][:5], f"edit{k}", 1)
        return "\n".join(edited)

    rows = [(k, copy(k), "a", "x") for k in range(n_copies)]
    rows += [(1000 + k, _words(1000 + k, 60) + ("\n" + footer if k % 4 == 0 else ""), "a", "x") for k in range(200)]
    got = {r.doc_id: r for r in quality.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[k].kept and got[k].text == rows[k][1] for k in range(n_copies))
    assert all(got[r[0]].kept and footer not in got[r[0]].text for r in rows[n_copies:])


def test_short_lines_that_programs_share_stay(spark):
    # Made-up programs: the pair of lines is common, the functions are not.
    pair = "    if x:\n        return 1"
    rows = [(k, f"def f{k}(x):\n{pair}\n    return {k}", "a", "x") for k in range(5)]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in cut.collect()} == {r[0]: r[1] for r in rows}


def test_clashing_names_are_kept(spark):
    names = ["repeats", "_repeats", "_source", "_cut", "row", "lines", "line", "kept", "statistics"]
    rows = spark.createDataFrame([(1, _words(1, 40), "a", *names)],
                                 "doc_id bigint, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for kept in (quality.passing_documents(rows), line_dedup.distinct_passages(rows)):
        assert kept.columns == rows.columns and [tuple(r) for r in kept.collect()] == [tuple(rows.first())]


def test_kept_texts_lose_their_boilerplate_lines(spark):
    own = [f"{_words(100 + k, 25)}\n\n{_words(200 + k, 25)}" for k in range(20)]
    rows = [(k, f"Home | About\n{text}\n  home | ABOUT ", "a", "x") for k, text in enumerate(own)]
    clean = (50, " A clean text\n\n" + _words(9, 30) + "\n", "a", "x")
    data = spark.createDataFrame([*rows, clean], SCHEMA)
    expected = {**dict(enumerate(own)), 50: clean[1]}
    assert {r.doc_id: r.text for r in quality.passing_documents(data).collect()} == expected
    assert {r.doc_id: r.text for r in quality.quality_rules(data).collect()} == expected


def test_license_scan(spark, empty):
    texts = ["Under the MIT License, or cc-by.", licenses.TEMPLATES["isc"].upper(), "mit\nlicense mit license", None]
    rows = spark.createDataFrame([(k, t, "a", "x") for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.labels) for r in licenses.scan_licenses(rows).collect()}
    assert got == {0: (2, 2, 5, "cc-by,mit"), 1: (0, None, None, "isc"), 2: (2, 0, 2, "mit"), 3: (0, None, None, "")}
    assert licenses.scan_licenses(empty).count() == 0


def test_toxicity_is_learned_from_document_labels(spark, documents, empty):
    # Made-up texts: the word "vile" makes a document toxic.
    rows = [(k, f"{_words(k % 37, 12)}. {'So vile they are' if k % 4 == 0 else 'So fine they are'}. {_words(k, 9)}", k % 4 == 0)
            for k in range(400)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))
    model = toxicity.train(data.where("doc_id < 300").select("doc_id", "text"), data.select("doc_id", "toxic"))
    got = toxicity.score_toxicity(data.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got)
    assert {s for r in got for s in r.toxic_sentences} == {"So vile they are"}
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(documents, model).collect())
    assert toxicity.score_toxicity(empty, toxicity.train(empty, data.limit(0))).count() == 0
