"""Periodic runs against a version that tries every period at every place."""

from __future__ import annotations

import random
import re

from starmart.llm.periodic_runs import collapse_runs


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = i - period, end - i + period
            if length >= max(24, 3 * period) and not any(
                    words[start + p:end] == words[start:end - p] for p in range(1, period)):
                found.append((start, length, period))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n ", "a " * 23, "a " * 24, "é " * 500]
    for _ in range(600):
        words, size = [], rng.choice([10, 60, 200, 400])
        while len(words) < size:
            if rng.random() < 0.5:
                words += rng.choices("abcde", k=rng.randint(1, 10))
            else:
                phrase = rng.choices("abé"[:rng.randint(1, 3)], k=rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 33, 70]))
                words += (phrase * rng.randint(1, 6))[:rng.randint(1, 300)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words) + rng.choice(["", " "]))
    return texts


def test_runs_and_collapsed_texts_match_a_search_of_every_period(spark):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, runs int")
    rows = {r.doc_id: r for r in collapse_runs(documents).collect()}
    found = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        found += len(runs)
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].text == _collapsed(words, runs) and rows[i].n_words == len(words)
    assert found > 100


def test_empty_table_and_rows_without_id(spark):
    documents = spark.createDataFrame([(None, "x " * 30), (1, "x"), (1, "x")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, len(r.runs), r.text) for r in collapse_runs(documents).collect()) == [
        (0, 1, "x"), (1, 0, "x"), (1, 0, "x")]
    assert collapse_runs(documents.limit(0)).count() == 0
