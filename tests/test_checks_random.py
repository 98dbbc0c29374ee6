"""Check operators against plain-Python versions on random rows with NULLs."""

from __future__ import annotations

import random
from collections import Counter

from starmart.operators import checks as C


def _rows(rng, n):
    keys = ["a", "b", "c", "d", None]
    return [(rng.choice(keys), rng.choice([1, 2, None]), rng.choice([-1.0, 0.0, 2.5, None]))
            for _ in range(n)]


def test_checks_match_brute_force(spark):
    rng = random.Random(7)
    rows = _rows(rng, 300)
    parent = [("a",), ("c",), (None,)]
    df = spark.createDataFrame(rows, "k string, n int, x double")
    par = spark.createDataFrame(parent, "k string")

    counts = Counter(k for k, _, _ in rows if k is not None)
    want_unique = sorted((k, c) for k, c in counts.items() if c > 1)
    assert sorted(tuple(r) for r in C.unique(df, "k").collect()) == want_unique

    pairs = Counter((k, n) for k, n, _ in rows)
    want_pairs = sorted(((k, n, c) for (k, n), c in pairs.items() if c > 1), key=repr)
    got_pairs = sorted((tuple(r) for r in C.unique_combination(df, ["k", "n"]).collect()), key=repr)
    assert got_pairs == want_pairs

    outside = Counter(k for k, _, _ in rows if k is not None and k not in ("a", "b"))
    assert sorted(tuple(r) for r in C.accepted_values(df, "k", ["a", "b"]).collect()) == \
        sorted(outside.items())

    parent_keys = {p for (p,) in parent if p is not None}
    orphans = [r for r in rows if r[0] is not None and r[0] not in parent_keys]
    assert C.relationships(df, "k", par, "k").count() == len(orphans)

    negatives = [r for r in rows if r[2] is not None and not r[2] >= 0]
    assert C.expression_is_true(df, "x >= 0").count() == len(negatives)
    assert C.not_null(df, "n").count() == sum(1 for r in rows if r[1] is None)
