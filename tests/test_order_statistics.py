"""Order statistics per group, against sorting each group in Python."""

from __future__ import annotations

import math
import random
from statistics import median

from starmart.operators.ranking import order_statistics


def test_matches_sorting_each_group(spark):
    rng = random.Random(5)
    rows = [("large", float(rng.choice([3, 3, 3, rng.randrange(500)]))) for _ in range(3000)]
    rows += [(f"g{rng.randrange(40)}", float(rng.randrange(9))) for _ in range(300)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("two", None), ("empty", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = order_statistics(df, "g", "v", {"mid": None, "p90": 0.9, "top": 1.0}, rows="n").collect()
    expected = {}
    for g in {g for g, _ in rows} - {None, "empty"}:
        values = sorted(v for k, v in rows if k == g and v is not None)
        expected[g] = (sum(k == g for k, _ in rows), median(values),
                       values[math.ceil(0.9 * len(values)) - 1], values[-1])
    assert {r.g: (r.n, r.mid, r.p90, r.top) for r in got} == expected
    assert len(got) == len(expected)


def test_no_rows(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert order_statistics(df, "g", "v", {"mid": None}, rows="n").collect() == []
