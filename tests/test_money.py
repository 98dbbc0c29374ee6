"""Two-place money rounding against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from starmart.functions.columns import money


def test_money_matches_decimal_half_up(spark):
    rng = random.Random(20170101)
    values = [round(rng.uniform(-5000, 5000), rng.randint(0, 6)) for _ in range(4000)]
    values += [i / 1000 + 0.005 for i in range(0, 100000, 37)]
    values += [-v for v in values[-200:]] + [0.0, -0.0, 1.005, 2.675, -0.125, 1e15 + 0.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.m for r in df.select(money("x").alias("m")).collect()]
    want = [Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want
