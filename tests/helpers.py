"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from raw_tables import duck_over
from starmart.plans.reference_sql import reference_sql


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    a, b = normalized(actual, digits), normalized(expected, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=repr)[:5]}; "
            f"only in reference: {sorted(sb - sa, key=repr)[:5]}")


def reference_rows(name: str, folder: str) -> list[tuple]:
    con = duck_over(folder)
    return con.execute(reference_sql(name)).fetchall()


def assert_matches_reference(df, name: str, folder: str, digits: int = 9) -> None:
    assert_same_rows([tuple(r) for r in df.collect()], reference_rows(name, folder), digits)
