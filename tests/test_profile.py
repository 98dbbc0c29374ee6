"""Column profiles against plain Python, on odd made-up rows and on the raw tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from raw_tables import RAW_TABLES, data_dir
from starmart.plans.profile import profile_tables
from starmart.plans.warehouse import read_parquet_exports


def _profile(rows, i, is_text):
    values = [r[i] for r in rows if r[i] is not None]
    # NaN is one value, greater than all numbers; -0.0 is 0.0.
    counts = Counter("nan" if v != v else v for v in values)
    blank = sum(not v.strip(" ") for v in values) if is_text else 0

    def order(v):
        return v if is_text else (v != v, v)
    ends = (min(values, key=order), max(values, key=order)) if values else (None, None)
    return (len(rows), len(rows) - len(values), blank, len(counts), max(counts.values(), default=0),
            *(ends if is_text else (None, None)),
            *((None, None) if is_text or not values else map(float, ends)))  # ranges are reported as doubles


def _assert_profiled(spark, tables):
    found = {(r[0], r[1]): r for r in profile_tables(spark, tables).collect()}
    assert len(found) == sum(len(df.columns) for df in tables.values())
    for name, df in tables.items():
        rows = df.collect()
        for i, (column, kind) in enumerate(df.dtypes):
            got = found[name, column]
            want = _profile(rows, i, kind == "string")
            for a, b in zip((*got[2:7], *got[8:]), want, strict=True):
                assert a == b or (isinstance(b, float) and math.isnan(a) and math.isnan(b)), (name, column, got, want)
            texts = Counter(str(r[i]) for r in rows if r[i] is not None)
            if kind in ("string", "bigint"):
                assert texts.get(got["top_value"], 0) == got["n_top"]


def test_odd_values(spark):
    odd = spark.createDataFrame(
        [("a", 0.0, 1), ("A", -0.0, 2**60), ("", math.nan, 2**60 + 1), ("  ", math.nan, None), ("\t", None, 1),
         ("\U0001f600", math.inf, 1), ("￿", -1.5, 1), ("á", None, 1), ("á", None, 1), (None, None, 1)],
        "words string, amounts double, counts bigint")
    nothing = spark.createDataFrame([], "words string, amounts double")
    nulls = spark.createDataFrame([(None, None)] * 3, "words string, amounts double")
    _assert_profiled(spark, {"odd": odd, "nothing": nothing, "nulls": nulls})


def test_raw_tables(spark):
    _assert_profiled(spark, read_parquet_exports(spark, data_dir("sf0.001"), RAW_TABLES))


def test_other_types_are_refused(spark):
    with pytest.raises(TypeError):
        profile_tables(spark, {"flags": spark.createDataFrame([(True,)], "flag boolean")})
