"""The check operators and the 74-check suite."""

from __future__ import annotations

import datetime as dt

import pytest
from raw_tables import data_dir
from helpers import assert_matches_reference

from starmart import jobs
from starmart.operators import checks as C
from starmart.plans.suite import SUITE, check_counts, violations
from starmart.plans.warehouse import Warehouse

CHECK_JOBS = ["check_not_null", "check_unique", "check_unique_combination",
              "check_accepted_values", "check_relationships", "check_expression",
              "check_approved_after_purchased", "check_suite"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECK_JOBS)
def test_check_job_matches_reference(spark, name, folder):
    path = data_dir(folder)
    assert_matches_reference(getattr(jobs, name)(spark, path), name, path)


def test_suite_has_74_checks():
    assert len(SUITE) == 74
    assert len({(c.model, c.test, c.column_name) for c in SUITE}) == 74


def test_fused_counts_equal_individual_checks(spark):
    path = data_dir("odd")
    models = jobs.suite_models(Warehouse.from_parquet(spark, path))
    fused = {(r.model, r.test, r.column_name): r.failures
             for r in check_counts(models).collect()}
    for check in SUITE:
        assert fused[(check.model, check.test, check.column_name)] == \
            violations(check, models).count(), check


def test_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 1)], "k string, v int")
    assert C.unique(df, "k").count() == 0
    assert C.unique_combination(df, ["k", "v"]).count() == 1


def test_null_passes_value_checks(spark):
    df = spark.createDataFrame([(None, None)], "s string, x double")
    parent = spark.createDataFrame([("a",)], "s string")
    assert C.accepted_values(df, "s", ["a"]).count() == 0
    assert C.relationships(df, "s", parent, "s").count() == 0
    assert C.expression_is_true(df, "x > 0").count() == 0


def test_weight_zero_passes_and_length_zero_fails(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "weight_g double, length_cm double")
    assert C.expression_is_true(df, "weight_g >= 0").count() == 0
    assert C.expression_is_true(df, "length_cm > 0").count() == 1


def test_approval_equal_or_null_passes(spark):
    t = dt.datetime(2018, 1, 1, 10, 0, 0)
    df = spark.createDataFrame(
        [("a", t, t), ("b", t, None), ("c", None, t), ("d", t, t - dt.timedelta(minutes=1))],
        "order_id string, purchased_at timestamp_ntz, approved_at timestamp_ntz")
    assert [r.order_id for r in C.approved_after_purchased(df).collect()] == ["d"]


def test_null_in_dimension_empties_date_check(spark):
    fact = spark.createDataFrame(
        [(dt.date(2018, 1, 1), dt.date(2018, 1, 2), None)],
        "purchased_date date, delivered_date date, estimated_delivery_date date")
    dim = spark.createDataFrame([(dt.date(2018, 1, 1),), (None,)], "date_day date")
    assert C.dates_missing(fact, dim).count() == 0
    dim2 = spark.createDataFrame([(dt.date(2018, 1, 1),)], "date_day date")
    assert [r.missing_date for r in C.dates_missing(fact, dim2).collect()] == \
        [dt.date(2018, 1, 2)]
