"""Reusable data-quality checks.

Every check returns its violations as a DataFrame; the failure count is that
DataFrame's row count, and zero rows is a pass.  All are plain relational
plans (filters, grouped counts with map-side partial aggregation, anti
joins), so they scale with the table and never gather a group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _predicate(df: DataFrame, predicate: str | Column) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns kept; repeats repeat."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once: value, n_records."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.col("value").cast("string").alias("value"), "n_records"))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per tuple occurring more than once; NULLs group together."""
    return (df.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``: value, n_records."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.col("value").cast("string").alias("value"), "n_records"))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``.

    A plain anti join: NULL parent keys match nothing and a NULL child key
    passes.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def expression_is_true(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where ``predicate`` is false; rows where it is NULL pass."""
    return df.where(~_predicate(df, predicate))


def approved_after_purchased(stg_orders: DataFrame) -> DataFrame:
    """Orders approved strictly before they were purchased."""
    return (stg_orders
            .where(F.col("approved_at") < F.col("purchased_at"))
            .select("order_id", "purchased_at", "approved_at"))


def total_amount_mismatches(fact_sales: DataFrame) -> DataFrame:
    """Fact rows whose total differs from price + freight at two places."""
    expected = F.round(F.col("price") + F.col("freight_value"), 2).cast("decimal(19,2)")
    return (fact_sales
            .where(F.round(F.col("total_amount"), 2) != expected)
            .select("sales_key", "order_id", "order_item_id", "price", "freight_value",
                    "total_amount", expected.alias("expected_total")))


FACT_DATE_ROLES = ("purchased_date", "delivered_date", "estimated_delivery_date")


def dates_missing(fact_sales: DataFrame, dim_date: DataFrame,
                  roles: Sequence[str] = FACT_DATE_ROLES) -> DataFrame:
    """Distinct non-NULL fact dates, in any role, missing from the dimension.

    ``NOT IN`` semantics: a NULL ``date_day`` in the dimension empties the
    result.  That case is detected with one small action (a NULL probe that
    stops at the first hit) so the rest stays an equi anti join rather than a
    nested-loop null-aware join.
    """
    used = (fact_sales.select(F.explode(F.array(*[F.col(r) for r in roles])).alias("missing_date"))
            .where(F.col("missing_date").isNotNull())
            .distinct())
    if not dim_date.where(F.col("date_day").isNull()).limit(1).isEmpty():
        return used.where(F.lit(False))
    days = dim_date.select(F.col("date_day"))
    return used.join(days, used["missing_date"] == days["date_day"], "left_anti")
