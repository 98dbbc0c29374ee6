"""The warehouse's data-quality suite: 74 checks declared as data.

71 declared column checks over the staging models and marts plus three
business rules.  ``run_checks`` evaluates a suite as one Spark job:

* the row-level checks of each model (not-null, predicates and the two
  row-level business rules) are fused into a single aggregate per model;
* relationship checks count each child column's distinct keys before
  anti-joining them with the parent's keys, one branch per parent key;
* the grouped checks (uniqueness, accepted values) and the date-coverage
  rule each add one branch;

and the 74 counts are unioned into the report.  Only the report rows reach
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import checks as C


@dataclass(frozen=True)
class Check:
    """One declared check of a model."""

    model: str
    test: str
    column_name: str
    values: tuple = ()
    predicate: str | None = None
    parent: str | None = None
    field: str | None = None


ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "processing", "invoiced",
                  "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)
QUARTERS = (1, 2, 3, 4)


def _not_null(model: str, *columns: str) -> list[Check]:
    return [Check(model, "not_null", c) for c in columns]


def _expr(model: str, column: str, predicate: str) -> Check:
    return Check(model, "expression_is_true", column, predicate=predicate)


def _rel(column: str, parent: str, field: str) -> Check:
    return Check("fact_sales", "relationships", column, parent=parent, field=field)


SUITE: tuple[Check, ...] = tuple(
    [Check("stg_customers", "unique", "customer_id"), *_not_null("stg_customers", "customer_id")]
    + [Check("stg_orders", "unique", "order_id"),
       *_not_null("stg_orders", "order_id", "customer_id"),
       Check("stg_orders", "accepted_values", "order_status", values=ORDER_STATUSES)]
    + [Check("stg_products", "unique", "product_id"), *_not_null("stg_products", "product_id"),
       _expr("stg_products", "weight_g", "weight_g >= 0"),
       _expr("stg_products", "length_cm", "length_cm > 0"),
       _expr("stg_products", "height_cm", "height_cm > 0"),
       _expr("stg_products", "width_cm", "width_cm > 0")]
    + [Check("stg_sellers", "unique", "seller_id"), *_not_null("stg_sellers", "seller_id")]
    + [Check("stg_order_items", "unique_combination", "order_id,order_item_id"),
       *_not_null("stg_order_items", "order_id", "order_item_id", "product_id", "seller_id",
                  "price", "freight_value"),
       _expr("stg_order_items", "price", "price >= 0"),
       _expr("stg_order_items", "freight_value", "freight_value >= 0")]
    + [Check("stg_payments", "unique_combination", "order_id,payment_sequential"),
       *_not_null("stg_payments", "order_id", "payment_sequential", "payment_value"),
       Check("stg_payments", "accepted_values", "payment_type", values=PAYMENT_TYPES),
       _expr("stg_payments", "payment_installments", "payment_installments >= 0"),
       _expr("stg_payments", "payment_value", "payment_value >= 0")]
    + [*_not_null("stg_reviews", "review_id", "order_id"),
       Check("stg_reviews", "accepted_values", "review_score", values=REVIEW_SCORES)]
    + _not_null("stg_geolocation", "zip_code_prefix")
    + [*_not_null("stg_category_translation", "category_name"),
       Check("stg_category_translation", "unique", "category_name")]
    + [Check("dim_customers", "unique", "customer_id"), *_not_null("dim_customers", "customer_id")]
    + [Check("dim_products", "unique", "product_id"), *_not_null("dim_products", "product_id")]
    + [Check("dim_sellers", "unique", "seller_id"), *_not_null("dim_sellers", "seller_id")]
    + [Check("fact_sales", "unique", "sales_key"),
       *_not_null("fact_sales", "sales_key", "order_id", "customer_id", "product_id", "seller_id",
                  "purchased_date", "order_item_id", "price", "freight_value", "total_amount"),
       _rel("customer_id", "dim_customers", "customer_id"),
       _rel("product_id", "dim_products", "product_id"),
       _rel("seller_id", "dim_sellers", "seller_id"),
       _rel("purchased_date", "dim_date", "date_day"),
       _rel("delivered_date", "dim_date", "date_day"),
       _rel("estimated_delivery_date", "dim_date", "date_day"),
       _expr("fact_sales", "price", "price >= 0"),
       _expr("fact_sales", "freight_value", "freight_value >= 0"),
       _expr("fact_sales", "total_amount", "total_amount >= 0")]
    + [*_not_null("dim_date", "date_day", "year", "month", "quarter", "day_of_week",
                  "day_of_month", "is_weekend"),
       Check("dim_date", "unique", "date_day"),
       Check("dim_date", "accepted_values", "quarter", values=QUARTERS)]
    + [Check("stg_orders", "approved_after_purchased", ""),
       Check("fact_sales", "total_amount", ""),
       Check("fact_sales", "dates_covered", "")]
)

# Checks that can be answered by one pass over the model's rows.
ROW_LEVEL_TESTS = frozenset({"not_null", "expression_is_true", "approved_after_purchased",
                             "total_amount"})

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("test", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
])


def violations(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    """The violating rows of one check, as its own check operator defines them."""
    df = models[check.model]
    if check.test == "not_null":
        return C.not_null(df, check.column_name)
    if check.test == "unique":
        return C.unique(df, check.column_name)
    if check.test == "unique_combination":
        return C.unique_combination(df, check.column_name.split(","))
    if check.test == "accepted_values":
        return C.accepted_values(df, check.column_name, check.values)
    if check.test == "relationships":
        return C.relationships(df, check.column_name, models[check.parent], check.field)
    if check.test == "expression_is_true":
        return C.expression_is_true(df, check.predicate)
    if check.test == "approved_after_purchased":
        return C.approved_after_purchased(df)
    if check.test == "total_amount":
        return C.total_amount_mismatches(df)
    if check.test == "dates_covered":
        return C.dates_missing(df, models["dim_date"])
    raise ValueError(f"unknown test {check.test!r}")


def violates(check: Check) -> Column:
    """True for a row that violates a check which looks at single rows (NULL counts as passing)."""
    if check.test == "not_null":
        return F.col(check.column_name).isNull()
    if check.test == "expression_is_true":
        return ~F.expr(check.predicate)
    if check.test == "accepted_values":
        return ~F.col(check.column_name).isin(*check.values)
    if check.test == "approved_after_purchased":
        return F.col("approved_at") < F.col("purchased_at")
    if check.test == "total_amount":
        return (F.round(F.col("total_amount"), 2) !=
                F.round(F.col("price") + F.col("freight_value"), 2))
    raise ValueError(f"{check.test!r} is not a row-level check")


def _row_level_counts(model: str, df: DataFrame, group: Sequence[tuple[int, Check]]) -> DataFrame:
    """All row-level checks of one model in a single aggregate, one row each."""
    counts = [F.count_if(violates(check)) for _, check in group]
    agg = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)])
    return _explode_counts(model, agg, group)


def _explode_counts(model: str, agg: DataFrame, group: Sequence[tuple[int, Check]]) -> DataFrame:
    """Turn a one-row aggregate with columns c0..cn into one report row per check."""
    entries = [F.struct(F.lit(pos).alias("pos"), F.lit(check.test).alias("test"),
                        F.lit(check.column_name).alias("column_name"),
                        F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("failures"))
               for i, (pos, check) in enumerate(group)]
    return (agg.select(F.explode(F.array(*entries)).alias("e"))
            .select("e.pos", F.lit(model).alias("model"), "e.test", "e.column_name",
                    "e.failures"))


def _relationship_counts(model: str, child: DataFrame, parent: DataFrame, field: str,
                         group: Sequence[tuple[int, Check]]) -> DataFrame:
    """Failure counts of all relationship checks of ``model`` against one parent key.

    Child keys are counted first (map-side partial aggregation), so only the
    distinct keys of each checked column are shuffled and anti-joined with
    the parent's keys, not every child row.  Several columns checked against
    the same parent (the fact's three date roles) share one pass.
    """
    keyed = child.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(check.column_name).alias("k"))
        for i, (_, check) in enumerate(group)])).alias("e")).select("e.i", "e.k")
    counted = keyed.where(F.col("k").isNotNull()).groupBy("i", "k").agg(
        F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(F.col(field).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    missing = counted.join(parent_keys, counted["k"] == parent_keys["__parent_key"], "left_anti")
    agg = missing.agg(*[F.sum(F.when(F.col("i") == i, F.col("n"))).alias(f"c{i}")
                        for i in range(len(group))])
    return _explode_counts(model, agg, group)


def _count_of(pos: int, check: Check, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(pos).alias("pos"), F.lit(check.model).alias("model"),
        F.lit(check.test).alias("test"), F.lit(check.column_name).alias("column_name"),
        "failures")


def check_counts(models: Mapping[str, DataFrame],
                 suite: Sequence[Check] = SUITE) -> DataFrame:
    """A lazy report (model, test, column_name, failures, status), in suite order."""
    branches: list[DataFrame] = []
    row_level: dict[str, list[tuple[int, Check]]] = {}
    related: dict[tuple[str, str, str], list[tuple[int, Check]]] = {}
    for pos, check in enumerate(suite):
        if check.test in ROW_LEVEL_TESTS:
            row_level.setdefault(check.model, []).append((pos, check))
        elif check.test == "relationships":
            related.setdefault((check.model, check.parent, check.field), []).append((pos, check))
        else:
            branches.append(_count_of(pos, check, violations(check, models)))
    for model, group in row_level.items():
        branches.append(_row_level_counts(model, models[model], group))
    for (model, parent, field), group in related.items():
        branches.append(_relationship_counts(model, models[model], models[parent], field, group))
    report = union_all(branches)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return (report.withColumn("status", status)
            .orderBy("pos")
            .select("model", "test", "column_name", "failures", "status"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with identical columns, pairing them as a balanced tree.

    Each union is analysed over its whole input plan, so a long left-deep
    chain costs quadratic planning time; a balanced tree keeps it n log n.
    """
    level = list(frames)
    while len(level) > 1:
        level = [level[i].union(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]


class ChecksFailed(RuntimeError):
    """Raised when a suite run has failing checks."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        names = ", ".join(f"{m}.{t}({c})={n}" for m, t, c, n in failed)
        super().__init__(f"{len(failed)} data-quality checks failed: {names}")


def run_checks(spark: SparkSession, models: Mapping[str, DataFrame],
               suite: Sequence[Check] = SUITE, fail_on_error: bool = False) -> DataFrame:
    """Evaluate ``suite`` once and return the report as a small DataFrame.

    The report (one row per check) is collected, so it is computed exactly
    once; with ``fail_on_error`` a failing check raises :class:`ChecksFailed`.
    """
    rows = [tuple(r) for r in check_counts(models, suite).collect()]
    failed = [(m, t, c, n) for m, t, c, n, s in rows if s == "fail"]
    if failed and fail_on_error:
        raise ChecksFailed(failed)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# The columns that tell a user which row of a model is meant.
ROW_KEYS = {
    "stg_customers": ["customer_id"], "stg_orders": ["order_id"], "stg_products": ["product_id"],
    "stg_sellers": ["seller_id"], "stg_order_items": ["order_id", "order_item_id"],
    "stg_payments": ["order_id", "payment_sequential"], "stg_reviews": ["review_id"],
    "stg_geolocation": ["zip_code_prefix"], "stg_category_translation": ["category_name"],
    "dim_customers": ["customer_id"], "dim_products": ["product_id"], "dim_sellers": ["seller_id"],
    "fact_sales": ["order_id", "order_item_id"], "dim_date": ["date_day"],
}
# Tests that give one row for each offending value, and the column that holds it.
VALUE_COLUMNS = {"unique": "value", "accepted_values": "value", "dates_covered": "missing_date"}


def _row_key(check: Check) -> Column:
    """The offending value or tuple, or else the key of the violating row; parts are joined by commas."""
    if check.test in VALUE_COLUMNS:
        parts = [VALUE_COLUMNS[check.test]]
    elif check.test == "unique_combination":
        parts = check.column_name.split(",")
    else:
        parts = ROW_KEYS[check.model]
    return F.concat_ws(",", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts])


def failed_check_rows(spark: SparkSession, models: Mapping[str, DataFrame],
                      suite: Sequence[Check] = SUITE) -> DataFrame:
    """(model, test, column_name, row_key) for every violation of a failing check.

    A check has as many rows as failures in the report; rows that share a key each
    give one.  A NULL part of a key is empty text.  Only checks that fail are read again.
    """
    report = run_checks(spark, models, suite).where("status = 'fail'").collect()
    failing = {(r["model"], r["test"], r["column_name"]) for r in report}
    found = [spark.createDataFrame([], "model string, test string, column_name string, row_key string")]
    for check in suite:
        if (check.model, check.test, check.column_name) in failing:
            found.append(violations(check, models).select(
                F.lit(check.model).alias("model"), F.lit(check.test).alias("test"),
                F.lit(check.column_name).alias("column_name"), _row_key(check).alias("row_key")))
    return union_all(found)
