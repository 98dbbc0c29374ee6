"""A warehouse refresh that dirty exports cannot fail.

Rows that break a check of the staging layer are set aside, with the rows that depend on them, and the
warehouse is built from the rest.  What is set aside stays in quarantine tables, each row with its
reason, so that it can be mended at its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import is_money, is_wall_clock
from starmart.operators.keys import few_or_many
from starmart.plans.refresh import ANALYTICS_DB, STAGING_DB, publish_marts, publish_staging, published_models
from starmart.plans.staging import STAGING_SOURCES, stage
from starmart.plans.suite import SUITE, run_checks, violates
from starmart.session import ensure_checkpoint_dir
from starmart.sources.ingest import RAW_DB
from starmart.sources.publish import publish_table, qualified

ACCEPTED_DB = "accepted"
QUARANTINE_DB = "quarantine"
CHECK_REPORT = "check_report"
REPORT = "table_name string, n_kept bigint, n_quarantined bigint"

# The rows that a row needs: (its key, table); the key has the same name there.
_NEEDS = {"shop_orders": (("customer_id", "customers"),),
          "order_items": (("order_id", "shop_orders"), ("product_id", "products"), ("seller_id", "sellers"))}
# Columns that staging converts, with the test whether it can.
_CONVERTED = {
    "shop_orders": dict.fromkeys(("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                                  "order_delivered_customer_date", "order_estimated_delivery_date"), is_wall_clock),
    "order_items": {"shipping_limit_date": is_wall_clock, "price": is_money, "freight_value": is_money},
    "order_reviews": dict.fromkeys(("review_creation_date", "review_answer_timestamp"), is_wall_clock),
}
_ROW_TESTS = ("not_null", "accepted_values", "expression_is_true", "approved_after_purchased")


def _reason(broken: list[tuple[Column, str]]) -> Column:
    """The first reason that holds, else NULL."""
    return F.coalesce(*[F.when(condition, F.lit(text)) for condition, text in broken], F.lit(None).cast("string"))


def _checked(model: str, raw: DataFrame) -> DataFrame:
    """Each raw row as ``row``, with the staging model's columns and the first check that it breaks as ``reason``.

    A value that staging can't convert would end the query, so it is a reason too and is NULL in the columns.
    """
    converted = _CONVERTED.get(STAGING_SOURCES[model], {})
    whole = raw.select("*", F.struct(*raw.columns).alias("row"),
                       _reason([(~test(c), f"unreadable {c}") for c, test in converted.items()]).alias("unreadable"))
    whole = whole.withColumns({c: F.when(test(c), F.col(c)) for c, test in converted.items()})
    # The checks of reviews look at columns that staging takes as they are; it would drop repeated reviews.
    staged = whole if model == "stg_reviews" else stage(model, whole, keep=("row", "unreadable"))
    checks = [c for c in SUITE if c.model == model and c.test in _ROW_TESTS]
    broken = [(violates(c), " ".join([c.test, c.column_name]).strip()) for c in checks]
    return staged.withColumn("reason", F.coalesce("unreadable", _reason(broken)))


def _with_needs(rows: DataFrame, table: str, raw: DataFrame, accepted_db: str) -> DataFrame:
    """Add a reason to rows that need one which was not kept.

    Only keys are shuffled to find those that are missing; usually they are few.
    """
    missing = []
    for key, parent in _NEEDS.get(table, ()):
        kept = raw.sparkSession.table(qualified(accepted_db, parent)).select(key)
        lacking = few_or_many(raw.select(key).distinct().join(kept, key, "left_anti"))
        rows = rows.join(lacking.withColumn(f"_lacks_{key}", F.lit(True)), key, "left")
        missing.append((F.col(f"_lacks_{key}"), f"no {key} in {parent}"))
    return rows.withColumn("reason", F.coalesce("reason", _reason(missing)))


def _unique_keys(model: str) -> list[str]:
    return [k for c in SUITE if c.model == model and c.test in ("unique", "unique_combination")
            for k in c.column_name.split(",")]


def split_rows(model: str, raw: DataFrame, accepted_db: str) -> tuple[DataFrame, DataFrame]:
    """The kept rows of one raw table, and those set aside with their ``reason``.

    The tables that its rows need must be in ``accepted_db`` already.  Keys that several rows share are
    found first, so that only rows with such a key are stored and compared; all others go straight to
    their table.  One of several rows with the same key is found by the least row number of the
    key, which is combined before the shuffle: a key with a third of all rows is no burden.
    """
    keys = _unique_keys(model)
    rows = _with_needs(_checked(model, raw), STAGING_SOURCES[model], raw, accepted_db).select("row", "reason", *keys)
    sound, aside = rows.where("reason IS NULL"), rows.where("reason IS NOT NULL").select("row", "reason")
    if keys:
        shared = few_or_many(stage(model, raw).groupBy(*keys).count().where("count > 1").select(*keys))
        if not shared.isEmpty():
            # Stored, since row numbers must be the same each time that they are read.
            rivals = (sound.join(shared, keys, "left_semi")
                      .withColumn("number", F.monotonically_increasing_id()).checkpoint())
            first = few_or_many(rivals.groupBy(*keys).agg(F.min("number").alias("number")).select("number"))
            sound = (sound.join(shared, keys, "left_anti").select("row")
                     .unionByName(rivals.join(first, "number", "left_semi").select("row")))
            aside = aside.unionByName(rivals.join(first, "number", "left_anti")
                                      .select("row", F.lit("repeated " + ", ".join(keys)).alias("reason")))
    return sound.select("row.*"), aside.select("row.*", "reason")


def quarantine_refresh(spark: SparkSession, raw_db: str = RAW_DB, accepted_db: str = ACCEPTED_DB,
                       quarantine_db: str = QUARANTINE_DB, staging_db: str = STAGING_DB,
                       analytics_db: str = ANALYTICS_DB) -> DataFrame:
    """Build the warehouse from the sound rows of the nine raw tables; returns (table_name, n_kept, n_quarantined).

    The kept rows go to tables of the same names in ``accepted_db``, the others to ``quarantine_db``,
    where the results of the check suite over the published models are too, as ``check_report``.
    A row goes for the first of these reasons: it has a time or amount that can't be read; it breaks a
    check of its staging model on single rows; its customer, or an item's order, product or
    seller, was not kept; another kept row has its key.
    """
    ensure_checkpoint_dir(spark)
    report = []
    for model, table in sorted(STAGING_SOURCES.items(), key=lambda x: len(_NEEDS.get(x[1], ()))):
        kept, aside = split_rows(model, spark.table(qualified(raw_db, table)), accepted_db)
        publish_table(kept, table, accepted_db)
        publish_table(aside, table, quarantine_db)
        report.append((table, *[spark.table(qualified(db, table)).count() for db in (accepted_db, quarantine_db)]))
    publish_staging(spark, accepted_db, staging_db)
    publish_marts(spark, accepted_db, staging_db, analytics_db)
    publish_table(run_checks(spark, published_models(spark, staging_db, analytics_db)), CHECK_REPORT, quarantine_db)
    return spark.createDataFrame(report, REPORT)
