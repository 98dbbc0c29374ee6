"""The daily warehouse refresh: load, build, check.

``refresh`` runs the three steps in order in one SparkSession and stops at
the first load or build step that fails.  Checks run after publishing, so a
failing check rolls nothing back; with ``fail_on_check_failure`` the run
ends with :class:`~starmart.plans.suite.ChecksFailed`.

Every step is idempotent and every table is replaced only after its new rows
are completely written, so a run that stopped part-way (a crash, a lost
driver, a retry) is resumed by simply running it again: it ends with the
same tables and the same report as one uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.staging import STAGING_SOURCES, STAGING_SQL, staging_view_sql
from starmart.plans.suite import run_checks, union_all
from starmart.plans.warehouse import MART_MODELS, Warehouse
from starmart.sources.ingest import RAW_DB, load_files
from starmart.sources.publish import (
    ensure_database,
    publish_table,
    publish_view,
    qualified,
    resolve_database,
)

STAGING_DB = "staging"
ANALYTICS_DB = "analytics"

BUILD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), False),
])


def publish_staging(spark: SparkSession, raw_db: str = RAW_DB,
                    staging_db: str | None = STAGING_DB) -> str:
    """Create or replace the nine staging views over the raw tables."""
    db = resolve_database(spark, staging_db)
    raw = resolve_database(spark, raw_db)
    for model, source in STAGING_SOURCES.items():
        publish_view(spark, staging_view_sql(model, qualified(raw, source)), model, db)
    return db


def publish_marts(spark: SparkSession, raw_db: str, staging_db: str,
                  analytics_db: str | None = ANALYTICS_DB, parallel: int = 3) -> str:
    """Rebuild the five mart tables in full from the staging views.

    The marts are independent, so they are built as concurrent Spark jobs;
    each table switches to its new rows only when they are complete.
    """
    db = resolve_database(spark, analytics_db)
    ensure_database(spark, db)
    wh = Warehouse.over_views(spark, raw_db, staging_db)
    models = {mart: wh.model(mart) for mart in MART_MODELS}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda mart: publish_table(models[mart], mart, db), MART_MODELS))
    return db


def published_models(spark: SparkSession, staging_db: str,
                     analytics_db: str) -> dict[str, DataFrame]:
    """The published staging views and mart tables, by model name."""
    models = {m: spark.table(qualified(staging_db, m)) for m in STAGING_SQL}
    models.update({m: spark.table(qualified(analytics_db, m)) for m in MART_MODELS})
    return models


def build_models(spark: SparkSession, raw_db: str = RAW_DB,
                 staging_db: str | None = STAGING_DB,
                 analytics_db: str | None = ANALYTICS_DB) -> DataFrame:
    """Publish the staging views and mart tables; one report row per model.

    The row counts of all 14 objects are taken in one job (a union of
    one-row counts), right after the build.
    """
    raw = resolve_database(spark, raw_db)
    sdb = publish_staging(spark, raw, staging_db)
    adb = publish_marts(spark, raw, sdb, analytics_db)
    counts = []
    for model, df in published_models(spark, sdb, adb).items():
        layer, kind = ("staging", "view") if model in STAGING_SQL else ("marts", "table")
        counts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(model).alias("model"), F.lit(layer).alias("layer"),
            F.lit(kind).alias("kind"), "n_rows"))
    report = union_all(counts)
    return spark.createDataFrame([tuple(r) for r in report.collect()], BUILD_SCHEMA)


def refresh(spark: SparkSession, csv_dir: str, raw_db: str = RAW_DB,
            staging_db: str = STAGING_DB, analytics_db: str = ANALYTICS_DB,
            fail_on_check_failure: bool = False) -> DataFrame:
    """Load the exports in ``csv_dir``, rebuild the warehouse, run all checks.

    Returns the check report (model, test, column_name, failures, status).
    """
    load_files(spark, csv_dir, raw_db, keep_empty=True)
    sdb = publish_staging(spark, raw_db, staging_db)
    adb = publish_marts(spark, raw_db, sdb, analytics_db)
    return run_checks(spark, published_models(spark, sdb, adb),
                      fail_on_error=fail_on_check_failure)
