"""A lazy set of models over one set of raw tables.

``Warehouse`` wires the staging models and marts together once, so reports
can ask for ``wh.fact_sales`` or ``wh.dim_products`` without rebuilding the
wiring.  Every attribute is a lazy DataFrame: nothing runs until an action,
and Catalyst prunes each report's plan down to the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import marts, staging
from starmart.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def read_parquet_exports(spark: SparkSession, folder: str,
                         tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Lazy readers for raw tables stored as ``<folder>/<table>.parquet``.

    Columns are selected in their declared order and cast to their declared
    types, so downstream models see the same schema whatever wrote the files.
    """
    out: dict[str, DataFrame] = {}
    for name in tables:
        df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        schema = RAW_SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        out[name] = df
    return out


class Warehouse:
    """Staging models and marts over one set of raw tables, built lazily."""

    def __init__(self, raw: Mapping[str, DataFrame] | Callable[[str], DataFrame],
                 staged: Mapping[str, DataFrame] | None = None):
        self._raw = raw
        # Published staging views, when marts must read those rather than raw tables.
        for name, df in (staged or {}).items():
            self.__dict__[name] = df

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Models over raw tables stored as Parquet files in ``folder``."""
        cache: dict[str, DataFrame] = {}

        def reader(name: str) -> DataFrame:
            if name not in cache:
                cache[name] = read_parquet_exports(spark, folder, (name,))[name]
            return cache[name]
        return cls(reader)

    @classmethod
    def from_tables(cls, spark: SparkSession, database: str) -> Warehouse:
        """Models over raw tables registered in a catalog database."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def over_views(cls, spark: SparkSession, raw_db: str, staging_db: str) -> Warehouse:
        """Marts over the published staging views of ``staging_db``."""
        staged = {m: spark.table(f"`{staging_db}`.`{m}`") for m in staging.STAGING_SQL}
        return cls(lambda name: spark.table(f"`{raw_db}`.`{name}`"), staged)

    @classmethod
    def over_published(cls, spark: SparkSession, raw_db: str, staging_db: str,
                       analytics_db: str) -> Warehouse:
        """Reports over the published views and mart tables (no recomputation)."""
        published = {m: spark.table(f"`{staging_db}`.`{m}`") for m in staging.STAGING_SQL}
        published.update({m: spark.table(f"`{analytics_db}`.`{m}`") for m in MART_MODELS})
        return cls(lambda name: spark.table(f"`{raw_db}`.`{name}`"), published)

    def raw(self, name: str) -> DataFrame:
        if callable(self._raw):
            return self._raw(name)
        return self._raw[name]

    # Staging layer.
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("shop_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw("order_items"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw("order_payments"))

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw("order_reviews"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw("products"))

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw("sellers"))

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw("geolocation"))

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw("category_translation"))

    # Marts.
    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.stg_orders)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self.stg_order_items, self.stg_orders)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return marts.dim_geography(self.stg_geolocation)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return marts.fact_payments(self.stg_payments, self.stg_orders)

    @cached_property
    def date_spine(self) -> DataFrame:
        return marts.date_spine(self.stg_orders)

    def model(self, name: str) -> DataFrame:
        """A staging model or mart by name."""
        if name not in MODEL_NAMES:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)


STAGING_MODELS = tuple(staging.STAGING_SQL)
MART_MODELS = ("dim_customers", "dim_sellers", "dim_products", "dim_date", "fact_sales")
EXTRA_MARTS = ("dim_geography", "fact_payments", "date_spine")
MODEL_NAMES = STAGING_MODELS + MART_MODELS + EXTRA_MARTS
