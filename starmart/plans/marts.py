"""Star-schema marts built from the staging models.

Dimensions for customers, sellers, products and dates around an order-item
sales fact, plus the geography and payment marts and the dense calendar that
reports use.  Every function maps DataFrames to a DataFrame; nothing here
touches storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import calendar_columns, key_text, money

UNCATEGORIZED = "Uncategorized"

DIM_DATE_COLUMNS = ["date_day", "year", "month", "day_of_month", "day_of_week", "quarter",
                    "day_name", "month_name", "is_weekend"]


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """One row per customer_id (not per person); no history."""
    return stg_customers.select("customer_id", "customer_unique_id", "zip_code_prefix",
                                "customer_city", "customer_state")


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Seller id and location."""
    return stg_sellers.select("seller_id", "zip_code_prefix", "seller_city", "seller_state")


def lookup_with_fallback(df: DataFrame, lookup: DataFrame, key: str, value: str,
                         out: str, default: str) -> DataFrame:
    """Left-join a lookup on ``key`` and derive a display name ``out``.

    ``out`` is the first non-empty of: the looked-up ``value`` trimmed of
    spaces, the row's own ``key`` trimmed of spaces, and ``default``.  The key
    matches exactly (a NULL never matches) and the output keeps the row's
    untrimmed key.  The lookup is small, so the optimizer broadcasts it when
    its measured size is under the broadcast threshold.
    """
    looked_up = lookup.select(F.col(key), F.col(value).alias("_looked_up"))
    joined = df.join(looked_up, on=key, how="left")
    name = F.coalesce(F.nullif(F.trim(F.col("_looked_up")), F.lit("")),
                      F.nullif(F.trim(F.col(key)), F.lit("")),
                      F.lit(default))
    return joined.withColumn(out, name).drop("_looked_up")


def dim_products(stg_products: DataFrame, stg_category_translation: DataFrame) -> DataFrame:
    """Products with an English category name, falling back to the original."""
    named = lookup_with_fallback(stg_products, stg_category_translation, "category_name",
                                 "category_name_english", "category_name_english",
                                 UNCATEGORIZED)
    return named.select("product_id", "category_name", "category_name_english", "name_length",
                        "description_length", "photos_quantity", "weight_g", "length_cm",
                        "height_cm", "width_cm")


def order_dates(stg_orders: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase, delivery and estimated-delivery dates.

    One scan of the orders: the three dates of a row are exploded into one
    column and de-duplicated with a partial (map-side) aggregate.
    """
    dates = F.array(F.to_date("purchased_at"), F.to_date("delivered_to_customer_at"),
                    F.to_date("estimated_delivery_at"))
    return (stg_orders.select(F.explode(dates).alias("date_day"))
            .where(F.col("date_day").isNotNull())
            .distinct())


def calendar(dates: DataFrame, date_col: str = "date_day", pad_names: bool = True) -> DataFrame:
    """Calendar attributes for a column of dates."""
    return dates.select(F.col(date_col).alias("date_day"),
                        *calendar_columns(date_col, pad_names))


def dim_date(stg_orders: DataFrame, pad_names: bool = True) -> DataFrame:
    """Date dimension of the dates orders use, without gap filling."""
    return calendar(order_dates(stg_orders), pad_names=pad_names)


def date_spine(stg_orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, flagged ``has_orders``.

    The bounds come from one aggregate; the day sequence is generated on the
    executors (one row per calendar day, bounded by the date range rather
    than by the data volume) and the order dates are joined back.
    """
    used = order_dates(stg_orders).withColumn("has_orders", F.lit(True))
    bounds = used.agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    flagged = days.join(used, "date_day", "left")
    return flagged.select("date_day", *calendar_columns("date_day"),
                          F.coalesce("has_orders", F.lit(False)).alias("has_orders"))


FACT_SALES_COLUMNS = [
    "sales_key", "order_id", "customer_id", "product_id", "seller_id", "purchased_date",
    "delivered_date", "estimated_delivery_date", "order_item_id", "order_status",
    "purchased_at", "delivered_to_customer_at", "price", "freight_value", "total_amount",
]


def fact_sales(stg_order_items: DataFrame, stg_orders: DataFrame,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact at order-item grain.

    Items are inner-joined to their orders: items without an order and
    orders without items give nothing, and every status stays.  The join is a
    shuffle on order_id; adaptive execution splits an order whose items are
    heavily skewed.  ``carry`` names extra item columns to keep at the end
    (such as a load position used by incremental merges).
    """
    orders = stg_orders.select("order_id", "customer_id", "order_status", "purchased_at",
                               "delivered_to_customer_at", "estimated_delivery_at")
    joined = stg_order_items.join(orders, "order_id", "inner")
    return joined.select(
        key_text("order_id", "order_item_id").alias("sales_key"),
        "order_id", "customer_id", "product_id", "seller_id",
        F.to_date("purchased_at").alias("purchased_date"),
        F.to_date("delivered_to_customer_at").alias("delivered_date"),
        F.to_date("estimated_delivery_at").alias("estimated_delivery_date"),
        "order_item_id", "order_status", "purchased_at", "delivered_to_customer_at",
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_amount"),
        *carry,
    )


def dim_geography(stg_geolocation: DataFrame) -> DataFrame:
    """One location per zip prefix: the mean of its distinct coordinates.

    Two aggregation levels, each with map-side partial aggregation, so a
    prefix holding a large share of the points is combined before any
    shuffle: first by (prefix, latitude, longitude), then by prefix.
    """
    points = (stg_geolocation
              .groupBy("zip_code_prefix", "latitude", "longitude")
              .agg(F.count(F.lit(1)).alias("n"), F.min("city").alias("city"),
                   F.min("state").alias("state")))
    return (points.groupBy("zip_code_prefix")
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                 F.min("city").alias("city"), F.min("state").alias("state"),
                 F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_points"))
            .select("zip_code_prefix", "latitude", "longitude", "city", "state",
                    "n_rows", "n_points"))


def fact_payments(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per payment of a known order, with customer and purchase date."""
    orders = stg_orders.select("order_id", "customer_id", "order_status", "purchased_at")
    joined = stg_payments.join(orders, "order_id", "inner")
    return joined.select(
        key_text("order_id", "payment_sequential").alias("payment_key"),
        "order_id", "customer_id", F.to_date("purchased_at").alias("purchased_date"),
        "order_status", "payment_sequential", "payment_type", "payment_installments",
        money("payment_value").alias("payment_value"),
    )
