"""Staging models: one raw table in, one cleaned relation out.

Each model is written once, as a Spark SQL ``SELECT`` over a ``{src}``
placeholder.  Given a DataFrame, ``spark.sql(text, src=df)`` yields the
model as a lazy DataFrame; given a table name, the same text defines the
persistent view that always reflects the raw table's current rows.  Only
``stg_reviews`` changes the row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.functions.columns import money_sql, wall_clock_sql

STAGING_SQL: dict[str, str] = {
    "stg_customers": """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_city, customer_state
FROM {src}""",
    "stg_orders": f"""
SELECT order_id, customer_id, order_status,
       {wall_clock_sql('order_purchase_timestamp')} AS purchased_at,
       {wall_clock_sql('order_approved_at')} AS approved_at,
       {wall_clock_sql('order_delivered_carrier_date')} AS delivered_to_carrier_at,
       {wall_clock_sql('order_delivered_customer_date')} AS delivered_to_customer_at,
       {wall_clock_sql('order_estimated_delivery_date')} AS estimated_delivery_at
FROM {{src}}""",
    "stg_order_items": f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {wall_clock_sql('shipping_limit_date')} AS shipping_limit_date,
       {money_sql('price')} AS price,
       {money_sql('freight_value')} AS freight_value
FROM {{src}}""",
    "stg_payments": """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM {src}""",
    # Latest review per review_id: an undated row counts as the latest, and
    # ties are broken by the remaining columns so the choice is repeatable.
    # Spark limits each partition to the top row per key before the shuffle,
    # so a review_id repeated many times does not flood one task.
    "stg_reviews": f"""
SELECT review_id, order_id, review_score,
       review_comment_title AS comment_title,
       review_comment_message AS comment_message,
       {wall_clock_sql('review_creation_date')} AS created_at,
       {wall_clock_sql('review_answer_timestamp')} AS answered_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY review_id
           ORDER BY review_creation_date DESC NULLS FIRST,
                    review_answer_timestamp DESC NULLS LAST,
                    order_id ASC NULLS FIRST, review_score ASC NULLS FIRST,
                    review_comment_title ASC NULLS FIRST,
                    review_comment_message ASC NULLS FIRST
         ) AS latest_rank
  FROM {{src}}
)
WHERE latest_rank = 1""",
    "stg_products": """
SELECT product_id,
       product_category_name AS category_name,
       product_name_lenght AS name_length,
       product_description_lenght AS description_length,
       product_photos_qty AS photos_quantity,
       product_weight_g AS weight_g,
       product_length_cm AS length_cm,
       product_height_cm AS height_cm,
       product_width_cm AS width_cm
FROM {src}""",
    "stg_sellers": """
SELECT seller_id, seller_zip_code_prefix AS zip_code_prefix, seller_city, seller_state
FROM {src}""",
    "stg_geolocation": """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       geolocation_lat AS latitude,
       geolocation_lng AS longitude,
       geolocation_city AS city,
       geolocation_state AS state
FROM {src}""",
    "stg_category_translation": """
SELECT product_category_name AS category_name,
       product_category_name_english AS category_name_english
FROM {src}""",
}

# Which raw table each staging model reads.
STAGING_SOURCES: dict[str, str] = {
    "stg_customers": "customers",
    "stg_orders": "shop_orders",
    "stg_order_items": "order_items",
    "stg_payments": "order_payments",
    "stg_reviews": "order_reviews",
    "stg_products": "products",
    "stg_sellers": "sellers",
    "stg_geolocation": "geolocation",
    "stg_category_translation": "category_translation",
}


def staging_view_sql(model: str, source_table: str) -> str:
    """The model's SELECT over a named (raw) table, for a persistent view."""
    return STAGING_SQL[model].replace("{src}", source_table)


def stage(model: str, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply staging model ``model`` to a raw DataFrame.

    ``keep`` names extra raw columns (such as a load position) to pass
    through unchanged, ahead of the model's own columns.
    """
    text = STAGING_SQL[model]
    if keep:
        text = text.replace("SELECT ", "SELECT " + ", ".join(f"`{c}`" for c in keep) + ", ", 1)
    return raw.sparkSession.sql(text, src=raw)


def _model(name: str) -> Callable[[DataFrame], DataFrame]:
    def apply(raw: DataFrame) -> DataFrame:
        return stage(name, raw)
    apply.__name__ = name
    apply.__doc__ = f"The {name} staging model over its raw DataFrame."
    return apply


stg_customers = _model("stg_customers")
stg_orders = _model("stg_orders")
stg_order_items = _model("stg_order_items")
stg_payments = _model("stg_payments")
stg_reviews = _model("stg_reviews")
stg_products = _model("stg_products")
stg_sellers = _model("stg_sellers")
stg_geolocation = _model("stg_geolocation")
stg_category_translation = _model("stg_category_translation")
