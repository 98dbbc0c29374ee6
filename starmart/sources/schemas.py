"""Declared schemas of the nine raw marketplace exports.

The loader infers types only for files it does not know; these nine tables
are read with the schemas below.  Raw times are text (``yyyy-MM-dd HH:mm:ss``),
money is a double, and integer columns that may be blank are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _L),
        ("customer_city", _S), ("customer_state", _S)),
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _S), ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S), ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _L), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _S), ("price", _D), ("freight_value", _D)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _L), ("payment_type", _S),
        ("payment_installments", _L), ("payment_value", _D)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _L),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _S), ("review_answer_timestamp", _S)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _D),
        ("product_description_lenght", _D), ("product_photos_qty", _D),
        ("product_weight_g", _D), ("product_length_cm", _D), ("product_height_cm", _D),
        ("product_width_cm", _D)),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _L), ("seller_city", _S),
        ("seller_state", _S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _L), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S)),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def raw_schema(table: str) -> T.StructType | None:
    """The declared schema of a known raw table, or None for an unknown one."""
    return RAW_SCHEMAS.get(table)
