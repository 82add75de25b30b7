"""Declared schemas of the nine marketplace source tables.

Every column is nullable; keys are never enforced by the storage.  Ids and
zip-code prefixes are strings so leading zeros survive.  Timestamps carry no
zone (``timestamp_ntz``) and are written ``yyyy-MM-dd HH:mm:ss`` in CSV files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, D, T = StringType(), IntegerType(), DoubleType(), TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", T), ("order_approved_at", T),
    ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
    ("order_estimated_delivery_date", T),
)
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", T), ("price", D), ("freight_value", D),
)
ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D),
)
ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", T), ("review_answer_timestamp", T),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S),
    # the two "lenght" spellings are the source's column names
    ("product_name_lenght", I), ("product_description_lenght", I),
    ("product_photos_qty", I), ("product_weight_g", D), ("product_length_cm", D),
    ("product_height_cm", D), ("product_width_cm", D),
)
GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)
CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S),
)

# Logical table name -> (schema, landing file glob).  The globs are the
# export's file names; a landing area holds one file (or folder) per table.
SOURCES: dict[str, tuple[StructType, str]] = {
    "orders": (ORDERS, "*orders_dataset*.csv"),
    "order_items": (ORDER_ITEMS, "*order_items_dataset*.csv"),
    "order_payments": (ORDER_PAYMENTS, "*order_payments_dataset*.csv"),
    "order_reviews": (ORDER_REVIEWS, "*order_reviews_dataset*.csv"),
    "customers": (CUSTOMERS, "*customers_dataset*.csv"),
    "sellers": (SELLERS, "*sellers_dataset*.csv"),
    "products": (PRODUCTS, "*products_dataset*.csv"),
    "geolocation": (GEOLOCATION, "*geolocation_dataset*.csv"),
    "category_translation": (CATEGORY_TRANSLATION, "*category_name_translation*.csv"),
}

# Landing-line exports name each file after its table with a running number,
# e.g. ``drop_2024_01/orders_dataset_0000.csv``.
LANDING_KINDS: dict[str, tuple[StructType, str]] = {
    "orders": (ORDERS, "orders_dataset_"),
    "order_reviews": (ORDER_REVIEWS, "order_reviews_dataset_"),
}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
