"""The seven staging models.

Each one filters rows that lack a key or hold an impossible amount, fixes the
letter case of place names and adds derived columns.  None removes repeated
rows.  They are lazy DataFrames (views), so Catalyst folds them into the
queries that read them and pushes their filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.scalar import (
    calendar_day_diff,
    default_label,
    item_total,
    timestamp_to_date,
    title_case,
    upper_case,
)
from ordermart.operators.filters import filter_non_negative, filter_range, filter_required
from ordermart.operators.joins import join_product_translation

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with both ids, plus purchase date and calendar delivery days."""
    kept = filter_required(orders, ["order_id", "customer_id"])
    return kept.select(
        *ORDER_COLUMNS,
        timestamp_to_date("order_purchase_timestamp").alias("order_purchase_date"),
        calendar_day_diff("order_delivered_customer_date",
                          "order_purchase_timestamp").alias("delivery_days"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Item lines with an order id and non-negative price and freight, plus line total."""
    kept = filter_non_negative(filter_required(order_items, ["order_id"]),
                               ["price", "freight_value"])
    return kept.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        item_total("price", "freight_value").alias("total_item_value"),
    )


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    """Payments with an order id and a non-negative value."""
    kept = filter_non_negative(filter_required(order_payments, ["order_id"]), ["payment_value"])
    return kept.select("order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value")


def stg_order_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews with an order id and a score from 1 to 5, without comment text."""
    kept = filter_range(filter_required(order_reviews, ["order_id"]), "review_score", 1, 5)
    return kept.select("review_id", "order_id", "review_score",
                       "review_creation_date", "review_answer_timestamp")


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers with an id; title-cased city and upper-cased state."""
    kept = filter_required(customers, ["customer_id"])
    return kept.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        title_case("customer_city").alias("customer_city"),
        upper_case("customer_state").alias("customer_state"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with an id; title-cased city and upper-cased state."""
    kept = filter_required(sellers, ["seller_id"])
    return kept.select(
        "seller_id", "seller_zip_code_prefix",
        title_case("seller_city").alias("seller_city"),
        upper_case("seller_state").alias("seller_state"),
    )


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with an id and their English category ('unknown' when missing).

    A category translated twice yields one row per translation.
    """
    kept = filter_required(products, ["product_id"])
    joined = join_product_translation(kept, translation)
    return joined.select(
        "product_id", "product_category_name",
        default_label(F.col("product_category_name_english")).alias("product_category_name_english"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    )


STAGING_MODELS = ("stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews",
                  "stg_customers", "stg_sellers", "stg_products")


def build_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven staging models from a mapping of logical raw table names."""
    return {
        "stg_orders": stg_orders(raw["orders"]),
        "stg_order_items": stg_order_items(raw["order_items"]),
        "stg_order_payments": stg_order_payments(raw["order_payments"]),
        "stg_order_reviews": stg_order_reviews(raw["order_reviews"]),
        "stg_customers": stg_customers(raw["customers"]),
        "stg_sellers": stg_sellers(raw["sellers"]),
        "stg_products": stg_products(raw["products"], raw["category_translation"]),
    }
