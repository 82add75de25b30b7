"""The seven staging models as views in the catalog.

A view is stored as SQL text, so any session with the same catalog reads the current rows
of the raw tables through it.  ``ordermart.plans.staging`` has the same models as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermart.functions.scalar import title_case_pattern
from ordermart.sources.sinks import ensure_database


def _title(column: str) -> str:
    pieces = f"split({column}, r'{title_case_pattern()}', -1)"
    return f"array_join(transform({pieces}, p -> concat(upper(left(p, 1)), lower(substr(p, 2)))), '') AS {column}"


def _amount(column: str) -> str:
    return f"{column} IS NOT NULL AND NOT isnan({column}) AND {column} >= 0"


#: The query of each view; ``{raw}`` is the database of the raw tables.
STAGING_VIEWS = {
    "stg_orders": """
        SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date, order_estimated_delivery_date, to_date(order_purchase_timestamp) AS order_purchase_date,
               CAST(datediff(to_date(order_delivered_customer_date), to_date(order_purchase_timestamp)) AS bigint) AS delivery_days
        FROM {raw}.shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL""",
    "stg_order_items": f"""
        SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, price + freight_value AS total_item_value
        FROM {{raw}}.order_items WHERE order_id IS NOT NULL AND {_amount("price")} AND {_amount("freight_value")}""",
    "stg_order_payments": f"""
        SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
        FROM {{raw}}.order_payments WHERE order_id IS NOT NULL AND {_amount("payment_value")}""",
    "stg_order_reviews": """
        SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
        FROM {raw}.order_reviews WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5""",
    "stg_customers": f"""
        SELECT customer_id, customer_unique_id, customer_zip_code_prefix, {_title("customer_city")}, upper(customer_state) AS customer_state
        FROM {{raw}}.customers WHERE customer_id IS NOT NULL""",
    "stg_sellers": f"""
        SELECT seller_id, seller_zip_code_prefix, {_title("seller_city")}, upper(seller_state) AS seller_state
        FROM {{raw}}.sellers WHERE seller_id IS NOT NULL""",
    "stg_products": """
        SELECT /*+ BROADCAST(t) */ p.product_id, p.product_category_name,
               coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
               p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
        FROM {raw}.products p LEFT JOIN {raw}.category_translation t ON p.product_category_name = t.product_category_name
        WHERE p.product_id IS NOT NULL""",
}


def create_staging_views(spark: SparkSession, raw_database: str, database: str, location: str) -> None:
    """Create or replace the views in ``database`` over the tables of ``raw_database``."""
    ensure_database(spark, database, location)
    for name, query in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query.replace('{raw}', f'`{raw_database}`')}")
