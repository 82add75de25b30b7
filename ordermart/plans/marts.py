"""The two fact tables.

``fct_orders``: one row per staged order with customer location, payment
total and count and mean review score.  The customer join comes first; the
two ``order_id`` joins (payment totals, review means) follow, so the result
leaves hash-partitioned on ``order_id`` and consumers that join or group on
``order_id`` need no further exchange.

``fct_order_items``: one row per staged item line with its English category,
seller location and the order's purchase date and status.  Sellers are joined
first and orders last: the result is then partitioned by ``order_id``, and an
aggregate per seller adds an exchange of partial sums.  In the other order one
task would get all lines of the busiest seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.operators.aggregates import payments_per_order, review_score_per_order
from ordermart.operators.joins import (
    join_item_order,
    join_item_product,
    join_item_seller,
    join_order_customer,
    join_order_payments,
    join_order_reviews,
)

FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_purchase_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "delivery_days", "customer_city", "customer_state", "total_payment_value",
    "payment_count", "avg_review_score",
]

FCT_ORDER_ITEMS_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "total_item_value", "product_category_name_english", "seller_city", "seller_state",
    "order_purchase_date", "order_status",
]


def fct_orders(stg_orders: DataFrame, stg_customers: DataFrame,
               stg_order_payments: DataFrame, stg_order_reviews: DataFrame) -> DataFrame:
    orders = stg_orders.select(*[c for c in FCT_ORDERS_COLUMNS if c in stg_orders.columns])
    with_customer = join_order_customer(orders, stg_customers)
    with_payments = join_order_payments(with_customer, payments_per_order(stg_order_payments))
    with_reviews = join_order_reviews(with_payments, review_score_per_order(stg_order_reviews))
    return with_reviews.select(*FCT_ORDERS_COLUMNS)


def fct_order_items(stg_order_items: DataFrame, stg_products: DataFrame,
                    stg_sellers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    with_seller = join_item_seller(stg_order_items, stg_sellers)
    with_product = join_item_product(with_seller, stg_products)
    with_order = join_item_order(with_product, stg_orders)
    return with_order.select(*FCT_ORDER_ITEMS_COLUMNS)
