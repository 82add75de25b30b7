"""Single-key left outer equi-joins of the models.

Every join keeps all rows of the left input; a NULL key matches nothing and
a repeated right key multiplies left rows.  No join hint is given except for
the category translation table, whose size is fixed (about seventy names);
for every other dimension Spark's optimizer chooses broadcast or sort-merge
from the table statistics, and adaptive execution revises the choice at run
time (and splits skewed partitions, such as the lines of a hot seller).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None,
              broadcast_right: bool = False) -> DataFrame:
    """``left LEFT JOIN right ON left.key = right.right_key``.

    The right key column is not kept.  ``broadcast_right`` is only for tables
    with a known small size bound.
    """
    rk = right_key or key
    alias = f"__rk_{rk}"
    r = right.withColumnRenamed(rk, alias)
    if broadcast_right:
        r = F.broadcast(r)
    return left.join(r, left[key] == r[alias], "left").drop(alias)


def join_product_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Attach the English category by exact Portuguese category name."""
    return left_join(products, translation.select("product_category_name",
                                                  "product_category_name_english"),
                     "product_category_name", broadcast_right=True)


def join_order_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return left_join(orders, customers.select("customer_id", "customer_city", "customer_state"),
                     "customer_id")


def join_order_payments(orders: DataFrame, totals: DataFrame) -> DataFrame:
    return left_join(orders, totals, "order_id")


def join_order_reviews(orders: DataFrame, scores: DataFrame) -> DataFrame:
    return left_join(orders, scores, "order_id")


def join_item_product(items: DataFrame, products: DataFrame) -> DataFrame:
    return left_join(items, products.select("product_id", "product_category_name_english"),
                     "product_id")


def join_item_seller(items: DataFrame, sellers: DataFrame) -> DataFrame:
    return left_join(items, sellers.select("seller_id", "seller_city", "seller_state"),
                     "seller_id")


def join_item_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    return left_join(items, orders.select("order_id", "order_purchase_date", "order_status"),
                     "order_id")
