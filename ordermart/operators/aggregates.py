"""Per-order aggregates, computed before they are joined to orders.

Aggregating first keeps one row per order on the right side of the joins;
joining payments and reviews to orders before grouping would multiply one by
the other.  Both are plain ``groupBy`` aggregates, so Spark combines partial
sums on the map side and a busy order never gathers raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.scalar import money_sum


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Per order: exact total of payment_value and number of payment rows."""
    return (payments.groupBy("order_id")
            .agg(money_sum("payment_value").alias("total_payment_value"),
                 F.count(F.lit(1)).alias("payment_count")))


def review_score_per_order(reviews: DataFrame) -> DataFrame:
    """Per order: unrounded mean review score over all (repeated) rows."""
    return (reviews.groupBy("order_id")
            .agg(F.avg(F.col("review_score").cast("double")).alias("avg_review_score")))
