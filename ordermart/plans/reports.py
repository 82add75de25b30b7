"""Business reports over the staging models and the two facts.

Every report is a grouped aggregate, so Spark combines partial results on
the map side before the shuffle and no group, however large, is gathered as
raw rows in one task.  Windows appear only over already-aggregated rows
whose count is bounded by the calendar (months, days) or by a small label
set (states, categories, weekday-hour cells).  Money totals are summed as
fixed-point decimals, so they are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.scalar import (
    band,
    calendar_day_diff,
    hours_between,
    is_late,
    money_sum,
    month_start,
    ratio,
)
from ordermart.operators.aggregates import payments_per_order


def _share_of_total(col: str, partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return ratio(F.col(col), F.sum(col).over(w))


# --- category revenue -------------------------------------------------------

def revenue_by_category(fct_order_items: DataFrame, measure: str = "price",
                        top: int | None = None) -> DataFrame:
    """Revenue (exact sum of ``measure``) and item count per English category,
    highest revenue first, ties by category, the NULL group last."""
    out = (fct_order_items.groupBy("product_category_name_english")
           .agg(money_sum(measure).alias("revenue"), F.count(F.lit(1)).alias("items"))
           .orderBy(F.desc("revenue"), F.asc_nulls_last("product_category_name_english")))
    return out.limit(top) if top else out


def revenue_by_category_with_freight(fct_order_items: DataFrame) -> DataFrame:
    return revenue_by_category(fct_order_items, measure="total_item_value")


def top_categories_by_revenue(fct_order_items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-earning categories with their position as rank.

    ``row_number() <= top`` lets Spark apply a partial top-k on each input
    partition before the single final ordering.
    """
    ranked = revenue_by_category(fct_order_items).withColumn(
        "rank", F.row_number().over(Window.orderBy(
            F.desc("revenue"), F.asc_nulls_last("product_category_name_english"))))
    return (ranked.where(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "product_category_name_english", "revenue", "items")
            .orderBy("rank"))


# --- orders over time -------------------------------------------------------

def monthly_revenue(fct_orders: DataFrame) -> DataFrame:
    """Paid total and order count per purchase month, oldest first."""
    return (fct_orders.groupBy(month_start("order_purchase_date").alias("purchase_month"))
            .agg(money_sum("total_payment_value").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy("purchase_month"))


def cumulative_monthly_revenue(fct_orders: DataFrame) -> DataFrame:
    """Monthly revenue with running totals (a NULL month counts as 0).

    The running window sees one row per calendar month.
    """
    w = Window.orderBy("purchase_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = monthly_revenue(fct_orders)
    return (monthly.select(
        "purchase_month", "revenue", "orders",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0)).cast("decimal(28,2)")).over(w)
        .cast("double").alias("cumulative_revenue"),
        F.sum("orders").over(w).cast("long").alias("cumulative_orders"))
        .orderBy("purchase_month"))


def order_status_by_month(stg_orders: DataFrame) -> DataFrame:
    """Staged orders per purchase month and raw status with the month share."""
    counts = (stg_orders.groupBy(month_start("order_purchase_date").alias("purchase_month"),
                                 "order_status")
              .agg(F.count(F.lit(1)).alias("orders")))
    return (counts.withColumn("share", _share_of_total("orders", ["purchase_month"]))
            .orderBy("purchase_month", F.asc_nulls_last("order_status")))


def daily_orders_moving_average(stg_orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders per purchase day and the trailing ``days``-day mean.

    Each day's count is sent to itself and the next ``days - 1`` days and
    summed there, which is a plain grouped aggregate instead of a window over
    the whole calendar.  Days without orders count as 0.
    """
    daily = stg_orders.groupBy("order_purchase_date").agg(F.count(F.lit(1)).alias("orders"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
        "order_purchase_date", "orders")
    target = F.date_add("order_purchase_date", F.col("offset")).alias("day")
    return (spread.groupBy(target)
            .agg(F.sum(F.when(F.col("offset") == 0, F.col("orders"))).alias("own"),
                 F.sum("orders").alias("window_orders"))
            .where(F.col("own").isNotNull())
            .select(F.col("day").alias("order_purchase_date"),
                    F.col("own").cast("long").alias("orders"),
                    (F.col("window_orders") / F.lit(float(days))).alias("avg_7d"))
            .orderBy("order_purchase_date"))


def hourly_purchase_pattern(stg_orders: DataFrame) -> DataFrame:
    """Staged orders per weekday (1 = Monday) and hour, with their share."""
    ts = F.col("order_purchase_timestamp")
    counts = (stg_orders.groupBy((F.weekday(ts) + 1).cast("int").alias("weekday"),
                                 F.hour(ts).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return counts.withColumn("share", _share_of_total("orders")).orderBy("weekday", "hour")


# --- regions ----------------------------------------------------------------

def orders_by_state(fct_orders: DataFrame, top: int | None = None) -> DataFrame:
    out = (fct_orders.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"))
           .orderBy(F.desc("orders"), F.asc_nulls_last("customer_state")))
    return out.limit(top) if top else out


def delivery_days_by_state(fct_orders: DataFrame, top: int | None = None) -> DataFrame:
    out = (fct_orders.where(F.col("delivery_days").isNotNull())
           .groupBy("customer_state")
           .agg(F.avg("delivery_days").alias("avg_delivery_days"),
                F.count(F.lit(1)).alias("delivered_orders"))
           .orderBy(F.desc("avg_delivery_days"), F.asc_nulls_last("customer_state")))
    return out.limit(top) if top else out


def late_delivery_rate_by_state(fct_orders: DataFrame) -> DataFrame:
    delivered = fct_orders.where(F.col("order_delivered_customer_date").isNotNull()
                                 & F.col("order_estimated_delivery_date").isNotNull())
    late = is_late("order_delivered_customer_date", "order_estimated_delivery_date")
    return (delivered.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(late).alias("late_orders"))
            .withColumn("late_rate", ratio(F.col("late_orders"), F.col("delivered_orders")))
            .orderBy(F.asc_nulls_last("customer_state")))


def average_ticket_by_state(fct_orders: DataFrame) -> DataFrame:
    return (fct_orders.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("total_payment_value").alias("paid_orders"),
                 F.avg("total_payment_value").alias("avg_ticket"))
            .orderBy(F.asc_nulls_last("customer_state")))


def top_customer_cities(fct_orders: DataFrame, top: int = 20) -> DataFrame:
    counts = (fct_orders.where(F.col("customer_state").isNotNull()
                               & F.col("customer_city").isNotNull())
              .groupBy("customer_state", "customer_city")
              .agg(F.count(F.lit(1)).alias("orders")))
    w = Window.orderBy(F.desc("orders"), "customer_state", "customer_city")
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "customer_state", "customer_city", "orders")
            .orderBy("rank"))


def order_states(fct_orders: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_state) pairs of the order fact."""
    return fct_orders.select("order_id", "customer_state").distinct()


def items_with_customer_state(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Item facts with the customer state of their order; lines whose order
    is not in the order fact are left out, an order with two states gives
    the line twice."""
    return fct_order_items.join(order_states(fct_orders), "order_id", "inner")


def freight_share_by_state(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    lines = items_with_customer_state(fct_order_items, fct_orders)
    return (lines.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("items"),
                 money_sum("freight_value").alias("freight"),
                 money_sum("total_item_value").alias("total"),
                 F.avg("freight_value").alias("avg_freight"))
            .select("customer_state", "items", "freight", "total",
                    ratio(F.col("freight"), F.col("total")).alias("freight_share"),
                    "avg_freight")
            .orderBy(F.asc_nulls_last("customer_state")))


def same_state_sales_share(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    lines = (items_with_customer_state(fct_order_items, fct_orders)
             .where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()))
    return (lines.groupBy("seller_state")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(F.col("seller_state") == F.col("customer_state"))
                 .alias("same_state_items"))
            .withColumn("same_state_share", ratio(F.col("same_state_items"), F.col("items")))
            .orderBy("seller_state"))


def category_share_by_state(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    lines = items_with_customer_state(fct_order_items, fct_orders)
    per_cell = (lines.groupBy("customer_state", "product_category_name_english")
                .agg(money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")))
    state_total = F.sum(F.col("revenue").cast("decimal(28,2)")).over(
        Window.partitionBy("customer_state")).cast("double")
    return (per_cell.withColumn("share", ratio(F.col("revenue"), state_total))
            .orderBy(F.asc_nulls_last("customer_state"),
                     F.asc_nulls_last("product_category_name_english")))


# --- delivery and reviews ---------------------------------------------------

def delivery_estimate_error_by_month(stg_orders: DataFrame) -> DataFrame:
    delivered = stg_orders.where(F.col("order_delivered_customer_date").isNotNull()
                                 & F.col("order_estimated_delivery_date").isNotNull())
    margin = calendar_day_diff("order_estimated_delivery_date", "order_delivered_customer_date")
    return (delivered.withColumn("margin_days", margin)
            .groupBy(month_start("order_purchase_date").alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg("margin_days").alias("avg_margin_days"),
                 F.count_if(F.col("margin_days") < 0).alias("late_orders"))
            .orderBy("purchase_month"))


def delivery_class(delivered: str = "order_delivered_customer_date",
                   estimated: str = "order_estimated_delivery_date") -> Column:
    return (F.when(F.col(delivered).isNull(), F.lit("not_delivered"))
            .when(is_late(delivered, estimated), F.lit("late"))
            .otherwise(F.lit("on_time")))


def review_score_by_delivery_lateness(fct_orders: DataFrame) -> DataFrame:
    score = F.col("avg_review_score")
    return (fct_orders.groupBy(delivery_class().alias("delivery_class"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(score).alias("reviewed_orders"),
                 F.avg(score).alias("avg_review_score"),
                 F.count_if(score <= 2).alias("low"))
            .select("delivery_class", "orders", "reviewed_orders", "avg_review_score",
                    ratio(F.col("low"), F.col("reviewed_orders")).alias("low_score_share"))
            .orderBy("delivery_class"))


def review_answer_time_by_score(stg_order_reviews: DataFrame) -> DataFrame:
    hours = hours_between("review_answer_timestamp", "review_creation_date")
    return (stg_order_reviews.withColumn("answer_hours", hours)
            .groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("answer_hours").alias("avg_answer_hours"),
                 F.max("answer_hours").alias("max_answer_hours"),
                 F.count_if(F.col("answer_hours") < 0).alias("negative_answers"))
            .orderBy("review_score"))


# --- items, baskets and payments -------------------------------------------

def basket_size_distribution(stg_order_items: DataFrame) -> DataFrame:
    sizes = stg_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_per_order"))
    counts = sizes.groupBy("items_per_order").agg(F.count(F.lit(1)).alias("orders"))
    return counts.withColumn("share", _share_of_total("orders")).orderBy("items_per_order")


def cancellation_rate_by_category(fct_order_items: DataFrame,
                                  lost_statuses: tuple[str, ...] = ("canceled", "unavailable")
                                  ) -> DataFrame:
    lost = F.col("order_status").isin(*lost_statuses)
    return (fct_order_items.where(F.col("order_status").isNotNull())
            .groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("items"), F.count_if(lost).alias("lost_items"))
            .withColumn("lost_rate", ratio(F.col("lost_items"), F.col("items")))
            .orderBy(F.asc_nulls_last("product_category_name_english")))


# weight bands in grams: [0,250), [250,1000), [1000,5000), [5000,inf)
WEIGHT_BAND_EDGES = [0.0, 250.0, 1000.0, 5000.0]
WEIGHT_BAND_LABELS = ["<250", "250-1000", "1000-5000", "5000+"]


def freight_by_weight_band(stg_order_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    weights = stg_products.select("product_id", "product_weight_g").distinct()
    lines = stg_order_items.join(weights, "product_id", "left")
    return (lines.groupBy(band("product_weight_g", WEIGHT_BAND_EDGES, WEIGHT_BAND_LABELS)
                          .alias("weight_band"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg("freight_value").alias("avg_freight"),
                 F.avg("price").alias("avg_price"))
            .orderBy("weight_band"))


def payment_item_reconciliation(stg_order_items: DataFrame, stg_order_payments: DataFrame,
                                tolerance: float = 0.02) -> DataFrame:
    """Orders whose paid total and item total differ by ``tolerance`` or more.

    Both totals are exact cent sums; the difference is taken in decimals so a
    one-cent gap never turns into 0.0199999 or 0.0200001.
    """
    items = (stg_order_items.groupBy("order_id")
             .agg(F.sum(F.col("total_item_value").cast("decimal(18,2)")).alias("items_dec")))
    paid = (stg_order_payments.groupBy("order_id")
            .agg(F.sum(F.col("payment_value").cast("decimal(18,2)")).alias("paid_dec")))
    diff = F.col("paid_dec") - F.col("items_dec")
    return (items.join(paid, "order_id", "inner")
            .where(F.abs(diff) >= F.lit(tolerance).cast("decimal(18,2)"))
            .select("order_id",
                    F.col("items_dec").cast("double").alias("items_total"),
                    F.col("paid_dec").cast("double").alias("paid_total"),
                    diff.cast("double").alias("difference")))


def orders_without_payment(stg_orders: DataFrame, stg_order_payments: DataFrame) -> DataFrame:
    return (stg_orders.join(stg_order_payments.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_date"))


def approval_lag_by_payment_type(stg_orders: DataFrame, stg_order_payments: DataFrame) -> DataFrame:
    first_types = (stg_order_payments.where(F.col("payment_sequential") == 1)
                   .select("order_id", "payment_type").distinct())
    approved = stg_orders.where(F.col("order_approved_at").isNotNull())
    lag = hours_between("order_approved_at", "order_purchase_timestamp")
    return (approved.join(first_types, "order_id", "inner").withColumn("lag_hours", lag)
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("lag_hours").alias("avg_lag_hours"),
                 F.max("lag_hours").alias("max_lag_hours"))
            .orderBy(F.asc_nulls_last("payment_type")))


def payment_type_mix(stg_order_payments: DataFrame) -> DataFrame:
    per_type = (stg_order_payments.groupBy("payment_type")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.sum(F.col("payment_value").cast("decimal(18,2)")).alias("total_dec"),
                     F.count_distinct("order_id").alias("orders")))
    grand = F.sum("total_dec").over(Window.partitionBy())
    return (per_type.select(
        "payment_type", "payments", F.col("total_dec").cast("double").alias("total_value"),
        F.when(grand != 0, F.col("total_dec").cast("double") / grand.cast("double"))
        .alias("value_share"),
        "orders").orderBy(F.asc_nulls_last("payment_type")))


def installments_by_payment_type(stg_order_payments: DataFrame) -> DataFrame:
    return (stg_order_payments.groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"), F.avg("payment_value").alias("avg_value"))
            .orderBy(F.asc_nulls_last("payment_type"), "payment_installments"))


