"""Summaries behind the four main reports, kept by purchase day.

Two small tables hold sums for each purchase day: orders, paid value and delivery days by
customer state, and item lines and revenue by category.  Sums of days add up to the reports, so
after a landing drop only the days of its orders are computed again.

Both tables are published as new versions (``landing_jobs.publish``): readers have the last whole
one at any time, and a drop that is applied again replaces its days by the same sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.scalar import month_start
from ordermart.operators.joins import join_item_order, join_item_product, join_item_seller
from ordermart.operators.marks import marked
from ordermart.plans import landing_jobs
from ordermart.plans.landing_jobs import landed, merge_orders, newest, publish
from ordermart.plans.marts import fct_order_items, fct_orders
from ordermart.plans.models import Models
from ordermart.plans.staging import stg_orders
from ordermart.sources import landing

DAY = "order_purchase_date"
SUMMARIES = {
    "order_summary": "customer_state string, orders bigint, paid decimal(28,2), delivered_orders bigint, delivery_days bigint",
    "item_summary": "product_category_name_english string, items bigint, revenue decimal(28,2)",
}


def _money(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(18,2)")).cast("decimal(28,2)")


def order_summary(orders: DataFrame) -> DataFrame:
    """Sums over ``fct_orders`` rows by purchase day and customer state."""
    return orders.groupBy(DAY, "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), _money("total_payment_value").alias("paid"),
        F.count("delivery_days").alias("delivered_orders"), F.sum("delivery_days").alias("delivery_days"))


def item_summary(items: DataFrame) -> DataFrame:
    """Sums over ``fct_order_items`` rows by purchase day and category."""
    return items.groupBy(DAY, "product_category_name_english").agg(
        F.count(F.lit(1)).alias("items"), _money("price").alias("revenue"))


def store_summaries(models: Models, lake: str) -> None:
    """Publish the summaries of all days, for the tables as they are."""
    publish(order_summary(models.fct_orders), f"{lake}/order_summary")
    publish(item_summary(models.fct_order_items), f"{lake}/item_summary")


def _changed_days(lines: DataFrame, records: DataFrame, models: Models, merged: DataFrame) -> tuple[list, bool]:
    """The purchase days that a drop can change, and whether item lines without order can change.

    These are the days of every version that the drop's orders have had.  At most one row for
    each day of the calendar reaches the driver, and only rows that can belong to these orders
    are moved."""
    ids = (landing.typed_landing_orders(lines).select("order_id").where("order_id IS NOT NULL").distinct())
    key = F.xxhash64("order_id").alias("_key")

    def near(rows: DataFrame) -> DataFrame:
        return marked(rows.select("*", key), "_key", ids.select(key)).where("marked").drop("_key", "marked")

    versions = models.orders.select("order_id", "order_purchase_timestamp").unionByName(
        records.select("order_id", "order_purchase_timestamp"))
    days = [r[0] for r in near(versions).join(ids, "order_id", "left_semi").select(
        F.to_date("order_purchase_timestamp")).distinct().collect()]
    lines_of_drop = near(models.stg_order_items.select("order_id")).join(ids, "order_id", "left_semi")
    found_or_lost = [lines_of_drop.join(near(staged.select("order_id")), "order_id", "left_anti")
                     for staged in (models.stg_orders, merged)]
    return days, not found_or_lost[0].unionByName(found_or_lost[1]).isEmpty()


def _on(days: list) -> Column:
    known = F.coalesce(F.col(DAY).isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col(DAY).isNull() if None in days else known


def update_summaries(lines: DataFrame, lake: str, models: Models) -> list:
    """Land the orders of a drop, publish summaries with its days computed anew and return these days."""
    spark = lines.sparkSession
    records = landed(lines, lake, "orders")
    merged = stg_orders(merge_orders(models.orders.select(*landing_jobs.ORDER_COLUMNS), records))
    days, without_order = _changed_days(lines, records, models, merged)

    orders = merged.where(_on(days))
    order_part = order_summary(fct_orders(orders, models.stg_customers, models.stg_order_payments, models.stg_order_reviews))
    item_days = [*days, None] if without_order and None not in days else days
    # the order comes first: it tells the day, and only lines of changed days go on (none has no day)
    items = join_item_order(models.stg_order_items, merged).where(_on(item_days))
    item_rows = join_item_product(join_item_seller(items, models.stg_sellers), models.stg_products)

    for name, part, changed in (("order_summary", order_part, days), ("item_summary", item_summary(item_rows), item_days)):
        path = f"{lake}/{name}"
        publish(newest(spark, path, part.schema).where(~_on(changed)).unionByName(part), path)
    return days


def summary_reports(spark: SparkSession, lake: str) -> DataFrame:
    """The four reports from the published summaries: ``report``, ``group_value``, ``amount``, ``row_count``."""
    orders, items = (newest(spark, f"{lake}/{name}", StructType.fromDDL(f"{DAY} date, {columns}")) for name, columns in SUMMARIES.items())

    def report(name: str, rows: DataFrame, group: Column, amount: Column, count: str) -> DataFrame:
        return (rows.groupBy(group.alias("group_value")).agg(amount.alias("amount"), F.sum(count).alias("row_count"))
                .select(F.lit(name).alias("report"), F.col("group_value").cast("string"), F.col("amount").cast("double"), "row_count"))

    state = F.col("customer_state")
    delivered = orders.where("delivered_orders > 0")
    parts = [report("monthly_revenue", orders, month_start(DAY), F.sum("paid"), "orders"),
             report("orders_by_state", orders, state, F.lit(None), "orders"),
             report("delivery_days_by_state", delivered, state, F.sum("delivery_days") / F.sum("delivered_orders"), "delivered_orders"),
             report("revenue_by_category", items, F.col("product_category_name_english"), F.sum("revenue"), "items")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
