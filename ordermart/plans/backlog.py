"""Orders that are open at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """For each calendar day, the open orders by the step that they wait for, and those overdue.

    An order only changes its place on a few days.  Each order gives these days with +1 or -1 for
    a step, and the sums of all days before make up the backlog, so its size never depends on how long
    orders stay open.  Canceled and unavailable orders, and delivered ones without a delivery date, don't count.
    """
    stray = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False)) | (
        F.coalesce(F.col("order_status") == "delivered", F.lit(False)) & F.col("order_delivered_customer_date").isNull())
    never = F.lit("9999-12-31").cast("date")
    bought = F.col("order_purchase_date")

    def reached(*columns: str):
        """The day from which an order no longer waits for a step, on its purchase day at least."""
        return F.greatest(bought, *[F.coalesce(F.to_date(c), never) for c in columns])

    approved, handed, delivered = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    closed = reached(delivered)
    first = F.least(reached(approved), closed)
    second = F.least(F.greatest(first, reached(handed)), closed)
    late = F.least(F.greatest(bought, F.date_add(F.to_date("order_estimated_delivery_date"), 1)), closed)
    steps = {"awaiting_approval": (bought, first), "awaiting_carrier": (first, second),
             "awaiting_delivery": (second, closed), "overdue": (late, closed)}
    changes = F.array(*[F.struct(day.alias("day"), F.lit(name).alias("step"), F.lit(sign).alias("change"))
                        for name, (begin, end) in steps.items() for day, sign in ((begin, 1), (end, -1))])
    counted = orders.distinct().where(bought.isNotNull())
    per_day = (counted.where(~stray).select(F.inline(changes)).where(F.col("day").isNotNull()).groupBy("day")
               .agg(*[F.sum(F.when(F.col("step") == name, F.col("change")).otherwise(0)).alias(name) for name in steps]))
    days = (counted.agg(F.min(bought).alias("a"), F.max(bought).alias("b")).where("a IS NOT NULL")
            .select(F.explode(F.sequence("a", "b")).alias("day")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # over days of the calendar
    return (days.join(per_day, "day", "left")
            .select("day", *[F.sum(F.coalesce(name, F.lit(0))).over(before).alias(name) for name in steps]).orderBy("day"))
