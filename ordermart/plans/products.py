"""Product reports: price levels of categories and how revenue spreads over products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_price_bands(fct_order_items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the item price per English category.

    The summaries are merged across partitions; a rank is off by one in ``accuracy`` at most."""
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (fct_order_items.groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("items"), quartiles.alias("q"))
            .select("product_category_name_english", "items", F.col("q")[0].alias("price_q1"),
                    F.col("q")[1].alias("price_median"), F.col("q")[2].alias("price_q3")))


def product_revenue_concentration(stg_order_items: DataFrame) -> DataFrame:
    """Every product ranked by revenue, with the running share of the total.

    One window over all products would pass them through a single task.  So they are
    cut into bands of about equal revenue: a small table has the products and the
    revenue above each band, and ranks inside a band are added to that.
    """
    revenue = F.sum(F.col("price").cast("decimal(18,2)")).cast("decimal(28,2)")
    products = (stg_order_items.groupBy("product_id").agg(revenue.alias("revenue"), F.count(F.lit(1)).alias("items"))
                .withColumn("band", F.floor(F.log1p(F.col("revenue").cast("double")) * 200)))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)  # a few thousand bands
    bands = (products.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
             .select("band", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                     F.coalesce(F.sum("r").over(above), F.lit(0)).alias("r_above")))
    total = products.select(F.sum("revenue")).scalar()
    inside = Window.partitionBy("band").orderBy(F.desc("revenue"), "product_id")
    running = F.sum("revenue").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (products.withColumn("rank", F.row_number().over(inside)).withColumn("running", running)
            .join(bands, "band")
            .select("product_id", F.col("revenue").cast("double").alias("revenue"), "items",
                    (F.col("n_above") + F.col("rank")).cast("long").alias("revenue_rank"),
                    F.try_divide((F.col("r_above") + F.col("running")).cast("double"), total.cast("double"))
                    .alias("cumulative_share")))
