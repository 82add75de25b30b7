"""Data profiling and exploratory reports over the raw and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import normalized_words


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct_rows and repeated_rows of one table in one aggregate.

    Rows are grouped on all columns (NULLs equal, NaN equal); partial counts
    are combined before the shuffle, so repeated rows never travel twice.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.sum("n").cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long")
        .alias("repeated_rows"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_rows(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, null share and distinct non-null values.

    The table is unpivoted into (column, value-as-text) cells and grouped
    once; each column's distinct values are the non-null groups.  Adding zero
    makes -0.0 the same text as 0.0, which is the same value.
    """
    def value(name: str, dtype: str):
        return F.col(name) + F.lit(0.0).cast(dtype) if dtype in ("double", "float") else F.col(name)

    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(c, t).cast("string").alias("value"))
        for c, t in df.dtypes])).alias("cell")
    groups = (df.select(cells).select("cell.column_name", "cell.value")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    per_col = groups.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"))
    return per_col.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                          (F.col("nulls") / F.col("rows")).alias("null_share"),
                          "distinct_values")


def column_null_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [column_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # columns of an empty table never appear in the cells above
    schema_rows = [(name, c) for name, df in tables.items() for c in df.columns]
    all_cols = spark.createDataFrame(schema_rows, "table_name string, column_name string")
    return (all_cols.join(out, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
                    "null_share",
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
            .orderBy("table_name", "column_name"))


def duplicate_review_ids(order_reviews: DataFrame) -> DataFrame:
    """Review ids filed against two or more distinct non-null orders."""
    return (order_reviews.groupBy("review_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("orders") >= 2))


def untranslated_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    names = F.broadcast(category_translation.select("product_category_name").distinct())
    return (products.where(F.col("product_category_name").isNotNull())
            .join(names, "product_category_name", "left_anti")
            .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
            .orderBy("product_category_name"))


def review_words_by_score(order_reviews: DataFrame) -> DataFrame:
    """Word occurrences and reviews containing the word, per review score.

    A word's first place in its message counts for the review, so partial counts
    for each score and word are all that is shuffled.
    """
    reviews = order_reviews.where(F.col("order_id").isNotNull()
                                  & F.col("review_score").between(1, 5)
                                  & F.col("review_comment_message").isNotNull())
    listed = reviews.select("review_score", normalized_words(F.col("review_comment_message")).alias("words"))
    words = listed.select("review_score", F.inline(F.transform("words", lambda word, i: F.struct(
        word.alias("word"), (F.array_position("words", word) == i + 1).alias("first")))))
    return (words.groupBy("review_score", "word")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("reviews")))


def product_pairs_together(stg_order_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products in the same order, in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each product does, so products
    in fewer orders are removed before the per-order self-join.
    """
    baskets = (stg_order_items.where(F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct())
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("product_id"))
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id", "inner").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def approx_top_products(stg_order_items: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all staged lines.

    Per-product counts are a grouped aggregate with map-side combining, so
    the counts are exact (well within any approximation bound); the total N
    is a scalar subquery.
    """
    total = stg_order_items.select(F.count(F.lit(1))).scalar()
    counts = stg_order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") >= F.lit(support) * total)
            .select("product_id", F.col("n").cast("double").alias("approx_items"))
            .orderBy(F.desc("approx_items"), "product_id"))


def approx_delivery_days_quantiles_by_state(fct_orders: DataFrame,
                                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state
    (Greenwald-Khanna summaries, merged across partitions)."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (fct_orders.where(F.col("delivery_days").isNotNull())
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"))
            .select("customer_state", "delivered_orders",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"))
            .orderBy(F.asc_nulls_last("customer_state")))
