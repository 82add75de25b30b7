"""Repair after a failed monthly run: set aside the rows that make data checks fail and
store marts that pass them all.

Each row of a staging model gets one outcome, the first that applies:

* ``repeated``: a copy of a row that is equal in all columns, beyond the first;
* ``conflicting_key``: a different row has the same key;
* ``bad_status``, ``no_customer``: an order with an unknown status, or without a kept customer;
* ``no_order``, ``no_product``: an item line without a kept order or product;
* ``kept``.

Item lines have no key, so repeated lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators import quality
from ordermart.plans import marts, staging
from ordermart.plans.models import Models
from ordermart.sources import sinks


def _judged_keys(df: DataFrame, key: str) -> DataFrame:
    """Each different row once, with the number of its ``copies`` and an ``outcome`` if its key has others."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    shared = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        key, F.lit("conflicting_key").alias("outcome"))
    return rows.join(shared, key, "left")


def _without(rows: DataFrame, parent: DataFrame, key: str, outcome: str) -> DataFrame:
    """Give ``outcome`` to rows that have none yet and whose ``key`` no row of ``parent`` has."""
    known = parent.select(key, F.lit(True).alias("known"))  # kept keys occur once
    return _judge(rows.join(known, key, "left"), F.col("known").isNull(), outcome).drop("known")


def _judge(rows: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return rows.withColumn("outcome", F.coalesce("outcome", F.when(condition, outcome)))


def _set_aside(judged: DataFrame) -> DataFrame:
    """The rows that are not kept, with their outcome; equal ones are one row with their number."""
    failed = judged.where("outcome <> 'kept'").withColumn("copies", F.lit(1).cast("long"))
    repeated = judged.where("copies > 1").withColumns({"copies": F.col("copies") - 1, "outcome": F.lit("repeated")})
    return failed.unionByName(repeated).withColumnRenamed("copies", "row_count")


def publish_clean_marts(m: Models, database: str, location: str) -> DataFrame:
    """Store both facts in ``database``, built from kept rows alone; returns (model, outcome, row_count).

    The 34 checks run on the new facts before these take the place of the old ones.  A failing
    check raises ``QualityCheckError`` and the old facts stay, as they do if the job stops before
    its end; it can then run again.  Rows set aside are in the tables ``set_aside_<model>``.
    """
    spark = m.orders.sparkSession
    judged: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {"stg_order_payments": m.stg_order_payments, "stg_order_reviews": m.stg_order_reviews}

    def store(name: str, columns: list[str], rows: DataFrame) -> None:
        """Outcomes are decided once: later models, the facts and the counts read them from here."""
        decided = rows.select(*columns, "copies", F.coalesce("outcome", F.lit("kept")).alias("outcome"))
        judged[name] = spark.read.parquet(sinks.write_version(decided, database, f"judged_{name}", location))
        kept[name] = judged[name].where("outcome = 'kept'").select(*columns)

    one_name = m.category_translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    products = staging.stg_products(m.products, one_name)
    for name, df, key in (("stg_customers", m.stg_customers, "customer_id"), ("stg_sellers", m.stg_sellers, "seller_id"),
                          ("stg_products", products, "product_id")):
        store(name, df.columns, _judged_keys(df, key))
    accepted = F.coalesce(F.col("order_status").isin(*quality.ACCEPTED_ORDER_STATUSES), F.lit(False))
    orders = _judge(_judged_keys(m.stg_orders, "order_id"), ~accepted, "bad_status")
    store("stg_orders", m.stg_orders.columns, _without(orders, kept["stg_customers"], "customer_id", "no_customer"))
    lines = m.stg_order_items.withColumns({"copies": F.lit(1).cast("long"), "outcome": F.lit(None).cast("string")})
    lines = _without(lines, kept["stg_orders"], "order_id", "no_order")
    store("stg_order_items", m.stg_order_items.columns, _without(lines, kept["stg_products"], "product_id", "no_product"))

    facts = {
        "fct_orders": marts.fct_orders(kept["stg_orders"], kept["stg_customers"], kept["stg_order_payments"],
                                       kept["stg_order_reviews"]),
        "fct_order_items": marts.fct_order_items(kept["stg_order_items"], kept["stg_products"], kept["stg_sellers"],
                                                 kept["stg_orders"])}
    paths = {name: sinks.write_version(fact, database, name, location) for name, fact in facts.items()}
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    quality.assert_passed(quality.quality_report({**kept, **stored}))

    for name, rows in judged.items():
        sinks.table_truncate_load(_set_aside(rows), database, f"set_aside_{name}", location)
    for name, path in paths.items():
        sinks.switch_table(spark, database, name, path, stored[name].schema)
    counts = None
    for name, rows in judged.items():
        first = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
        more = rows.where("copies > 1").groupBy(F.lit("repeated").alias("outcome")).agg(
            F.sum(F.col("copies") - 1).alias("row_count"))
        part = first.unionByName(more).select(F.lit(name).alias("model"), "outcome", "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts.orderBy("model", "outcome")
