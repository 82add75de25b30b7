"""Jobs over a landing drop: ingest it, quarantine bad records, merge its
orders into the orders table and apply it to the order fact table.

The lake is a folder of Parquet datasets.  It keeps every landed record by the file
it came from and builds ``orders``, ``order_reviews`` and ``fct_orders`` from the source
tables and these records on each run, as a new version beside the last one.  So new
source rows show, earlier drops stay, and a drop applied twice changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.marks import marked
from ordermart.plans.marts import fct_orders
from ordermart.plans.staging import (
    stg_customers,
    stg_order_payments,
    stg_order_reviews,
    stg_orders,
)
from ordermart.sources import landing, sinks
from ordermart.sources.schemas import LANDING_KINDS, ORDER_REVIEWS, ORDERS

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
REVIEW_COLUMNS = [f.name for f in ORDER_REVIEWS.fields]
LANDING_SOURCE = "landing_file"  # partition column of the landed records


def landing_kinds_present(lines: DataFrame) -> set[str]:
    """Kinds of landing files present (a handful of rows reach the driver)."""
    present = set()
    names = lines.select(landing.base_name(F.col("file_name")).alias("b")).distinct()
    for kind, (_, prefix) in LANDING_KINDS.items():
        if names.where(F.col("b").startswith(prefix)).limit(1).count():
            present.add(kind)
    return present


def ingest_landing_drop(lines: DataFrame, lake: str) -> DataFrame:
    """Type each landing kind by its schema and store it as a replaced Parquet
    dataset ``lake/<table>``; return (table_name, records) read back."""
    spark = lines.sparkSession
    missing = set(LANDING_KINDS) - landing_kinds_present(lines)
    if missing:
        raise FileNotFoundError(f"landing drop lacks files for: {sorted(missing)}")
    counts = []
    for kind, (schema, _) in LANDING_KINDS.items():
        typed = landing.typed_records(lines, kind).select(*[f.name for f in schema.fields])
        path = f"{lake.rstrip('/')}/{kind}"
        sinks.parquet_overwrite(typed, path)
        stored = sinks.parquet_scan(spark, path, schema)
        counts.append(stored.agg(F.count(F.lit(1)).alias("records"))
                      .select(F.lit(kind).alias("table_name"), "records"))
    return counts[0].unionByName(counts[1]).orderBy("table_name")


def quarantine_landing_drop(lines: DataFrame, path: str) -> DataFrame:
    """Write bad records with their raw text to ``path``; return
    (file_name, record_line, reason) read back."""
    sinks.parquet_overwrite(landing.quarantine_landing_records(lines), path)
    return (sinks.parquet_scan(lines.sparkSession, path)
            .select("file_name", "record_line", "reason")
            .orderBy("file_name", "record_line"))


def merge_orders(orders: DataFrame, landing_orders: DataFrame) -> DataFrame:
    """Upsert landing orders by order_id; the greatest (file_name,
    record_line) wins and replaces every existing row with that id.

    Orders that surely have no landed record are kept without being moved for the join."""
    newest = F.max(F.struct("file_name", "record_line",
                            *[F.col(c) for c in ORDER_COLUMNS if c != "order_id"]))
    winners = (landing_orders.where(F.col("order_id").isNotNull())
               .groupBy("order_id").agg(newest.alias("w"))
               .select("order_id", *[F.col(f"w.{c}").alias(c)
                                     for c in ORDER_COLUMNS if c != "order_id"]))
    key = F.xxhash64("order_id").alias("_key")
    told = marked(orders.select("*", key), "_key", landing_orders.where(F.col("order_id").isNotNull()).select(key))
    kept = told.where("marked").join(winners.select("order_id"), "order_id", "left_anti")
    return (told.where("NOT marked").select(*ORDER_COLUMNS).unionByName(kept.select(*ORDER_COLUMNS))
            .unionByName(winners.select(*ORDER_COLUMNS)))


def landed(lines: DataFrame, lake: str, kind: str) -> DataFrame:
    """All typed records of one kind that landed so far, this drop's included.

    ``lake/landed_<kind>`` has a partition for each landing file.  A drop replaces the
    partitions of its own files only, so applying it again adds nothing and earlier
    drops stay, also if the job stops half-way.
    """
    spark = lines.sparkSession
    path = f"{lake.rstrip('/')}/landed_{kind}"
    schema = LANDING_KINDS[kind][0]
    (landing.typed_records(lines, kind).withColumn(LANDING_SOURCE, F.col("file_name"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LANDING_SOURCE).parquet(path))
    return spark.read.parquet(path).select("file_name", "record_line", *schema.fieldNames())


def publish(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the dataset at ``path`` and read it back.

    Each version is a folder of its own below ``path`` and is listed in ``path/complete``
    once it is written, so readers have the last whole version at any time.  Old
    versions stay.
    """
    spark = df.sparkSession
    version = f"version={time.time_ns():020d}"
    df.write.parquet(f"{path.rstrip('/')}/{version}")
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(f"{path.rstrip('/')}/complete")
    return newest(spark, path, df.schema)


def newest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The last complete version of a published dataset."""
    last = spark.read.text(f"{path.rstrip('/')}/complete").agg(F.max("value")).first()[0]
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{last}")


def merge_landing_orders(lines: DataFrame, lake: str, orders: DataFrame) -> DataFrame:
    """Merge all landed orders into ``orders``, store the result as the newest version
    of ``lake/orders`` and return it."""
    merged = merge_orders(orders.select(*ORDER_COLUMNS), landed(lines, lake, "orders"))
    return publish(merged, f"{lake.rstrip('/')}/orders")


def append_landing_reviews(lines: DataFrame, lake: str, reviews: DataFrame) -> DataFrame:
    """``reviews`` with all landed reviews, stored as the newest version of ``lake/order_reviews``."""
    both = reviews.select(*REVIEW_COLUMNS).unionByName(landed(lines, lake, "order_reviews").select(*REVIEW_COLUMNS))
    return publish(both, f"{lake.rstrip('/')}/order_reviews")


def apply_landing_drop(lines: DataFrame, lake: str, orders: DataFrame, reviews: DataFrame,
                       customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Merge the drop's orders, add its reviews and rebuild ``lake/fct_orders``."""
    merged_orders = merge_landing_orders(lines, lake, orders)
    all_reviews = append_landing_reviews(lines, lake, reviews)
    fact = fct_orders(stg_orders(merged_orders), stg_customers(customers),
                      stg_order_payments(payments), stg_order_reviews(all_reviews))
    return publish(fact, f"{lake.rstrip('/')}/fct_orders")


def order_history(lines: DataFrame, lake: str, orders: DataFrame) -> DataFrame:
    """Every version of an order, oldest first: its source rows, then its landed records.

    A record equal to the version before it adds none.  The history is stored as the
    newest version of ``lake/order_history``."""
    columns = F.struct(*ORDER_COLUMNS)
    versions = (orders.select(*ORDER_COLUMNS).distinct()
                .select("*", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("record_line"))
                .unionByName(landed(lines, lake, "orders").withColumnRenamed("file_name", "source_file"))
                .where(F.col("order_id").isNotNull()))
    order = Window.partitionBy("order_id")
    by_age = order.orderBy("source_file", "record_line", *ORDER_COLUMNS)  # source rows have no file and come first
    kept = (versions.withColumn("_before", F.lag(columns).over(by_age))
            .where(F.col("source_file").isNull() | ~columns.eqNullSafe(F.col("_before")))
            .withColumn("version", F.row_number().over(by_age))
            .withColumn("is_current", F.col("version") == F.count(F.lit(1)).over(order)))
    return publish(kept.select(*ORDER_COLUMNS, "version", "source_file", "is_current"),
                   f"{lake.rstrip('/')}/order_history")
