"""Load, publish and refresh jobs: raw tables into the catalog, orders by
purchase day, staging views, stored fact tables and the check report.

``full_refresh`` is the whole batch in one Spark application; every step
replaces its output, so it can be re-run from the start after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ordermart.operators import quality
from ordermart.plans import staging
from ordermart.plans.marts import fct_order_items, fct_orders
from ordermart.plans.views import create_staging_views
from ordermart.session import work_dir
from ordermart.sources import sinks
from ordermart.sources.exports import read_export
from ordermart.sources.schemas import ORDERS
from ordermart.sources.tables import STORED_NAMES, read_table

RAW_DATABASE = "ordermart_raw"
STAGING_DATABASE = "ordermart_staging"
MARTS_DATABASE = "ordermart_marts"
RAW_TABLES = ("orders", "order_items", "order_payments", "order_reviews", "customers",
              "sellers", "products", "geolocation", "category_translation")


def _counts(spark: SparkSession, frames: dict[str, DataFrame], name_col: str,
            count_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(name).alias(name_col), count_col) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(name_col)


def warehouse_location(spark: SparkSession) -> str:
    """Folder for the databases this package creates (shared storage)."""
    return work_dir(spark, "warehouse")


def load_raw_tables(spark: SparkSession, folder: str, database: str = RAW_DATABASE) -> DataFrame:
    """Load the nine source tables of ``folder`` into ``database``, each fully
    replaced, and return (table_name, row_count) read back from the catalog."""
    loaded = {}
    for name in RAW_TABLES:
        stored = STORED_NAMES[name]
        sinks.table_truncate_load(read_table(spark, folder, name), database, stored,
                                  warehouse_location(spark))
        loaded[stored] = sinks.source_table_scan(spark, database, stored)
    return _counts(spark, loaded, "table_name", "row_count")


def raw_from_catalog(spark: SparkSession, database: str = RAW_DATABASE) -> dict[str, DataFrame]:
    return {name: sinks.source_table_scan(spark, database, STORED_NAMES[name])
            for name in RAW_TABLES}


ORDERS_BY_DAY_SCHEMA = StructType(ORDERS.fields + [StructField("order_purchase_date", DateType())])


def load_orders_by_day(orders: DataFrame, path: str) -> DataFrame:
    """Store orders partitioned by purchase day, sorted by status inside a
    day; return rows per stored day partition (read back)."""
    date_col = sinks.partitioned_clustered_load(
        orders, path, "order_purchase_timestamp", ["order_status"],
        date_col="order_purchase_date", tie_breaker="order_id")
    stored = orders_by_day_scan(orders.sparkSession, path)
    return (stored.groupBy(date_col).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(date_col))


def orders_by_day_scan(spark: SparkSession, path: str) -> DataFrame:
    return sinks.parquet_scan(spark, path, ORDERS_BY_DAY_SCHEMA)


def orders_in_date_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Orders whose purchase date lies in [start, end], reading only the
    matching day partitions (the filter is on the partition column)."""
    d = F.col("order_purchase_date")
    return (orders_by_day_scan(spark, path)
            .where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))
            .select(*[f.name for f in ORDERS.fields], "order_purchase_date"))


def publish_staging_views(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Publish the seven staging models as views; return their row counts."""
    models = staging.build_staging(raw)
    for name, df in models.items():
        sinks.materialize_view(df, name)
    return _counts(spark, {name: spark.table(name) for name in models}, "view_name", "row_count")


def build_marts(spark: SparkSession, models: dict[str, DataFrame],
                database: str = MARTS_DATABASE) -> dict[str, DataFrame]:
    """Store both facts as tables in ``database`` and return them read back."""
    orders_fact = fct_orders(models["stg_orders"], models["stg_customers"],
                             models["stg_order_payments"], models["stg_order_reviews"])
    items_fact = fct_order_items(models["stg_order_items"], models["stg_products"],
                                 models["stg_sellers"], models["stg_orders"])
    return {"fct_orders": store_fact(orders_fact, "fct_orders", database),
            "fct_order_items": store_fact(items_fact, "fct_order_items", database)}


def store_fact(fact: DataFrame, name: str, database: str = MARTS_DATABASE) -> DataFrame:
    """Replace the stored fact table ``name`` and return it read back."""
    return sinks.materialize_table(fact, database, name, warehouse_location(fact.sparkSession))


def full_refresh(spark: SparkSession, folder: str, orders_by_day_path: str,
                 raw_database: str = RAW_DATABASE, marts_database: str = MARTS_DATABASE,
                 fail_on_check_failure: bool = True) -> DataFrame:
    """Rebuild raw tables, orders by day, staging views and both facts, then
    evaluate the 34 checks on the fresh tables and return the report.

    With ``fail_on_check_failure`` a failing check raises
    ``QualityCheckError`` after the marts were written (they stay written).
    """
    load_raw_tables(spark, folder, raw_database).collect()
    raw = raw_from_catalog(spark, raw_database)
    load_orders_by_day(raw["orders"], orders_by_day_path).collect()
    publish_staging_views(spark, raw).collect()
    models = {name: spark.table(name) for name in staging.STAGING_MODELS}
    facts = build_marts(spark, models, marts_database)
    report = _stored_report(spark, quality.quality_report({**models, **facts}), marts_database)
    if fail_on_check_failure:
        quality.assert_passed(report)
    return report


def rebuild_marts_from_exports(spark: SparkSession, exports_folder: str, raw_database: str = RAW_DATABASE,
                               staging_database: str = STAGING_DATABASE, marts_database: str = MARTS_DATABASE,
                               fail_on_check_failure: bool = True) -> DataFrame:
    """The whole monthly job from nine CSV exports to checked marts; returns the check report,
    with the number of rows of each model.

    Each export is typed and stored as Parquet under a catalog table, orders with a partition
    for each purchase day.  The staging views are stored in the catalog and the facts built from them.
    A missing export stops the job before it replaces anything.  Each table changes once its
    new files are whole, so the job can be run again after a stop.  With ``fail_on_check_failure``
    a failing check raises ``QualityCheckError`` after the marts are stored.
    """
    location = warehouse_location(spark)
    exported = {name: read_export(spark, exports_folder, name) for name in RAW_TABLES}
    for name, df in exported.items():
        if name == "orders":
            sinks.partitioned_table_load(df, raw_database, STORED_NAMES[name], location, "order_purchase_timestamp",
                                         ["order_status"], date_col="order_purchase_date", tie_breaker="order_id")
        else:
            sinks.table_truncate_load(df, raw_database, STORED_NAMES[name], location)
    create_staging_views(spark, raw_database, staging_database, location)
    models = {name: sinks.source_table_scan(spark, staging_database, name) for name in staging.STAGING_MODELS}
    facts = build_marts(spark, models, marts_database)
    report = sinks.materialize_table(quality.quality_report({**models, **facts}, with_model_rows=True),
                                     marts_database, "rebuild_report", location)
    if fail_on_check_failure:
        quality.assert_passed(report)
    return report.orderBy("model", "column_name", "check_name")


def _stored_report(spark: SparkSession, report: DataFrame, database: str) -> DataFrame:
    """Store the check report next to the marts so its figures are computed once."""
    return sinks.materialize_table(report, database, "check_report", warehouse_location(spark)).orderBy(
        "model", "column_name", "check_name")
