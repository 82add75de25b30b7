"""Streaming jobs reach the batch result, also across restarts and with
input arriving in several files."""

import datetime as dt
import os

from ordermart import jobs
from ordermart.sources.schemas import ORDER_REVIEWS, ORDERS
from ordermart.sources.tables import read_table, table_path


def _split_into_files(df, folder, parts):
    """Write ``df`` as several Parquet files, one part per file, in ``folder``."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_registered_streams_see_tables_stored_as_folders(spark, odd, scratch_dir):
    for name in ("orders", "order_payments", "order_reviews"):
        _split_into_files(read_table(spark, odd, name), table_path(scratch_dir, name), 3)
    orders = read_table(spark, odd, "orders")
    assert sum(r.orders for r in jobs.stream_orders_by_status(spark, scratch_dir).collect()) == orders.count()
    assert _rows(jobs.stream_purchases_by_day(spark, scratch_dir)) == _rows(jobs.stream_purchases_by_day(spark, odd))
    assert jobs.stream_review_dedup(spark, scratch_dir).count() == jobs.stream_review_dedup(spark, odd).count() > 0
    orders.limit(5).write.mode("append").parquet(table_path(scratch_dir, "orders"))
    assert sum(r.orders for r in jobs.stream_orders_by_status(spark, scratch_dir).collect()) == orders.count() + 5
