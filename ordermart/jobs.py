"""Job entry points: each takes a session and the folder holding the source
tables (one Parquet dataset per table) and returns the job's DataFrame.

They only wire source tables to the plan functions in ``ordermart.plans``;
each call builds one lazy plan, so nothing runs until the caller acts on it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import aggregates, quality
from ordermart.plans import (
    backlog,
    baskets,
    coverage,
    customers,
    forecast,
    geo,
    landing_jobs,
    learning,
    products,
    profiling,
    refresh,
    repair,
    reports,
    sellers,
    summaries,
)
from ordermart.plans.models import Models
from ordermart.session import work_dir
from ordermart.sources import landing
from ordermart.sources.schemas import SOURCES
from ordermart.sources.tables import read_table, table_path
from ordermart.streaming import jobs as stream_jobs


def _models(spark: SparkSession, folder: str) -> Models:
    return Models.from_folder(spark, folder)


def _sources(m: Models) -> dict[str, DataFrame]:
    return {name: m.raw(name) for name in SOURCES}


def _source_names_as_stored(m: Models) -> dict[str, DataFrame]:
    """Source tables under the names they carry in a data folder."""
    stored = {"orders": "shop_orders"}
    return {stored.get(name, name): df for name, df in _sources(m).items()}


# --- staging and facts --------------------------------------------------------

def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_order_items


def stg_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_order_payments


def stg_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_order_reviews


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_customers


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_sellers


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_products


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.payments_per_order(_models(spark, folder).stg_order_payments)


def review_score_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.review_score_per_order(_models(spark, folder).stg_order_reviews)


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.store_fact(_models(spark, folder).fct_orders, "fct_orders")


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.store_fact(_models(spark, folder).fct_order_items, "fct_order_items")


# --- checks -------------------------------------------------------------------

def _check_models(m: Models) -> dict[str, DataFrame]:
    return {**m.staging_models(), "fct_orders": m.fct_orders,
            "fct_order_items": m.fct_order_items}


UNIQUE_KEYS = (("stg_orders", "order_id"), ("stg_sellers", "seller_id"),
               ("stg_customers", "customer_id"), ("stg_products", "product_id"),
               ("fct_orders", "order_id"))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_keys_report(_check_models(_models(spark, folder)), UNIQUE_KEYS)


def check_accepted_order_status(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.check_accepted_values(m.stg_orders, "order_status",
                                         quality.ACCEPTED_ORDER_STATUSES).orderBy("order_status")


def check_customer_reference(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.check_relationships(m.fct_orders, "customer_id", m.stg_customers,
                                       "customer_id").select("order_id", "customer_id")


def check_item_order_reference(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.check_relationships(m.fct_order_items, "order_id", m.fct_orders,
                                       "order_id").select("order_id", "order_item_id",
                                                          "product_id")


def check_items_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.check_not_null(m.fct_order_items, "product_category_name_english").select(
        "order_id", "order_item_id", "product_id")


def check_negative_prices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_no_negative_prices(_models(spark, folder).order_items)


def check_review_score_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_review_scores(_models(spark, folder).order_reviews)


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All checks, over the staging models and freshly stored facts."""
    staged = _models(spark, folder).staging_models()
    return quality.quality_report({**staged, **refresh.build_marts(spark, staged)})


# --- reports ------------------------------------------------------------------

def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(_models(spark, folder).fct_order_items)


def revenue_by_category_with_freight(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category_with_freight(_models(spark, folder).fct_order_items)


def top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories_by_revenue(_models(spark, folder).fct_order_items)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(_models(spark, folder).fct_orders)


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_monthly_revenue(_models(spark, folder).fct_orders)


def orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_by_state(_models(spark, folder).fct_orders)


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_days_by_state(_models(spark, folder).fct_orders)


def late_delivery_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_delivery_rate_by_state(_models(spark, folder).fct_orders)


def average_ticket_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_ticket_by_state(_models(spark, folder).fct_orders)


def top_customer_cities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customer_cities(_models(spark, folder).fct_orders)


def review_score_by_delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_score_by_delivery_lateness(_models(spark, folder).fct_orders)


def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.freight_share_by_state(m.fct_order_items, m.fct_orders)


def same_state_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.same_state_sales_share(m.fct_order_items, m.fct_orders)


def category_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.category_share_by_state(m.fct_order_items, m.fct_orders)


def delivery_estimate_error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_estimate_error_by_month(_models(spark, folder).stg_orders)


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_by_month(_models(spark, folder).stg_orders)


def daily_orders_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_orders_moving_average(_models(spark, folder).stg_orders)


def hourly_purchase_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_purchase_pattern(_models(spark, folder).stg_orders)


def review_answer_time_by_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_answer_time_by_score(_models(spark, folder).stg_order_reviews)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_size_distribution(_models(spark, folder).stg_order_items)


def cancellation_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_by_category(_models(spark, folder).fct_order_items)


def freight_by_weight_band(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.freight_by_weight_band(m.stg_order_items, m.stg_products)


def payment_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.payment_item_reconciliation(m.stg_order_items, m.stg_order_payments)


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.orders_without_payment(m.stg_orders, m.stg_order_payments)


def approval_lag_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return reports.approval_lag_by_payment_type(m.stg_orders, m.stg_order_payments)


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_type_mix(_models(spark, folder).stg_order_payments)


def installments_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.installments_by_payment_type(_models(spark, folder).stg_order_payments)


# --- sellers ------------------------------------------------------------------

def seller_shipping_limit_compliance(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return sellers.seller_shipping_limit_compliance(m.order_items, m.orders)


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.top_sellers_by_revenue(_models(spark, folder).fct_order_items)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return sellers.seller_scorecard(m.fct_order_items, m.fct_orders)


def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_monthly_revenue(_models(spark, folder).fct_order_items)


def seller_rank_within_category(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_rank_within_category(_models(spark, folder).fct_order_items)


def seller_delivery_funnel(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return sellers.seller_delivery_funnel(m.stg_order_items, m.stg_orders)


# --- persons ------------------------------------------------------------------

def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customers.customer_order_counts(m.fct_orders, m.stg_customers)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customers.customer_rfm(m.fct_orders, m.stg_customers)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customers.monthly_cohort_retention(m.fct_orders, m.stg_customers)


def first_purchase_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customers.first_purchase_per_customer(m.fct_orders, m.stg_customers)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customers.approx_distinct_customers_by_month(m.fct_orders, m.stg_customers)


# --- geography ----------------------------------------------------------------

def geolocation_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geolocation_dedup(_models(spark, folder).geolocation)


def zip_prefix_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geo.zip_prefix_centroids(_models(spark, folder).geolocation)


def customer_locations(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return geo.customer_locations(m.stg_customers, geo.zip_prefix_centroids(m.geolocation))


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return geo.seller_customer_distance(m.stg_order_items, m.stg_orders, m.stg_customers,
                                        m.stg_sellers, m.geolocation)


def freight_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    return geo.freight_by_distance_band(seller_customer_distance(spark, folder))


def city_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return geo.city_name_normalization(m.customers, m.sellers, m.geolocation)


# --- profiling ----------------------------------------------------------------

def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_rows_report(_source_names_as_stored(_models(spark, folder)))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_null_profile(spark, _source_names_as_stored(_models(spark, folder)))


def duplicate_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_review_ids(_models(spark, folder).order_reviews)


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return profiling.untranslated_categories(m.products, m.category_translation)


def review_words_by_score(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.review_words_by_score(_models(spark, folder).order_reviews)


def product_pairs_together(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.product_pairs_together(_models(spark, folder).stg_order_items)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_top_products(_models(spark, folder).stg_order_items)


def approx_delivery_days_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_delivery_days_quantiles_by_state(_models(spark, folder).fct_orders)


def category_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_price_bands(_models(spark, folder).fct_order_items)


def product_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_revenue_concentration(_models(spark, folder).stg_order_items)


def customer_repeat_interval(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return customers.customer_repeat_interval(m.stg_orders, m.stg_customers)


def delivery_lanes(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return sellers.delivery_lanes(m.stg_order_items, m.stg_orders, m.stg_sellers, m.stg_customers)


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.order_backlog_by_day(_models(spark, folder).stg_orders)


def category_sets_per_person(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return baskets.category_sets(baskets.categories_per_person(
        m.stg_order_items, m.stg_orders, m.stg_customers, m.products, m.category_translation))


def nearest_seller_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return coverage.nearest_seller_by_category(m.stg_order_items, m.stg_orders, m.stg_customers,
                                               m.stg_products, m.stg_sellers, m.geolocation)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.category_demand_forecast(_models(spark, folder).fct_order_items)


# --- landing drop -------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def _lake(spark: SparkSession, folder: str, name: str) -> str:
    """A job's own output folder for one data folder, in shared storage."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, f"{name}-{digest}")


def typed_landing_orders(spark: SparkSession, folder: str) -> DataFrame:
    return landing.typed_landing_orders(_lines(spark, folder))


def typed_landing_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return landing.typed_landing_reviews(_lines(spark, folder))


def quarantine_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    path = _lake(spark, folder, "quarantine")
    return landing_jobs.quarantine_landing_drop(_lines(spark, folder), path)


def ingest_landing_drop(spark: SparkSession, folder: str) -> DataFrame:
    return landing_jobs.ingest_landing_drop(_lines(spark, folder),
                                            _lake(spark, folder, "landing-lake"))


def merge_landing_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return landing_jobs.merge_landing_orders(_lines(spark, folder),
                                             _lake(spark, folder, "merge-lake"), m.orders)


def apply_landing_drop(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return landing_jobs.apply_landing_drop(_lines(spark, folder),
                                           _lake(spark, folder, "apply-lake"), m.orders,
                                           m.order_reviews, m.customers, m.order_payments)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return landing_jobs.order_history(_lines(spark, folder), _lake(spark, folder, "history-lake"),
                                      _models(spark, folder).orders)


def refresh_report_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The four main reports after the landing drop, from summaries in which only its days are new."""
    m, lake = _models(spark, folder), _lake(spark, folder, "summary-lake")
    summaries.store_summaries(m, lake)
    summaries.update_summaries(_lines(spark, folder), lake, m)
    return summaries.summary_reports(spark, lake)


# --- loading, publishing and the full refresh --------------------------------

def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.load_raw_tables(spark, folder)


def load_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.load_orders_by_day(_models(spark, folder).orders,
                                       _lake(spark, folder, "orders-by-day"))


def orders_in_date_range(spark: SparkSession, folder: str,
                         start: str = "2023-11-01", end: str = "2023-11-30") -> DataFrame:
    path = _lake(spark, folder, "orders-by-day")
    refresh.load_orders_by_day(_models(spark, folder).orders, path)
    return refresh.orders_in_date_range(spark, path, start, end)


def publish_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    refresh.load_raw_tables(spark, folder)
    return refresh.publish_staging_views(spark, refresh.raw_from_catalog(spark))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh's check report.  Failing checks are reported in the rows
    (``passed`` false) rather than raised; ``ordermart.plans.refresh.full_refresh``
    with ``fail_on_check_failure=True`` is the variant that fails the job."""
    return refresh.full_refresh(spark, folder, _lake(spark, folder, "orders-by-day"),
                                 fail_on_check_failure=False)


def publish_clean_marts(spark: SparkSession, folder: str) -> DataFrame:
    return repair.publish_clean_marts(_models(spark, folder), refresh.MARTS_DATABASE,
                                      refresh.warehouse_location(spark))


# --- streaming ----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    root = _lake(spark, folder, name)
    return f"{root}/output", f"{root}/checkpoint"


def _arriving(folder: str, name: str) -> str:
    """A source table as a stream's path: a glob matches a single file and a folder of parts."""
    parent, _, stored = table_path(folder, name).rpartition("/")
    return f"{parent}/{{{stored}}}"


def stream_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _stream_dirs(spark, folder, "stream-orders-by-status")
    return stream_jobs.stream_orders_by_status(spark, _arriving(folder, "orders"), out, chk)


def stream_purchases_by_day(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _stream_dirs(spark, folder, "stream-purchases-by-day")
    return stream_jobs.stream_purchases_by_day(spark, _arriving(folder, "orders"),
                                               _models(spark, folder).order_payments, out, chk)


def stream_review_dedup(spark: SparkSession, folder: str) -> DataFrame:
    out, chk = _stream_dirs(spark, folder, "stream-review-dedup")
    return stream_jobs.stream_review_dedup(spark, _arriving(folder, "order_reviews"), out, chk)


# --- learned models -----------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return learning.customer_segments_kmeans(customers.customer_rfm(m.fct_orders,
                                                                    m.stg_customers))


def low_review_classifier(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return learning.low_review_classifier(m.fct_orders, m.stg_order_items)


def delivery_days_regression(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    distances = geo.seller_customer_distance(m.stg_order_items, m.stg_orders, m.stg_customers,
                                             m.stg_sellers, m.geolocation)
    examples = learning.delivery_examples(m.stg_orders, m.stg_order_items, m.stg_products,
                                          m.stg_customers, m.stg_sellers, distances)
    return learning.delivery_days_regression(examples)
