"""Lazy access to the raw tables, staging models and facts of one data set.

``Models`` builds each model once per job and hands the same DataFrame to
every consumer, so one job is one Catalyst plan in which shared inputs are
recognised and reused (exchange reuse) instead of being recomputed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import marts, staging
from ordermart.sources.tables import Sources


class Models:
    def __init__(self, raw: dict[str, DataFrame] | Sources):
        self._raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Models":
        return cls(Sources(spark, folder))

    def raw(self, name: str) -> DataFrame:
        if isinstance(self._raw, Sources):
            return self._raw.table(name)
        return self._raw[name]

    # raw tables -----------------------------------------------------------
    @property
    def orders(self) -> DataFrame:
        return self.raw("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.raw("order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self.raw("order_payments")

    @property
    def order_reviews(self) -> DataFrame:
        return self.raw("order_reviews")

    @property
    def customers(self) -> DataFrame:
        return self.raw("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.raw("sellers")

    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def geolocation(self) -> DataFrame:
        return self.raw("geolocation")

    @property
    def category_translation(self) -> DataFrame:
        return self.raw("category_translation")

    # staging --------------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.order_reviews)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.customers)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.sellers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.products, self.category_translation)

    def staging_models(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in staging.STAGING_MODELS}

    # facts ----------------------------------------------------------------
    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.stg_customers,
                                self.stg_order_payments, self.stg_order_reviews)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stg_order_items, self.stg_products,
                                     self.stg_sellers, self.stg_orders)
