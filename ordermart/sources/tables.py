"""Readers for the source tables stored as Parquet.

In a stored data set the orders table is called ``shop_orders``; every other
table keeps its logical name.  Readers always pass through Spark's Parquet
scan so that column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.schemas import SOURCES

# logical name -> stored name inside a data folder
STORED_NAMES = {name: name for name in SOURCES} | {"orders": "shop_orders"}
STORED_NAMES["landing_lines"] = "landing_lines"


def table_path(folder: str, name: str) -> str:
    stored = STORED_NAMES.get(name, name)
    return f"{folder.rstrip('/')}/{stored}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table (logical or stored name) from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Sources:
    """Lazy access to the source tables of one data folder.

    ``Sources(spark, folder).orders`` reads the orders table on first use;
    repeated access returns the same DataFrame so one job builds one plan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STORED_NAMES:
            raise AttributeError(name)
        return self.table(name)
