"""Row filters and projections shared by the staging models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.scalar import non_negative


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def filter_required(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    return df.where(all_of([F.col(c).isNotNull() for c in columns]))


def filter_non_negative(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose listed amounts are all >= 0 (NULL and NaN dropped)."""
    return df.where(all_of([non_negative(c) for c in columns]))


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep an inclusive range; NULL is dropped."""
    return df.where(F.col(column).between(lo, hi))
