"""Weekly demand per category, forecast from its recent level and the season.

Single categories sell too few items a week to show a season, so all share one: how sales of a
week compare with the half year around it, in earlier years.  Sales divided by that index give a
category's level, an average of its weeks in which recent ones weigh most, and the level times
the index of a coming week is its forecast.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 8          # that are forecast, and as many known ones to compare with
HALF_LIFE = 8      # weeks after which a week's weight in the level has halved
YEAR = 52
AROUND = 13        # weeks before and after a week that it is compared with
LEAST_INDEX = 0.3  # so that a week without sales in an earlier year doesn't blow up the level


def _season(totals: list[int], week: int) -> float:
    """The index of a week, from the weeks 52, 104 ... before it; 1 in the first year."""
    sold = usual = 0.0
    for same in range(week + YEAR, len(totals) - AROUND, YEAR):
        around = totals[same - AROUND:same + AROUND + 1]
        sold += totals[same]
        usual += sum(around) / len(around)
    return max(sold / usual, LEAST_INDEX) if usual else 1.0


def _weights(totals: list[int], start: int) -> list[float]:
    """What an item sold in each week adds to the level; weeks after ``start`` are not known yet."""
    weights = [0.5 ** ((week - start) / HALF_LIFE) if week >= start else 0.0 for week in range(len(totals))]
    return [w / sum(weights) / _season(totals, week) if w else 0.0 for week, w in enumerate(weights)]


def category_demand_forecast(items: DataFrame) -> DataFrame:
    """One row for each category and week, eight weeks up to the last purchase and eight after it:
    ``actual_items`` and ``predicted_items``.

    The known weeks are forecast from rows before the first of them, the others from all rows.
    Rows without purchase day don't count, and rows without category are one of their own.
    """
    day, category = "order_purchase_date", "product_category_name_english"
    sold = items.where(F.col(day).isNotNull())
    per_day = {r[day]: r["count"] for r in sold.groupBy(day).count().collect()}  # one row for each day of the calendar
    if not per_day:
        return items.sparkSession.createDataFrame(
            [], f"{category} string, week_start date, actual_items bigint, predicted_items double")
    last = max(per_day)
    totals = [0] * max((last - min(per_day)).days // 7 + 1, WEEKS + 1)  # weeks are counted back from the last day
    for date, n in per_day.items():
        totals[(last - date).days // 7] += n

    week = F.floor(F.datediff(F.lit(last), day) / 7).cast("int")
    levels = [F.sum(F.element_at(F.array(*map(F.lit, _weights(totals, start))), week + 1)).alias(f"level{start}") for start in (0, WEEKS)]
    known = [F.count_if(week == k).alias(f"week{k}") for k in range(WEEKS)]
    rows = [F.struct(F.lit(last - timedelta(days=7 * k + 6)).alias("week_start"),
                     (F.col(f"week{k}") if k >= 0 else F.lit(None)).cast("long").alias("actual_items"),
                     (F.col(f"level{WEEKS if k >= 0 else 0}") * _season(totals, k)).alias("predicted_items"))
            for k in range(WEEKS - 1, -WEEKS - 1, -1)]
    return sold.groupBy(category).agg(*levels, *known).select(category, F.inline(F.array(*rows)))
