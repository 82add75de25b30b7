"""Tell most rows that a join would drop before they are moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17  # of 64 marks each, whatever the number of keys


def marked(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with the column ``marked``: true wherever ``key`` is among ``keys``, and by
    chance in some other rows, so an exact join must follow.

    Both tables have the column ``key``, a 64-bit hash.  Every executor gets the marks, at
    most ``WORDS`` rows: with more keys fewer rows are told, and none is told wrongly."""
    def word(table: DataFrame):
        return table[key].bitwiseAND(WORDS - 1).cast("int")

    def place(table: DataFrame):
        return F.shiftrightunsigned(table[key], 58).cast("int")

    marks = (keys.select(word(keys).alias("_word"), place(keys).alias("_place"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_marks")))
    return (rows.withColumn("_word", word(rows)).join(F.broadcast(marks), "_word", "left")
            .withColumn("marked", F.coalesce(F.getbit("_marks", place(rows)) == 1, F.lit(False)))
            .drop("_word", "_marks"))
