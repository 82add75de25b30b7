"""Items recommended to each person, learned from what everyone has bought.

Purchases are factorised into a short vector for each person and each item (alternating least
squares on implicit ratings), so people who share few items still get each other's.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.plans.learning import stored_examples

BUCKETS = 4096


def without_last_order(purchases: DataFrame) -> DataFrame:
    """Purchases but for the last order of everyone who has two or more, kept to measure the result.

    ``purchases`` has person, item, order_id and purchased, a time; of orders at the same
    time the one with the greatest id is the last."""
    last = purchases.groupBy("person").agg(
        F.max(F.struct("purchased", "order_id"))["order_id"].alias("last_order"),
        (F.min("order_id") != F.max("order_id")).alias("several"))
    return (purchases.join(last, "person").where(~F.col("several") | (F.col("order_id") != F.col("last_order")))
            .select(*purchases.columns))


def numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column`` with numbers from 0 without gaps, the same in each run.

    Values are numbered inside buckets of their hash, after all values of the buckets before."""
    distinct = values.select(column).distinct().withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(BUCKETS)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # at most one row a bucket
    starts = distinct.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy(column))
    return (distinct.withColumn("inside", inside).join(F.broadcast(starts), "bucket")
            .select(column, (F.col("start") + F.col("inside") - 1).cast("int").alias(number)))


def recommend_items(purchases: DataFrame, count: int = 10, factors: int = 4, regularisation: float = 0.01,
                    confidence: float = 1.0, iterations: int = 10, seed: int = 7) -> DataFrame:
    """(person, rank, item): the ``count`` best items for each person that they haven't bought.

    ``purchases`` has person and item; rows with a null in either are left out.  A person who has
    bought nearly every item gets fewer.  People are asked for as many items as they may have
    bought, plus ``count``, in groups that double this number, so nobody's list runs short.
    Few ``factors`` suit people who buy seldom; with more, the vectors learn single purchases by heart.
    """
    bought = purchases.where("person IS NOT NULL AND item IS NOT NULL").groupBy("person", "item").agg(
        F.log1p(F.count(F.lit(1))).cast("float").alias("weight"))
    bought = stored_examples(bought, "purchases")
    people = stored_examples(numbered(bought, "person", "p"), "people")
    items = stored_examples(numbered(bought, "item", "i"), "items")
    ratings = stored_examples(bought.join(people, "person").join(items, "item").select("p", "i", "weight"), "ratings")
    if ratings.isEmpty():
        return purchases.limit(0).select("person", F.lit(0).alias("rank"), "item")
    model = ALS(userCol="p", itemCol="i", ratingCol="weight", implicitPrefs=True, rank=factors, alpha=confidence,
                regParam=regularisation, maxIter=iterations, seed=seed, checkpointInterval=5).fit(ratings)

    asked = F.greatest(F.lit(32), F.pow(2, F.ceil(F.log2(F.count(F.lit(1)) + count)))).cast("int")
    sizes = stored_examples(ratings.groupBy("p").agg(asked.alias("asked")), "list-sizes")
    lists = None
    for row in sizes.select("asked").distinct().orderBy("asked").collect():  # powers of two: a few rows
        found = model.recommendForUserSubset(sizes.where(F.col("asked") == row.asked), row.asked)
        lists = found if lists is None else lists.unionByName(found)
    best = Window.partitionBy("p").orderBy(F.desc("rating"), "i")
    return (lists.select("p", F.explode("recommendations").alias("r")).select("p", "r.i", "r.rating")
            .join(ratings, ["p", "i"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .join(people, "p").join(items, "i").select("person", "rank", "item"))
