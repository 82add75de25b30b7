from pyspark.sql import functions as F

from ordermart.operators.marks import marked
from ordermart.plans.landing_jobs import merge_orders
from ordermart.sources.schemas import ORDERS


def test_no_key_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("key"))
    found = marked(rows, "key", rows.where("id % 10 = 0"))
    assert found.columns == ["id", "key", "marked"]
    assert found.where("id % 10 = 0 AND NOT marked").isEmpty()
    assert found.where("id % 10 > 0 AND marked").count() < 50
    assert marked(rows, "key", rows.limit(0)).where("marked").isEmpty()


def test_merging_a_drop_joins_only_orders_that_may_have_landed(spark):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.fields)
    rest = [None] * (len(ORDERS.fields) - 1)
    orders = spark.createDataFrame([(f"o{i}", *rest) for i in range(500)] + [(None, *rest)], schema)
    drop = orders.where("order_id IN ('o1', 'o2')").selectExpr("'f' AS file_name", "1L AS record_line", "*")
    merged = merge_orders(orders, drop)
    assert merged.count() == 501 and merged.select("order_id").distinct().count() == 501
    parts = merged._jdf.queryExecution().optimizedPlan().children()
    assert parts.size() == 3  # orders kept without the exact join, those that passed it, landed ones
