"""Clean marts: outcomes row by row in Python, stored facts that pass every check, and old facts that stay."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import quality
from ordermart.plans import refresh, repair
from ordermart.plans.models import Models
from ordermart.sources.schemas import SOURCES


def outcomes(m):
    """(model, outcome) of every row, by the rules of the module."""
    found, kept = Counter(), {}
    first = {}
    for name, english in m.category_translation.collect():
        first[name] = min(x for x in (english, first.get(name)) if x is not None)
    products = {tuple(r) for r in m.stg_products.collect()
                if r[1] not in first or r.product_category_name_english == first[r[1]]}
    rows = {"stg_customers": m.stg_customers.collect(), "stg_sellers": m.stg_sellers.collect(),
            "stg_products": [r for r in m.stg_products.collect() if tuple(r) in products],
            "stg_orders": m.stg_orders.collect()}
    for model, key in (("stg_customers", "customer_id"), ("stg_sellers", "seller_id"),
                       ("stg_products", "product_id"), ("stg_orders", "order_id")):
        by_key = defaultdict(set)
        for r in rows[model]:
            by_key[r[key]].add(r)
        different = set().union(*by_key.values())
        found[model, "repeated"] = len(rows[model]) - len(different)
        kept[model] = set()
        for r in different:
            outcome = "conflicting_key" if len(by_key[r[key]]) > 1 else "kept"
            if model == "stg_orders" and outcome == "kept":
                if r.order_status not in quality.ACCEPTED_ORDER_STATUSES:
                    outcome = "bad_status"
                elif r.customer_id not in kept["stg_customers"]:
                    outcome = "no_customer"
            found[model, outcome] += 1
            if outcome == "kept":
                kept[model].add(r[key])
    for r in m.stg_order_items.collect():
        outcome = ("no_order" if r.order_id not in kept["stg_orders"] else
                   "no_product" if r.product_id not in kept["stg_products"] else "kept")
        found["stg_order_items", outcome] += 1
    return {(model, outcome, n) for (model, outcome), n in found.items() if n}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_outcomes_and_stored_marts(spark, data_root, name):
    m = Models.from_folder(spark, f"{data_root}/{name}")
    got = {tuple(r) for r in jobs.publish_clean_marts(spark, f"{data_root}/{name}").collect()}
    assert got == outcomes(m)
    database = refresh.MARTS_DATABASE
    for model in {model for model, _, _ in got}:
        aside = spark.table(f"{database}.set_aside_{model}").groupBy("outcome").agg(F.sum("row_count")).collect()
        assert {(model, *r) for r in aside} == {r for r in got if r[0] == model and r[1] != "kept"}
    assert spark.table(f"{database}.fct_orders").count() == next(r[2] for r in got if r[:2] == ("stg_orders", "kept"))
    lines = spark.table(f"{database}.fct_order_items")
    assert lines.count() == next(r[2] for r in got if r[:2] == ("stg_order_items", "kept"))
    assert lines.join(spark.table(f"{database}.fct_orders"), "order_id", "left_anti").isEmpty()


def test_old_marts_stay_if_a_check_fails(spark, odd, scratch_dir):
    raw = {name: Models.from_folder(spark, odd).raw(name) for name in SOURCES}
    repair.publish_clean_marts(Models(raw), "clean_marts", scratch_dir)
    before = spark.table("clean_marts.fct_orders").count()
    raw["order_payments"] = raw["order_payments"].withColumn("payment_sequential", F.lit(None).cast("int"))
    raw["orders"] = raw["orders"].limit(5)
    with pytest.raises(quality.QualityCheckError, match="stg_order_payments.payment_sequential"):
        repair.publish_clean_marts(Models(raw), "clean_marts", scratch_dir)
    assert spark.table("clean_marts.fct_orders").count() == before > 5
