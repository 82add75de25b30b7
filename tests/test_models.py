"""Hand-written edge cases for the staging models, facts and checks."""

import datetime as dt

from ordermart.operators import quality
from ordermart.plans import marts, staging
from ordermart.sources import schemas

T = dt.datetime


def _df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_stg_orders_delivery_days(spark):
    rows = [("o1", "c1", "delivered", T(2023, 1, 1, 23, 59), None, None, T(2023, 1, 2, 0, 1),
             T(2023, 1, 5)),
            ("o2", "c1", "shipped", T(2023, 1, 1, 10), None, None, None, T(2023, 1, 5)),
            ("o3", "c1", "delivered", T(2023, 1, 2, 10), None, None, T(2023, 1, 1, 9),
             T(2023, 1, 5)),
            (None, "c1", "delivered", T(2023, 1, 1), None, None, None, T(2023, 1, 5)),
            ("o4", None, "delivered", T(2023, 1, 1), None, None, None, T(2023, 1, 5))]
    out = staging.stg_orders(_df(spark, schemas.ORDERS, rows)).orderBy("order_id").collect()
    assert [(r.order_id, r.delivery_days) for r in out] == [("o1", 1), ("o2", None), ("o3", -1)]
    assert out[0].order_purchase_date == dt.date(2023, 1, 1)


def test_stg_order_items_amount_rules(spark):
    rows = [("o1", 1, "p", "s", T(2023, 1, 1), 0.0, 1.0),
            ("o1", 2, "p", "s", T(2023, 1, 1), -0.01, 1.0),
            ("o1", 3, "p", "s", T(2023, 1, 1), 5.0, None),
            ("o1", 4, "p", "s", T(2023, 1, 1), float("nan"), 1.0),
            ("o1", 5, "p", "s", T(2023, 1, 1), 2.5, 0.0)]
    out = staging.stg_order_items(_df(spark, schemas.ORDER_ITEMS, rows)).collect()
    assert sorted((r.order_item_id, r.total_item_value) for r in out) == [(1, 1.0), (5, 2.5)]


def test_stg_order_reviews_score_range(spark):
    rows = [(f"r{s}", "o1", s, None, None, T(2023, 1, 1), T(2023, 1, 2))
            for s in (0, 1, 5, 6, None)]
    out = staging.stg_order_reviews(_df(spark, schemas.ORDER_REVIEWS, rows)).collect()
    assert sorted(r.review_score for r in out) == [1, 5]


def test_stg_products_translation(spark):
    products = _df(spark, schemas.PRODUCTS, [
        ("p1", None, None, None, None, 1.0, 1.0, 1.0, 1.0),
        ("p2", "nada", 1, 1, 1, 1.0, 1.0, 1.0, 1.0),
        ("p3", "casa", 1, 1, 1, 1.0, 1.0, 1.0, 1.0),
        (None, "casa", 1, 1, 1, 1.0, 1.0, 1.0, 1.0)])
    translation = _df(spark, schemas.CATEGORY_TRANSLATION, [("casa", "home"), ("casa", "house")])
    out = staging.stg_products(products, translation).collect()
    got = sorted((r.product_id, r.product_category_name_english) for r in out)
    assert got == [("p1", "unknown"), ("p2", "unknown"), ("p3", "home"), ("p3", "house")]
    report = quality.check_unique(staging.stg_products(products, translation), "product_id")
    assert [(r.product_id, r.occurrences) for r in report.collect()] == [("p3", 2)]


def test_fct_orders_payment_and_review_aggregates(spark):
    orders = staging.stg_orders(_df(spark, schemas.ORDERS, [
        ("o1", "c1", "delivered", T(2023, 1, 1), None, None, None, T(2023, 1, 5)),
        ("o2", "c2", "created", T(2023, 1, 1), None, None, None, T(2023, 1, 5))]))
    customers = staging.stg_customers(_df(spark, schemas.CUSTOMERS, [
        ("c1", "u1", "01000", "são paulo", "sp")]))
    payments = staging.stg_order_payments(_df(spark, schemas.ORDER_PAYMENTS, [
        ("o1", 1, "credit_card", 1, 10.0), ("o1", 2, "voucher", 1, 5.0),
        ("o1", 3, "voucher", 1, -1.0)]))
    reviews = staging.stg_order_reviews(_df(spark, schemas.ORDER_REVIEWS, [
        ("r1", "o1", 4, None, None, T(2023, 1, 1), T(2023, 1, 2)),
        ("r2", "o1", 5, None, None, T(2023, 1, 1), T(2023, 1, 2))]))
    out = {r.order_id: r for r in marts.fct_orders(orders, customers, payments, reviews).collect()}
    assert (out["o1"].total_payment_value, out["o1"].payment_count,
            out["o1"].avg_review_score) == (15.0, 2, 4.5)
    assert (out["o1"].customer_city, out["o1"].customer_state) == ("São Paulo", "SP")
    assert (out["o2"].total_payment_value, out["o2"].payment_count,
            out["o2"].avg_review_score, out["o2"].customer_city) == (None, None, None, None)


def test_fct_order_items_keeps_unknown_product_and_order(spark):
    items = staging.stg_order_items(_df(spark, schemas.ORDER_ITEMS, [
        ("o9", 1, "p9", "s1", T(2023, 1, 1), 1.0, 1.0)]))
    products = staging.stg_products(_df(spark, schemas.PRODUCTS, []),
                                    _df(spark, schemas.CATEGORY_TRANSLATION, []))
    sellers = staging.stg_sellers(_df(spark, schemas.SELLERS, [("s1", "01000", "rio", "rj")]))
    orders = staging.stg_orders(_df(spark, schemas.ORDERS, []))
    row = marts.fct_order_items(items, products, sellers, orders).first()
    assert row.product_category_name_english is None
    assert row.order_purchase_date is None and row.order_status is None
    assert (row.seller_city, row.seller_state) == ("Rio", "RJ")


def test_checks_on_hand_written_keys(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [(r.k, r.occurrences) for r in quality.check_unique(keys, "k").collect()] == [("a", 3)]
    statuses = spark.createDataFrame([("lost",), ("lost",), (None,), ("shipped",)], "s string")
    got = quality.check_accepted_values(statuses, "s", quality.ACCEPTED_ORDER_STATUSES).collect()
    assert [(r.s, r.occurrences) for r in got] == [("lost", 2)]
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.k for r in quality.check_relationships(child, "k", parent, "k").collect()] == ["z", "z"]


def test_quality_report_has_34_checks_matching_single_checks(spark, odd):
    from ordermart import jobs
    report = {(r.model, r.column_name, r.check_name): r
              for r in jobs.run_quality_checks(spark, odd).collect()}
    assert len(report) == 34
    unique = jobs.check_unique_keys(spark, odd).collect()
    for model in ("stg_orders", "fct_orders", "stg_customers", "stg_sellers", "stg_products"):
        key = "seller_id" if model == "stg_sellers" else (
            "customer_id" if model == "stg_customers" else (
                "product_id" if model == "stg_products" else "order_id"))
        expected = sum(1 for r in unique if r.model == model)
        assert report[(model, key, "unique")].failures == expected
    status = jobs.check_accepted_order_status(spark, odd).count()
    assert report[("stg_orders", "order_status", "accepted_values")].failures == status
    assert report[("fct_orders", "customer_id", "relationships")].failures == \
        jobs.check_customer_reference(spark, odd).count()
    assert report[("fct_order_items", "order_id", "relationships")].failures == \
        jobs.check_item_order_reference(spark, odd).count()
    assert report[("fct_order_items", "product_category_name_english", "not_null")].failures == \
        jobs.check_items_missing_category(spark, odd).count()
    for r in report.values():
        assert r.passed == (r.failures == 0)
