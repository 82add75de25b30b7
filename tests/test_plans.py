"""Plan shape: pushed filters, pruned columns, no Python per row, no
Cartesian products, partial top-k before the shuffle."""

import contextlib
import io

import pytest

from ordermart import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["fct_orders", "fct_order_items", "revenue_by_category",
                                  "run_quality_checks", "seller_scorecard", "customer_rfm",
                                  "typed_landing_orders", "product_pairs_together"])
def test_no_python_rows_or_cartesian_products(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_item_scan_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan_text(jobs.revenue_by_category(spark, sf001))
    scan = [block for block in text.split("\n\n") if "order_items.parquet" in block][0]
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(price), GreaterThanOrEqual(price,0.0)" \
        in scan
    assert "shipping_limit_date" not in scan


def test_rank_within_category_limits_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.seller_rank_within_category(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lines_of_a_seller_are_summed_before_they_meet(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.top_sellers_by_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    after_joins = plan[:plan.index("SortMergeJoin")]
    assert "Exchange hashpartitioning(seller_id" in after_joins
    assert "partial_" in after_joins[after_joins.index("Exchange hashpartitioning(seller_id"):]
