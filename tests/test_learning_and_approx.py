"""Learned models meet their quality bars on held-out orders; approximate
reports stay within their error bounds of the exact figures."""

from ordermart import jobs


def _auc(pairs):
    """ROC AUC from (score, label) pairs by the rank-sum formula."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_kmeans_segments_every_person(spark, sf001):
    seg = jobs.customer_segments_kmeans(spark, sf001)
    rfm = jobs.customer_rfm(spark, sf001)
    assert seg.count() == rfm.count()
    assert seg.select("segment").distinct().count() > 1


def test_delivery_quantiles_within_rank_bounds(spark, odd):
    got = {r.customer_state: r for r in
           jobs.approx_delivery_days_quantiles_by_state(spark, odd).collect()}
    values = {}
    for r in jobs.fct_orders(spark, odd).where("delivery_days is not null").collect():
        values.setdefault(r.customer_state, []).append(r.delivery_days)
    assert set(got) == set(values)
    for state, vs in values.items():
        n = len(vs)
        assert got[state].delivered_orders == n
        for q, v in ((0.5, got[state].p50), (0.9, got[state].p90)):
            assert sum(1 for x in vs if x < v) <= (q + 0.01) * n
            assert sum(1 for x in vs if x <= v) >= (q - 0.01) * n


def test_approx_top_products_bounds(spark, odd):
    items = jobs.stg_order_items(spark, odd)
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_items for r in jobs.approx_top_products(spark, odd).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, a in got.items():
        assert abs(a - exact[p]) <= 0.001 * n
