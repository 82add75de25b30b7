"""Profiling reports against pyarrow / pandas computations of the same tables."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from ordermart import jobs

TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews", "customers",
          "sellers", "products", "geolocation", "category_translation"]


def test_duplicate_rows_report(spark, odd):
    got = {r.table_name: (r.rows, r.distinct_rows, r.repeated_rows)
           for r in jobs.duplicate_rows_report(spark, odd).collect()}
    for t in TABLES:
        df = pq.read_table(os.path.join(odd, f"{t}.parquet")).to_pandas()
        distinct = len(df.drop_duplicates())
        assert got[t] == (len(df), distinct, len(df) - distinct), t


def test_column_null_profile(spark, odd):
    got = {(r.table_name, r.column_name): r for r in jobs.column_null_profile(spark, odd).collect()}
    for t in TABLES:
        table = pq.read_table(os.path.join(odd, f"{t}.parquet"))
        for name in table.column_names:
            col = table.column(name)
            r = got[(t, name)]
            assert r.rows == table.num_rows
            assert r.nulls == col.null_count
            assert abs(r.null_share - col.null_count / table.num_rows) < 1e-12
            if str(col.type) == "double":
                col = pc.add(col, 0.0)  # -0.0 and 0.0 are one value
            assert r.distinct_values == pc.count_distinct(col, mode="only_valid").as_py(), (t, name)


def test_distinct_values_equal_sql(spark, odd):
    from tests.compare import duckdb_connection
    con = duckdb_connection(odd)
    profile = {(r.table_name, r.column_name): r.distinct_values for r in jobs.column_null_profile(spark, odd).collect()}
    for (table, column), distinct in profile.items():
        assert distinct == con.execute(f'SELECT count(DISTINCT "{column}") FROM "{table}"').fetchone()[0], (table, column)


def test_freight_by_distance_band(spark, odd):
    rows = jobs.seller_customer_distance(spark, odd).join(
        jobs.stg_order_items(spark, odd).groupBy("order_id", "order_item_id").count().where("count = 1").drop("count"),
        ["order_id", "order_item_id"]).count()
    bands = jobs.freight_by_distance_band(spark, odd).collect()
    assert rows and bands and sum(r["items"] for r in bands) >= rows
    assert all(r.avg_freight >= 0 for r in bands)


def test_category_price_bands_within_rank_bounds(spark, odd):
    prices = {}
    for r in jobs.fct_order_items(spark, odd).select("product_category_name_english", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    bands = {r[0]: r for r in jobs.category_price_bands(spark, odd).collect()}
    assert bands.keys() == prices.keys()
    for name, values in prices.items():
        n, found = len(values), bands[name]
        assert found["items"] == n and found.price_q1 <= found.price_median <= found.price_q3
        for q, value in ((0.25, found.price_q1), (0.5, found.price_median), (0.75, found.price_q3)):
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * n
            assert sum(v <= value for v in values) >= (q - 0.01) * n
