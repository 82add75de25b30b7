"""Jobs that write: loads, partitioned orders, ingest, merge, apply, refresh."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import landing_jobs, refresh
from ordermart.sources import sinks
from ordermart.sources.schemas import ORDERS
from ordermart.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_load_raw_tables_replaces_and_counts(spark, odd, sf001):
    first = _rows(jobs.load_raw_tables(spark, sf001))
    again = _rows(jobs.load_raw_tables(spark, odd))
    expected = sorted((name, read_table(spark, odd, name).count())
                      for name in ["shop_orders", "order_items", "order_payments", "order_reviews",
                                   "customers", "sellers", "products", "geolocation",
                                   "category_translation"])
    assert again == expected and first != again
    stored = spark.table("ordermart_raw.shop_orders")
    assert stored.schema == read_table(spark, odd, "orders").schema


def test_orders_by_day_and_date_range(spark, data_root, scratch_dir):
    orders = read_table(spark, f"{data_root}/sf0.001", "orders")
    path = os.path.join(scratch_dir, "orders_by_day")
    counts = refresh.load_orders_by_day(orders, path)
    assert counts.agg(F.sum("row_count")).first()[0] == orders.count()
    again = refresh.load_orders_by_day(orders, path)
    assert again.agg(F.sum("row_count")).first()[0] == orders.count()
    nov = refresh.orders_in_date_range(spark, path, "2023-11-01", "2023-11-30")
    plan = nov._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_purchase_date" in plan
    expected = (orders.withColumn("order_purchase_date", F.to_date("order_purchase_timestamp"))
                .where(F.col("order_purchase_date").between("2023-11-01", "2023-11-30")))
    assert _rows(nov) == _rows(expected)


def test_csv_typed_scan_round_trip(spark, scratch_dir):
    # made-up CSV export with a bad int, a bad timestamp, a short and a long row
    path = os.path.join(scratch_dir, "orders_dataset.csv")
    with open(path, "w") as fh:
        fh.write("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
                 "order_delivered_carrier_date,order_delivered_customer_date,"
                 "order_estimated_delivery_date\n")
        fh.write('"a","c","delivered",2023-01-01 10:00:00,2023-01-02,,,2023-01-10 00:00:00\n')
        fh.write('"b","007"\n')
        fh.write('"c","c","shipped",2023-01-01 10:00:00,,,,2023-01-10 00:00:00,extra\n')
    lake = os.path.join(scratch_dir, "lake")
    df = sinks.csv_typed_scan(spark, path, ORDERS)
    sinks.parquet_overwrite(df, lake)
    sinks.parquet_overwrite(df.where("order_id = 'a'"), lake)
    back = sinks.parquet_scan(spark, lake, ORDERS).collect()
    assert len(back) == 1 and back[0].order_approved_at is None
    rows = {r.order_id: r for r in df.collect()}
    assert rows["b"].customer_id == "007" and rows["b"].order_status is None
    assert rows["c"].order_estimated_delivery_date is not None


def test_ingest_fails_without_a_file_kind(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "landing_lines").where(
        ~F.col("file_name").contains("order_reviews_dataset_"))
    try:
        landing_jobs.ingest_landing_drop(lines, scratch_dir)
    except FileNotFoundError:
        return
    raise AssertionError("missing review files were not reported")


def test_full_refresh_fails_after_writing_the_marts(spark, odd, scratch_dir):
    from ordermart.operators.quality import QualityCheckError
    try:
        refresh.full_refresh(spark, odd, os.path.join(scratch_dir, "orders_by_day"))
        raise AssertionError("failing checks did not fail the refresh")
    except QualityCheckError:
        pass
    report = _rows(spark.table("ordermart_marts.check_report"))
    assert report == _rows(jobs.run_quality_checks(spark, odd))
    assert spark.table("ordermart_marts.fct_orders").count() == jobs.fct_orders(spark, odd).count()


def test_publish_staging_views(spark, odd):
    counts = dict((r.view_name, r.row_count) for r in jobs.publish_staging_views(spark, odd).collect())
    assert counts["stg_orders"] == jobs.stg_orders(spark, odd).count()
    assert counts["stg_products"] == jobs.stg_products(spark, odd).count()
    assert len(counts) == 7


def _write_exports(folder, skip=None):
    """Made-up CSV exports: a header per table, one order and one review whose
    comment spans two lines, and an unregistered file."""
    from ordermart.sources.schemas import SOURCES
    names = {"orders": "orders_dataset.csv", "order_items": "order_items_dataset.csv",
             "order_payments": "order_payments_dataset.csv",
             "order_reviews": "order_reviews_dataset.csv",
             "customers": "customers_dataset.csv", "sellers": "sellers_dataset.csv",
             "products": "products_dataset.csv",
             "geolocation": "geolocation_dataset.csv",
             "category_translation": "category_name_translation.csv"}
    os.makedirs(folder, exist_ok=True)
    for table, (schema, _) in SOURCES.items():
        if table == skip:
            continue
        with open(os.path.join(folder, names[table]), "w") as fh:
            fh.write(",".join(schema.fieldNames()) + "\n")
            if table == "orders":
                fh.write('"o1","c1","delivered",2023-01-01 10:00:00,,,,2023-01-10 00:00:00\n')
            if table == "order_reviews":
                fh.write('"r1","o1",5,,"bom\nmuito ""bom""",2023-01-11 00:00:00,'
                         '2023-01-12 00:00:00\n')
    with open(os.path.join(folder, "notes.csv"), "w") as fh:
        fh.write("a,b\n1,2\n")


def test_ingest_landing_csv_exports(spark, scratch_dir):
    landing_dir = os.path.join(scratch_dir, "landing")
    _write_exports(landing_dir)
    out = sinks.ingest_landing(spark, landing_dir, os.path.join(scratch_dir, "lake"))
    assert len(out) == 9
    assert out["orders"].count() == 1
    review = out["order_reviews"].first()
    assert review.review_comment_message == 'bom\nmuito "bom"'
    assert review.review_answer_timestamp is not None
    missing = os.path.join(scratch_dir, "missing")
    _write_exports(missing, skip="sellers")
    try:
        sinks.ingest_landing(spark, missing, os.path.join(scratch_dir, "lake2"))
    except FileNotFoundError:
        return
    raise AssertionError("a missing export was not reported")


def test_month_grain_partitions(spark, odd, scratch_dir):
    orders = read_table(spark, odd, "orders")
    path = os.path.join(scratch_dir, "by_month")
    col = sinks.partitioned_clustered_load(orders, path, "order_purchase_timestamp",
                                           ["order_status"], grain="month")
    stored = spark.read.parquet(path)
    assert col == "order_purchase_month"
    assert stored.count() == orders.count()
    assert stored.where(F.dayofmonth(col) != 1).count() == 0


def _drop(spark, file_name, *orders):
    """A made-up landing file of orders: (id, status)."""
    rows = [(file_name, 1, "header")]
    rows += [(file_name, i + 2, f'"{o}","c","{status}",2024-01-01 10:00:00,,,,') for i, (o, status) in enumerate(orders)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_earlier_drops_and_new_source_rows_are_merged(spark, odd, scratch_dir, monkeypatch):
    source = read_table(spark, odd, "orders").where("order_id IS NOT NULL").distinct().limit(3)
    first, second = (_drop(spark, f"m{m}/orders_dataset_0.csv", *x) for m, x in (
        (1, [("new1", "created"), ("new2", "created")]), (2, [("new2", "shipped")])))
    landing_jobs.merge_landing_orders(first, scratch_dir, source)
    with monkeypatch.context() as m:  # the job stops after the drop has landed
        m.setattr(landing_jobs, "publish", lambda df, path: 1 / 0)
        try:
            landing_jobs.merge_landing_orders(second, scratch_dir, source)
        except ZeroDivisionError:
            pass
    last = landing_jobs.newest(spark, f"{scratch_dir}/orders", ORDERS)
    assert last.where("order_id LIKE 'new%'").count() == 2
    more = source.unionByName(_one_more(source))
    rows = landing_jobs.merge_landing_orders(second, scratch_dir, more).collect()
    assert {r.order_id: r.order_status for r in rows if r.order_id.startswith("new")} == \
        {"new1": "created", "new2": "shipped"}
    assert "added later" in {r.order_id for r in rows} and len(rows) == source.count() + 3


def _one_more(orders):
    return orders.limit(1).withColumn("order_id", F.lit("added later"))


def test_order_history(spark, odd, scratch_dir):
    source = _one_more(read_table(spark, odd, "orders").where("order_status = 'delivered'"))
    source = source.unionByName(source)
    landed = _drop(spark, "m1/orders_dataset_0.csv", ("added later", "created"), ("added later", "created"), ("n", "created"))
    for _ in range(2):
        rows = landing_jobs.order_history(landed, scratch_dir, source).collect()
        assert sorted((r.order_id, r.version, r.order_status, r.source_file, r.is_current) for r in rows) == [
            ("added later", 1, "delivered", None, False),
            ("added later", 2, "created", "m1/orders_dataset_0.csv", True),
            ("n", 1, "created", "m1/orders_dataset_0.csv", True)]


def test_tables_and_streams_outlive_a_session(spark, data_root, scratch_dir):
    script = """
import sys
from ordermart import jobs
from ordermart.session import build_session
spark = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": sys.argv[2],
                                         "spark.sql.warehouse.dir": sys.argv[3]})
for job in (jobs.load_raw_tables, jobs.stream_review_dedup, jobs.fct_orders):
    rows = sorted(map(str, job(spark, sys.argv[1]).collect()))
    print("RESULT", job.__name__, len(rows), hashlib.sha1("".join(rows).encode()).hexdigest())
"""
    def run(n):
        out = subprocess.run([sys.executable, "-c", "import hashlib" + script, f"{data_root}/sf0.001",
                              f"{scratch_dir}/shared", f"{scratch_dir}/warehouse-{n}"],
                             capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(__file__)))
        return [line for line in out.stdout.splitlines() if line.startswith("RESULT")]
    first = run(1)
    assert len(first) == 3 and first == run(2)
