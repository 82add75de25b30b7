"""From CSV exports to stored tables, views and marts."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import refresh, staging
from ordermart.plans.views import create_staging_views
from ordermart.sources import sinks
from ordermart.sources.exports import read_export
from ordermart.sources.schemas import SOURCES
from ordermart.sources.tables import read_table


def rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def export(spark, source, folder, skip=None):
    for name, (schema, glob) in SOURCES.items():
        if name != skip:
            read_table(spark, source, name).select(*schema.fieldNames()).coalesce(2).write.option(
                "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
                f"{folder}/{glob.replace('*', '')}", header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False)


@pytest.fixture(scope="module")
def exports(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    export(spark, f"{data_root}/odd", folder)
    return folder


@pytest.mark.parametrize("name", SOURCES)
def test_an_export_comes_back_unchanged(spark, odd, exports, name):
    source = read_table(spark, odd, name)
    expected = source.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else c for c, kind in source.dtypes])
    got = read_export(spark, exports, name)
    assert got.schema == source.schema and rows(got) == rows(expected)


def test_a_file_with_line_breaks_is_read_by_many_tasks(spark, scratch_dir):
    # made-up reviews whose text has quotes, commas, blanks and line breaks of both kinds
    texts = [' "bom",\n\n muito ', "a\r\nb", "x" * 50, 'fim "\n"', "é,ç"] * 400
    with open(f"{scratch_dir}/order_reviews_dataset.csv", "w", newline="") as file:
        file.write("a,b,c,d,e,f,g\r\n")
        for i, text in enumerate(texts):
            quoted = text.replace('"', '""')
            file.write(f'"r{i}",o,4,"","{quoted}",2023-01-01 00:00:00,2023-01-02 10:00:00\r\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        read = read_export(spark, scratch_dir, "order_reviews")
        found = {r.review_id: r for r in read.collect()}
        splits = spark.read.text(f"{scratch_dir}/order_reviews_dataset.csv").select(
            F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert splits > 5
    assert {i: found[f"r{i}"].review_comment_message for i in range(len(texts))} == dict(enumerate(texts))
    assert all(r.review_comment_title is None and r.review_answer_timestamp is not None for r in found.values())


def test_views_equal_the_models_in_another_session(spark, odd):
    refresh.load_raw_tables(spark, odd)
    create_staging_views(spark, refresh.RAW_DATABASE, "views_test", refresh.warehouse_location(spark))
    other = spark.newSession()
    models = staging.build_staging({name: read_table(spark, odd, name) for name in refresh.RAW_TABLES})
    for name, model in models.items():
        view = other.table(f"views_test.{name}")
        assert view.dtypes == model.dtypes and rows(view) == rows(model), name


def test_rebuild_from_exports(spark, odd, exports, scratch_dir):
    report = refresh.rebuild_marts_from_exports(spark, exports, fail_on_check_failure=False)
    first = rows(report)
    assert rows(report.drop("model_rows")) == rows(jobs.run_quality_checks(spark, odd))
    assert {r.model: r.model_rows for r in report.collect()}["fct_orders"] == jobs.fct_orders(spark, odd).count()

    other = spark.newSession()
    november = other.table("ordermart_raw.shop_orders").where("order_purchase_date BETWEEN '2023-11-01' AND '2023-11-30'")
    assert rows(november.drop("order_purchase_date")) == rows(
        read_table(spark, odd, "orders").where("to_date(order_purchase_timestamp) BETWEEN '2023-11-01' AND '2023-11-30'"))
    assert 0 < len(november.inputFiles()) <= 30 * 8 < len(other.table("ordermart_raw.shop_orders").inputFiles())

    missing = os.path.join(scratch_dir, "missing")
    export(spark, odd, missing, skip="sellers")
    with pytest.raises(FileNotFoundError):
        refresh.rebuild_marts_from_exports(spark, missing)
    assert spark.table("ordermart_raw.shop_orders").count() == read_table(spark, odd, "orders").count()
    assert rows(refresh.rebuild_marts_from_exports(spark, exports, fail_on_check_failure=False)) == first


def test_a_load_that_fails_leaves_the_old_table(spark, scratch_dir):
    def load(df):
        sinks.table_truncate_load(df, "switch_test", "numbers", scratch_dir)

    load(spark.range(5))
    with pytest.raises(Exception, match="broken"):
        load(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")))
    assert spark.table("switch_test.numbers").count() == 5
    before = spark.table("switch_test.numbers")
    load(before.where("id > 1"))  # a table can be replaced by rows that are read from it
    assert spark.table("switch_test.numbers").count() == 3
    load(spark.range(2).withColumn("more", F.lit("x")))
    assert spark.table("switch_test.numbers").columns == ["id", "more"]
