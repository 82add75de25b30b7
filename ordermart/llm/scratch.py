"""Intermediate tables of the corpus operators, in storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared work folder that no other run uses."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex}")


def small_batches(spark: SparkSession) -> None:
    """From now on pass about 4 MB of texts to Python at a time, unless the application sets a size.

    A batch is held several times over by the executor and its Python worker, so batches of
    long texts at Spark's default of 64 MB take hundreds of MB for each core."""
    if not spark.sparkContext.getConf().contains(BATCH_BYTES):
        spark.conf.set(BATCH_BYTES, "4m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps neither compute it
    again nor depend on the executors that computed it.  Shuffle files of the write are
    removed when it ends, since nothing reads them after that."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_in = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` has returned and that nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_in)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
