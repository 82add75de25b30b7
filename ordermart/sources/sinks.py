"""Readers and writers at the edges of the jobs.

Every writer fully replaces its target, so re-running a job (also after a
stop part-way) leaves the same data and never appends twice.  Schemas are
always declared, never inferred.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ordermart.functions.scalar import month_start, timestamp_to_date
from ordermart.sources.schemas import SOURCES, TIMESTAMP_FORMAT


def csv_typed_scan(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Read CSV files with a header against a declared schema.

    Columns bind by position; an unparsable cell becomes NULL and the row
    stays (``mode=PERMISSIVE``).  Pass ``multiLine=True`` for files whose
    quoted cells hold line breaks (such files are read one per task).
    """
    opts = {"header": "true", "timestampNTZFormat": TIMESTAMP_FORMAT,
            "timestampFormat": TIMESTAMP_FORMAT, "mode": "PERMISSIVE",
            "escape": '"', "enforceSchema": "true"}
    opts.update({k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in options.items()})
    return spark.read.schema(schema).options(**opts).csv(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the ``*.parquet`` files of a dataset."""
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def ingest_landing(spark: SparkSession, landing: str, lake: str,
                       tables: dict[str, tuple[StructType, str]] = SOURCES) -> dict[str, DataFrame]:
    """Type every registered CSV export under ``landing`` and store each as a
    replaced Parquet dataset ``lake/<table>``.  Unregistered files are
    ignored; a missing export is an error.  Returns the stored datasets."""
    out = {}
    for name, (schema, glob) in tables.items():
        files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
            .option("recursiveFileLookup", "true").load(landing).select("path").limit(1).collect()
        if not files:
            raise FileNotFoundError(f"no {glob} file under {landing}")
        reader_opts = {"multiLine": True} if name == "order_reviews" else {}
        df = csv_typed_scan(spark, landing, schema, pathGlobFilter=glob,
                            recursiveFileLookup=True, **reader_opts)
        parquet_overwrite(df, f"{lake.rstrip('/')}/{name}")
        out[name] = parquet_scan(spark, f"{lake.rstrip('/')}/{name}", schema)
    return out


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if the catalog lacks it, at ``location`` when given
    (a shared folder, so managed tables never collide with files left by
    another session)."""
    where = f" LOCATION '{location.rstrip('/')}/{database}.db'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _version_path(database: str, name: str, location: str) -> str:
    return f"{location.rstrip('/')}/{database}.db/{name}/version={time.time_ns():020d}"


def write_version(df: DataFrame, database: str, name: str, location: str) -> str:
    """Write ``df`` as a new version of ``database.name``, which keeps its old one for now; returns the path."""
    path = _version_path(database, name, location)
    df.write.parquet(path)
    return path


def switch_table(spark: SparkSession, database: str, name: str, path: str, schema: StructType,
                 partition_by: str | None = None) -> None:
    """Let the catalog table ``database.name`` stand for the finished files at ``path``.

    A table with the same columns only gets the new location.  Otherwise, and for partitions,
    which the catalog must know one by one, the new table is complete before it takes the name."""
    ensure_database(spark, database, path.split(f"/{database}.db/")[0])
    table = f"`{database}`.`{name}`"
    if not partition_by and spark.catalog.tableExists(table) and spark.table(table).schema == schema \
            and not any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        following = f"`{database}`.`{name}__next`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitions = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(f"DROP TABLE IF EXISTS {following}")
        spark.sql(f"CREATE TABLE {following} ({columns}) USING parquet {partitions} LOCATION '{path}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {following} RECOVER PARTITIONS")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {following} RENAME TO {table}")
    spark.catalog.refreshTable(table)


def table_truncate_load(df: DataFrame, database: str, name: str, location: str) -> None:
    """Create or fully replace the catalog table ``database.name`` with ``df``.

    Each load writes a version of its own below ``location``, and the table changes to it once it
    is whole: readers have the old rows until then, also after a load that stopped half-way.
    Old versions stay.
    """
    path = write_version(df, database, name, location)
    switch_table(df.sparkSession, database, name, path, _nullable(df.schema))


def partitioned_table_load(df: DataFrame, database: str, name: str, location: str, time_col: str,
                           cluster_by: list[str], date_col: str, tie_breaker: str | None = None) -> None:
    """The same for a table with a partition for each calendar day of ``time_col``, sorted by
    ``cluster_by`` inside a day.  ``date_col`` is added as the last column."""
    path = _version_path(database, name, location)
    partitioned_clustered_load(df, path, time_col, cluster_by, date_col=date_col, tie_breaker=tie_breaker)
    schema = StructType([*_nullable(df.schema).fields, StructField(date_col, DateType())])
    switch_table(df.sparkSession, database, name, path, schema, partition_by=date_col)


def _nullable(schema: StructType) -> StructType:
    """As Parquet files return it."""
    return StructType([StructField(f.name, f.dataType) for f in schema.fields])


def source_table_scan(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")


def materialize_view(df: DataFrame, name: str) -> None:
    """Publish ``df`` as a session view: a name for a plan, no data stored."""
    df.createOrReplaceTempView(name)


def materialize_table(df: DataFrame, database: str, name: str, location: str) -> DataFrame:
    """Rebuild a stored table in its own namespace and return it read back."""
    table_truncate_load(df, database, name, location)
    return source_table_scan(df.sparkSession, database, name)


def partitioned_clustered_load(df: DataFrame, path: str, time_col: str,
                               cluster_by: list[str], grain: str = "day",
                               date_col: str | None = None, tie_breaker: str | None = None,
                               max_records_per_file: int = 5_000_000) -> str:
    """Store ``df`` partitioned by the calendar date (``grain="day"``) or the
    first day of the month (``grain="month"``) of ``time_col``, sorted by
    ``cluster_by`` inside each partition, replacing the whole dataset.

    Rows are range-partitioned on (date, cluster columns, tie breaker) so a
    busy day is split over several writer tasks instead of one, and each
    task writes its days' files already sorted (min/max statistics then skip
    row groups on the cluster columns).  Returns the name of the date column.
    """
    if grain not in ("day", "month"):
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    d = date_col or f"{time_col.rsplit('_', 1)[0]}_{'date' if grain == 'day' else 'month'}"
    value = timestamp_to_date(time_col) if grain == "day" else month_start(time_col)
    keyed = df.withColumn(d, value)
    range_keys = [d, *cluster_by] + ([tie_breaker] if tie_breaker else [])
    (keyed.repartitionByRange(*[F.col(c).asc_nulls_last() for c in range_keys])
     .sortWithinPartitions(d, *cluster_by)
     .write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(d)
     .parquet(path))
    return d
