"""The CSV exports of the source tables.

An export is a file, or a folder of files, named as ``SOURCES`` says; each file begins with a
header line.  Cells bind to the declared columns by position.  An empty or unparsable cell is
NULL, and text comes back as it was written.

Files are always read in splits, by many tasks.  Spark's CSV reader does that only if no cell
holds a line break.  Whether one does shows in a line with an odd number of quotes; records of
such an export are put together from its numbered lines (``ordermart.sources.landing``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermart.sources import landing
from ordermart.sources.schemas import SOURCES


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as they stand in the files, with the file and the byte at which their split begins."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value"))


def _cells_of_lines(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """One row for each line, if no cell has a line break."""
    texts = StructType([StructField(name, StringType()) for name in names])
    read = spark.read.schema(texts).csv(path, header=True, escape='"', lineSep="\n", enforceSchema=True)
    last = F.regexp_replace(names[-1], "\r$", "")  # of a line that ends in two characters
    return read.withColumn(names[-1], last).select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name in names])


def _cells_of_records(lines: DataFrame, root: str, names: list[str]) -> DataFrame:
    """One row for each record, which may span lines."""
    records = landing.assemble_records(landing.numbered_lines(lines, root)).where("record_line > 1")
    record = F.regexp_replace("record", "\r$", "")
    cells = records.select(record.alias("record")).where("record <> ''").select(landing.split_cells(F.col("record")).alias("cells"))
    return cells.select(*[landing.unquote(F.get("cells", F.lit(i))).alias(name) for i, name in enumerate(names)])


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows of one source table from its export in ``folder``.

    A missing export raises ``FileNotFoundError``."""
    schema, glob = SOURCES[table]
    path = f"{folder.rstrip('/')}/{glob}"
    names = schema.fieldNames()
    try:
        lines = _lines(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no export {glob} in {folder}") from error
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    broken = not lines.where(quotes % 2 == 1).isEmpty()
    texts = _cells_of_records(lines, folder, names) if broken else _cells_of_lines(spark, path, names)
    return texts.select(*[landing.typed_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
