"""Prepare a corpus for language-model training, from raw documents to packed sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # holds documents.parquet and benchmark.parquet

Each stage takes the documents that the one before has left and returns them in the
same columns; the last one returns where each piece of each document goes.  Results
are written between stages, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontamination, near_duplicates, packing, repetition, site_lines
from ordermart.llm.jobs import tokenizer_file
from ordermart.llm.scratch import small_batches, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are too short or mostly repeat themselves go."""
    small_batches(spark)
    return repetition.drop_repetitive(docs)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that a source repeats on many of its pages go."""
    cleaned = site_lines.remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the first document stays."""
    small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_test_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark go."""
    small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left is packed into training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", clean_lines),
    ("n-gram Jaccard join", drop_copies),
    ("benchmark decontamination", drop_test_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
