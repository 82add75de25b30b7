"""The operators over the tables of a data folder: one function
``(spark, folder) -> DataFrame`` for each, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    clustering,
    decontamination,
    licences,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    repeated_passages,
    repetition,
    secrets,
    site_lines,
    token_files,
    whitening,
)
from ordermart.llm.scratch import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that the jobs encode with, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    scored = repetition.score_documents(_table(spark, folder, "documents"))
    r = scored["repetition"]
    return scored.select("doc_id", *[r[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "n_covered_words", "longest_repeat")])


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, read these back and report where
    each document is in the whole run of ids, with its checksum."""
    path = new_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file())
    read = token_files.read_token_files(spark, path).select(
        "file", "start_in_file", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return read.join(token_files.file_starts(spark, path), "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the passages of 35 words that occur again."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    c = cleaned["cleaned"]
    return cleaned.select("doc_id", c["n_words"].alias("n_words"), c["n_removed"].alias("n_removed"),
                          F.sha2(c["text"], 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    found = decontamination.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    c = found["contamination"]
    return found.select(
        "doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        c["contaminated"].alias("contaminated"))


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that its source repeats on many pages."""
    return site_lines.remove_boilerplate(_table(spark, folder, "documents")).select(
        "doc_id", "source", "text", "lines_removed")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: the first document of each group."""
    return near_duplicates.similarity_components(_table(spark, folder, "documents"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where it does so."""
    found = licences.find_licences(_table(spark, folder, "documents"))
    phrases = F.filter("places", lambda p: p["template"] < len(licences.PHRASES))
    starts = F.transform(phrases, lambda p: p["at"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        licences.labels(phrases).alias("base_labels"), licences.labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(secrets.span_list(F.col("secrets"), kinds), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well formed and how civil each document is, learnt from heuristics and from
    the documents that reviewers have judged."""
    judged = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.min("quality").alias("form"), (1 - F.max("toxic")).alias("civility"))
    scored = quality_model.score_documents(_table(spark, folder, "documents"), judged)
    return scored.select("doc_id", "scores.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives every source its target."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    m = F.col("mix")
    return mixing.mix_sources(sized).select(
        "doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"), m["finish"].alias("finish"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding and how closely it fits there."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in the four directions of greatest variance, at unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))  # null where the exact value exceeds 64 bits
