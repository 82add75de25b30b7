import os
import random

import numpy as np
from pyspark.sql import functions as F

from ordermart.llm import quality_model
from ordermart.llm.quality_model import AGAINST, FOR, SILENT


def test_label_model_finds_which_voter_errs():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.8
    right = rng.random((20_000, 4)) < np.where(good, 0.998, 0.7)[:, None]
    votes = np.where(right == good[:, None], FOR, AGAINST)
    votes[rng.random(votes.shape) < 0.2] = SILENT
    rows, row, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = quality_model.label_posteriors(rows, counts, np.full(len(rows), SILENT))[row.ravel()]
    assert ((found > 0.5) == good).mean() > 0.97


def test_held_out_judgements(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    judged = labels.where(~held).select("doc_id", F.col("quality").alias("form"), (1 - F.col("toxic")).alias("civility"))
    scored = quality_model.score_documents(docs, judged)
    rows = scored.where(held).select("quality", "toxic", "scores.*").toPandas()
    bad, clean = rows[rows.quality == 0], rows[(rows.quality == 1) & (rows.toxic == 0)]
    assert (bad.form < 0.5).mean() > 0.9
    assert clean.kept.mean() > 0.98
    assert (rows[rows.toxic == 1].civility < 0.5).mean() > 0.5


def test_odd_rows_without_judgements(texts):
    # the abusive words are made up for the test
    rng = random.Random(3)
    prose = [" ".join(f"{rng.choice('abcdef')}{rng.randrange(900)}" for _ in range(80)) for _ in range(120)]
    values = [None, "", "...", *prose, prose[0], *[f"{p} you pathetic idiot" for p in prose[:20]], *["spam " * 90] * 9]
    docs = texts(values).withColumnRenamed("lang", "scores").withColumnRenamed("source", "votes")
    rows = quality_model.score_documents(docs).select("doc_id", "scores.*").collect()
    assert len(rows) == len(values)
    kept = {r.doc_id: r.kept for r in rows}
    assert all(kept[i] for i in range(3, 124)) and not any(kept[i] for i in range(124, len(values)))
    assert quality_model.score_documents(docs.limit(0)).count() == 0


def test_heuristics_count_beside_judgements(spark, texts):
    # the abusive words are made up for the test; nobody has judged a text that holds them
    rng = random.Random(5)
    prose = [" ".join(f"{rng.choice('abcdef')}{rng.randrange(900)}" for _ in range(80)) for _ in range(150)]
    docs = texts([*prose, *[f"{p} you pathetic idiot" for p in prose[:20]], *["spam " * 90] * 9])
    judged = spark.createDataFrame([(i, 1, 1) for i in range(60)], "doc_id long, form int, civility int")
    kept = {r.doc_id: r.kept for r in quality_model.score_documents(docs, judged).select("doc_id", "scores.*").collect()}
    assert all(kept[i] for i in range(150)) and not any(kept[i] for i in range(150, 179))


def test_verdicts_can_be_outvoted():
    # four voters that agree on 300 bad texts, ten of which a verdict calls good
    votes = np.array([[FOR] * 4, [FOR] * 4, [AGAINST] * 4, [AGAINST] * 4, [AGAINST] * 4])
    judged = np.array([SILENT, FOR, SILENT, AGAINST, FOR])
    found = quality_model.label_posteriors(votes, np.array([5000, 2000, 150, 140, 10]), judged)
    assert (found > 0.5).tolist() == [True, True, False, False, False]
