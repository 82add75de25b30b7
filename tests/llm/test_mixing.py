"""Mixing of sources: targets, shares taken, repeats and odd rows."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.llm import jobs, mixing


def targets(sizes, budget=None, weights=(5, 2, 1), repeats=3):
    """Share out by weight, and again what sources above their limit leave, until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out, free = sum(sizes.values()) if budget is None else budget, {}, set(names)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > repeats * sizes[s]}
        out |= {s: repeats * sizes[s] if s in full else share * weight[s] for s in full or free}
        left -= sum(repeats * sizes[s] for s in full)
        free = free - full if full else set()
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_source_gets_its_target(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    words = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    sizes, taken = defaultdict(int), defaultdict(int)
    for d in docs:
        sizes[d.source] += words[d.doc_id]
    rows = {r.doc_id: r for r in jobs.mixed_sources(spark, f"{data_root}/{folder}").collect()}
    expected = targets(sizes)
    assert len(rows) == len(docs)
    for d in docs:
        r = rows[d.doc_id]
        assert (r["size"], r.source_size) == (words[d.doc_id], sizes[d.source])
        assert r.target == pytest.approx(expected[d.source])
        assert r.taken in {r["size"] * n for n in range(4)}
        taken[d.source] += r.taken
    longest = max(words.values())
    assert all(abs(taken[s] - expected[s]) <= longest for s in sizes)
    assert sum(sizes.values()) - longest <= sum(taken.values()) <= sum(sizes.values())
    assert rows == {r.doc_id: r for r in jobs.mixed_sources(spark, f"{data_root}/{folder}").collect()}


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, mix string, row int, target int")
    return mixing.mix_sources(docs, **options)


def test_order_of_the_mix(spark):
    rows = [(i, "ab"[i % 2], 10, "old", i, 0) for i in range(400)]
    out = mixed(spark, rows, weights=(3, 1), budget=2000)
    order = [(r.source, r.doc_id, r.row) for r in mixing.in_mixed_order(out).collect()]
    assert len(order) == 200 and all(i == row for _, i, row in order)
    for n in range(8, 201, 8):  # any beginning of the mix has the same proportions
        assert abs(sum(s == "a" for s, _, _ in order[:n]) - 0.75 * n) <= 1
    assert order != sorted(order, key=lambda x: x[1])


def test_small_sources_repeat_and_odd_rows_count(spark):
    rows = [(1, "a", 10, None, 1, 1), (1, "a", 10, None, 1, 1), (None, None, 5, None, 1, 1), (2, "b", None, None, 1, 1)]
    rows += [(i, "c", 10, None, 1, 1) for i in range(10, 60)]
    out = mixed(spark, rows).select("doc_id", "source", "mix.*").collect()
    by_source = {r.source: r for r in out}
    assert len(out) == len(rows)
    assert (by_source["a"].target, by_source["a"].copies) == (60, 3)
    assert (by_source[None].target, by_source[None].copies) == (15, 3)
    assert (by_source["b"].target, by_source["b"].copies) == (0, 0)
    assert by_source["c"].target == 525 - 75
    assert mixed(spark, []).count() == 0
    assert mixed(spark, [(1, "a", 0, None, 1, 1)]).select("mix.copies").collect() == [(0,)]


def test_one_source_is_not_gathered_in_one_task(spark):
    docs = spark.range(10000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(1).alias("size"))
    out = mixing.mix_sources(docs, budget=2500)
    assert out.agg(F.sum("mix.copies")).first()[0] == 2500
    finish = [r[0] for r in out.select("mix.finish").collect()]
    assert sorted(round(x * 2500) for x in finish) == list(range(1, 10001))
