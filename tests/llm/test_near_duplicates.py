import random
import re
from itertools import combinations

import numpy as np
import pytest

from ordermart.llm import near_duplicates
from ordermart.llm.components import connected_components


def brute_sets(values, size):
    for t in values:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        yield {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_components(sets, similarity):
    label = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def family(rng, n_words, copies, change):
    base = [f"{rng.choice('abcDÉ')}{rng.randrange(10 ** 5)}" for _ in range(n_words)]
    for _ in range(copies):
        yield " ".join(w if rng.random() > change else f"x{rng.randrange(10 ** 6)}" for w in base)


@pytest.mark.parametrize("cell_sets", [512, 8])
def test_equals_brute_force(texts, monkeypatch, cell_sets):
    monkeypatch.setattr(near_duplicates, "CELL_SETS", cell_sets)
    rng = random.Random(cell_sets)
    values = [None, "", " \n ", "one", "ONE", "a b c", "a  b\nc", "a b c d e", "a b c d e f"]
    for change in (0.005, 0.02, 0.03, 0.05):
        values += family(rng, rng.choice([30, 80, 200]), 25, change)
    quoted = " ".join(f"q{i}" for i in range(40))
    values += [f"{quoted} {x}" for x in family(rng, 30, 5, 1)]
    values += [values[-1], values[20], values[20].upper()]
    sets = list(brute_sets(values, 5))
    expected = brute_components(sets, 0.75)
    assert 20 < len(set(expected)) < len(values) - 40
    docs = texts(values).withColumnRenamed("lang", "set_id").withColumnRenamed("source", "element")
    rows = near_duplicates.similarity_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == \
        {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_prefix_tree_equals_plain_comparison():
    rng = np.random.default_rng(5)
    for _ in range(60):
        base = rng.integers(0, 300, 60)
        sets = [np.unique(np.where(rng.random(60) < rng.choice([0, 0.1, 0.3]), rng.integers(0, 3000, 60), base))
                for _ in range(rng.integers(2, 25))]
        everyone = np.arange(len(sets))
        found = near_duplicates.linked([s.astype(np.uint64) for s in sets], everyone, everyone, 0.75)
        assert found.tolist() == brute_components([set(s.tolist()) for s in sets], 0.75)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    names = rng.sample(range(-10 ** 12, 10 ** 12), 400)
    edges = [(names[i], names[i + 1]) for i in range(99)] + [(names[100], names[i]) for i in range(101, 300)]
    edges += [(names[300], names[300]), (names[301], names[302]), (names[302], names[301])]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    for group in (names[:100], names[100:300], names[301:303]):
        assert {found.pop(x) for x in group} == {min(group)}
    assert not found


def test_an_empty_table_and_repeated_rows(texts):
    docs = texts(["some words that are here twice", "other text"])
    assert near_duplicates.similarity_components(docs.limit(0)).count() == 0
    rows = near_duplicates.similarity_components(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_a_common_quote_does_not_make_sets_equal(texts):
    # both have the same smallest element, and hashes of the whole set with the same upper half
    docs = texts(["to be or not 4675 w53573", "to be or not 4675 w211971"])
    rows = near_duplicates.similarity_components(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (1, 1)]


def test_large_groups_are_compared_without_copying_their_sets(texts, monkeypatch):
    real, rows = near_duplicates.stored, []

    def counted(df, name):
        table = real(df, name)
        if name == "cells":
            rows.append((table.count(), table.select("set_id", "block").distinct().count()))
        return table

    monkeypatch.setattr(near_duplicates, "stored", counted)
    values = list(family(random.Random(7), 60, 900, 0.02))
    found = near_duplicates.similarity_components(texts(values)).collect()
    expected = brute_components(list(brute_sets(values, 5)), 0.75)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert len(rows) == 2 and all(n == members > 512 for n, members in rows)


def test_what_is_moved_takes_turns(texts, monkeypatch):
    real, copied, names = near_duplicates.stored, [], []

    def counted(df, name):
        table = real(df, name)
        names.append(name)
        if name == "cells":
            copied.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "stored", counted)
    monkeypatch.setattr(near_duplicates, "CELL_SETS", 50)
    monkeypatch.setattr(near_duplicates, "TURN_ELEMENTS", 1 << 10, raising=False)
    values = list(family(random.Random(8), 120, 120, 0.01))
    found = near_duplicates.similarity_components(texts(values)).collect()
    expected = brute_components(list(brute_sets(values, 5)), 0.75)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert sum(copied) > 3 * len(values) and max(copied) < 2 * len(values)
    assert names.count("shared-elements") > 1


def test_documents_without_copies_stay_where_they_are(texts):
    docs = texts(["the same few words again", "other text", "the same few words again", None])
    left = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 3]
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union")  # only documents with marks take part in the exact join
