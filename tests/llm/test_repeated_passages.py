import random
import re
from collections import Counter

import pytest

from ordermart.llm.repeated_passages import level_sizes, remove_repeated_passages


def brute(values, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in values]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


def test_levels_double():
    assert level_sizes(35) == [18, 35] and level_sizes(8) == [8]
    assert level_sizes(100) == [25, 50, 100]


@pytest.mark.parametrize("window", [3, 35, 70])
def test_equals_brute_force(texts, window):
    rng = random.Random(window)
    passages = [" ".join(rng.choice("abcdé") + str(rng.randrange(40)) for _ in range(window + rng.randint(-2, 60)))
                for _ in range(5)]
    values = [None, "", " \n", "one", "a " * 3 * window, "b " * window, "b " * (window - 1)]
    for _ in range(40):
        parts = [rng.choice(passages)] if rng.random() < 0.6 else []
        parts += [" ".join(f"{rng.randrange(10 ** 6)}" for _ in range(rng.randint(0, 2 * window))) for _ in range(2)]
        rng.shuffle(parts)
        values.append("\n".join(parts))
    values += [values[-1], values[-2]]
    docs = texts(values).withColumnRenamed("lang", "hash").withColumnRenamed("source", "cleaned")
    rows = remove_repeated_passages(docs, window).select("doc_id", "cleaned.*").collect()
    expected = list(brute(values, window))
    assert len(rows) == len(values)
    for r in rows:
        assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id]


def test_equal_rows_and_an_empty_table(texts):
    docs = texts(["w1 w2 w3 w4 w5", "other words are here now"])
    both = docs.unionByName(docs.where("doc_id = 0"))
    rows = remove_repeated_passages(both, 4).select("doc_id", "cleaned.*").collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(0, 5), (0, 5), (1, 0)]
    assert remove_repeated_passages(docs.limit(0), 4).count() == 0
