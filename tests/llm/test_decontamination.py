import random
import re

import pytest

from ordermart.llm.decontamination import drop_contaminated, find_benchmark_passages


def split(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute(text, items, window):
    w = split(text)
    hit, found = set(), set()
    for name, item in items:
        s = split(item)
        size = min(window, len(s))
        strings = {tuple(s[i:i + size]) for i in range(len(s) - size + 1)} if s else ()
        for i in range(len(w) - size + 1):
            if size and tuple(w[i:i + size]) in strings:
                hit.update(range(i, i + size))
                found.add(name)
    return len(w), len(hit), sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize("window, block_chars", [(13, 10 ** 6), (3, 10 ** 6), (5, 400)])
def test_equals_brute_force(texts, spark, window, block_chars):
    rng = random.Random(window)

    def prose(n, kinds=30):
        return rng.choice([" ", ", ", "-"]).join(rng.choice("aBcdé") + str(rng.randrange(kinds)) for _ in range(n))
    items = [(i, prose(rng.randint(1, 40))) for i in range(25)]
    items += [(90, None), (91, ""), (None, prose(30)), (3, prose(20)), items[5], (92, items[6][1]), (93, "x7 y8")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    values = [None, "", "...", "x7  Y8", items[0][1]]
    for _ in range(60):
        part = rng.choice(items)[1] or ""
        values.append(f"{prose(rng.randint(0, 30))} {part.upper()} {prose(rng.randint(0, 600), 9)}")
    found = find_benchmark_passages(texts(values).withColumnRenamed("lang", "contamination"), benchmark, window,
                                    block_chars=block_chars)
    rows = found.select("doc_id", "contamination.*").collect()
    assert len(rows) == len(values)
    for r in rows:
        n, hit, names = brute(values[r.doc_id], items, window)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hit, names)
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_only_contaminated_documents_go(texts, spark):
    passage = " ".join(f"q{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    exact = find_benchmark_passages(texts(["x1 x2 x3 x4 x5 x6 x7" + " y" * 133]), spark.createDataFrame(
        [(1, "x1 x2 x3 x4 x5 x6 x7")], "item_id long, text string"))
    assert exact.first()["contamination"]["contaminated"]  # 7 of 140 words are just the twentieth part
    docs = texts([passage, "clean " * 30, passage + " other" * 1000, None])
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
