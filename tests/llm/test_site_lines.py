import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.llm.site_lines import remove_boilerplate


def brute(rows, max_share, min_pages):
    pages = {(s, t) for _, t, s in rows}
    total = Counter(s for s, _ in pages)
    with_line = defaultdict(int)
    for s, t in pages:
        for line in {x.strip(" \t\r") for x in (t or "").split("\n")} - {""}:
            with_line[s, line] += 1
    gone = {k for k, n in with_line.items() if n >= min_pages and n / total[k[0]] > max_share}
    for i, t, s in rows:
        lines = None if t is None else t.split("\n")
        stay = lines and [x for x in lines if (s, x.strip(" \t\r")) not in gone]
        yield i, None if t is None else "\n".join(stay), 0 if t is None else len(lines) - len(stay)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(0, None, "a"), (1, "", "a"), (2, "\n\n", None), (3, "menu", None)]
    for i in range(4, 300):
        site = rng.choice(["a", "a", "a", "b", None])
        lines = [f"line {rng.randrange(10 ** 6)}" for _ in range(rng.randint(0, 4))]
        lines += [x for x in ("menu", " menu\r", "footer ©", "") if rng.random() < (0.3 if site == "a" else 0.04)]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), site))
    rows += [(1000 + i, "one text\ncopied often", "b") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = remove_boilerplate(docs.withColumn("lines_removed", F.lit("x")).withColumn("site", F.lit(1)),
                             max_share=0.1, min_pages=5)
    assert out.columns == ["doc_id", "text", "source", "lines_removed", "site"]
    found = {r.doc_id: (r.text, r.lines_removed) for r in out.collect()}
    expected = {i: (t, n) for i, t, n in brute(rows, 0.1, 5)}
    assert found == expected
    assert sum(n for _, n in expected.values()) > 50
    assert found[1000] == ("one text\ncopied often", 0)


def test_an_empty_table(texts):
    assert remove_boilerplate(texts(["x"]).limit(0)).count() == 0


def test_near_copies_count_as_one_page(texts):
    rng = random.Random(7)

    def lines(n):
        return [" ".join(f"w{rng.randrange(10 ** 5)}" for _ in range(10)) for _ in range(n)]

    copied = lines(20)
    values = ["\n".join(["home about contact", *lines(20)]) for _ in range(200)]
    for _ in range(100):
        words = [[w if rng.random() > 0.02 else f"x{rng.randrange(10 ** 6)}" for w in x.split()] for x in copied]
        values.append("\n".join(["home about contact", *map(" ".join, words)]))
    found = remove_boilerplate(texts(values)).collect()
    assert {r.doc_id: r.text for r in found} == {i: t.split("\n", 1)[1] for i, t in enumerate(values)}


def words(rng, n):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))


@pytest.mark.parametrize("pages, own", [(9, 30), (50, 40), (50, 60), (200, 25), (2000, 20)])
def test_long_menus_go_and_short_pages_stay(texts, pages, own):
    rng = random.Random(pages)
    menu = [words(rng, 20) for _ in range(10)]
    contents = [words(rng, own) for _ in range(pages)]
    docs = texts(["\n".join([*menu, x]) for x in contents])
    found = remove_boilerplate(docs.withColumn("lines", F.lit(1)).withColumn("stay", F.lit(1)).withColumn("row", F.lit(1)))
    assert {r.doc_id: (r.text, r.lines_removed, r.lines, r.row) for r in found.collect()} == {
        i: (x, 10, 1, 1) for i, x in enumerate(contents)}


def test_a_very_small_site_keeps_its_lines(texts):
    docs = texts(["about us\nfirst page", "about us\nsecond page"])
    assert remove_boilerplate(docs).agg(F.sum("lines_removed")).first()[0] == 0
