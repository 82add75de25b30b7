"""Recommendations: taste groups are found, bought items left out, the last order kept back."""

import random

from ordermart.plans import recommendations


def test_recommends_what_similar_people_buy(spark):
    # made up: two groups of people who pick from 14 items of their group; one person has bought all but one
    pick = random.Random(3)
    rows = [(f"{g}{p}", f"{g}-{i}") for g in "xy" for p in range(40) for i in pick.sample(range(14), 6)]
    rows += [("x-all", f"x-{i}") for i in range(14)] + [("x-all", f"y-{i}") for i in range(1, 14)]
    rows += [(None, "x-1"), ("x1", None), *rows[:20]]
    df = spark.createDataFrame(rows, "person string, item string")
    got = recommendations.recommend_items(df, count=5).collect()
    bought, lists = set(rows), {}
    for r in sorted(got, key=lambda r: (r.person, r.rank)):
        assert (r.person, r.item) not in bought
        lists.setdefault(r.person, []).append((r.rank, r.item))
    assert lists.pop("x-all") == [(1, "y-0")]
    assert len(lists) == 80
    for person, found in lists.items():
        assert [n for n, _ in found] == [1, 2, 3, 4, 5] and len({i for _, i in found}) == 5
    own = sum(i[0] == person[0] for person, found in lists.items() for _, i in found)
    assert own >= 0.95 * 400
    assert recommendations.recommend_items(df.limit(0)).collect() == []


def test_last_order_is_kept_back(spark):
    rows = [("a", "i", "1", 1), ("a", "j", "2", 2), ("a", "k", "2", 2), ("a", "l", "3", 2), ("b", "i", "9", 5),
            ("b", "j", "9", 5)]
    df = spark.createDataFrame(rows, "person string, item string, order_id string, purchased int")
    assert sorted(map(tuple, recommendations.without_last_order(df).collect())) == sorted(rows[:3] + rows[4:])


def test_numbers_have_no_gaps(spark):
    df = spark.range(10_000).selectExpr("CAST(id % 9000 AS STRING) AS item")
    numbers = recommendations.numbered(df, "item", "n").collect()
    assert sorted(r.n for r in numbers) == list(range(9000)) and len({r.item for r in numbers}) == 9000
