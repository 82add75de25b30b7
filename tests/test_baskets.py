"""Category sets against every subset counted one by one."""

from collections import Counter
from itertools import combinations

from ordermart import jobs
from ordermart.plans import baskets


def every_set(people, needed, smallest=3):
    seen = Counter()
    for categories in people:
        for size in range(smallest, len(categories) + 1):
            seen.update(combinations(sorted(categories), size))
    return {("|".join(s), len(s), n) for s, n in seen.items() if n >= needed}


def test_sets_equal_all_subsets(spark):
    people = [["b", "a", "c"], ["a", "b", "c", "d"], ["d", "c", "b", "a", "é"], ["a"], ["a", "b"], ["B", "a", "b"]]
    df = spark.createDataFrame([(p,) for p in people], "categories array<string>")
    for needed in (1, 2, 3):
        assert {tuple(r) for r in baskets.category_sets(df, min_persons=needed).collect()} == every_set(people, needed)
    assert baskets.category_sets(df, one_in=2).collect()[0].persons == 3
    assert baskets.category_sets(df.limit(0)).collect() == []


def test_sets_over_stored_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        m = jobs.Models.from_folder(spark, folder)
        english = {}
        for r in m.category_translation.where("product_category_name_english IS NOT NULL").collect():
            english[r[0]] = min(r[1], english.get(r[0], r[1]))
        names, people, orders, bought = {}, {}, {}, {}
        for r in m.products.collect():
            if r.product_category_name is not None and r.product_category_name in english:
                names.setdefault(r.product_id, set()).add(english[r.product_category_name])
        for r in m.stg_customers.collect():
            people.setdefault(r.customer_id, set()).add(r.customer_unique_id)
        for r in m.stg_orders.collect():
            orders.setdefault(r.order_id, set()).update(people.get(r.customer_id, ()))
        for r in m.stg_order_items.where("product_id IS NOT NULL").collect():
            for person in orders.get(r.order_id, ()):
                bought.setdefault(person, set()).update(names.get(r.product_id, ()))
        bought = [c for c in bought.values() if c]
        got = jobs.category_sets_per_person(spark, folder).collect()
        assert {tuple(r) for r in got} == every_set(bought, max(2, -(-len(bought) // 5000)))
        assert len(got) == len({r.categories for r in got})
