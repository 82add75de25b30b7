"""Cross-selling: sets of product categories that the same people buy."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.learning import stored_examples


def categories_per_person(stg_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                          products: DataFrame, translation: DataFrame) -> DataFrame:
    """(customer_unique_id, categories): the English categories that a person has ever bought, each once.

    A category with several English names keeps the first; products without one don't count."""
    english = (translation.groupBy("product_category_name")
               .agg(F.min("product_category_name_english").alias("category")).where("category IS NOT NULL"))
    named = products.join(english, "product_category_name").select("product_id", "category").distinct()
    bought = (stg_order_items.select("order_id", "product_id").join(named, "product_id")
              .select("order_id", "category").distinct())
    people = stg_customers.select("customer_id", "customer_unique_id").where("customer_unique_id IS NOT NULL")
    return (bought.join(stg_orders.select("order_id", "customer_id"), "order_id").join(people, "customer_id")
            .groupBy("customer_unique_id").agg(F.collect_set("category").alias("categories")))


def category_sets(baskets: DataFrame, min_size: int = 3, min_persons: int = 2, one_in: int = 5000) -> DataFrame:
    """Every set of ``min_size`` or more categories that at least ``min_persons`` persons and one
    in ``one_in`` of all persons have bought, with the number of these persons.

    Frequent sets are found in trees of common prefixes.  Persons are dealt to the trees by
    category, so no task holds all of them, and a person is one short row however much they buy.
    """
    stored = stored_examples(baskets.select("categories"), "category-baskets")
    persons = stored.count()
    needed = max(min_persons, -(-persons // one_in))
    # half a person less, so that rounding the share can't ask for one more
    trees = FPGrowth(itemsCol="categories", minSupport=(needed - 0.5) / max(persons, needed))
    return (trees.fit(stored).freqItemsets.where(F.size("items") >= min_size)
            .select(F.array_join(F.array_sort("items"), "|").alias("categories"),
                    F.size("items").alias("set_size"), F.col("freq").alias("persons")))
