"""Data checks.  A check returns the rows (or values) that break a rule; an
empty result is a pass.

``quality_report`` evaluates the whole suite of 34 checks on the staging
models and facts.  Row-level rules of one model (not-null, range, sign) are
folded into a single aggregate pass with ``count_if``; uniqueness and
accepted-value rules group on their column; referential rules are anti
joins.  The report is one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order statuses accepted by the orders checks, compared exactly.
ACCEPTED_ORDER_STATUSES = ("approved", "canceled", "created", "delivered",
                           "invoiced", "processing", "shipped", "unavailable")
ACCEPTED_REVIEW_SCORES = (1, 2, 3, 4, 5)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field_name``."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_no_negative_prices(items: DataFrame) -> DataFrame:
    """``order_id`` and ``price`` of lines priced below zero."""
    return items.where(F.col("price") < 0).select("order_id", "price")


def check_review_scores(reviews: DataFrame) -> DataFrame:
    """``review_id`` and ``review_score`` of scores outside 1..5 (NULL passes)."""
    return (reviews.where(F.col("review_score").isNotNull()
                          & ~F.col("review_score").between(1, 5))
            .select("review_id", "review_score"))


# --- the check suite --------------------------------------------------------

@dataclass
class ModelChecks:
    """Declared checks of one model."""
    model: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted_values: dict[str, tuple] = field(default_factory=dict)
    relationships: dict[str, tuple[str, str]] = field(default_factory=dict)
    no_negative_prices: tuple[str, ...] = ()
    valid_review_scores: tuple[str, ...] = ()


SUITE: tuple[ModelChecks, ...] = (
    ModelChecks("stg_orders", not_null=("order_id", "customer_id", "order_status"),
                unique=("order_id",),
                accepted_values={"order_status": ACCEPTED_ORDER_STATUSES}),
    ModelChecks("stg_order_items",
                not_null=("order_id", "order_item_id", "product_id", "seller_id", "price"),
                no_negative_prices=("price",)),
    ModelChecks("stg_sellers", not_null=("seller_id",), unique=("seller_id",)),
    ModelChecks("stg_order_payments", not_null=("order_id", "payment_sequential")),
    ModelChecks("stg_order_reviews", not_null=("review_id", "order_id", "review_score"),
                accepted_values={"review_score": ACCEPTED_REVIEW_SCORES},
                valid_review_scores=("review_score",)),
    ModelChecks("stg_customers", not_null=("customer_id",), unique=("customer_id",)),
    ModelChecks("stg_products", not_null=("product_id",), unique=("product_id",)),
    ModelChecks("fct_orders", not_null=("order_id", "customer_id", "order_status"),
                unique=("order_id",),
                relationships={"customer_id": ("stg_customers", "customer_id")}),
    ModelChecks("fct_order_items",
                not_null=("order_id", "price", "seller_id", "product_category_name_english"),
                relationships={"order_id": ("fct_orders", "order_id")}),
)

REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint"


def _row_level_counts(df: DataFrame, spec: ModelChecks) -> list[tuple[str, str, Column]]:
    out = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in spec.not_null]
    out += [(c, "no_negative_prices", F.count_if(F.col(c) < 0)) for c in spec.no_negative_prices]
    out += [(c, "valid_review_scores",
             F.count_if(F.col(c).isNotNull() & ~F.col(c).between(1, 5)))
            for c in spec.valid_review_scores]
    return out


def _counted(df: DataFrame, spec: ModelChecks) -> DataFrame:
    """Results of all checks on the rows and values of one model, read once: ``r``, an array.

    A grouping set for each column with a rule on its values gives how often each value
    occurs, and the empty one gives the counts over all rows."""
    keys = list(dict.fromkeys([*spec.unique, *spec.accepted_values]))
    rows = _row_level_counts(df, spec)
    aggregates = [F.count(F.lit(1)).alias("n"), *[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(rows)]]
    if keys:
        grouped = df.groupingSets([*[[F.col(c)] for c in keys], []], *keys).agg(F.grouping_id().alias("set"), *aggregates)
    else:
        grouped = df.agg(*aggregates).withColumn("set", F.lit(0))
    every = (1 << len(keys)) - 1  # a bit is set for each column that a grouping set lacks

    def total(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("set") == every, F.col(name))), F.lit(0))

    def values(column: str, rule: Column) -> Column:
        own = every & ~(1 << (len(keys) - 1 - keys.index(column)))
        return F.count_if((F.col("set") == own) & F.col(column).isNotNull() & rule)

    found = [(c, name, total(f"c{i}")) for i, (c, name, _) in enumerate(rows)]
    found += [(c, "unique", values(c, F.col("n") > 1)) for c in spec.unique]
    found += [(c, "accepted_values", values(c, ~F.col(c).isin(*accepted))) for c, accepted in spec.accepted_values.items()]
    one = grouped.agg(total("n").alias("model_rows"), *[x.alias(f"f{i}") for i, (_, _, x) in enumerate(found)])
    return one.select("model_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("check_name"), F.col(f"f{i}").cast("long").alias("failures"))
        for i, (c, name, _) in enumerate(found)])).alias("r"))


def _model_report(models: dict[str, DataFrame], spec: ModelChecks) -> list[DataFrame]:
    df = models[spec.model]
    model = F.lit(spec.model).alias("model")
    parts = [_counted(df, spec).select(model, "r.*", "model_rows")]
    for col, (parent, parent_col) in spec.relationships.items():
        parts.append(check_relationships(df, col, models[parent], parent_col).agg(F.count(F.lit(1)).alias("failures")).select(
            model, F.lit(col).alias("column_name"), F.lit("relationships").alias("check_name"), "failures",
            F.lit(None).cast("long").alias("model_rows")))
    return parts


def quality_report(models: dict[str, DataFrame], suite: tuple[ModelChecks, ...] = SUITE,
                   with_model_rows: bool = False) -> DataFrame:
    """One row per declared check: (model, column_name, check_name, failures, passed), and
    ``model_rows``, the number of rows of its model, if asked for."""
    parts = [p for spec in suite for p in _model_report(models, spec)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    columns = ["model", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")]
    if with_model_rows:
        columns.append(F.max("model_rows").over(Window.partitionBy("model")).alias("model_rows"))
    return out.select(*columns).orderBy("model", "column_name", "check_name")


class QualityCheckError(RuntimeError):
    """Raised when a data check fails after the models were built."""


def assert_passed(report: DataFrame) -> None:
    """Raise ``QualityCheckError`` listing the failing checks (a few rows)."""
    failing = report.where(~F.col("passed")).collect()
    if failing:
        lines = ", ".join(f"{r.model}.{r.column_name} {r.check_name}={r.failures}"
                          for r in failing)
        raise QualityCheckError(f"{len(failing)} data checks failed: {lines}")


def unique_keys_report(models: dict[str, DataFrame],
                       keys: tuple[tuple[str, str], ...]) -> DataFrame:
    """Repeated non-NULL key values of several models, one row per value."""
    parts = [check_unique(models[m], c).select(
        F.lit(m).alias("model"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("key_value"), "occurrences") for m, c in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("model", "column_name", "key_value")


