"""Mix the documents of several sources in given proportions, by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document's virtual finish
time is the number of words up to its end in that queue, divided by the source's target.
All queues merged by finish time give every source its share at any point, and the mix is
this order, cut off where the budget of words is used up.  A source with fewer words than
its target starts again from its first document, up to ``max_repeats`` times.

Running sums are taken in two steps: over blocks, then inside each block.  A source of n
documents has about the square root of n blocks, so no task gets a whole source, and
neither the blocks nor what is in one of them grow faster than that root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """The number of words between blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                   budget: int | None = None) -> DataFrame:
    """One row for each ``source``: ``source_no``, ``n_docs``, ``source_size`` and ``target``.

    Sources in order of their names, null last, take the ``weights`` in turn and share the
    ``budget`` by them (all words if it is None).  A target ends at ``max_repeats`` times
    the source's size; what it leaves goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1))
               .withColumn("most", F.col("source_size") * float(max_repeats)))
    # The sources that reach their limit are the first ones in this order.  ``level`` is what the
    # others get for each unit of weight if the limit stops just those before the current row;
    # it rises up to the last source that is stopped and falls from there on.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, every = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words = F.sum("source_size").over(every) if budget is None else F.lit(budget)
    level = ((words - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_no", "n_docs", "source_size", "target"))


def _queues(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The documents with ``queued``, the words of their source up to their end."""
    unit = F.shiftrightunsigned("shuffled", 11) / float(1 << 53)
    placed = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
              .withColumn("block", F.floor(unit * F.ceil(F.sqrt("n_docs")))))
    earlier = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("source_no", "block").agg(F.sum("size").alias("block_size"))
              .select("source_no", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("ahead")))
    inside = (Window.partitionBy("source_no", "block").orderBy("shuffled", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.join(blocks, ["source_no", "block"])
            .withColumn("queued", F.col("ahead") + F.sum("size").over(inside))
            .select("row", "size", "source_size", "target", "queued"))


def _cut(finishes: DataFrame, steps: int, budget: int) -> tuple[int, float]:
    """Where the merged queues have used up the budget: a step and a finish time in it."""
    by_step = finishes.groupBy("step").agg(F.sum("size").alias("words"))
    full = (by_step.withColumn("end", F.sum("words").over(Window.orderBy("step")))
            .where(F.col("end") > budget).orderBy("step").first())
    if full is None:
        return steps * 2 + 1, 0.0
    last = (finishes.where(F.col("step") == full["step"])
            .withColumn("end", F.sum("size").over(Window.orderBy("finish")) + (full["end"] - full["words"]))
            .where(F.col("end") <= budget).agg(F.max("finish")).first()[0])
    return full["step"], -1.0 if last is None else last


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", doc_id: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, budget: int | None = None,
                seed: int = 0) -> DataFrame:
    """The documents with a column ``mix``: a struct of ``size``, ``source_size``, ``target``
    (of the source), ``copies`` that the mix takes of the document, ``finish``, the virtual
    finish time of the first one, and ``lap``, the time from one copy to the next.

    ``size`` names the column with each document's number of words; null counts as 0.  The
    shuffled order depends on ``doc_id`` and ``seed`` alone, so a rerun gives the same mix.
    Rows without source are a source of their own, and repeated rows are separate
    documents.  Sources without words have a target of 0, an empty table gives an empty
    one, and a column already named ``mix`` is replaced.
    """
    sized = stored(docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(source).alias("source"), F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), doc_id).alias("shuffled")), "sized")
    targets = stored(source_targets(sized, weights, max_repeats, budget), "source-targets")
    n_docs, words = targets.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    queues = stored(_queues(sized, targets), "queues")

    steps = int(n_docs ** 0.5) + 1
    lap = F.try_divide(F.col("source_size").cast("double"), F.col("target"))
    finish = F.try_divide(F.col("queued").cast("double"), F.col("target"))

    def step(time: Column) -> Column:  # few documents finish after time 2, if any
        return F.floor(F.least(time, F.lit(2.0)) * steps)

    times = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda lap_no: finish + lap_no * lap)
    finishes = queues.where("size > 0").select("size", F.explode(times).alias("finish")).withColumn("step", step(F.col("finish")))
    last_step, last = _cut(finishes, steps, words if budget is None else budget)
    copies = F.size(F.filter(times, lambda t: (step(t) < last_step) | ((step(t) == last_step) & (t <= last))))
    mix = F.struct("size", "source_size", "target", F.when(F.col("target") > 0, copies).otherwise(0).alias("copies"),
                   finish.alias("finish"), lap.alias("lap"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "mix"]
    return queues.select("row", mix.alias("mix")).select(*kept, "mix")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` as a training run reads them: each as often as the mix
    takes it, sorted by finish time over all partitions."""
    copy = F.explode(F.expr("CASE WHEN mix.copies > 0 THEN sequence(0, mix.copies - 1) ELSE array() END"))
    repeated = mixed.select(*[mixed[c] for c in mixed.columns], copy.alias("copy_no"))
    return repeated.orderBy(F.col("mix.finish") + F.col("copy_no") * F.col("mix.lap"), "mix.size")
