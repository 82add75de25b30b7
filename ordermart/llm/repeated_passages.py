"""Remove passages that occur more than once in a corpus.

A window of ``window`` consecutive words is repeated if the same words start
anywhere else, in another document or in the same one.  Every word inside a
repeated window is removed.

Counting all windows at once would move the corpus several times over.  Instead
the length doubles level by level: a long window can only be repeated if the
shorter ones inside it are.  At each level a window is stood for by one shorter
window in it, the one with the smallest hash, so that equal windows choose equal
ones and neighbours mostly share theirs.  Windows whose choice occurs once are
finished; the others go on to twice the length, up to the full one.

An aggregate over hashes keeps the document and position of its smallest row.
Where the count is one, that is the row itself, so nothing is joined back by hash
and a passage that a third of the corpus contains is only a large count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored
from ordermart.llm.text_arrays import Texts, covered, per_text_sum, text_chunks, window_hashes, words

ANCHORS = pa.struct([("hash", pa.int64()), ("at", pa.int32())])
CLEANED = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def level_sizes(window: int, shortest: int = 16) -> list[int]:
    """Window lengths from the first level to the last, each about twice the one before."""
    sizes = [window]
    while sizes[0] >= 2 * shortest:
        sizes.insert(0, (sizes[0] + 1) // 2)
    return sizes


def _smallest_at(values: np.ndarray, width: int) -> np.ndarray:
    """For each start, the position of the first smallest among ``width`` values."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        reach += step
    return best


class _Windows:
    """The windows of some texts that may still be repeated after the levels done."""

    def __init__(self, texts: Texts, window: int):
        self.words = words(texts)
        first = self.words.first
        counts = np.maximum(np.diff(first) - window + 1, 0)
        before = np.cumsum(counts) - counts
        self.starts = np.repeat(first[:-1] - before, counts) + np.arange(counts.sum())
        self.window = window

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words and, for each window left, the one that stands for it."""
        hashes = window_hashes(self.words.hashes, size)
        if not len(self.starts):
            return hashes, self.starts
        return hashes, _smallest_at(hashes, self.window - size + 1)[self.starts]

    def drop_single(self, size: int, single: np.ndarray) -> None:
        """Forget the windows whose choice at this level, given by position, occurs once."""
        once = np.zeros(len(self.words.hashes) + 1, bool)
        once[single] = True
        self.starts = self.starts[~once[self.anchors(size)[1]]]


def _left_after(texts: Texts, single: pa.Array, sizes: list[int], window: int) -> _Windows:
    """``single`` holds for each text a list of positions for each level done, or null."""
    left = _Windows(texts, window)
    rows = single.slice(texts.first_row, len(texts)).to_pylist()
    for level, size in enumerate(sizes):
        parts = [np.array(row[level], np.int64) + left.words.first[i]
                 for i, row in enumerate(rows) if row and row[level]]
        if parts:
            left.drop_single(size, np.concatenate(parts))
    return left


def _anchors(text: Column, single: Column, done: list[int], size: int, window: int) -> Column:
    def find(column: pa.Array, single: pa.Array) -> pa.Array:
        hashes, at, counts = [], [], []
        for texts in text_chunks(column):
            left = _left_after(texts, single, done, window)
            values, chosen = left.anchors(size)
            chosen = np.unique(chosen)
            first = np.searchsorted(chosen, left.words.first)
            counts.append(np.diff(first))
            hashes.append(values[chosen].view(np.int64))
            at.append((chosen - np.repeat(left.words.first[:-1], counts[-1])).astype(np.int32))
        if not counts:
            return pa.array([], pa.list_(ANCHORS))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.concatenate(at))],
                                          fields=list(ANCHORS))
        return pa.ListArray.from_arrays(pa.array(offsets), rows)

    find.__annotations__ = {"column": pa.Array, "single": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "array<struct<hash:long,at:int>>").asNondeterministic()(text, single)


def _clean(text: Column, single: Column, sizes: list[int], window: int) -> Column:
    def clean(column: pa.Array, single: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for texts in text_chunks(column):
            left = _left_after(texts, single, sizes, window)
            w = left.words
            gone = covered(len(w.hashes), left.starts, left.starts + window)
            counts.append(w.counts)
            removed.append(per_text_sum(gone, w.first))
            raw = texts.data.tobytes()
            for a, b in zip(w.first[:-1], w.first[1:]):
                stay = a + np.flatnonzero(~gone[a:b])
                kept.append(b" ".join([raw[s:e] for s, e in zip(w.starts[stay].tolist(), w.ends[stay].tolist())]))
        columns = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (counts, removed)]
        return pa.StructArray.from_arrays([*map(pa.array, columns), pa.array(kept, pa.binary()).cast(pa.string())],
                                          fields=list(CLEANED))

    clean.__annotations__ = {"column": pa.Array, "single": pa.Array, "return": pa.Array}
    return F.arrow_udf(clean, "n_words long, n_removed long, text string").asNondeterministic()(text, single)


def remove_repeated_passages(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text",
                             into: str = "cleaned") -> DataFrame:
    """The documents with a struct column ``into``: ``n_words``, ``n_removed`` and
    ``text``, the words that stay joined by single spaces.

    A null text has no words and gives an empty one.  A repeated row counts as another
    occurrence, so both lose every window.  An empty table gives an empty one, and a
    column already named ``into`` is replaced.
    """
    key, single = "_passage_key", "_passage_single"
    # a 64-bit key for the row; equal rows share it, as they share all their windows
    keyed = docs.withColumn(key, F.xxhash64(F.col(doc_id), F.col(text)))
    texts = keyed.select(key, F.col(text).alias("text"))
    none = F.array().cast("array<array<int>>")
    found, done = None, []
    for size in level_sizes(window):
        current = texts.withColumn(single, none) if found is None else texts.join(found, key, "left")
        anchors = current.select(key, F.inline(_anchors(F.col("text"), F.col(single), done, size, window)))
        once = (anchors.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(key).alias(key), F.min("at").alias("at"))
                .where("n = 1"))
        level = once.groupBy(key).agg(F.collect_list("at").alias("_at"))
        if found is None:
            found = level.select(key, F.array("_at").alias(single))
        else:
            earlier = F.coalesce(single, F.array_repeat(F.array().cast("array<int>"), len(done)))
            found = found.join(level, key, "full").select(
                key, F.concat(earlier, F.array(F.coalesce("_at", F.array().cast("array<int>")))).alias(single))
        found = stored(found, "single-windows")
        done.append(size)
    return (keyed.join(found, key, "left")
            .withColumn(into, _clean(F.col(text), F.col(single), done, window)).drop(key, single))
