"""Find benchmark passages in a corpus, to drop documents that leak test data.

The search strings are all runs of ``window`` consecutive words of every benchmark
item; an item with fewer words is one string.  They are searched for at once, with
words as symbols, by the method of Wu and Manber:

* a shift table tells, from the last two words under a window, how far it can move
  without missing a string: in clean text nearly a whole window;
* where the shift is zero, the strings whose last two words hash alike are looked up;
* their words are compared one by one, by 64-bit fingerprints.

Texts are cut into lanes that a task moves through side by side with array
operations.  A benchmark is a fixed set, but its size is checked all the same: the
tables are broadcast for at most ``BLOCK_CHARS`` of it, and a larger one is searched
for block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored
from ordermart.llm.text_arrays import (
    ALPHANUMERIC,
    covered,
    mix,
    per_text_sum,
    text_chunks,
    window_hashes,
    words,
)

BLOCK_CHARS = 8_000_000
LANE_STARTS = 256
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit", pa.binary()),
                   ("items", pa.list_(pa.string()))])
FOUND_DDL = "struct<n_words:long,n_hit:long,hit:binary,items:array<string>>"


def _pairs(hashes: np.ndarray, block: int) -> np.ndarray:
    """At each position the hash of the ``block`` words that end there."""
    out = np.zeros(len(hashes), np.uint64)
    out[block - 1:] = window_hashes(hashes, block)
    return out


@dataclass
class Patterns:
    """Tables for strings of which the first ``reach`` words are looked at."""
    reach: int
    block: int
    shift: np.ndarray
    key: np.ndarray      # hash of the last and the first words looked at, sorted
    start: np.ndarray    # of each string in ``words``
    length: np.ndarray
    item: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, words_: np.ndarray, start: np.ndarray, length: np.ndarray, item: np.ndarray) -> Patterns:
        reach = int(length.min())
        block = min(2, reach)
        pairs = _pairs(words_, block)
        size = 1 << max(12, int(8 * len(start)).bit_length())
        shift = np.full(size, reach - block + 1, np.uint8 if reach < 256 else np.int64)
        for at in range(block - 1, reach):
            np.minimum.at(shift, (pairs[start + at] & np.uint64(size - 1)).astype(np.int64), reach - 1 - at)
        key = mix(pairs[start + reach - 1] ^ mix(pairs[start + block - 1]))
        order = np.argsort(key, kind="stable")
        return cls(reach, block, shift, key[order], start[order], length[order], item[order], words_)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and string numbers of all occurrences inside the texts."""
        pairs = _pairs(hashes, self.block)
        slot = (pairs & np.uint64(len(self.shift) - 1)).astype(np.int64)
        # lanes: runs of possible starts
        n = np.maximum(np.diff(first) - self.reach + 1, 0)
        lanes = -(-n // LANE_STARTS)
        text = np.repeat(np.arange(len(n)), lanes)
        number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = first[:-1][text] + number * LANE_STARTS
        end = np.minimum(at + LANE_STARTS, first[:-1][text] + n[text])
        hits = []
        while len(at):
            step = self.shift[slot[at + self.reach - 1]]
            zero = step == 0
            hits.append(at[zero])
            at = at + np.where(zero, 1, step)
            going = at < end
            at, end = at[going], end[going]
        at = np.concatenate(hits) if hits else np.zeros(0, np.int64)
        key = mix(pairs[at + self.reach - 1] ^ mix(pairs[at + self.block - 1]))
        low, high = np.searchsorted(self.key, key, "left"), np.searchsorted(self.key, key, "right")
        count = high - low
        at = np.repeat(at, count)
        string = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        for i in range(int(self.length.max())):  # word by word; strings that differ drop out
            more = self.length[string] > i
            same = np.ones(len(at), bool)
            inside = at[more] + i < len(hashes)
            same[more] = inside & (self.words[self.start[string[more]] + i]
                                   == hashes[np.minimum(at[more] + i, len(hashes) - 1)])
            at, string = at[same], string[same]
        text_end = first[np.searchsorted(first, at, "right")]
        whole = at + self.length[string] <= text_end
        return at[whole], string[whole]


def compile_patterns(items: list[Row], window: int) -> tuple[list[Patterns], list[str | None]]:
    """Search tables for rows of (id, text), and the ids by item number."""
    ids = [None if r[0] is None else str(r[0]) for r in items]
    parts = []
    for texts in text_chunks(pa.array([r[1] for r in items], pa.string())):
        w = words(texts, ALPHANUMERIC, lower=True)
        parts.append((w.hashes, w.counts))
    if not parts:
        return [], ids
    hashes, counts = (np.concatenate(x) for x in zip(*parts))
    first = np.concatenate([[0], np.cumsum(counts)])
    n = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(n)), n)
    start = first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
    length = np.minimum(counts[item], window)
    full = length == window
    # short strings would hold back the long ones' shifts
    return [Patterns.build(hashes, start[m], length[m], item[m]) for m in (full, ~full) if m.any()], ids


def _search(text: Column, found: Column, tables: Broadcast) -> Column:
    """What ``found`` has, with the occurrences of this block's strings added."""
    def search(column: pa.Array, found: pa.Array) -> pa.Array:
        patterns, ids = tables.value
        before = found.to_pylist()
        n_words, n_hit, bits, names = [], [], [], []
        for texts in text_chunks(column):
            w = words(texts, ALPHANUMERIC, lower=True)
            n = len(w.hashes)
            hit = np.zeros(n, bool)
            named: dict[int, set[str]] = {}
            for p in patterns:
                at, string = p.search(w.hashes, w.first)
                hit |= covered(n, at, at + p.length[string])
                text_of = np.searchsorted(w.first, at, "right") - 1
                for t, i in np.unique(np.stack([text_of, p.item[string]]), axis=1).T.tolist():
                    if ids[i] is not None:
                        named.setdefault(t, set()).add(ids[i])
            for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
                if earlier := before[texts.first_row + i]:
                    if earlier["hit"]:
                        hit[a:b] |= np.unpackbits(np.frombuffer(earlier["hit"], np.uint8), count=b - a).astype(bool)
                    named.setdefault(i, set()).update(earlier["items"])
            per_text = per_text_sum(hit, w.first)
            n_words.extend(w.counts.tolist())
            n_hit.extend(per_text.tolist())
            bits.extend(np.packbits(hit[a:b]).tobytes() if k else None
                        for k, a, b in zip(per_text, w.first[:-1], w.first[1:]))
            names.extend(sorted(named.get(i, ())) for i in range(len(texts)))
        return pa.StructArray.from_arrays(
            [pa.array(x, f.type) for x, f in zip((n_words, n_hit, bits, names), FOUND)], fields=list(FOUND))

    search.__annotations__ = {"column": pa.Array, "found": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, FOUND_DDL).asNondeterministic()(text, found)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05,
                            text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            into: str = "contamination", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents with a struct column ``into``: ``n_words``, ``n_hit`` (words inside
    an occurrence), ``items`` (sorted ids of the items found) and ``contaminated``
    (at least one word and ``min_share`` of all words are hit).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z read as
    a-z.  Null texts have no words.  An item without id marks words but is not named;
    repeated items count once.  An empty benchmark finds nothing, repeated documents
    are judged alike, and a column already named ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    out = docs.withColumn(into, F.lit(None).cast(FOUND_DDL))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        tables = spark.sparkContext.broadcast(compile_patterns(part.collect(), window))
        out = out.withColumn(into, _search(F.col(text), F.col(into), tables))
        if block < blocks - 1:
            out = stored(out, "searched")  # so that a task holds one block's tables at a time
    c = F.col(into)
    return out.withColumn(into, c.dropFields("hit").withField(
        "contaminated", (c.n_hit > 0) & (F.try_divide(c.n_hit, c.n_words) >= min_share)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Only the documents that are not contaminated, with their own columns."""
    mark = "_contamination"
    while mark in docs.columns:
        mark += "_"
    found = find_benchmark_passages(docs, benchmark, into=mark, **options)
    return found.where(~F.col(mark).contaminated).drop(mark)
