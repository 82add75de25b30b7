"""Pack documents into as few training sequences of a fixed length as possible.

Only the lengths matter, so the problem has at most as many kinds of items as a
sequence has tokens, however large the corpus is.  Its histogram is solved on the
driver as a configuration linear program: a configuration is a set of lengths that
fit one sequence, and the program looks for how often to use each so that all items
are covered.  Multiplicative weights price each length by how far it lags behind, a
knapsack recurrence finds the configuration worth most at these prices, and whole
multiples of the configurations are kept.  What rounding leaves is packed best fit,
longest first.

The plan is a short table.  Tasks number the pieces of each length and read their
sequence and offset from it, so no piece ever passes through the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored
from ordermart.llm.text_arrays import text_chunks
from ordermart.llm.token_ids import encoder, with_end_id

PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("ids", pa.binary())])
PIECE_DDL = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>"


# --- the plan for a histogram of lengths ----------------------------------------

def best_configuration(prices: np.ndarray) -> list[int]:
    """The lengths, repeats allowed, that fit in ``len(prices) - 1`` and are worth most."""
    capacity = len(prices) - 1
    value = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = prices[1:room + 1] + value[room - 1::-1]
        length = int(worth.argmax()) + 1
        if worth[length - 1] > value[room - 1]:
            value[room], last[room] = worth[length - 1], length
        else:
            value[room] = value[room - 1]
    found, room = [], capacity
    while room > 0:
        if last[room]:
            found.append(int(last[room]))
            room -= int(last[room])
        else:
            room -= 1
    return found


def solve_configurations(demand: np.ndarray, rounds: int) -> dict[tuple[int, ...], float]:
    """How often to use which configuration, as fractions: the linear program."""
    capacity = len(demand) - 1
    wanted = demand > 0
    sequences = (np.arange(capacity + 1) * demand).sum() / capacity
    step = sequences / rounds
    covered = np.zeros(capacity + 1)
    used: Counter = Counter()
    for _ in range(rounds):
        behind = np.where(wanted, covered / np.maximum(demand, 1), 0)
        # a length that has all it needs is worth nothing more
        weight = np.where(wanted & (behind < 1), np.exp(-8 * behind), 0)
        if not weight.any():
            break
        configuration = best_configuration(np.arange(capacity + 1) * (weight + 1e-9 * wanted))
        used[tuple(sorted(configuration, reverse=True))] += step
        np.add.at(covered, configuration, step)
    return dict(used)


def best_fit(demand: np.ndarray) -> dict[tuple[int, ...], int]:
    """Best fit, longest first, with sequences of equal content counted together."""
    capacity = len(demand) - 1
    free: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    for length in np.flatnonzero(demand)[::-1].tolist():
        left, room = int(demand[length]), length
        while left and room <= capacity:
            if not free[room]:
                room += 1
                continue
            content, count = free[room].popitem()
            take = min(left, count)
            if count > take:
                free[room][content] = count - take
            target = free[room - length]
            target[(*content, length)] = target.get((*content, length), 0) + take
            left, room = left - take, max(length, room - length) if room - length >= length else room
        if left:
            each = capacity // length
            for size, count in ((each, left // each), (left % each, 1)):
                if size and count:
                    target = free[capacity - size * length]
                    target[(length,) * size] = target.get((length,) * size, 0) + count
    out: Counter = Counter()
    for group in free:
        out.update(group)
    return dict(out)


def plan(demand: np.ndarray, rounds: int = 400) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences have each, for ``demand[length]`` items."""
    left = demand.astype(np.int64).copy()
    chosen: Counter = Counter()
    for configuration, times in sorted(solve_configurations(left, rounds).items(), key=lambda x: -x[1]):
        lengths, counts = np.unique(configuration, return_counts=True)
        whole = min(int(times), int((left[lengths] // counts).min())) if configuration else 0
        if whole:
            left[lengths] -= whole * counts
            chosen[configuration] += whole
    chosen.update(best_fit(left))
    return sorted(chosen.items(), reverse=True)


@dataclass
class Slots:
    """The plan by length and number: where each run of equal pieces goes."""
    key: np.ndarray       # length and the number of the run's first piece
    first: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i = np.searchsorted(self.key, (length << 44) | number, "right") - 1
        at = number - self.first[i]
        return (self.sequence[i] + at // self.per_sequence[i],
                self.offset[i] + at % self.per_sequence[i] * length)


def slots(chosen: list[tuple[tuple[int, ...], int]]) -> Slots:
    rows, seen, sequence = [], Counter(), 0
    for configuration, times in chosen:
        offset = 0
        for length, count in sorted(Counter(configuration).items(), reverse=True):
            rows.append(((length << 44) | seen[length], seen[length], count, sequence, offset))
            seen[length] += times * count
            offset += length * count
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Slots(*table.T)


# --- documents ------------------------------------------------------------------

def token_pieces(text: Column, tokenizer_file: str, capacity: int, end_id: int = 0,
                 keep_ids: bool = False) -> Column:
    """The pieces of each text: one, or for more than ``capacity`` ids a shorter first
    piece, if there is a rest, and full ones."""
    def cut(column: pa.Array) -> pa.Array:
        rows, counts = [], []
        for texts in text_chunks(column):
            ids, ends = with_end_id(*encoder(tokenizer_file).encode(texts), end_id)
            raw, begin = memoryview(ids.astype("<u4").tobytes()), 0
            for end in ends.tolist():
                at, piece = begin, 0
                while at < end:
                    size = (end - at) % capacity or capacity
                    content = raw[4 * at:4 * (at + size)]
                    rows.append((piece, at - begin, size, zlib.crc32(content),
                                 bytes(content) if keep_ids else None))
                    at, piece = at + size, piece + 1
                counts.append(piece)
                begin = end
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        columns = list(zip(*rows)) or [()] * len(PIECE)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, PIECE)], fields=list(PIECE)))

    cut.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, PIECE_DDL).asNondeterministic()(text)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, doc_id: str = "doc_id",
                   text: str = "text", end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """One row for each piece of a document: ``doc_id``, ``piece``, ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in that sequence; with ``keep_ids`` also ``ids``, its token ids as
    little-endian unsigned 32-bit integers.

    Every document ends with ``end_id``; a null text counts as empty and gives one
    piece of length 1.  Repeated rows are packed as often as they occur, rows with a
    null id like any other, no other column is read, and an empty table gives none.
    """
    pieces = stored(docs.select(F.col(doc_id).alias("doc_id"), F.inline(
        token_pieces(F.col(text), tokenizer_file, capacity, end_id, keep_ids))), "pieces")
    if not keep_ids:
        pieces = pieces.drop("ids")
    histogram = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    demand = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        demand[row["length"]] = row["count"]
    table = slots(plan(demand))

    # Number the pieces of each length.  A common length is dealt over buckets, as
    # many as there are pieces in one, so neither step holds more than a root of all.
    buckets = int(np.ceil(np.sqrt(max(1, demand.sum()))))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_begin"))
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (dealt.withColumn("_number", F.row_number().over(inside) - 1)
                .join(begins, ["length", "_bucket"])
                .withColumn("_number", F.col("_number") + F.col("_begin")))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = table.place(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (numbered.withColumn("_place", place.asNondeterministic()("length", "_number"))
            .select(*columns, "_place.*", *(["ids"] if keep_ids else [])))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with their ids: ``sequence_id``
    and ``ids``.  A sequence has at most ``capacity`` pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))
