"""Quality rules: drop texts that mostly repeat themselves.

A suffix array over the words of a text lists its suffixes in order.  Neighbours
share the longest common prefixes, and the intervals of equal prefix length are
the text's maximal repeated passages.  The union of their spans tells which
fraction of the text is repetition, the largest of them how long one repeat is;
a text that exceeds either limit is rejected, and so is one that fails the plain
rules on length and on repeated three-word windows.

The array is built for all texts of a batch at once by prefix doubling.  Only
positions whose prefix is still shared take part in the next doubling, so
ordinary prose is finished after two or three of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text_arrays import (
    NON_SPACE,
    NOT_NEWLINE,
    Texts,
    covered,
    mix,
    per_text_sum,
    text_chunks,
    words,
)

SYMBOLS = "#*$%&|<>"

REPORT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("n_covered_words", pa.int64()), ("longest_repeat", pa.int64())])
REPORT_DDL = ", ".join(f"{f.name} long" for f in REPORT)


def longest_repeats(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word position, the length in words of the longest passage that
    starts there and starts again elsewhere in the same text."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.int64)
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    # words of different texts never compare as equal
    keys = mix(ids ^ mix(np.repeat(np.arange(1, len(counts) + 1), counts).astype(np.uint64)))
    active = np.argsort(keys)
    new = np.concatenate([[True], np.diff(keys[active]) != 0])
    rank = np.empty(n, np.int32)
    rank[active] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels = [rank.copy()]
    size = np.bincount(rank, minlength=n)
    active = active[size[rank[active]] > 1]
    length = 1
    while len(active):
        ahead = active + length
        inside = ahead < end[active]
        key = rank[active].astype(np.int64) * (n + 1)
        key[inside] += rank[ahead[inside]] + 1
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        group = key // (n + 1)
        at = np.arange(len(key))
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        fresh = group + at[new_key][np.cumsum(new_key) - 1] - at[new_group][np.cumsum(new_group) - 1]
        rank[active] = fresh
        active = active[np.bincount(fresh, minlength=n)[fresh] > 1]
        levels.append(rank.copy())
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)

    # common prefix of neighbours in the array, from the longest doubling down
    left, right = suffixes[:-1], suffixes[1:]
    pairs = np.flatnonzero(levels[0][left] == levels[0][right])
    a, b = left[pairs], right[pairs]
    stop = end[a]
    shared = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + shared, b + shared
        same = np.flatnonzero(np.maximum(i, j) < stop)
        same = same[levels[k][i[same]] == levels[k][j[same]]]
        shared[same] += 1 << k
    out = np.zeros(n, np.int64)
    np.maximum.at(out, a, shared)
    np.maximum.at(out, b, shared)
    return out


def _repeated_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that are equal to an earlier line."""
    lines = words(texts, NOT_NEWLINE)
    with_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(word_starts, lines.starts)
    text_of, ids = lines.text_of[with_word], lines.hashes[with_word]
    order = np.lexsort((ids, text_of))
    text_of, ids = text_of[order], ids[order]
    again = (text_of[1:] == text_of[:-1]) & (ids[1:] == ids[:-1])
    return np.bincount(text_of[1:][again], minlength=len(texts))


def _report(texts: Texts, min_repeat: int) -> list[np.ndarray]:
    w = words(texts, NON_SPACE)
    n = len(w.hashes)
    repeat = longest_repeats(w.hashes, w.first)
    triples = np.flatnonzero(repeat >= 3)
    long = repeat >= min_repeat
    # an occurrence that its left neighbour extends is not maximal
    long[1:] &= ~((repeat[:-1] == repeat[1:] + 1) & (repeat[:-1] >= min_repeat))
    long = np.flatnonzero(long)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, w.text_of, repeat)
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    in_words = characters[w.ends] - characters[w.starts]
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    return [w.counts, per_text_sum(in_words, w.first),
            per_text_sum(symbol[texts.data], texts.offsets),
            _repeated_lines(texts, w.starts),
            per_text_sum(covered(n, triples, triples + 3), w.first),
            per_text_sum(covered(n, long, long + repeat[long]), w.first), longest]


def repetition_report(text: Column, min_repeat: int = 8) -> Column:
    """A struct of counts for each text; repeats of fewer than ``min_repeat``
    words do not count towards ``n_covered_words``."""
    @F.arrow_udf(REPORT_DDL)
    def report(column: pa.Array) -> pa.Array:
        parts = [_report(texts, min_repeat) for texts in text_chunks(column)]
        if not parts:
            return pa.array([], REPORT)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], fields=list(REPORT))

    return report.asNondeterministic()(text)  # so that the optimizer never runs it twice


def score_documents(docs: DataFrame, text: str = "text", into: str = "repetition",
                    min_words: int = 50, max_triple_share: float = 0.5, min_repeat: int = 8,
                    max_covered_share: float = 0.4, max_repeat_words: int = 200) -> DataFrame:
    """The documents with a struct column ``into``: the counts, ``base_failed`` and ``kept``.

    A text fails the plain rules with fewer than ``min_words`` words or when more
    than ``max_triple_share`` of its words lie in a three-word window that occurs
    again in it.  It is kept if it passes them, repeated passages of at least
    ``min_repeat`` words cover at most ``max_covered_share`` of it, and none has
    more than ``max_repeat_words`` words.

    A null text counts as empty and is not kept.  Repeated rows are judged alike,
    an empty table gives an empty one, and a column already named ``into`` is replaced.
    """
    r = F.col(into)
    def share(words: Column) -> Column:
        return F.coalesce(F.try_divide(words, r.n_words), F.lit(0.0))

    base_failed = (r.n_words < min_words) | (share(r.n_repeat_words) > max_triple_share)
    repeats = (share(r.n_covered_words) <= max_covered_share) & (r.longest_repeat <= max_repeat_words)
    return (docs.withColumn(into, repetition_report(F.col(text), min_repeat))
            .withColumn(into, r.withField("base_failed", base_failed)
                        .withField("kept", ~base_failed & repeats)))


def drop_repetitive(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """Only the documents that ``score_documents`` keeps, with their own columns."""
    mark = "_repetition"
    while mark in docs.columns:
        mark += "_"
    return score_documents(docs, text, mark, **limits).where(F.col(mark).kept).drop(mark)
