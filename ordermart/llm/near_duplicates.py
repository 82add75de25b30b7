"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Two similar sets share an element among their first ones in any common order, so
only these are compared between documents.  The order puts frequent n-grams last:
then passages that many documents quote bring together only documents that consist
of little else.

1. Documents with equal sets are one node from here on.
2. An n-gram among the first ones of several nodes makes them candidates.  The smallest
   n-gram hash of one of them, always the one with the smallest id, names the block.  Near
   copies mostly have it in common, so the dozens of n-grams that they share put them into
   a few blocks and not into one for each n-gram.  In a large corpus the n-grams take turns
   by hash: moving them takes most of the disk, and reading the texts again takes none.
3. Inside a block the sets are stored in a prefix tree, most common n-grams first.
   One walk over the tree compares all sets of the block: what a path has in common
   with each of them is counted once for all sets below it, and a subtree is left as
   soon as its path, or what remains of it, rules out the similarity for every set.
   A block of many documents is dealt over cells that compare two parts of it each.  A set
   is copied for each part of its block, so parts are as large as a task can hold; the task
   compares them in tiles.  Cells that would copy too much at once take turns: only the
   copies of one turn are on disk, however large the blocks and however many a set is in.
4. That is done twice.  First with the ``SKETCH`` smallest hashes of each set, which
   is little to move, and with a third of the similarity: a similar pair fails that
   about once in 8 * 10**8 if one set contains the other.  What is joined forms a cluster, each set is in one
   at most, and only these texts are fetched and compared in full.
5. Links join into connected components.

No pair is written out: a tile returns a tree of links, at most one for each member.

What is joined with texts grows with the corpus, so these joins always sort and merge: a table
that is just small enough to broadcast would fill the memory of every executor.  Before such a
join, ``marked`` leaves out the texts that it would drop, so that these are not moved.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.scratch import discard, stored
from ordermart.llm.text_arrays import Texts, mix, text_chunks, window_hashes, words
from ordermart.operators.marks import marked

SLOTS = 1 << 18        # of the frequency table, whatever the size of the corpus
CELL_SETS = 8192       # sets that one part of a large block has at most, about
CELL_ELEMENTS = 1 << 20
TILE_SETS = 512        # sets of a part that are compared at a time
TURN_ELEMENTS = 1 << 26  # that are moved at a time, about,
TURN_SHARE = 0.5         # or this share of all elements of the corpus if that is more
ROW_ELEMENTS = 4         # an n-gram in a row of its own takes as much as so many in a text
MATRIX_BYTES = 1 << 25
SKETCH = 64


# --- n-gram sets ----------------------------------------------------------------

def ngram_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word runs of each text, as hashes, and where each text's begin.

    A text with fewer words, but not none, has the whole of them as its only element."""
    w = words(texts, lower=True)
    counts = w.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(n)), n)
    at = w.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    grams = np.zeros(len(text), np.uint64)
    for length in range(1, size + 1):
        of = counts[text] == length if length < size else counts[text] >= size
        if of.any():
            grams[of] = mix(window_hashes(w.hashes, length)[at[of]] + np.uint64(length))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def set_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def set_sizes(text: Column, size: int) -> Column:
    """A struct of ``n_shingles``, ``set_id`` and ``sketch``, 32 bits of each of the smallest elements."""
    def measure(column: pa.Array) -> pa.Array:
        n, ids, sketches = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
        for texts in text_chunks(column):
            grams, first = ngram_sets(texts, size)
            n.append(np.diff(first))
            ids.append(set_ids(grams, first))
            low = grams.astype(np.uint32)
            sketches += [low[a:min(a + SKETCH, b)].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n)), pa.array(np.concatenate(ids).view(np.int64)), pa.array(sketches, pa.binary())],
            ["n_shingles", "set_id", "sketch"])

    measure.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, "n_shingles long, set_id long, sketch binary").asNondeterministic()(text)


def frequency_classes(texts: DataFrame, size: int) -> np.ndarray:
    """For each slot of n-gram hashes how far it exceeds the usual count, in powers of two.

    Every text counts.  The table has a fixed size; any table gives a common order,
    so collisions cost time at most, never a link.  Counts of rare n-grams spread by the
    root of their sum: what exceeds that is frequent, however large the corpus."""
    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                total += np.bincount(ngram_sets(chunk, size)[0] >> np.uint64(46), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])

    rows = texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SLOTS)
    total[rows["slot"].to_numpy(int)] = rows["n"].to_numpy(float)
    usual = np.median(total)
    return np.ceil(np.log2(np.maximum(total - usual, 1) / (4 * np.sqrt(usual) + 16)).clip(0)).astype(np.uint8)


def first_elements(text: Column, size: int, similarity: float, classes: Broadcast) -> Column:
    """A struct of ``set_id`` and ``elements``, the n-grams of which any set as similar as that must share one."""
    def choose(column: pa.Array) -> pa.Array:
        ids, chosen, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for texts in text_chunks(column):
            grams, first = ngram_sets(texts, size)
            ids.append(set_ids(grams, first))
            n = np.diff(first)
            text = np.repeat(np.arange(len(n)), n)
            rank = (classes.value[grams >> np.uint64(46)].astype(np.uint64) << np.uint64(58)) | (grams >> np.uint64(6))
            grams = grams[np.lexsort((rank, text))]
            take = np.where(n > 0, np.floor((1 - similarity) * n + 1e-6).astype(np.int64) + 1, 0)
            chosen.append(grams[np.arange(len(grams)) - first[:-1][text] < take[text]])
            counts.append(take)
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(ids).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(chosen).view(np.int64)))],
            ["set_id", "elements"])

    choose.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(choose, "set_id long, elements array<long>").asNondeterministic()(text)


# --- the prefix tree ------------------------------------------------------------

def linked(sets: list[np.ndarray], stored_sets: np.ndarray, probes: np.ndarray, similarity: float) -> np.ndarray:
    """Compare each of ``stored_sets`` with each of ``probes`` (both are numbers of
    ``sets``) and return for every set the smallest set that it is joined to."""
    label = np.arange(len(sets))
    size = np.array([len(s) for s in sets])
    # elements of one set only can't be in common; the others are numbered, most common first
    flat = np.concatenate(sets)
    _, element, count = np.unique(flat, return_inverse=True, return_counts=True)
    number = np.empty(len(count), np.int64)
    number[np.argsort(-count, kind="stable")] = np.arange(len(count))
    shared = int((count > 1).sum())
    owner = np.repeat(np.arange(len(sets)), size)
    element = number[element]
    keep = element < shared
    owner, element = owner[keep], element[keep]
    order = np.lexsort((element, owner))
    owner, element = owner[order], element[order]
    first = np.searchsorted(owner, np.arange(len(sets) + 1))
    paths = [element[first[i]:first[i + 1]] for i in range(len(sets))]

    # The tree: paths in lexicographic order and the depth at which each leaves the one before.
    leaves = sorted(stored_sets.tolist(), key=lambda i: paths[i].astype(">u4").tobytes())
    depth = np.zeros(len(leaves) + 1, np.int64)
    for k in range(1, len(leaves)):
        a, b = paths[leaves[k - 1]], paths[leaves[k]]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        depth[k] = differ[0] if len(differ) else n
    length = np.array([len(paths[i]) for i in leaves])

    width = max(1, MATRIX_BYTES // max(shared, 1))
    for some in np.array_split(probes, -(-len(probes) // width)):
        has = np.zeros((shared, len(some)), np.uint8)
        for column, i in enumerate(some):
            has[paths[i], column] = 1
        least, extra = similarity * size[some], size[some] * (1 / similarity - 1)
        branch = [(0, np.zeros(len(some), np.int64))]
        k = 0
        while k < len(leaves):
            path = paths[leaves[k]]
            while branch[-1][0] > depth[k]:
                branch.pop()
            at, common = branch[-1]
            if at < depth[k]:
                common = common + has[path[at:depth[k]]].sum(0, dtype=np.int64)
                at = int(depth[k])
                branch.append((at, common))
                # what is below this point: leaves up to the next one that branches off earlier
                below = k + 1 + int(np.argmax(np.append(depth[k + 1:-1], -1) < at))
                possible = (at - common <= extra + 1e-6) & (common + length[k:below].max() - at >= least - 1e-6)
                if not possible.any():
                    k = below
                    continue
            total = common + has[path[at:]].sum(0, dtype=np.int64)
            i = leaves[k]
            near = some[total / (size[some] + size[i] - total) >= similarity]
            groups = np.unique(label[np.append(near, i)])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
            k += 1
    return label


def _sets_of_texts(size: int):
    def read(column: pa.ChunkedArray) -> list[np.ndarray]:
        sets = []
        for texts in text_chunks(column):
            grams, first = ngram_sets(texts, size)
            sets += np.split(grams, first[1:-1])
        return sets
    return read


def _sketches(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint32) for x in column]


def _join_cell(read, similarity: float):
    def join(cell: pa.Table) -> pa.Table:
        ids, at = np.unique(cell["set_id"].to_numpy(), return_index=True)  # a repeated row gives its set twice
        cell = cell.take(pa.array(at))
        sets = read(cell["content"])
        part = cell["part"].to_numpy()
        i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
        tiles = [np.split(at, range(TILE_SETS, len(at), TILE_SETS)) for at in (np.flatnonzero(part == i), np.flatnonzero(part == j))]
        links = [np.zeros((0, 2), np.int64)]
        for a, one in enumerate(tiles[0]):
            for other in tiles[1][a if i == j else 0:]:
                if len(one) and len(other):
                    both = np.union1d(one, other)
                    label = linked([sets[k] for k in both], np.searchsorted(both, one), np.searchsorted(both, other), similarity)
                    links.append(np.stack([both, both[label]], 1)[label != np.arange(len(both))])
        a, b = np.unique(np.concatenate(links), axis=0).T
        return pa.table({"a": ids[a], "b": ids[b]})
    return join


# --- the corpus -----------------------------------------------------------------

def _turns(moved: float, n_elements: int) -> int:
    """In how many turns ``moved`` elements go if the corpus has ``n_elements``."""
    return max(1, math.ceil(moved / max(TURN_ELEMENTS, TURN_SHARE * n_elements)))


def _links(members: DataFrame, contents, read, similarity: float, n_elements: int) -> DataFrame:
    """Compare the sets of each block and return joined ones as ``a``, ``b``.

    ``members`` has ``set_id``, ``block``, ``n`` and what ``contents`` needs to add the ``content``
    of each set, from which ``read`` makes the elements.  The corpus has ``n_elements`` in all."""
    parts = stored(members.groupBy("block").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / CELL_SETS, F.sum("n") / CELL_ELEMENTS)).cast("int").alias("parts")), "parts")
    dealt = members.join(parts, "block")
    copied = dealt.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    turns = _turns(copied, n_elements)
    links = []
    for turn in range(turns):
        cells = stored(dealt.withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
                       .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                       .withColumn("i", F.least("part", "with")).withColumn("j", F.greatest("part", "with"))
                       .where(F.pmod(F.xxhash64("block", "i", "j"), F.lit(turns)) == turn)
                       .drop("n", "parts", "with"), "cells")
        links.append(stored(contents(cells).select("set_id", "content", "block", "i", "j", "part").groupBy("block", "i", "j")
                            .applyInArrow(_join_cell(read, similarity), "a long, b long"), "links"))
        discard(cells)
    discard(parts)
    return reduce(DataFrame.unionByName, links)


def similarity_components(docs: DataFrame, size: int = 5, similarity: float = 0.75, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id of all documents that links lead to, itself included.

    Words are split at blanks and A-Z reads as a-z.  Documents are linked if their sets
    of ``size``-word runs have at least that Jaccard ``similarity``.  Null and blank
    texts have an empty set and no link.  Repeated rows and equal texts are linked, an
    empty table gives an empty one, and no other column is read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    measured = stored(texts.withColumn("set", set_sizes(F.col("text"), size)).select(
        "doc_id", "set.n_shingles", "set.set_id", "set.sketch", F.xxhash64("doc_id", "text").alias("row_key")), "set-sizes")
    nodes = stored(measured.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min("row_key").alias("row_key"),
        F.first("n_shingles").alias("n"), F.first("sketch").alias("content")), "sets")
    sized = stored(measured.select("doc_id", "n_shingles", "set_id"), "documents")
    discard(measured)

    classes = spark.sparkContext.broadcast(frequency_classes(texts.select("text"), size))
    same = Window.partitionBy("element")
    elements = (texts.select(first_elements(F.col("text"), size, similarity, classes).alias("set"))
                .select("set.set_id", F.explode("set.elements").alias("element")))
    n_elements = sized.agg(F.sum("n_shingles")).first()[0] or 0
    turns = _turns(ROW_ELEMENTS * (1 - similarity) * n_elements, n_elements)
    shared = [stored(elements.where(F.pmod("element", F.lit(turns)) == turn)
                     .select("set_id", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"))
                     .where("low < high").select("set_id", "low").distinct(), "shared-elements") for turn in range(turns)]
    blocks = nodes.select(F.col("set_id").alias("low"), F.substring("content", 1, 4).alias("block"))
    members = stored(reduce(DataFrame.unionByName, shared).join(blocks, "low")
                     .select("set_id", "block", F.lit(SKETCH).alias("n")).distinct(), "blocks")
    discard(*shared)

    def with_sketches(cells: DataFrame) -> DataFrame:
        return nodes.select("set_id", "content").join(cells.hint("merge"), "set_id")

    def with_texts(cells: DataFrame) -> DataFrame:
        wanted = marked(texts.withColumn("row_key", F.xxhash64("doc_id", "text")), "row_key", cells).where("marked")
        return wanted.select("row_key", F.col("text").alias("content")).join(cells.hint("merge"), "row_key")

    clusters = connected_components(_links(members, with_sketches, _sketches, similarity / 3, n_elements))
    discard(members)
    chosen = stored(clusters.withColumnRenamed("node", "set_id").withColumnRenamed("component", "block")
                    .join(nodes.select("set_id", "row_key", "n"), "set_id"), "clusters")
    component = connected_components(_links(chosen, with_texts, _sets_of_texts(size), similarity, n_elements))
    labelled = nodes.join(component, nodes.set_id == component.node, "left").select(
        "set_id", "first_doc", F.coalesce("component", "set_id").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = stored(labelled.join(smallest, "component").select("set_id", "component_id"), "components")
    return (sized.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents with the smallest id of each group of similar ones, with their own columns.

    Rows with the same id are the same document and stay or go together; so are those
    without id, which stay if any of them is not linked to a document with one."""
    groups = similarity_components(docs, doc_id=doc_id, text=text, **options)
    groups = stored(groups.select("doc_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("first")), "groups")
    first = groups.where("first").select(F.col("doc_id").alias("_first")).distinct()
    known = marked(docs.withColumn("_key", F.xxhash64(doc_id)), "_key",
                   groups.where("NOT first").select(F.xxhash64("doc_id").alias("_key")))
    doubtful = known.where("marked").select(*docs.columns)
    return known.where("NOT marked").select(*docs.columns).unionByName(
        doubtful.join(first, doubtful[doc_id].eqNullSafe(first["_first"]), "left_semi"))
