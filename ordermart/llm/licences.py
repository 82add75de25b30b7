"""Label documents by the licence texts and notices that they contain.

Each licence is known by a short template: words that its notice has in this order.
The rarest of these words in the corpus find the candidates, so a document without
any of them is left at once.  In a candidate, every template word votes for the place
where its template would begin: its own position less the word's position in the
template.  Words that agree on a place are the same passage.  A place counts when the
template's key phrase stands there word for word and enough of its weight is found.

The weights are inverse document frequencies over the whole corpus.  The index of the
templates is as small as the templates, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``words`` of a notice, the ``phrase`` in it that must stand word for word, and
    the share of the weight that must be found."""
    label: str
    words: str
    phrase: str
    share: float = 1.0


PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0", 0.6),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms", 0.6),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc", 0.6),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa", 0.6),
    Template("gpl-3.0", "gnu general public license version 3", "general public license version 3", 0.6),
    Template("mit", "released under the mit license", "mit license", 0.5),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted", 0.6),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license", 0.5),
)


def lower_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_weights(texts: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word, over all texts."""
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    known = F.array(*map(F.lit, vocabulary))
    found = texts.select(F.explode(F.array_append(F.array_intersect(lower_words(F.col("text")), known), "")).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # one row for each template word
    total = counts.get("", 0)  # each text has added one empty word
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 0.01 for w in vocabulary}


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words`` and ``places``, an array of
    ``template`` (its number), ``at`` (the number of the template's first word in the
    document, from 0; before 0 if the document starts inside it) and ``share`` of the
    template's weight that stands there.

    A null text has no words.  Repeated rows are judged alike, an empty table gives an
    empty one, and no other column is read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    weight = word_weights(texts, templates)
    rare, postings = set(), []
    for number, template in enumerate(templates):
        words, phrase = template.words.split(), template.phrase.split()
        start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        rare.add(max(phrase, key=lambda w: (weight[w], w)))
        total = sum(weight[w] for w in words)
        postings += [(w, number, i, weight[w] / total, start <= i < start + len(phrase)) for i, w in enumerate(words)]
    index = spark.createDataFrame(postings, "word string, template int, position int, weight double, required boolean")
    required = index.where("required").groupBy("template").agg(F.count(F.lit(1)).alias("needed"))

    rare_words, all_words = (F.array(*map(F.lit, sorted(x))) for x in (rare, weight))
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("i")))
    hits = F.when(F.arrays_overlap("words", rare_words),
                  F.filter(numbered, lambda x: F.array_contains(all_words, x["word"])))
    read = stored(texts.withColumn("words", lower_words(F.col("text"))).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.size("words").cast("long").alias("n_words"),
        hits.alias("hits")), "licence-words")

    votes = (read.where("hits IS NOT NULL").select("row_key", F.inline("hits"))
             .join(F.broadcast(index), "word")
             .groupBy("row_key", "template", (F.col("i") - F.col("position")).alias("at"), "position")
             .agg(F.first("weight").alias("weight"), F.first("required").alias("required")))
    share = F.least(F.lit(1.0), F.round(F.sum("weight"), 6))
    least = F.element_at(F.array(*[F.lit(t.share) for t in templates]), F.col("template") + 1)
    places = (votes.groupBy("row_key", "template", "at")
              .agg(share.alias("share"), F.count_if("required").alias("n"))
              .join(F.broadcast(required), "template").where((F.col("n") == F.col("needed")) & (F.col("share") >= least))
              .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("template", "at", "share"))).alias("places")))
    return (read.drop("hits").join(places, "row_key", "left")
            .select("doc_id", "n_words", F.coalesce("places", F.array().cast(
                "array<struct<template:int,at:int,share:double>>")).alias("places")))


def labels(places: Column, templates: tuple[Template, ...] = PHRASES + NOTICES) -> Column:
    """The distinct labels of ``places``, sorted and joined by commas."""
    names = F.array(*[F.lit(t.label) for t in templates])
    return F.array_join(F.array_sort(F.array_distinct(F.transform(
        places, lambda p: F.element_at(names, p["template"] + 1)))), ",")
