"""Score texts with a classifier that needs no labelled examples.

Several rough heuristics vote on each text: against it, for it, or not at all.  They
overlap and none is reliable.  Expectation-maximisation estimates from all votes of
the corpus how often each heuristic gives each vote on good and on bad texts, and with
that how likely a text with given votes is good.  These posteriors are the labels for
a linear model over hashed words, word beginnings and text statistics, which then
scores every text, also by the words that no heuristic knows.  Judgements of reviewers
on a part of the texts, where there are any, are one more voter.

Votes are counted by their combination, of which there are few whatever the size of
the corpus, so every text counts in the estimate.  The linear model is fitted on at
most ``sample`` texts, drawn by hash from the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored
from ordermart.llm.text_arrays import (
    ALPHANUMERIC,
    NON_SPACE,
    Texts,
    mix,
    per_text_sum,
    span_hashes,
    text_chunks,
    words,
)

BUCKETS = 1 << 17
BATCH = 1000
AGAINST, SILENT, FOR = 0, 1, 2
MOST_WRONG = 0.005  # share of good texts that a heuristic votes against at most
REVIEWERS_MOST_WRONG = 0.0005  # the same for reviewers, who also know abuse that no list has

# Share of a text, per word or per letter, from which a heuristic votes against it,
# and up to which it votes for it.
SHAPE_LIMITS = {
    "symbols": (0.3, 0.05),      # characters of #*$%&|<>
    "capitals": (0.5, 0.2),      # of the ASCII letters
    "exclamations": (0.3, 0.05),
    "repeats": (0.2, 0.02),      # words equal to the one before
    "bare_marks": (0.2, 0.05),   # words without letter or digit
    "monotony": (0.5, 0.45),     # root of the number of words, per distinct word
}

# Abuse by kind; any word of a list is a vote against the text.
ABUSE = {
    "persons": "idiot idiots moron morons loser losers clown clowns imbecile imbeciles cretin",
    "contempt": "stupid pathetic worthless disgusting dumb brainless despicable",
    "filth": "scum trash filth vermin scumbag scumbags",
}


def _text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    w = words(texts, NON_SPACE, lower=True)
    n = np.maximum(w.counts, 1)

    def share(byte_set: bytes, of: np.ndarray) -> np.ndarray:
        chosen = np.zeros(256, bool)
        chosen[list(byte_set)] = True
        return per_text_sum(chosen[texts.data], texts.offsets) / of

    letters = bytes([*range(65, 91), *range(97, 123)])
    same = np.zeros(len(w.hashes), np.int64)
    same[1:] = w.hashes[1:] == w.hashes[:-1]
    same[w.first[:-1][w.counts > 0]] = 0
    marks = np.concatenate([[0], np.cumsum(ALPHANUMERIC[texts.data])])
    one_each = np.unique(w.hashes ^ mix(w.text_of.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    distinct = np.bincount(w.text_of[one_each], minlength=len(texts))
    return {"monotony": np.sqrt(w.counts) / (distinct + 3), "symbols": share(b"#*$%&|<>", n), "capitals": share(letters[:26], np.maximum(share(letters, 1), 1)),
            "exclamations": share(b"!", n), "repeats": per_text_sum(same, w.first) / n,
            "bare_marks": per_text_sum(marks[w.ends] == marks[w.starts], w.first) / n}


def shape_votes(texts: Texts) -> np.ndarray:
    """A row for each text with the votes on its outward form."""
    found = _text_statistics(texts)
    return np.stack([np.where(found[k] > high, AGAINST, np.where(found[k] <= low, FOR, SILENT))
                     for k, (high, low) in SHAPE_LIMITS.items()], axis=1)


def _word_ids(text: str) -> np.ndarray:
    return words(next(text_chunks(pa.array([text]))), ALPHANUMERIC, lower=True).hashes


def abuse_votes(texts: Texts) -> np.ndarray:
    """A row for each text with the votes of the lists of abusive words."""
    w = words(texts, ALPHANUMERIC, lower=True)
    return np.stack([np.where(per_text_sum(np.isin(w.hashes, _word_ids(listed)), w.first) > 0, AGAINST, SILENT)
                     for listed in ABUSE.values()], axis=1)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of each text, and where each text's begin: its
    words, their first four and six bytes, and the steps that each statistic reaches."""
    w = words(texts, ALPHANUMERIC, lower=True)
    text, ids = [w.text_of], [w.hashes]
    for size in (4, 6):
        longer = w.ends - w.starts > size
        text.append(w.text_of[longer])
        ids.append(mix(span_hashes(texts.data, w.starts[longer], w.starts[longer] + size, lower=True)))
    for number, value in enumerate(_text_statistics(texts).values()):
        for step in range(1, 11):  # one feature for each step reached, so that they add up
            reached = np.flatnonzero(value * 20 >= step)
            text.append(reached)
            ids.append(np.full(len(reached), mix(np.array([number * 100 + step], np.uint64))[0]))
    keys = np.unique(np.concatenate(text) * BUCKETS + (np.concatenate(ids) & np.uint64(BUCKETS - 1)).astype(np.int64))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


# --- the label model ------------------------------------------------------------

def label_posteriors(votes: np.ndarray, counts: np.ndarray, judged: np.ndarray, rounds: int = 100) -> np.ndarray:
    """For each combination of votes how likely its texts are good.

    ``judged`` has the reviewers' verdict on it or ``SILENT``, and counts as one more
    voter.  The estimate starts from the assumption that one vote against a text is right."""
    voters = [*((votes[:, i], MOST_WRONG) for i in range(votes.shape[1])), (judged, REVIEWERS_MOST_WRONG)]
    good = np.where((votes == AGAINST).any(1) | (judged == AGAINST), 0.001, 0.999)
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for side, weight in enumerate((counts * (1 - good), counts * good)):
            score[side] = np.log(weight.sum() + 1)
            for labeller, most_wrong in voters:
                given = np.bincount(labeller, weight, 3) + 0.1
                if labeller is judged:  # that nobody judged a text says nothing about it
                    given /= given[AGAINST] + given[FOR]
                    given[SILENT] = 1
                else:
                    given /= given.sum()
                if side:  # else a group of bad texts that one heuristic finds would pass for good
                    given[AGAINST] = min(given[AGAINST], most_wrong)
                score[side] += np.log(given)[labeller]
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


# --- the linear model -----------------------------------------------------------

@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.weights[ids], dtype=float)])
        return 1 / (1 + np.exp(-np.clip(sums[first[1:]] - sums[first[:-1]] + self.bias, -50, 50)))


def fit(ids: np.ndarray, first: np.ndarray, target: np.ndarray, steps: int = 300, penalty: float = 1e-2,
        least_texts: int = 5) -> Scorer:
    """Logistic regression on soft labels in small batches; both classes weigh the same, and features
    of fewer than ``least_texts`` texts are left out."""
    rows = np.repeat(np.arange(len(target)), np.diff(first))
    used = np.bincount(ids, minlength=BUCKETS) >= least_texts
    rows, ids = rows[used[ids]], ids[used[ids]]
    first = np.searchsorted(rows, np.arange(len(target) + 1))
    balance = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    balance *= len(target) / balance.sum()
    order = np.random.default_rng(0).permutation(len(target))
    weights, bias = np.zeros(BUCKETS), 0.0
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        batch = np.take(order, np.arange(step * BATCH, (step + 1) * BATCH), mode="wrap")[:len(target)]
        sizes = first[batch + 1] - first[batch]
        at = np.repeat(first[batch] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        own, chosen = np.repeat(np.arange(len(batch)), sizes), ids[at]
        margin = np.bincount(own, weights[chosen], len(batch)) + bias
        error = balance[batch] * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target[batch]) / len(batch)
        slope = np.append(np.bincount(chosen, error[own], BUCKETS) + penalty * weights / 10, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Scorer(weights.astype(np.float32), float(bias))


def _per_text(function, result: str):
    """A column function that applies ``function`` to runs of texts."""
    def apply(column: pa.Array) -> pa.Array:
        parts = [function(texts) for texts in text_chunks(column)]
        return pa.concat_arrays(parts) if parts else function(Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))

    apply.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, result).asNondeterministic()


def _vote_combination(votes) -> Column:
    """The votes of each text as the digits of a number to base three."""
    def combine(texts: Texts) -> pa.Array:
        found = votes(texts)
        return pa.array(found @ 3 ** np.arange(found.shape[1]))

    return _per_text(combine, "long")


def _listed(texts: Texts) -> pa.Array:
    ids, first = features(texts)
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))


def train(texts: DataFrame, voted: DataFrame, labellers: int, sample: int = 10_000) -> Scorer:
    """Fit a scorer of how likely a text is good.

    ``texts`` has ``doc_id`` and ``text``, ``voted`` has ``doc_id``, ``votes`` (one
    combination of ``labellers`` votes) and ``judged``, a reviewer's verdict or ``SILENT``."""
    counts = voted.groupBy("votes", "judged").count().collect()  # few combinations, whatever the corpus
    if not counts:
        return Scorer(np.zeros(BUCKETS, np.float32), 0.0)
    codes, verdicts, n = np.array(sorted((r["votes"], r["judged"], r["count"]) for r in counts)).T
    good = label_posteriors(codes[:, None] // 3 ** np.arange(labellers) % 3, n, verdicts)

    drawn = voted.orderBy(F.xxhash64("doc_id")).limit(sample)  # so few rows that every task can have them
    rows = texts.join(F.broadcast(drawn), "doc_id").select(
        "votes", "judged", _per_text(_listed, "array<int>")("text").alias("ids")).toArrow()
    ids = rows["ids"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
    row = np.searchsorted(codes * 3 + verdicts, rows["votes"].to_numpy() * 3 + rows["judged"].to_numpy())
    return fit(ids.flatten().to_numpy().astype(np.int64), first, good[row])


def _scores(scorers: Broadcast) -> Column:
    names = list(scorers.value)

    def score(texts: Texts) -> pa.Array:
        ids, first = features(texts)
        return pa.StructArray.from_arrays([pa.array(scorers.value[n].score(ids, first)) for n in names], names)

    return _per_text(score, ", ".join(f"{n} double" for n in names))


TARGETS = {"form": (shape_votes, len(SHAPE_LIMITS)), "civility": (abuse_votes, len(ABUSE))}


def score_documents(docs: DataFrame, judged: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
                    into: str = "scores", sample: int = 10_000, least: float = 0.5) -> DataFrame:
    """The documents with a struct column ``into``: ``form`` and ``civility``, how likely
    the text is well formed and free of abuse, and ``kept`` if both reach ``least``.

    ``judged`` has reviewers' verdicts on some documents: ``doc_id`` and the columns
    ``form`` and ``civility``, 1 for good and 0 for bad.  A null text counts as empty,
    repeated rows get equal scores, an empty table gives an empty one, and a column
    already named ``into`` is replaced.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    voted = texts.select("doc_id", *[_vote_combination(votes)("text").alias(f"{name}_votes")
                                     for name, (votes, _) in TARGETS.items()])
    if judged is None:
        voted = voted.select("*", *[F.lit(None).cast("int").alias(name) for name in TARGETS])
    else:
        voted = voted.join(judged.select("doc_id", *TARGETS), "doc_id", "left")
    voted = stored(voted, "votes")
    scorers = {}
    for name, (_, labellers) in TARGETS.items():
        verdict = F.when(F.col(name) == 0, AGAINST).when(F.col(name) == 1, FOR).otherwise(SILENT)
        scorers[name] = train(texts, voted.select("doc_id", F.col(f"{name}_votes").alias("votes"),
                                                  verdict.alias("judged")), labellers, sample)
    s = F.col(into)
    return (docs.withColumn(into, _scores(docs.sparkSession.sparkContext.broadcast(scorers))(F.col(text)))
            .withColumn(into, s.withField("kept", (s.form >= least) & (s.civility >= least))))
