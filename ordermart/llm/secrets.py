"""Find credentials in a corpus with many patterns, without trying each on each text.

Most patterns can only match where certain three-character strings occur.  They are
derived from the pattern as a Boolean query: all trigrams of a word, of any one word
among alternatives.  The query is evaluated on each text while it is scanned, without an
index, and only the documents it leaves are searched with the pattern itself.  A pattern without any necessary trigram
is tried on every text.

Everything runs as built-in column expressions inside the scan; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:long,rule:int,end:long,kind:string>>"
MOST_STRINGS = 64  # alternatives followed at once; beyond that a part counts as unknown


@dataclass(frozen=True)
class Rule:
    """``kind`` of secret, its pattern, and the fewest characters of the match or,
    with ``value``, of that group.  Patterns are valid for both Python and Java."""
    kind: str
    pattern: str
    shortest: int = 1
    value: int = 0


RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
)


# --- trigram queries ------------------------------------------------------------

def _strings(item) -> set[str] | None:
    """All strings that a part of a pattern can match, or None if they are too many."""
    kind, value = item
    if kind is kinds.LITERAL:
        return {chr(value)}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is kinds.SUBPATTERN:
        return _joined([_strings(x) for x in value[-1]])
    if kind is kinds.BRANCH:
        found = [_joined([_strings(x) for x in branch]) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
        found = _joined([_strings(x) for x in value[2]])
        return None if found is None else found | {""}
    return None


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    found = {""}
    for part in parts:
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that a match contains: of each list, all of at least one set.

    Letters are lower-case, so the query also holds for patterns that ignore case.
    An empty result means that no trigram is necessary."""
    query, run = [], {""}
    for item in [*parser.parse(pattern), None]:
        strings = _strings(item) if item else None
        joined = _joined([run, strings])
        if joined is not None:
            run = joined
            continue
        sets = [frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in run]
        if all(sets):
            # a set that holds another one adds nothing
            query.append(sorted({s for s in sets if not any(t < s for t in sets)}, key=sorted))
        run = strings or {""}
    return query


def may_match(lower_text: Column, pattern: str) -> Column:
    """Whether the text has the trigrams that a match of the pattern needs."""
    def all_of(grams: frozenset[str]) -> Column:
        return reduce(and_, [F.contains(lower_text, F.lit(g)) for g in sorted(grams)])

    return reduce(and_, [reduce(or_, map(all_of, either)) for either in trigram_query(pattern)], F.lit(True))


# --- positions of matches -------------------------------------------------------

def match_spans(text: Column, rule: Rule, number: int) -> Column:
    """Leftmost matches that don't overlap, as code points with an exclusive end."""
    # each match begins where the last one ended, so the lengths of the pieces tell all positions
    pieces = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    gaps, wholes, values = (F.regexp_extract_all(text, pieces, F.lit(group)) for group in (1, 2, 2 + rule.value))
    sizes = F.zip_with(F.zip_with(gaps, wholes, lambda gap, whole: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(whole).cast("long").alias("whole"))),
        values, lambda piece, value: piece.withField("value", F.length(value)))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), (start + piece["whole"]).alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct((start + piece["whole"]).alias("at"), F.when(
            piece["value"] >= rule.shortest, F.concat(done["spans"], F.array(span).cast(SPANS))
        ).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(sizes, nothing, add, lambda done: done["spans"])


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with an array column ``into`` of spans: ``start``, ``rule`` (its
    number), ``end`` and ``kind``, in this order of importance.

    Spans of different rules may overlap.  A null text is an empty one and has none,
    repeated rows are searched alike, an empty table gives an empty one, and a column
    already named ``into`` is replaced.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(SPANS)
    found = []
    for number, rule in enumerate(rules):
        candidate = may_match(F.lower(column), rule.pattern)
        if not trigram_query(rule.pattern):
            candidate = column.rlike(rule.pattern)  # the full scan
        found.append(F.when(candidate, match_spans(column, rule, number)).otherwise(none))
    return docs.withColumn(into, F.array_sort(F.concat(*found)))


def span_list(spans: Column, kinds_wanted: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    if kinds_wanted:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds_wanted))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
