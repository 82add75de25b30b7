"""Remove lines that a site repeats on many of its pages: menus, notices, footers.

For each site, the number of different pages with a line is divided by the number of
its different pages.  A line above the limit goes from every page of that site, and
stays on sites where it is rare.

A text that was copied many times, with small changes, would look like boilerplate.  So
pages are first judged by what is left of them without the frequent lines.  A page with
words of its own is a different page, however long its menus are.  A page without them is
a copy of others, and such copies count as one page.  Edited lines of a copy are not its
own: most edits leave the beginning or the end of a line as it is on the other copies.

Lines are compared by a 64-bit hash without outer blanks.  The lines found are few: on
average each page has them all at most, so a site has no more than its lines per page
divided by the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.scratch import discard, stored

END_WORDS = 4     # at the beginning and at the end of a line, by which an edited line is known
OWN_SHARE = 0.05  # of a page's words that make it different from others; a few edited lines are less
SHORT_PAGE = 20   # words below which a page is never taken for an edited copy
LINE, BEGINNING, END = range(3)


def _key(site: Column, piece: Column, kind: int) -> Column:
    """A hash of a line, or of one end of it, on a site; the last two bits tell the kind."""
    return F.xxhash64(site, piece).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(kind))


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _distinct_pages(pages: DataFrame, site: str, text: str) -> DataFrame:
    """``site``, ``page``, its number of ``words`` and its distinct ``lines``."""
    s = F.col(site)
    lines = F.filter(F.array_distinct(F.transform(F.split(text, "\n"), _trimmed)), lambda line: line != "")
    keys = F.transform(lines, lambda line: F.struct(
        _key(s, line, LINE).alias("line"),
        _key(s, F.substring_index(line, " ", END_WORDS), BEGINNING).alias("beginning"),
        _key(s, F.substring_index(line, " ", -END_WORDS), END).alias("end"),
        (F.length(line) - F.length(F.translate(line, " ", "")) + 1).alias("words")))
    every = pages.select(s.alias("site"), F.xxhash64(site, text).alias("page"), keys.alias("lines"))
    return (every.groupBy("page").agg(F.first("site").alias("site"), F.first("lines").alias("lines"))
            .withColumn("words", F.aggregate("lines", F.lit(0), lambda total, line: total + line["words"])))


def _with_line(total: Column, share: float, min_pages: int) -> Column:
    """How many pages must have a line: over ``share`` of them, and at least ``min_pages`` or,
    on a small site, three and more than half."""
    return F.greatest(F.floor(total * share) + 1, F.least(F.lit(min_pages), F.greatest(F.lit(3), F.floor(total / 2) + 1)))


def _copies(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """``page`` and ``group`` of the pages with hardly any words of their own.

    The group is named by the page's rarest frequent line or end of a line.  Copies that lack
    it take another, so a group has a few names at most, whatever its size."""
    keys = F.explode(F.array("line.line", "line.beginning", "line.end")).alias("key")
    known = (pages.select("page", F.posexplode("lines").alias("at", "line")).select("page", "at", "line.words", keys)
             .join(frequent.select("key", "pages"), "key").groupBy("page", "at")
             .agg(F.first("words").alias("words"), F.min(F.struct("pages", "key")).alias("rarest"))
             .groupBy("page").agg(F.sum("words").alias("known"), F.min("rarest").alias("rarest")))
    return (pages.select("site", "page", "words").join(known, "page")
            .where((F.col("words") >= SHORT_PAGE) & (F.col("words") - F.col("known") <= OWN_SHARE * F.col("words")))
            .select("site", "page", F.col("rarest.key").alias("group")))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text",
                      max_share: float = 0.05, min_pages: int = 10) -> DataFrame:
    """``site`` and ``lines``, the hashes of the lines to remove there.

    A line needs ``min_pages`` different pages as well, else every line of a small site
    would be common; on sites with fewer than twice as many pages, more than half of
    them (and three) are enough.  Blank lines are never boilerplate.
    """
    page = stored(_distinct_pages(pages, site, text), "pages")
    totals = stored(page.groupBy("site").agg(F.count(F.lit(1)).alias("total")), "page-totals")
    keys = F.explode(F.flatten(F.array("lines.line", "lines.beginning", "lines.end"))).alias("key")
    counted = page.select("site", keys).groupBy("key").agg(F.first("site").alias("site"), F.count(F.lit(1)).alias("pages"))
    # Copies are looked for well below the limit: when they count as one page, the shares of other lines rise.
    frequent = stored(counted.where("pages > 2").join(totals, counted["site"].eqNullSafe(totals["site"])).drop(totals["site"])
                      .where(F.col("pages") > F.col("total") * max_share / 4).select("key", "site", "pages"), "frequent-lines")
    copies = stored(_copies(page, frequent), "copies")

    surplus = (page.select("page", F.explode("lines.line").alias("key")).join(copies.select("page", "group"), "page")
               .groupBy("key").agg((F.count(F.lit(1)) - F.count_distinct("group")).alias("surplus")))
    fewer = copies.groupBy("site").agg((F.count(F.lit(1)) - F.count_distinct("group")).alias("fewer"))
    totals_left = (totals.join(fewer, totals["site"].eqNullSafe(fewer["site"]), "left").drop(fewer["site"])
                   .select("site", (F.col("total") - F.coalesce("fewer", F.lit(0))).alias("total")))
    lines = (frequent.where(F.col("key").bitwiseAND(F.lit(3)) == LINE).join(surplus, "key", "left")
             .select("site", "key", (F.col("pages") - F.coalesce("surplus", F.lit(0))).alias("pages")))
    found = stored(lines.join(totals_left, lines["site"].eqNullSafe(totals_left["site"])).drop(totals_left["site"])
                   .where(F.col("pages") >= _with_line(F.col("total"), max_share, min_pages))
                   .groupBy("site").agg(F.collect_list("key").alias("lines")), "boilerplate")
    discard(page, totals, frequent, copies)
    return found


def remove_boilerplate(pages: DataFrame, site: str = "source", text: str = "text",
                       removed: str = "lines_removed", **limits) -> DataFrame:
    """The pages with ``text`` cleaned and a column ``removed`` that counts the lines gone.

    Pages without site form a site of their own.  A null text stays null, repeated
    rows are treated alike, an empty table gives an empty one, and a column already
    named ``removed`` is replaced.
    """
    found = boilerplate_lines(pages, site, text, **limits)
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"))
    s, t = F.col("row")[site], F.col("row")[text]
    parts = F.split(t, "\n")
    stay = F.filter(parts, lambda line: ~F.array_contains("lines", _key(s, _trimmed(line), LINE)))
    cleaned = (rows.join(found, s.eqNullSafe(found["site"]), "left")
               .select("row", F.when(F.col("lines").isNotNull() & t.isNotNull(), stay).alias("stay")))
    changed = {text: F.coalesce(F.array_join("stay", "\n"), t),
               removed: F.coalesce(F.size(parts) - F.size("stay"), F.lit(0)).cast("long")}
    return cleaned.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in dict.fromkeys([*pages.columns, removed])])
