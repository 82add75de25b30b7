"""Scalar column functions of the models.

Each takes and returns ``Column`` objects and is built from Spark's own
functions, so it stays inside whole-stage code generation (title case uses a
higher-order function and is applied to the small dimension tables only).
NULL in gives NULL out, except ``default_label``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters after which title case starts a new word: white space (the
# Unicode White_Space set) and this punctuation list.  The apostrophe is not
# one, so "d'oeste" becomes "D'oeste".
TITLE_CASE_PUNCTUATION = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r\x{85}\p{Z}"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_class(chars: str) -> str:
    """Escape characters for use inside a Java regex character class."""
    special = set("[]\\^-&")
    return "".join("\\" + ch if ch in special else ch for ch in chars)


def title_case_pattern(punctuation: str = TITLE_CASE_PUNCTUATION,
                       white_space: bool = True) -> str:
    """Regex that matches the empty position right after a delimiter."""
    cls = (WHITE_SPACE_CLASS if white_space else "") + _regex_class(punctuation)
    return f"(?<=[{cls}])"


def title_case(c: ColumnOrName, punctuation: str = TITLE_CASE_PUNCTUATION,
               white_space: bool = True) -> Column:
    """Upper-case the first character and every character that follows a
    delimiter; lower-case all others.  No trimming or accent folding.

    The string is split at the position after each delimiter, each piece is
    capitalized, and the pieces are joined again.
    """
    pattern = title_case_pattern(punctuation, white_space)
    pieces = F.split(_col(c), pattern, -1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.left(p, F.lit(1))),
                                               F.lower(F.substr(p, F.lit(2))))),
        "",
    )


def upper_case(c: ColumnOrName) -> Column:
    return F.upper(_col(c))


def timestamp_to_date(ts: ColumnOrName) -> Column:
    """Calendar date of a zone-free timestamp, as written."""
    return F.to_date(_col(ts))


def calendar_day_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Number of date boundaries from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")


def hours_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """(end - start) in seconds / 3600; negative when end is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)) / F.lit(3600.0)


def item_total(price: ColumnOrName, freight: ColumnOrName) -> Column:
    """Price plus freight, not rounded."""
    return _col(price) + _col(freight)


def default_label(c: ColumnOrName, default: str = "unknown") -> Column:
    return F.coalesce(_col(c), F.lit(default))


def money_sum(c: ColumnOrName, scale: int = 2) -> Column:
    """Sum of money amounts exact to ``scale`` decimals, returned as double.

    Summing doubles depends on row order; summing fixed-point decimals does
    not, so totals are identical however the data is partitioned.
    """
    return F.sum(_col(c).cast(f"decimal(18,{scale})")).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def non_negative(c: ColumnOrName) -> Column:
    """True for amounts >= 0.  NULL and NaN are false (NaN >= 0 holds in Spark)."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col) & (col >= 0)


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: ColumnOrName, lng1: ColumnOrName,
                 lat2: ColumnOrName, lng2: ColumnOrName,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    la1, lo1, la2, lo2 = (F.radians(_col(x)) for x in (lat1, lng1, lat2, lng2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)  # rounding guard; NULL stays NULL
    return F.lit(2 * radius_km) * F.asin(F.sqrt(clamped))


def is_late(delivered: ColumnOrName, estimated: ColumnOrName) -> Column:
    """Delivered on a later calendar day than estimated (same day is on time)."""
    return F.to_date(_col(delivered)) > F.to_date(_col(estimated))


def band(value: ColumnOrName, edges: list[float], labels: list[str],
         missing: str = "unknown") -> Column:
    """Label ``value`` by half-open intervals ``[edges[i], edges[i+1])``.

    ``labels`` has one label per interval, the last one open-ended; NULL
    gets ``missing``.  Values below ``edges[0]`` also get ``missing``.
    """
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(missing))
    bounds = list(edges) + [None]
    for lo, hi, label in zip(bounds[:-1], bounds[1:], labels):
        cond = v >= lo if hi is None else (v >= lo) & (v < hi)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(missing))
