"""Column expressions shared by the operators.

All helpers build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation. NULL handling follows the pipeline's rules:
``clip`` keeps NULL, ``z`` turns NULL into 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() removes it: ASCII blanks and controls
# 0x1c-0x1f, next line, no-break space and the Unicode space separators.
WHITE_SPACE = (
    "\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)

# The same white space as the characters themselves, for trimming.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction, optional exponent, and no line end behind it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = "^[+-]?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL (a character-set trim, no regular expression)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE_CHARS))


def to_double(c: str | Column) -> Column:
    """Text read as a decimal number after trimming white space, else NULL."""
    # Most numbers have no white space around them, and trimming costs more than reading them.
    plain, t = col(c), strip_ws(c)
    return F.when(plain.rlike(DECIMAL_PATTERN), plain.try_cast("double")).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_long(c: str | Column) -> Column:
    """Text read as a number after trimming white space, cast to a whole number, else NULL."""
    return to_double(c).try_cast("bigint")


def z(c: str | Column) -> Column:
    """NULL becomes 0."""
    return F.coalesce(col(c), F.lit(0.0))


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Limit to [lo, hi], lo <= hi; NULL stays NULL (unlike greatest/least)."""
    x = col(c)
    limits = [(x > F.lit(hi), hi)] * (hi is not None) + [(x < F.lit(lo), lo)] * (lo is not None)
    # One flat choice: a limit within the other's would hold x, often a long expression, twice as often.
    out = F
    for beyond, limit in limits:
        out = out.when(beyond, F.lit(float(limit)))
    return out.otherwise(x) if limits else x


def min1(c: str | Column) -> Column:
    """max(x, 1), keeping NULL."""
    return clip(c, 1.0, None)


def cap(c: str | Column, hi: float) -> Column:
    """min(x, hi), keeping NULL."""
    return clip(c, None, hi)


def growth(a: str | Column, b: str | Column) -> Column:
    """(z(a) - z(b)) / max(coalesce(b, 1), 1): growth from b to a, a missing base counting as 1."""
    return (z(a) - z(b)) / min1(F.coalesce(col(b), F.lit(1.0)))


def log1p0(c: str | Column) -> Column:
    """ln(1 + coalesce(x, 0))."""
    return F.log1p(z(c))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero (Spark's round is HALF_UP on the decimal value)."""
    return F.round(col(c), digits)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def label_of(v: Column, median: Column, threshold: float) -> Column:
    """Peer label of value v against its group median m (strict tests, double arithmetic)."""
    return (
        F.when(v > median * F.lit(1.0 + threshold), F.lit("overvalued"))
        .when(v < median * F.lit(1.0 - threshold), F.lit("undervalued"))
        .otherwise(F.lit("fairly_valued"))
    )
