"""Numeric rules: lenient number reading and half-to-even rounding.

Spark's ``round`` rounds half up; every rounding here is half to even (``rint``). Percentages
of two whole numbers are rounded in exact integer arithmetic, so the exact quotient decides a
tie rather than its nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import UNICODE_SPACES, _col, ends_between

# A plain decimal number between any white space. One search with it is cheaper than stripping first.
SPACED_NUMBER = rf"^[{UNICODE_SPACES}]*([+-]?[0-9]+(?:\.[0-9]+)?)[{UNICODE_SPACES}]*\z"


def coerce_number(c: Column | str) -> Column:
    """Text to double: a plain decimal number is read as such, anything else (blank, null,
    ``1,200``, ``12d``, ``NaN``, words) becomes 0. Plain digits, nearly all there are, take no pattern:
    text with a digit at both ends is a whole number if it has nothing else in between."""
    c = _col(c)
    whole = F.when(ends_between(c, "0", ":"), c.try_cast("long"))
    return F.coalesce(whole.cast("double"), F.regexp_extract(c, SPACED_NUMBER, 1).try_cast("double"), F.lit(0.0))


def truncate_long(c: Column | str) -> Column:
    """Double truncated toward zero as a whole number (12.7 -> 12, -3.5 -> -3)."""
    return F.coalesce(_col(c).try_cast("long"), F.lit(0).cast("long"))


def half_even(c: Column | str) -> Column:
    """Round to a whole number, ties to even, as a long."""
    return F.rint(_col(c)).try_cast("long")


def round1(c: Column | str) -> Column:
    """Round a double to one decimal place, ties to even."""
    return F.rint(_col(c) * 10.0) / 10.0


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_half_even(num: Column | str, den: Column | str, multiplier: int = 100,
                    decimals: int = 1) -> Column:
    """``num / den * multiplier`` rounded half to even to ``decimals`` places, computed exactly
    on whole numbers; null unless ``den > 0``."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    scale = 10 ** decimals
    n = num * F.lit(multiplier * scale).cast("long")
    r = F.pmod(n, den)
    q = _idiv(n - r, den)
    twice = r * 2
    up = (F.when(twice > den, 1)
          .when((twice == den) & (F.pmod(q, F.lit(2)) == 1), 1)
          .otherwise(0))
    return F.when(den > 0, (q + up).cast("double") / float(scale))
