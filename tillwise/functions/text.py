"""Text cleaning for cells keyed by hand.

Spark's ``trim`` only removes ASCII spaces, while sheets also carry ideographic spaces, tabs
and no-break spaces. ``btrim`` with the full set of Unicode white-space characters strips them
all without a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_SPACES = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, 0x2000, 0x2001, 0x2002, 0x2003,
    0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F,
    0x3000))

# Optional sign, ASCII digits, optionally a point and more digits: the only numbers accepted.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ends_between(c: Column | str, low: str, high: str) -> Column:
    """True when the first and the last character of the text lie from ``low`` to before ``high``."""
    c = _col(c)
    last = F.substring(c, -1, 1)
    return (c >= low) & (c < high) & (last >= low) & (last < high)


def strip_ws(c: Column | str) -> Column:
    """The text with Unicode white space removed at both ends; null stays null. Looking for each
    character in the set is slow, so text with visible ASCII characters at both ends is left alone."""
    c = _col(c)
    return F.when(ends_between(c, "!", "\x7f"), c).otherwise(F.btrim(c, F.lit(UNICODE_SPACES)))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or null when the cell is null or only white space."""
    c = _col(c)
    s = F.btrim(c, F.lit(UNICODE_SPACES))
    return F.when(ends_between(c, "!", "\x7f"), c).when(s != "", s)


def is_plain_number(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal number."""
    return F.coalesce(strip_ws(c).rlike(PLAIN_NUMBER), F.lit(False))
