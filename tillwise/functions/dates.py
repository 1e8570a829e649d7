"""Calendar expressions.

Dates are keyed as ``yyyy/M/d``, ``yyyy-M-d`` or ``M/d/yyyy`` with one or two digits for month
and day. Text of an accepted shape is put into the order of ISO dates and cast, which gives null
for impossible dates such as 2024/02/30 and is much cheaper than reading by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import UNICODE_SPACES, _col

# Accepted date forms: year first with one of two separators, and year last. There is no year 0.
YEAR_FIRST = {"ymd/": "/", "ymd-": "-"}
FULL_DATE = r"^(?!0000)[0-9]{4}([%s])[0-9]{2}\1[0-9]{2}\z"
YEAR_LAST = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_mixed_date(c: Column | str, forms: tuple[str, ...] = ("ymd/", "ymd-", "mdy/")) -> Column:
    """Parse stripped date text of one of ``forms``; null when blank, of no accepted form, or not a
    real date. Each step names the one before it once, so that none is repeated. Year-first dates
    with all their digits, nearly all there are, take one pattern and no stripping."""
    c = _col(c)
    s = F.btrim(c, F.lit(UNICODE_SPACES))
    separators = [separator for form, separator in YEAR_FIRST.items() if form in forms]
    if "mdy/" in forms:
        s = F.regexp_replace(s, YEAR_LAST, "$3/$1/$2")
    shape = rf"^(?!0000)[0-9]{{4}}([{''.join(separators)}])[0-9]{{1,2}}\1[0-9]{{1,2}}$"
    full = F.when(c.rlike(FULL_DATE % "".join(separators)), F.replace(c, F.lit("/"), F.lit("-")))
    return F.coalesce(full, F.translate(F.regexp_extract(s, shape, 0), "/", "-")).try_cast("date")


def weekday_num(d: Column | str) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_col(d)).cast("int")


def is_weekend(d: Column | str) -> Column:
    return (F.weekday(_col(d)) >= 5).cast("int")


def iso_week_label(d: Column | str) -> Column:
    """``W`` and the two-digit ISO-8601 week number (2025-12-29 is W01)."""
    return F.concat(F.lit("W"), F.lpad(F.weekofyear(_col(d)).cast("string"), 2, "0"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def date_key(d: Column | str) -> Column:
    """The date as ``yyyy/MM/dd`` text."""
    return F.date_format(_col(d), "yyyy/MM/dd")


def month_number(c: Column | str) -> Column:
    """Year and month as a whole number such as 202606."""
    return (F.year(c) * 100 + F.month(c)).cast("int")
