"""Display texts for the sales report: day labels, week ranges and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.numbers import ratio_half_even
from tillwise.functions.text import _col

HOLIDAY_MARK = " ★"  # " ★" after the label of a holiday
RANGE_DASH = "–"  # en dash between the first and last day of a week


def day_label(d: Column | str, is_holiday: Column | str) -> Column:
    """``MM/dd(EEE)``, e.g. ``02/14(Sat)``, with `` ★`` on holidays."""
    base = F.date_format(_col(d), "MM/dd(EEE)")
    return F.when(_col(is_holiday) == 1, F.concat(base, F.lit(HOLIDAY_MARK))).otherwise(base)


def day_name(d: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(d), "EEEE")


def week_range(week_start: Column | str) -> Column:
    """``MM/dd–MM/dd`` from the Monday to the Sunday of the week."""
    ws = _col(week_start)
    return F.concat(F.date_format(ws, "MM/dd"), F.lit(RANGE_DASH),
                    F.date_format(F.date_add(ws, 6), "MM/dd"))


def money_text(amount: Column | str) -> Column:
    """``$`` and the whole amount with comma thousands separators (``$1,234``, ``$-40``)."""
    return F.concat(F.lit("$"), F.format_number(_col(amount).cast("long"), 0))


def thousands(amount: Column | str) -> Column:
    """Whole amount in thousands, rounded half to even, as a long."""
    return ratio_half_even(amount, F.lit(1000), multiplier=1, decimals=0).cast("long")


def money_k_text(amount: Column | str) -> Column:
    """``$`` and the amount in thousands with ``K`` (``$12K``)."""
    return F.concat(F.lit("$"), thousands(amount).cast("string"), F.lit("K"))
