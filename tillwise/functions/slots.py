"""Hourly slot texts.

A slot is keyed as ``HH:00``, unpadded (``9:00``), padded with spaces, or as a fraction of a
day (``0.4583333333``) when a spreadsheet turned it into a number. Ingest rounds the fraction
to the nearest hour; the models' own hour reading truncates it instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import PLAIN_NUMBER, UNICODE_SPACES, _col, strip_ws

FULL_HOURS = tuple(f"{h:02d}:00" for h in range(24))
CLOCK = r"^([0-9]{1,2}):([0-9]{2})$"


def normalize_slot(c: Column | str) -> Column:
    """Canonical ``HH:MM`` slot: a day fraction x becomes round-half-even(x * 24) as ``HH:00``,
    ``H:MM`` gets a two-digit hour, any other text is kept stripped; null stays null."""
    c = _col(c)
    s = F.btrim(c, F.lit(UNICODE_SPACES))
    from_fraction = F.format_string("%02d:00", F.rint(s.try_cast("double") * 24.0).try_cast("int"))
    padded = F.concat(F.lpad(F.substring_index(s, ":", 1), 2, "0"), F.lit(":"),
                      F.substring_index(s, ":", -1))
    return (F.when(c.isin(*FULL_HOURS), c)
            .when(s.rlike(PLAIN_NUMBER), from_fraction)
            .when(s.rlike(CLOCK), padded)
            .otherwise(s))


def slot_hour_of(slot: Column | str) -> Column:
    """Hour of a normalised slot: the integer before ``:``, else null."""
    slot = _col(slot)
    return F.when(slot.contains(":"), F.substring_index(slot, ":", 1).try_cast("int"))


def model_hour(c: Column | str) -> Column:
    """Hour of raw slot text as a model reads it: the integer before the first ``:``, else a
    day fraction times 24 truncated toward zero (0.4583333333 is hour 10), else null."""
    s = strip_ws(c)
    return (F.when(s.contains(":"), F.substring_index(s, ":", 1).try_cast("int"))
            .when(s.rlike(PLAIN_NUMBER), (s.try_cast("double") * 24.0).try_cast("int")))
