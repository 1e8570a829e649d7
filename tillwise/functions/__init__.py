"""Column expressions: per-row rules applied to whole tables as native Spark expressions."""

from tillwise.functions.text import blank_to_null, is_plain_number, strip_ws
from tillwise.functions.numbers import (
    coerce_number,
    half_even,
    ratio_half_even,
    round1,
    truncate_long,
)
from tillwise.functions.dates import (
    date_key,
    is_weekend,
    iso_week_label,
    month_number,
    parse_mixed_date,
    week_start,
    weekday_num,
)
from tillwise.functions.slots import model_hour, normalize_slot, slot_hour_of

__all__ = [
    "blank_to_null",
    "coerce_number",
    "date_key",
    "half_even",
    "is_plain_number",
    "is_weekend",
    "iso_week_label",
    "model_hour",
    "month_number",
    "normalize_slot",
    "parse_mixed_date",
    "ratio_half_even",
    "round1",
    "slot_hour_of",
    "strip_ws",
    "truncate_long",
    "week_start",
    "weekday_num",
]
