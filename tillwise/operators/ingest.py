"""Landing hourly sheet rows as typed sales rows.

The raw rows arrive as text: dates in several forms, slots as clock text or day fractions,
numbers with units, commas or words in them, and some rows delivered twice under the same
``entry_id``. The ingest keeps one row per ``entry_id`` (copies are identical), parses the date
(rows with a blank date are dropped, unparseable ones go to quarantine), normalises the slot,
reads the measures leniently and strips the text columns. The result, ``sales``, is the input
of every sales job.

Dropping copies takes one shuffle by series and day or month, so no shop's rows are all in one part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import (
    blank_to_null,
    coerce_number,
    is_plain_number,
    model_hour,
    month_number,
    normalize_slot,
    parse_mixed_date,
    slot_hour_of,
    strip_ws,
    truncate_long,
)
from tillwise.functions.spreading import deal_out, parts_for

SHEET_COLUMNS = ["Date", "Weekday", "Week_num", "Time", "order_counts", "cups", "revenues"]
RAW_COLUMNS = ["entry_id", "shop_code", "counter", *SHEET_COLUMNS, "loaded_at"]

# A month's rows make one more group for every so many parts of the input. Every group is a file.
PARTS_PER_GROUP = 16

# Sheet headers and their canonical names.
CANONICAL_NAMES = {
    "Date": "date",
    "Weekday": "weekday",
    "Week_num": "week_num",
    "Time": "time",
    "revenues": "revenue",
}

SALES_COLUMNS = ["entry_id", "shop_code", "counter", "date", "weekday", "week_num", "time",
                 "hour", "order_counts", "cups", "revenue", "loaded_at"]


def scan_text_table(raw: DataFrame) -> DataFrame:
    """The landed rows with every sheet cell as the exact stored text, repeats included."""
    return raw.select(*RAW_COLUMNS)


def drop_blanks(raw: DataFrame, first_column: str = "Date") -> DataFrame:
    """Rows whose first sheet column is neither null nor only white space; others unchanged."""
    return raw.where(blank_to_null(first_column).isNotNull())


def rename_columns(df: DataFrame, mapping: dict[str, str] = CANONICAL_NAMES) -> DataFrame:
    """Rename headers to canonical names; a mapping whose source column is absent is ignored."""
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    return df.withColumnsRenamed(present)


def dedupe_redeliveries(raw: DataFrame) -> DataFrame:
    """One row per ``entry_id`` with that entry's values and how many times it landed."""
    return (raw.groupBy("entry_id")
            .agg(*[F.first(c).alias(c) for c in RAW_COLUMNS if c != "entry_id"],
                 F.count(F.lit(1)).alias("n_copies"))
            .select(*RAW_COLUMNS, "n_copies"))


def distinct_entries(raw: DataFrame) -> DataFrame:
    """One row per ``entry_id``. Copies of an entry are identical rows, so dropping equal rows
    is enough; the aggregate drops copies map-side before its shuffle, so even an entry landed
    a huge number of times sends at most one copy per input split across the network, and
    the per-cell parsing after it runs on every shuffle partition."""
    return raw.distinct()


def parse_dates(entries: DataFrame) -> DataFrame:
    """Each entry's date text and its lenient parse (null when blank or not a real date)."""
    return entries.select("entry_id", F.col("Date").alias("date_text"),
                          parse_mixed_date("Date").alias("date"))


def coerce_measures(entries: DataFrame) -> DataFrame:
    """Each entry's counts and money as doubles (bad or blank is 0) and truncated wholes."""
    values = {
        "orders": coerce_number("order_counts"),
        "cups": coerce_number("cups"),
        "revenue": coerce_number("revenues"),
    }
    return entries.select(
        "entry_id",
        *[v.alias(f"{k}_value") for k, v in values.items()],
        *[truncate_long(v).alias(f"{k}_whole") for k, v in values.items()],
    )


def normalize_slots(raw: DataFrame) -> DataFrame:
    """Each distinct slot text (null included) with its canonical ``HH:MM`` slot."""
    return (raw.select(F.col("Time").alias("time_text")).distinct()
            .select("time_text", normalize_slot("time_text").alias("slot")))


def slot_hours(raw: DataFrame) -> DataFrame:
    """Each distinct slot text with the hour a model reads from it (fractions truncated)."""
    return (raw.select(F.col("Time").alias("time_text")).distinct()
            .select("time_text", model_hour("time_text").alias("hour")))


def _typed(entries: DataFrame) -> DataFrame:
    # Every cell is parsed once and small expressions keep the generated code fast: the hour is
    # read from the finished slot.
    return entries.select(
        "entry_id", "shop_code", "counter",
        parse_mixed_date("Date").alias("date"),
        blank_to_null("Weekday").alias("weekday"),
        blank_to_null("Week_num").alias("week_num"),
        normalize_slot("Time").alias("time"),
        coerce_number("order_counts").alias("order_counts"),
        coerce_number("cups").alias("cups"),
        coerce_number("revenues").alias("revenue"),
        "loaded_at",
    ).withColumn("hour", slot_hour_of("time"))


def ingest_rows(entries: DataFrame) -> DataFrame:
    """Typed, cleaned sales rows of entries that are already one row per ``entry_id``."""
    return _typed(entries).where(F.col("date").isNotNull()).select(*SALES_COLUMNS)


def ingest_sales(raw: DataFrame) -> DataFrame:
    """Typed, cleaned sales rows: one per ``entry_id`` with a real date. Copies meet where the rows of
    their series and day do, which later sums by day then find side by side."""
    return ingest_rows(distinct_entries(deal_out(raw, *SERIES, "Date")))


def ingest_by_month(raw: DataFrame) -> DataFrame:
    """:func:`ingest_sales` with each row's ``month``, dealt out by month and series: copies meet
    in the same shuffle that gathers a month's rows for few files, and sums by series and day find
    their rows side by side."""
    groups = parts_for(raw) // PARTS_PER_GROUP + 1
    placed = raw.withColumns({"_month": F.trunc(parse_mixed_date("Date"), "month"),
                              "_part": F.pmod(F.xxhash64(*SERIES), F.lit(groups))})
    entries = distinct_entries(deal_out(placed, "_month", "_part"))
    return ingest_rows(entries).withColumn("month", month_number("date"))


def known_before(sales: DataFrame, day: str | dt.date) -> DataFrame:
    """The sales rows that had landed before ``day`` began: the table as it was known then."""
    return sales.where(F.col("loaded_at") < F.lit(str(day)).cast("timestamp_ntz"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Entries the ingest cannot place on a date: the raw row and the reason."""
    entries = distinct_entries(raw)
    s = strip_ws("Date")
    reason = (F.when(F.col("Date").isNull() | (s == ""), F.lit("blank_date"))
              .when(parse_mixed_date("Date").isNull(), F.lit("unparseable_date")))
    return (entries.select(*RAW_COLUMNS, reason.alias("reason"))
            .where(F.col("reason") == "unparseable_date"))


def entry_quality_report(raw: DataFrame) -> DataFrame:
    """Per shop and landing day: rows landed, copies, and the cells the ingest had to drop,
    coerce or repair, counted over distinct entries."""
    landed = (raw.groupBy("shop_code", F.to_date("loaded_at").alias("load_date"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    entries = distinct_entries(raw)
    date = parse_mixed_date("Date")
    blank = blank_to_null("Date").isNull()
    bad_measure = (~is_plain_number("order_counts") | ~is_plain_number("cups")
                   | ~is_plain_number("revenues"))
    load_date = F.to_date("loaded_at")
    per_entry = entries.select(
        "shop_code", load_date.alias("load_date"),
        blank.cast("int").alias("blank"),
        (~blank & date.isNull()).cast("int").alias("bad_date"),
        bad_measure.cast("int").alias("bad_measure"),
        is_plain_number("Time").cast("int").alias("fraction_time"),
        F.coalesce((F.datediff(load_date, date) > 1), F.lit(False)).cast("int").alias("late"),
    )
    distinct_counts = (per_entry.groupBy("shop_code", "load_date").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("blank").cast("long").alias("n_blank_date"),
        F.sum("bad_date").cast("long").alias("n_bad_date"),
        F.sum("bad_measure").cast("long").alias("n_bad_measure"),
        F.sum("fraction_time").cast("long").alias("n_fraction_time"),
        F.sum("late").cast("long").alias("n_late"),
    ))
    return (landed.join(distinct_counts, ["shop_code", "load_date"], "left")
            .select("shop_code", "load_date", "n_rows",
                    (F.col("n_rows") - F.coalesce("n_distinct", F.lit(0))).alias("n_redelivered"),
                    *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in
                      ["n_blank_date", "n_bad_date", "n_bad_measure", "n_fraction_time",
                       "n_late"]]))
