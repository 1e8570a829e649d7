"""Declared schemas and readers for the input tables.

Every reader takes the folder that holds the tables and reads with a fixed schema, so no
type is inferred and a changed file fails loudly instead of silently retyping a column.
Sheet cells of ``slot_entries`` and ``stored_targets`` are read as text, exactly as keyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SLOT_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("counter", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Weekday", T.StringType()),
    T.StructField("Week_num", T.StringType()),
    T.StructField("Time", T.StringType()),
    T.StructField("order_counts", T.StringType()),
    T.StructField("cups", T.StringType()),
    T.StructField("revenues", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SHOPS = T.StructType([
    T.StructField("shop_code", T.StringType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("first_slot", T.StringType()),
    T.StructField("last_slot", T.StringType()),
    T.StructField("counters", T.IntegerType()),
    T.StructField("weekly_closed_day", T.StringType()),
    T.StructField("cups_per_staff_hour", T.IntegerType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
])

STORED_TARGETS = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("counter", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("week_num", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("target_cups", T.StringType()),
    T.StructField("target_rev", T.StringType()),
])

DAY_NOTES = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("note_date", T.DateType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("is_long_weekend", T.IntegerType()),
    T.StructField("weather", T.StringType()),
    T.StructField("nearby_event", T.StringType()),
    T.StructField("school_holiday", T.IntegerType()),
    T.StructField("special_day", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "slot_entries": SLOT_ENTRIES,
    "shops": SHOPS,
    "holidays": HOLIDAYS,
    "stored_targets": STORED_TARGETS,
    "day_notes": DAY_NOTES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_slot_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "slot_entries")


def read_shops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shops")


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holidays")


def read_stored_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_targets")


def read_day_notes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "day_notes")
