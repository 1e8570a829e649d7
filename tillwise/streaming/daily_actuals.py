"""Daily actuals kept current while raw sheet rows land.

Two Structured Streaming queries read the landing folder of raw rows:

* ``daily``: drops re-delivered entries (state: the ``entry_id`` values seen so far, so a copy
  arriving in a later batch is still recognised), parses the rows as the batch ingest does and
  keeps one running aggregate per (series, date) in the state store. Each micro-batch emits
  the days it changed (update mode) and upserts them into the daily table.
* ``quarantine``: rows whose date cannot be parsed, de-duplicated the same way after the
  filter, so that its state holds only such rows.

No watermark is set because rows may land any number of days late; the de-duplication state
therefore grows with the number of distinct entries and belongs in a large state store (for
example the RocksDB provider) on a cluster. Progress and state live in checkpoints under the
shared tables folder, so a stopped job resumes where it left off without losing or counting a
row twice: the sink writes each epoch as its own versioned slice, and a replayed epoch
replaces its slice. Every ``EPOCHS_PER_WHOLE`` epochs the table is also written as a whole, so
that readers open a bounded number of slices however long the job has run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import SERIES
from tillwise.functions import parse_mixed_date, strip_ws
from tillwise.operators.ingest import RAW_COLUMNS, ingest_rows
from tillwise.sources import store
from tillwise.sources.tables import SLOT_ENTRIES

DAILY_COLUMNS = [*SERIES, "date", "actual_cups", "actual_rev", "n_rows", "last_loaded_at"]
DAILY_SCHEMA = ("shop_code string, counter string, date date, actual_cups bigint, "
                "actual_rev bigint, n_rows bigint, last_loaded_at timestamp_ntz")

EPOCHS_PER_WHOLE = 32


def _paths(spark: SparkSession, source: str, name: str) -> tuple[str, str]:
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = f"{store.tables_root(spark)}/streams/{name}-{tag}"
    return f"{base}/table", f"{base}/checkpoint"


def _source(spark: SparkSession, source: str, pattern: str | None,
            files_per_batch: int | None) -> DataFrame:
    """Landed rows, re-deliveries included."""
    reader = spark.readStream.schema(SLOT_ENTRIES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_daily_actuals(spark: SparkSession, source: str, pattern: str | None = None,
                      files_per_batch: int | None = None, name: str = "daily_actuals") -> str:
    """Process every raw row now available in the landing folder ``source`` (all files, or
    those whose names match ``pattern``) and return the daily table's folder. Runs again pick up only files that
    arrived since the last run."""
    table, checkpoint = _paths(spark, f"{source}/{pattern}", name)
    qtable, qcheckpoint = _paths(spark, f"{source}/{pattern}", f"{name}_quarantine")
    entries = _source(spark, source, pattern, files_per_batch).dropDuplicates(["entry_id"])
    sales = ingest_rows(entries)
    daily = (sales.groupBy(*SERIES, "date")
             .agg(F.sum(F.col("cups").try_cast("long")).alias("actual_cups"),
                  F.sum(F.col("revenue").try_cast("long")).alias("actual_rev"),
                  F.count(F.lit(1)).alias("n_rows"),
                  F.max("loaded_at").alias("last_loaded_at")))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        store.write_epoch(batch.select(*DAILY_COLUMNS), table, epoch_id)
        if (epoch_id + 1) % EPOCHS_PER_WHOLE == 0:
            store.write_epoch(read_daily_actuals(spark, table), table, epoch_id, whole=True)

    bad = (_source(spark, source, pattern, files_per_batch)
           .where(F.col("Date").isNotNull() & parse_mixed_date("Date").isNull()
                  & (strip_ws("Date") != ""))
           .dropDuplicates(["entry_id"])
           .select(*RAW_COLUMNS, F.lit("unparseable_date").alias("reason")))

    def quarantine(batch: DataFrame, epoch_id: int) -> None:
        store.write_epoch(batch, qtable, epoch_id)

    q1 = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
          .foreachBatch(upsert).trigger(availableNow=True).start())
    q2 = (bad.writeStream.outputMode("append").option("checkpointLocation", qcheckpoint)
          .foreachBatch(quarantine).trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return table


def read_daily_actuals(spark: SparkSession, table: str) -> DataFrame:
    """The current daily table: per (series, date) the row of the latest epoch that
    changed it."""
    paths = store.live_epoch_paths(spark, table)
    if not paths:
        return spark.createDataFrame([], DAILY_SCHEMA)
    rows = (spark.read.parquet(*paths)
            .withColumn("_epoch", F.regexp_extract(F.col("_metadata.file_path"),
                                                   r"(?:epoch|whole)=([0-9]+)", 1).cast("long")))
    latest = (rows.groupBy(*SERIES, "date")
              .agg(F.max_by(F.struct(*DAILY_COLUMNS[3:]), "_epoch").alias("r")))
    return latest.select(*SERIES, "date", "r.*")
