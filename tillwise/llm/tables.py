"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, or else the checkpoint folder set on its context.

    A local session without either gets a temporary folder of its own. On a cluster each executor
    would write to its own disk there, so a missing setting is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        set_before = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = set_before.get() if set_before.isDefined() else None
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no shared folder configured: set spark.checkpoint.dir")
        folder = _local_folder()
    return folder.rstrip("/")


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="tillwise-shared-")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the table read back.

    This cuts lineage without depending on any executor's disk, and gives Catalyst the real
    size of the table, so that it broadcasts small ones by itself."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tillwise-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
