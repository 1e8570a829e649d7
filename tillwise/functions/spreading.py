"""Shuffles whose number of parts follows the size of the tables behind them.

A grouping keeps its groups in memory. With a fixed number of parts, or with parts merged until they
are large, these grow with the input until they spill. Every table but a small one is therefore dealt
out into parts of about the same size.

Tables dealt out by the same keys into the same number of parts are joined on exactly these keys
without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_BYTES = 4 << 20


def parts_for(df: DataFrame) -> int:
    """The number of parts that gives each about ``PART_BYTES`` of the files that ``df`` reads."""
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return -(-total // PART_BYTES)


def deal_out(df: DataFrame, *keys: str, beside: DataFrame | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in the same part, in as many parts as its files call for, or those
    of ``beside``, the table that it will be joined to. Where that gives no more parts than there
    are cores, Spark merges small parts itself."""
    parts = parts_for(df if beside is None else beside)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parts, *keys) if parts > cores else df.repartition(*keys)
