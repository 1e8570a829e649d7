"""Output tables that are replaced whole, safely.

A stored table is a folder holding one sub-folder per written version and a ``_commits``
folder with one empty marker file per completely written version; the newest committed version
is the live one. Replacing a table writes a complete new version first and only then creates
its marker, so readers see either the old rows or the new rows, and a run that fails part-way
leaves the previous table intact. Old versions are left in
place for the operator's retention policy; nothing here deletes a path it did not create in
the same run.

The folder comes from the session: ``tillwise.tables.dir`` when set, else a ``tillwise``
folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def tables_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, read from the session configuration."""
    root = spark.conf.get("tillwise.tables.dir", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        ckpt = jdir.get() if jdir.isDefined() else None
    if not ckpt:
        raise RuntimeError(
            "no shared folder configured: set tillwise.tables.dir or spark.checkpoint.dir")
    return f"{ckpt.rstrip('/')}/tillwise"


def has_tables_root(spark: SparkSession) -> bool:
    """Whether the session names a shared folder for stored tables."""
    return bool(spark.conf.get("tillwise.tables.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext._jsc.sc().getCheckpointDir().isDefined())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _commit(spark: SparkSession, table_dir: str, version: str) -> None:
    """Mark a fully written version as committed: creating one empty file is atomic."""
    fs, marker = _fs(spark, f"{table_dir}/{COMMITS}/{version}")
    fs.create(marker, False).close()


class EmptyTableError(ValueError):
    """A table that must have rows came out empty; its previous version stays live."""


def replace_table(df: DataFrame, table_dir: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, require_rows: str | None = None,
                  **options: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it live.

    With ``require_rows`` (a description of the input), an empty result is not committed and
    raises :class:`EmptyTableError`. The check reads one row of the written files, so the
    plan runs once however expensive it is.

    Returns the path of the written version."""
    spark = df.sparkSession
    table_dir = table_dir.rstrip("/")
    version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir}/{version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if require_rows is not None and spark.read.format(fmt).options(**options).load(path).isEmpty():
        fs, written = _fs(spark, path)
        fs.delete(written, True)
        raise EmptyTableError(f"{require_rows}: no row survived the ingest")
    _commit(spark, table_dir, version)
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the live version, or None when the table was never written."""
    table_dir = table_dir.rstrip("/")
    fs, commits = _fs(spark, f"{table_dir}/{COMMITS}")
    if not fs.exists(commits):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(commits)]
    return f"{table_dir}/{max(names)}" if names else None


def read_stored(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None,
                **options: str) -> DataFrame:
    """Read the live version of a stored table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"table {table_dir} has no live version")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


EPOCH_PREFIX = "epoch="
WHOLE_PREFIX = "whole="


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int, whole: bool = False) -> str:
    """Write the rows one streaming micro-batch changed as that epoch's slice of an upsert
    table, or with ``whole`` all rows of the table as of that epoch. A replayed epoch writes a
    new version of the same slice, so replays never double count."""
    prefix = WHOLE_PREFIX if whole else EPOCH_PREFIX
    return replace_table(df, f"{table_dir.rstrip('/')}/{prefix}{epoch_id:020d}")


def live_epoch_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Live version folders of the slices that make up an upsert table: the newest whole
    slice, if there is one, and the slice of every epoch after it."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    slices = [name for name in names if name.startswith((EPOCH_PREFIX, WHOLE_PREFIX))]
    paths = []
    # Newest first; of one epoch the whole slice comes first.
    for name in sorted(slices, key=lambda n: (n.partition("=")[2], n.startswith(WHOLE_PREFIX)), reverse=True):
        live = current_version(spark, f"{table_dir.rstrip('/')}/{name}")
        if live:
            paths.append(live)
            if name.startswith(WHOLE_PREFIX):
                break
    return sorted(paths)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths`` (name, size, modification time): it changes
    whenever an input changes."""
    entries = []
    for path in paths:
        fs, root = _fs(spark, path)
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:20]


# Part of the key of every derived table: raise it whenever the code that derives one changes.
DERIVED_VERSION = 6


def derived_table(spark: SparkSession, sources: list[str], name: str, build,
                  partition_by: list[str] | None = None) -> DataFrame:
    """The table ``build()`` derives from the files at ``sources``, written once per version
    of those files and of this library under the shared tables folder, and read back by every
    later job."""
    key = f"{DERIVED_VERSION}-{input_fingerprint(spark, sources)}"
    table_dir = f"{tables_root(spark)}/derived/{name}-{key}"
    path = current_version(spark, table_dir)
    if path is None:
        path = replace_table(build(), table_dir, partition_by=partition_by)
    return spark.read.parquet(path)
