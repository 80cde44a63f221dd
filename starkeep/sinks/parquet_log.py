"""Keyed tables on plain Parquet: one folder of latest rows per micro-batch.

Each batch writes its rows, already reduced to the latest per key and keeping
``seq``, to ``<table>/batch_id=<id>`` in overwrite mode, so a retried batch
replaces exactly its own folder.  Reading keeps the row with the greatest
``seq`` per key over all folders; compaction writes that to a new folder and
leaves the batch folders untouched until it is complete.  A reader can then
combine the compacted table with only the batches written after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.operators.latest import latest_by_key

BATCH_COLUMN = "batch_id"
UPTO_COLUMN = "upto_batch"


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder.  Overwrite replaces only that
    folder -- the output of an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_states(spark: SparkSession, folder: str) -> DataFrame | None:
    """The compacted states in a folder, told apart by ``upto_batch``, or None."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def read_log(
    spark: SparkSession, table_dir: str, after_batch: int | None = None, upto_batch: int | None = None
) -> DataFrame | None:
    """All batch folders of a table (with ``seq``), or None before the first
    batch.  With ``after_batch`` only later folders are read, with ``upto_batch``
    only those up to it (the filter on the folder column prunes the others
    without opening them)."""
    try:
        df = spark.read.parquet(table_dir)
        df.schema
    except AnalysisException:
        return None
    if BATCH_COLUMN not in df.columns:
        return df
    if after_batch is not None:
        df = df.where(F.col(BATCH_COLUMN) > F.lit(after_batch))
    if upto_batch is not None:
        df = df.where(F.col(BATCH_COLUMN) <= F.lit(upto_batch))
    return df.drop(BATCH_COLUMN)


def last_batch(spark: SparkSession, table_dir: str) -> int | None:
    """The greatest batch id written to a table so far."""
    try:
        df = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    row = df.agg(F.max(BATCH_COLUMN)).first()
    return None if row is None else row[0]


def read_latest(
    spark: SparkSession,
    table_dir: str,
    keys: Sequence[str],
    order: str = "seq",
    keep_order: bool = False,
    base: DataFrame | None = None,
    after_batch: int | None = None,
    upto_batch: int | None = None,
) -> DataFrame | None:
    """The current table: per key the row with the greatest ``order``.

    With ``base`` (a compacted table, with ``order``) and ``after_batch`` (the
    last batch it covers), only the batch folders written since are read, so
    reading stays proportional to the table plus recent batches however long
    the stream has run.
    """
    log = read_log(spark, table_dir, after_batch, upto_batch)
    if base is not None:
        base = base.select(*log.columns) if log is not None else base
        log = base if log is None else base.unionByName(log)
    if log is None:
        return None
    return latest_by_key(log, keys, order, keep_order=keep_order)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], out_dir: str, order: str = "seq") -> DataFrame:
    """Write the latest row per key (with ``order``) to ``out_dir``, a new folder."""
    latest = read_latest(spark, table_dir, keys, order, keep_order=True)
    if latest is None:
        raise FileNotFoundError(f"no batch folders under {table_dir}")
    # Table columns first, the arrival order last.
    latest = latest.select(*[c for c in latest.columns if c != order], order)
    latest.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
