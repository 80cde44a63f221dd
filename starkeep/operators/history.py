"""Versions of a key's row over time, with the span in which each held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.session import written

DEFAULT_CHUNK_WIDTH = 1 << 16


def versions(df: DataFrame, key: str, order: str = "seq", width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """One row per version: ``key``, ``version`` from 1, ``from_seq`` and ``to_seq`` (the start of the
    next version, NULL for the last), then the other columns of ``df``.

    A version starts where any column but ``order`` differs from the key's row before (two NULLs
    are equal).  Rows without a key are left out; ``order`` must be a unique integer.

    No task sees all rows of a key.  They are compared within chunks of ``width`` order numbers;
    between chunks only the first and the last version of each matter, one row per key and chunk.
    """
    attributes = [c for c in df.columns if c not in (key, order)]
    rows = df.where(F.col(key).isNotNull()).select(
        key, F.floor(F.col(order) / F.lit(width)).alias("_chunk"), F.col(order).alias("_at"), F.struct(*attributes).alias("_row")
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_at")
    before = F.lag("_row").over(in_chunk)
    # The first row of a chunk is kept too: whether it starts a version shows below.
    starts = written(
        rows.withColumns({"_first": before.isNull(), "_changed": ~before.eqNullSafe(F.col("_row"))}).where("_changed").drop("_changed"),
        "version_starts",
    )
    chunks = starts.groupBy(key, "_chunk").agg(
        F.min_by("_row", "_at").alias("_open"), F.max_by("_row", "_at").alias("_close"), F.min("_at").alias("_start"),
        F.min(F.when(~F.col("_first"), F.col("_at"))).alias("_second"), F.count(F.lit(1)).alias("_n"),
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    goes_on = F.lag("_close").over(by_chunk).eqNullSafe(F.col("_open"))
    chunks = chunks.withColumn("_goes_on", goes_on).withColumns({
        "_n": F.col("_n") - F.col("_goes_on").cast("int"), "_start": F.when(F.col("_goes_on"), F.col("_second")).otherwise(F.col("_start")),
    })
    earlier, later = by_chunk.rowsBetween(Window.unboundedPreceding, -1), by_chunk.rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.select(
        key, "_chunk", "_goes_on", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.first("_start", ignorenulls=True).over(later).alias("_next_start"),
    )
    found = starts.join(chunks, [key, "_chunk"]).where("NOT (_first AND _goes_on)")
    return found.select(
        key,
        (F.col("_before") + F.row_number().over(in_chunk)).cast("long").alias("version"),
        F.col("_at").alias("from_seq"),
        F.coalesce(F.lead("_at").over(in_chunk), "_next_start").alias("to_seq"),
        "_row.*",
    )
