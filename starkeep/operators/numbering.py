"""Global order without a global sort.

Numbering records in (group, order) sequence, or finding the greatest value
among all earlier rows, naively needs one task to see every row.  Here rows
are cut into chunks of ``(group, order div width)`` and each chunk is ranked on
its own; the small table of per-chunk counts (or maxima) gets its running
totals in range-partitioned slices, so only one row per slice is ever put in
a single order.  A hot group (one file holding a third of all records) is
therefore spread over many bounded chunks instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.session import checkpoint_dir

DEFAULT_CHUNK_WIDTH = 1 << 20
_CHUNK = "_chunk"


def _chunk(order_col: str, width: int) -> F.Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def prefix_before(
    df: DataFrame,
    order_cols: list[str],
    value_col: str,
    out_col: str,
    how: str = "sum",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum (or max) of ``value_col`` over all rows that come
    earlier in ``order_cols`` order (unique), NULL for the first row.

    The table is range-partitioned into ``slices`` ordered slices (checkpointed
    to the shared folder, so slice numbers stay fixed); only the per-slice
    totals -- one row per slice -- are put in a single order, and each slice
    adds its own running value.  No task holds more than one slice.
    """
    combine = F.sum if how == "sum" else F.max
    spark = df.sparkSession
    checkpoint_dir(spark)
    slices = slices or max(spark.sparkContext.defaultParallelism, 1)
    sliced = (
        df.repartitionByRange(slices, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = sliced.groupBy("_slice").agg(combine(value_col).alias("_slice_value"))
    earlier_slices = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_slice", combine("_slice_value").over(earlier_slices).alias("_carried"))
    earlier_rows = Window.partitionBy("_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = combine(value_col).over(earlier_rows)
    if how == "sum":
        value = F.when(
            F.col("_carried").isNull() & within.isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_carried"), F.lit(0)) + F.coalesce(within, F.lit(0)))
    else:
        value = F.greatest(F.col("_carried"), within)
    return sliced.join(carried, "_slice").withColumn(out_col, value).drop("_slice", "_carried")


def chunk_offsets(df: DataFrame, group_col: str, order_col: str, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """One row per non-empty chunk: group, chunk, its row count ``n`` and ``start``,
    the number of rows in all earlier chunks."""
    counts = df.groupBy(group_col, _chunk(order_col, width).alias(_CHUNK)).agg(F.count(F.lit(1)).alias("n"))
    with_start = prefix_before(counts, [group_col, _CHUNK], "n", "start")
    return with_start.withColumn("start", F.coalesce(F.col("start"), F.lit(0)).cast("long"))


def number_rows(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str = "row_number",
    width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row when all rows are
    ordered by ``group_col`` then ``order_col`` (numeric, unique per group).
    Gapless and without repeats."""
    offsets = chunk_offsets(df, group_col, order_col, width).select(group_col, _CHUNK, "start")
    chunked = df.withColumn(_CHUNK, _chunk(order_col, width))
    in_chunk = Window.partitionBy(group_col, _CHUNK).orderBy(order_col)
    return (
        chunked.join(offsets, [group_col, _CHUNK])
        .withColumn(out_col, F.col("start") + F.row_number().over(in_chunk))
        .drop(_CHUNK, "start")
    )


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str = "max_before",
    width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with a smaller
    ``order_col`` (unique), NULL for the first row."""
    chunked = df.withColumn(_CHUNK, _chunk(order_col, width))
    maxima = chunked.groupBy(_CHUNK).agg(F.max(value_col).alias("_chunk_max"))
    prior = prefix_before(maxima, [_CHUNK], "_chunk_max", "_prior_max", how="max").select(_CHUNK, "_prior_max")
    earlier_rows = (
        Window.partitionBy(_CHUNK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked.join(prior, _CHUNK)
        .withColumn(out_col, F.greatest(F.col("_prior_max"), F.max(value_col).over(earlier_rows)))
        .drop(_CHUNK, "_prior_max")
    )
