"""Shards along a Hilbert curve, so that files can be skipped by any of several columns.

Each dimension is cut into ``2 ** BITS`` ranks at quantiles over all rows.  The ranks are
a row's cell, and the Hilbert curve visits neighbouring cells one after another: a run of
the curve spans few values of every dimension, and readers skip a file by the minimum and
maximum of whichever column they filter on.  Rows are sorted by curve index and the order
is cut into runs whose row counts differ by one at most.

Text dimensions are ranked by their first ``PREFIX_BYTES`` bytes.  A null comes before all
values.  Within a cell, rows with equal texts lie next to each other.  Repeated rows take
one place each.  A cell may hold any share of the rows; it is then cut like the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starkeep.llm.common import staged

SHARDS = 8
BITS = 4
DIMENSIONS = ("lang", "source", "n_chars")
PREFIX_BYTES = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of a (rows, dimensions) array of ranks.

    Works down from the highest bit.  At each level the bits of all dimensions name a
    corner of the cube; going to the next level mirrors or swaps axes so that the curve
    enters each sub-cube where it left the one before.  The corners are then put in the
    order of a Gray code."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(n):
            high = (x[axis] >> level & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swapped)
            x[axis] ^= swapped
    corners = np.zeros((bits, x.shape[1]), np.int64)
    for level in range(bits):
        for axis in range(n):
            corners[level] = corners[level] << 1 | (x[axis] >> level & 1)
    index, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for bit in range(n - 1, -1, -1):
            parity ^= corners[level] >> bit & 1
            index = index << 1 | parity
    return index


@F.arrow_udf(LongType())
def curve_index(cells: pa.Array) -> pa.Array:
    ranks = cells.flatten().to_numpy(zero_copy_only=False).reshape(len(cells), -1)
    return pa.array(hilbert_index(ranks, BITS))


def ordered_number(docs: DataFrame, name: str) -> Column:
    """A number that sorts as the column does, -1 for null."""
    column = F.col(f"`{name}`")
    if dict(docs.dtypes)[name] == "string":
        prefix = F.rpad(F.hex(F.substring(column.cast("binary"), 1, PREFIX_BYTES)), 2 * PREFIX_BYTES, "0")
        column = F.conv(prefix, 16, 10)
    return F.coalesce(column.cast("double"), F.lit(-1.0))


def with_shards(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """(row, shard, slot): each input row as a struct, its shard and its place in there."""
    numbers = [ordered_number(docs, name) for name in dimensions]
    fractions = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = docs.select([F.percentile_approx(x, fractions, 10_000) for x in numbers]).first()
    ranks = [
        sum(((x > cut).cast("int") for cut in found or []), F.lit(0)) for x, found in zip(numbers, cuts)
    ]
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    placed = docs.select(row.alias("row"), F.array(*ranks).alias("cell")).withColumn("index", curve_index("cell"))
    key = ["index", F.xxhash64("row.text"), "row.doc_id"]
    placed = placed.repartitionByRange(*key).sortWithinPartitions(*key).select(
        "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")
    )
    placed = staged(placed, "curve-order")
    parts = placed.groupBy("part").agg(F.count("at").alias("rows"), F.min("at").alias("first"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    parts = parts.select(
        "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    return (
        placed.join(staged(parts, "curve-parts"), "part")
        .withColumn("place", F.col("at") + F.col("shift"))
        .withColumn("shard", F.expr(f"cast(place * {shards} div total as int)"))
        .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
        .select("row", "shard", "slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> None:
    """Writes the rows below a new folder, one subfolder a shard, in the order of the curve."""
    placed = with_shards(docs, shards, dimensions).repartitionByRange("shard", "slot")
    placed.sortWithinPartitions("shard", "slot").select("row.*", F.col("shard").alias("_shard")).write.partitionBy(
        "_shard"
    ).parquet(path)


def shard_report(docs: DataFrame) -> DataFrame:
    """One row per document: size, checksum, shard and slot."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    narrow = docs.select(
        "doc_id", *DIMENSIONS, (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text"),
    )
    return with_shards(narrow).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every row of ``documents``."""
    return shard_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
