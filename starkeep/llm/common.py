"""Helpers that the corpus operators share: bounded slices of an Arrow batch,
record-building and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starkeep.session import checkpoint_dir

SLICE_BYTES = 2 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts of a batch as UTF-8 bytes (null: empty), in consecutive lists of
    about ``limit`` bytes, so that working memory doesn't grow with the batch.
    A single longer text comes whole, in a list of its own."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(values):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield values.slice(start, end - start).to_pylist()
        start = end


def struct_type(**fields: str) -> StructType:
    """A struct of ``name="type"`` fields; ``[type]`` stands for an array.  Unlike a
    DDL string it needs no running session."""
    out = StructType()
    for name, kind in fields.items():
        if kind.startswith("["):
            element = StructType().add("element", kind[1:-1])["element"].dataType
            out.add(name, ArrayType(element))
        else:
            out.add(name, kind)
    return out


def struct_array(**columns) -> pa.StructArray:
    """A struct array from ``name=values`` (numpy arrays, lists or Arrow arrays)."""
    arrays = [v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the cluster's shared folder.  What is written there goes when the
    session's file system closes, at the end of the application."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return f"{folder}/data"


def staged(df: DataFrame, name: str, **options: object) -> DataFrame:
    """``df`` written once to the shared folder, with these options of the writer, and read back.

    This cuts lineage in a way that survives lost executors, and lets adaptive
    execution split hot keys in joins over the result, which it can't do for a
    side that still is an aggregate on the join key.
    """
    path = shared_path(df.sparkSession, name)
    df.write.options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_binary(df: DataFrame, column: str, path: str, values_per_file: int = 0) -> None:
    """Writes the binary values of a column as raw bytes to the files of a new folder, in
    order, one file for each partition or ``values_per_file`` values if that isn't 0.  A
    newline byte follows each value.

    Spark's text writer does this on any file system the cluster has, with its usual
    commit of whole tasks, so retried tasks leave nothing behind."""
    df.select(F.col(column).cast("string")).write.option("maxRecordsPerFile", values_per_file).text(
        path, lineSep="\n"
    )


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """The files of such a folder, one row each: path and content (binary)."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
