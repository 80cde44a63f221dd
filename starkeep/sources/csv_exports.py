"""Read a folder of sales CSV exports whose headers may differ between files.

Spark's CSV reader binds columns by position using one header for all files.
Exports from different versions name different columns, so the files are read
without a header and every row is mapped to field names through its own file's
header row:

* the read schema is as wide as the widest line, so no column is lost;
* files are read whole (``multiLine``, so quoted newlines survive) and each file
  sits in one partition, where ``monotonically_increasing_id`` is contiguous;
  the row with the smallest id in a file is its header and the others are
  numbered from it, giving record numbers without a sort;
* the numbered rows are written once to the shared work folder, so headers and
  records come from the same scan however the files were dealt to tasks;
* the header per file comes from a grouped ``min_by`` (one row per file, reduced
  map-side), and is joined back by file name;
* each of the known fields is picked from the cell array at the position its
  name has in that file's header (the last one when a name repeats).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep import spec
from starkeep.session import temporary_dir

DEFAULT_PATTERN = "MOCK_DATA*.csv"


def _glob_escape(path: str) -> str:
    return "".join(f"\\{ch}" if ch in "*?[]{}\\" else ch for ch in path)


def _scan(spark: SparkSession, folder: str, pattern: str) -> tuple[DataFrame, DataFrame]:
    """The rows of the matching files (file_path, _row, _cells), written once to the work folder,
    and each file's header (file_path, _header_row, _header)."""
    path = f"{_glob_escape(folder.rstrip('/'))}/{pattern}"
    try:
        lines = spark.read.text(path)
        lines.schema
    except AnalysisException as exc:
        raise FileNotFoundError(f"no file matching {pattern!r} in {folder}") from exc
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    cells = [f"_c{i}" for i in range((lines.agg(F.max(commas)).first()[0] or 0) + 1)]
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cells])
    raw = (
        spark.read.schema(schema)
        .options(header="false", multiLine="true", escape='"', quote='"', mode="PERMISSIVE", encoding="UTF-8")
        .options(maxColumns=str(len(cells) + 1))
        .csv(path)
    )

    # Names in file metadata are URL-encoded; keep '+' literal while decoding.
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
    staged = temporary_dir(spark, "csv_rows")
    raw.select(
        name.alias("file_path"),
        F.monotonically_increasing_id().alias("_row"),
        F.array(*cells).alias("_cells"),
    ).write.parquet(staged)
    rows = spark.read.parquet(staged)
    headers = rows.groupBy("file_path").agg(
        F.min("_row").alias("_header_row"), F.min_by("_cells", "_row").alias("_header")
    )
    return rows, headers


def read_csv_exports(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    fields: Sequence[str] = spec.CSV_FIELDS,
    with_header: bool = False,
) -> DataFrame:
    """Rows of the files directly in ``folder`` whose name matches ``pattern``.

    Returns ``file_path`` (the file name), ``record_no`` (1-based) and one
    string column per field; an empty cell, a short record or a field missing
    from the file's header all read as ''.  With ``with_header`` a
    ``header_fields`` column lists the names the file's header holds.
    Raises ``FileNotFoundError`` when no file matches.
    """
    rows, headers = _scan(spark, folder, pattern)
    header = F.col("_header")
    size = F.size(header)
    positions = []
    for f in fields:
        from_end = F.array_position(F.reverse(header), F.lit(f))
        positions.append(F.when(from_end > 0, size - from_end).otherwise(F.lit(-1)).cast("int").alias(f"_pos_{f}"))
    extra = [F.filter(header, lambda h: h.isNotNull()).alias("header_fields")] if with_header else []
    headers = headers.select("file_path", "_header_row", *positions, *extra)

    records = rows.join(headers, "file_path").where(F.col("_row") > F.col("_header_row"))
    out = [
        F.col("file_path"),
        (F.col("_row") - F.col("_header_row")).cast("int").alias("record_no"),
        *[F.coalesce(F.get(F.col("_cells"), F.col(f"_pos_{f}")), F.lit("")).alias(f) for f in fields],
    ]
    if with_header:
        out.append(F.col("header_fields"))
    return records.select(*out)


def read_csv_records(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Rows of the matching files with every column of their own file's header, known or not.

    Returns ``file_path``, ``record_no``, ``names`` (the header's names in ascending order,
    compared exactly) and ``cells`` (the record's texts in the same order; an empty cell or a
    short record reads as '').  Of columns with equal names the last one counts.  Raises
    ``FileNotFoundError`` when no file matches.
    """
    rows, headers = _scan(spark, folder, pattern)
    # The rows are as wide as the widest file: a header ends at its last name.
    named = F.transform("_header", lambda name, at: F.struct(F.coalesce(name, F.lit("")).alias("name"), name.isNotNull().alias("set"), at.alias("at")))
    size = F.array_max(F.transform(named, lambda c: F.when(c["set"], c["at"] + 1).otherwise(0)))
    names = F.transform(F.slice(named, 1, F.greatest(size, F.lit(1))), lambda c: c["name"])
    unique = F.array_sort(F.array_distinct("_names"))
    last = lambda name: (F.size("_names") - F.array_position(F.reverse("_names"), name)).cast("int")
    headers = headers.withColumn("_names", names).select("file_path", "_header_row", unique.alias("names"), F.transform(unique, last).alias("_at"))
    return rows.join(headers, "file_path").where(F.col("_row") > F.col("_header_row")).select(
        "file_path",
        (F.col("_row") - F.col("_header_row")).cast("int").alias("record_no"),
        "names",
        F.transform("_at", lambda at: F.coalesce(F.get("_cells", at), F.lit(""))).alias("cells"),
    )
