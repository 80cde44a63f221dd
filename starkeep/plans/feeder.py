"""The feeder: select export files, number their records globally, and encode
each record as the JSON message the star job consumes.

Numbering follows file-name order (plain code-point comparison) and then
record order, restarting at 1 on every run.  It is computed per bounded chunk
plus a small table of chunk offsets, so no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep import spec
from starkeep.functions.casts import parse_mdy_date, to_decimal, to_int
from starkeep.functions.json import encode_json
from starkeep.operators.numbering import DEFAULT_CHUNK_WIDTH, chunk_offsets, number_rows
from starkeep.sources.csv_exports import DEFAULT_PATTERN

SALE_NUMBER = "global_sale_id"


def glob_regex(pattern: str) -> str:
    """A Java regular expression matching exactly what a file-name glob with
    ``*`` and ``?`` matches (case-sensitive)."""
    out = []
    literal = []
    for ch in pattern:
        if ch in "*?":
            if literal:
                out.append("\\Q" + "".join(literal) + "\\E")
                literal = []
            out.append("(?s:.*)" if ch == "*" else "(?s:.)")
        else:
            literal.append(ch)
    if literal:
        out.append("\\Q" + "".join(literal) + "\\E")
    return "^" + "".join(out) + "$"


def select_export_files(rows: DataFrame, pattern: str = DEFAULT_PATTERN, path_col: str = "file_path") -> DataFrame:
    """Rows of files directly in the drop folder whose name matches ``pattern``."""
    path = F.col(path_col)
    return rows.where(~path.contains("/") & path.rlike(glob_regex(pattern)))


def number_records(rows: DataFrame, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``global_sale_id``: the 1-based position in (file_path, record_no) order."""
    return number_rows(rows, "file_path", "record_no", SALE_NUMBER, width)


def file_id_ranges(rows: DataFrame, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per file: its record count and first and last global sale number,
    read off the chunk offsets without touching the records again."""
    offsets = chunk_offsets(rows, "file_path", "record_no", width)
    return offsets.groupBy("file_path").agg(
        F.sum("n").cast("long").alias("n_records"),
        (F.min("start") + 1).cast("long").alias("first_id"),
        F.max(F.col("start") + F.col("n")).cast("long").alias("last_id"),
    )


def encode_records(rows: DataFrame) -> DataFrame:
    """file_path, record_no and one JSON object of the 50 cells (NULL as null)."""
    return rows.select("file_path", "record_no", encode_json(list(spec.CSV_FIELDS)).alias("value"))


def feed_messages(numbered: DataFrame) -> DataFrame:
    """The messages a feeder run sends: the header fields of each record as
    strings plus ``global_sale_id`` as decimal text.

    ``numbered`` comes from ``read_csv_exports(with_header=True)`` and
    ``number_records``; fields missing from a file's header are left out.
    """
    header = F.col("header_fields")
    present = [
        F.when(F.array_contains(header, F.lit(f)), F.col(f)).alias(f)
        for f in spec.CSV_FIELDS
        if f != SALE_NUMBER
    ]
    value = encode_json([*present, F.col(SALE_NUMBER).cast("string").alias(SALE_NUMBER)], keep_nulls=False)
    return numbered.select(SALE_NUMBER, "file_path", "record_no", value.alias("value"))


def whole_messages(numbered: DataFrame, sequence_after: int | None = None) -> DataFrame:
    """The messages of records read by ``read_csv_records``: a JSON object with one string field
    for each column of the record's own file, known to the star or not, and ``global_sale_id``.

    With ``sequence_after``, the greatest number that the topic holds, each message also carries
    ``producer_seq``, which goes on from there.  Columns of these names in a file are replaced.
    Returns global_sale_id, file_path, record_no, names, cells (all fields, by name) and value.
    """
    number = F.col(SALE_NUMBER)
    added = {SALE_NUMBER: number}
    if sequence_after is not None:
        added[spec.PRODUCER_SEQ_FIELD] = F.lit(sequence_after).cast("long") + number
    own = F.filter(F.arrays_zip("names", "cells"), lambda field: ~field["names"].isin(*added))
    more = [F.struct(F.lit(name).alias("names"), text.cast("string").alias("cells")) for name, text in added.items()]
    fields = numbered.withColumn("_fields", F.array_sort(F.concat(own, F.array(*more))))
    return fields.select(
        SALE_NUMBER, "file_path", "record_no", F.col("_fields.names").alias("names"), F.col("_fields.cells").alias("cells"),
        F.to_json(F.map_from_entries("_fields")).alias("value"),
    )


def records_as_messages(numbered: DataFrame) -> DataFrame:
    """Numbered CSV records as decoded messages arriving in number order:
    ``seq`` is the sale number and every cell keeps its text."""
    return numbered.select(
        F.col(SALE_NUMBER).alias("seq"),
        *[F.col(f) for f in spec.CSV_FIELDS],
        F.col(SALE_NUMBER).cast("string").alias(SALE_NUMBER),
    )


def feed_validation(numbered: DataFrame) -> DataFrame:
    """Cells the star job cannot load cleanly: non-blank text that converts to
    NULL (not_integer / not_decimal / not_date) or text longer than the
    narrowest column it feeds (too_long, counted in characters)."""
    checks = []
    for field in spec.CSV_FIELDS:
        raw = F.col(field)
        blank = raw.isNull() | (raw == "")
        if field in spec.INT_FIELDS:
            problem = F.when(~blank & to_int(raw).isNull(), F.lit("not_integer"))
        elif field in spec.DECIMAL_FIELDS:
            p, s = spec.DECIMAL_FIELDS[field]
            problem = F.when(~blank & to_decimal(raw, p, s).isNull(), F.lit("not_decimal"))
        elif field in spec.DATE_FIELDS:
            problem = F.when(~blank & parse_mdy_date(raw).isNull(), F.lit("not_date"))
        else:
            width = spec.field_width(field)
            if width is None:
                continue
            problem = F.when(F.char_length(raw) > width, F.lit("too_long"))
        checks.append(
            F.when(
                problem.isNotNull(),
                F.struct(F.lit(field).alias("field"), raw.alias("raw"), problem.alias("problem")),
            )
        )
    return numbered.select(
        "file_path", "record_no", SALE_NUMBER, F.inline(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    )


def feed_to_topic_folder(spark, csv_folder: str, topic_folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The feeder job, offline: scan the selected export files, number the
    records, encode them and append them to a topic folder in number order.

    Returns the published messages (global_sale_id, file_path, record_no,
    value).  Running it again on the same files publishes the same messages
    again under the same numbers.
    """
    from starkeep.sinks.topic_sink import publish_to_folder
    from starkeep.sources.csv_exports import read_csv_exports

    scanned = read_csv_exports(spark, csv_folder, pattern, with_header=True)
    messages = feed_messages(number_records(scanned))
    publish_to_folder(messages, topic_folder)
    return messages


def feed_all_columns(spark, csv_folder: str, topic_folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The feeder job for exports that hold columns the star does not know: like
    ``feed_to_topic_folder``, but each message carries every column of its file's header."""
    from starkeep.sinks.topic_sink import publish_to_folder
    from starkeep.sources.csv_exports import read_csv_records

    messages = whole_messages(number_records(read_csv_records(spark, csv_folder, pattern)))
    publish_to_folder(messages, topic_folder)
    return messages


def feed_next_run(spark, csv_folder: str, topic_folder: str, pattern: str = DEFAULT_PATTERN) -> int:
    """One more feeder run into a topic of several partitions that already holds messages.

    Sale numbers start at 1 again, but ``producer_seq`` goes on from the greatest one in the
    topic, so every new message is later than all old ones.  Returns that greatest number."""
    from starkeep.sinks.topic_sink import publish_in_sequence, topic_end
    from starkeep.sources.csv_exports import read_csv_records

    numbered = number_records(read_csv_records(spark, csv_folder, pattern))
    end = topic_end(spark, topic_folder)
    publish_in_sequence(whole_messages(numbered, end.producer_seq), topic_folder, end)
    return end.producer_seq


def feed_to_kafka(
    spark, csv_folder: str, bootstrap_servers: str, topic: str, run: int, pattern: str = DEFAULT_PATTERN
) -> None:
    """The feeder job: the same messages, sent to a Kafka topic as feeder run ``run``."""
    from starkeep.sinks.topic_sink import publish_to_kafka
    from starkeep.sources.csv_exports import read_csv_exports

    scanned = read_csv_exports(spark, csv_folder, pattern, with_header=True)
    publish_to_kafka(feed_messages(number_records(scanned)), bootstrap_servers, topic, run)


def backfill_star(
    spark, csv_folder: str, target: str, pattern: str = DEFAULT_PATTERN, on_violation: str = "fail"
) -> dict[str, DataFrame]:
    """Build the star straight from the export files, as the feeder followed
    by the streaming job would, without a topic.

    Records arrive in sale-number order and every cell keeps its text ('' for
    empty).  Writes the five dimensions, then the fact, then the values that
    fail to convert, each to ``<target>/<table>``; returns the written tables.
    Existing tables in ``target`` are never replaced: the write fails instead.
    Rows that the target's keys and text widths would reject fail the backfill
    before anything is written; with ``on_violation='report'`` they are listed
    in ``<target>/_violations`` and written all the same.
    """
    from starkeep.plans.messages import conversion_failures, typed_view
    from starkeep.plans.star import star_table
    from starkeep.plans.targets import check_constraints
    from starkeep.session import written
    from starkeep.sources.csv_exports import read_csv_exports

    stored = {}

    def store(name: str, rows: DataFrame) -> None:
        path = f"{target.rstrip('/')}/{name}"
        rows.write.mode("errorifexists").parquet(path)
        stored[name] = spark.read.parquet(path)

    messages = records_as_messages(written(number_records(read_csv_exports(spark, csv_folder, pattern)), "numbered_records"))
    typed = typed_view(messages)
    tables = {table.name: written(star_table(typed, table), table.name) for table in spec.STAR}
    check_constraints(tables, on_violation, lambda found: store("_violations", found), check_duplicates=False)
    for name, rows in tables.items():
        store(name, rows)
    store("_cast_failures", conversion_failures(messages))
    return stored


# The same numbering and file ranges in plain SQL over the export records
# (DuckDB dialect), as an independent statement of what the jobs compute.
ROW_NUMBERING_SQL = """
SELECT file_path, record_no,
       row_number() OVER (ORDER BY file_path, record_no) AS global_sale_id
FROM (SELECT DISTINCT file_path, record_no FROM feed_rows
      WHERE file_path NOT LIKE '%/%' AND file_path GLOB 'MOCK_DATA*.csv')
"""

FILE_ID_RANGES_SQL = """
SELECT file_path, count(*) AS n_records, min(global_sale_id) AS first_id, max(global_sale_id) AS last_id
FROM (
  SELECT file_path, row_number() OVER (ORDER BY file_path, record_no) AS global_sale_id
  FROM (SELECT DISTINCT file_path, record_no FROM feed_rows
        WHERE file_path NOT LIKE '%/%' AND file_path GLOB 'MOCK_DATA*.csv')
)
GROUP BY file_path
"""
