"""From topic records to typed sales messages.

``decode_messages`` keeps the records whose value is one JSON object and binds
the declared string fields; ``typed_view`` converts ids, numbers and dates and
renames the ids.  Both are plain projections, so they run per partition without
a shuffle and serve batch and streaming alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep import spec
from starkeep.functions.casts import parse_mdy_date, to_decimal, to_int
from starkeep.functions.json import is_message, message_problem, parse_message


def decode_messages(
    records: DataFrame,
    fields: Sequence[str] = spec.MESSAGE_FIELDS,
    keep: Sequence[str] = ("seq",),
) -> DataFrame:
    """One row per record whose value is a message: ``keep`` columns plus ``fields``.

    Records that are not one JSON object are skipped.  Decoding only the fields
    a query needs keeps the parser's work small.
    """
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    parsed_col = "_parsed"
    # Parse once into a column, then decide and expand from that column.  A
    # zero- or one-element array expanded by ``inline`` drops non-messages
    # without a Filter, which the optimizer would push below the projection
    # and so parse every value a second time.
    with_parsed = records.select(
        *keep, "value", parse_message(F.col("value"), schema).alias(parsed_col)
    )
    parsed = F.col(parsed_col)
    one_or_none = F.when(
        is_message(F.col("value"), parsed),
        F.array(F.struct(*[parsed[f].alias(f) for f in fields])),
    ).otherwise(F.array().cast(T.ArrayType(schema)))
    return with_parsed.select(*keep, F.inline(one_or_none))


def classify_records(records: DataFrame, fields: Sequence[str] = spec.MESSAGE_FIELDS) -> DataFrame:
    """Records with their parse: ``_message`` holds the decoded fields of a
    message and is NULL for every other record.  Persist it to derive both the
    messages and the quarantine from a single parse."""
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    with_parsed = records.select(
        *records.columns, parse_message(F.col("value"), schema).alias("_parsed")
    )
    parsed = F.col("_parsed")
    message = F.when(is_message(F.col("value"), parsed), F.struct(*[parsed[f].alias(f) for f in fields]))
    return with_parsed.select(*records.columns, message.alias("_message"))


NO_SEQUENCE = "no_sequence"
# Digits only, below 10^18.
_SEQUENCE_TEXT = r"\A0*[0-9]{1,18}\z"


def producer_number(text: F.Column) -> F.Column:
    """A producer's sequence number as a long; NULL unless it is made of digits alone and below 10^18."""
    return F.when(text.rlike(_SEQUENCE_TEXT), text.try_cast("long"))


def classify_by_producer(records: DataFrame) -> DataFrame:
    """Like ``classify_records``, for a topic of several partitions: ``seq`` is the producer's own
    number, then partition and offset, which decide only between equal numbers.

    A message without a valid number has no place in that order.  Its ``_message`` is NULL and
    ``_problem`` says why, so it goes to the quarantine."""
    classified = classify_records(records, (*spec.MESSAGE_FIELDS, spec.PRODUCER_SEQ_FIELD))
    number = producer_number(F.col("_message")[spec.PRODUCER_SEQ_FIELD])
    order = F.struct(
        number.alias("number"), F.col("topic_partition").cast("long").alias("topic_partition"), F.col("offset").cast("long").alias("offset")
    )
    return classified.select(
        order.alias("seq"), "ts", "value",
        F.when(number.isNotNull(), F.col("_message")).alias("_message"),
        F.when(F.col("_message").isNotNull() & number.isNull(), F.lit(NO_SEQUENCE)).alias("_problem"),
    )


def messages_of(classified: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """The decoded messages of a classified frame."""
    return classified.where(F.col("_message").isNotNull()).select(*keep, "_message.*")


def quarantine_of(classified: DataFrame) -> DataFrame:
    """The records of a classified frame that yield no message, with the reason."""
    reason = message_problem(F.col("value"))
    if "_problem" in classified.columns:
        reason = F.coalesce("_problem", reason)
    return classified.where(F.col("_message").isNull()).select("seq", "ts", "value", reason.alias("reason"))


def records_by_kind(records: DataFrame, messages: bool) -> DataFrame:
    """The records whose value is (``messages=True``) or is not a message,
    columns unchanged.

    The value is parsed once into a column and rows are kept by expanding a
    zero- or one-element array, so no Filter can be pushed below the parse and
    evaluate it twice.
    """
    columns = records.columns
    with_parsed = records.select(*columns, parse_message(F.col("value"), T.StructType([])).alias("_parsed"))
    flag = F.coalesce(is_message(F.col("value"), F.col("_parsed")), F.lit(False))
    keep = flag if messages else ~flag
    row_type = T.StructType(records.schema.fields)
    kept = F.when(keep, F.array(F.struct(*[F.col(c) for c in columns]))).otherwise(
        F.array().cast(T.ArrayType(row_type))
    )
    return with_parsed.select(F.inline(kept))


def quarantine(records: DataFrame) -> DataFrame:
    """Records that yield no message, with the reason they were set aside."""
    return records_by_kind(records, messages=False).select(
        "seq", "ts", "value", message_problem(F.col("value")).alias("reason")
    )


def typed_expressions() -> dict[str, F.Column]:
    """typed column name -> expression over the raw message fields."""
    exprs: dict[str, F.Column] = {}
    for field in spec.MESSAGE_FIELDS:
        if field in spec.DROPPED_FIELDS:
            continue
        name = spec.typed_column_name(field)
        if field in spec.INT_FIELDS:
            exprs[name] = to_int(F.col(field))
        elif field in spec.DECIMAL_FIELDS:
            precision, scale = spec.DECIMAL_FIELDS[field]
            exprs[name] = to_decimal(F.col(field), precision, scale)
        elif field in spec.DATE_FIELDS:
            exprs[name] = parse_mdy_date(F.col(field))
        else:
            exprs[name] = F.col(field)
    return exprs


def typed_view(messages: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """The 49-column typed view of decoded messages, after the ``keep`` columns."""
    exprs = typed_expressions()
    return messages.select(*keep, *[exprs[c].alias(c) for c in spec.typed_columns()])


def source_fields(typed_columns: Sequence[str]) -> list[str]:
    """The raw message fields that feed the given typed columns, in message order."""
    wanted = set(typed_columns)
    return [f for f in spec.MESSAGE_FIELDS if spec.typed_column_name(f) in wanted]


def typed_messages(
    records: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = ("seq",),
) -> DataFrame:
    """Decode and convert topic records in one projection.

    With ``columns`` only those typed columns are produced and only their raw
    fields are decoded, so a query pays for the fields it reads.
    """
    wanted = list(columns) if columns is not None else spec.typed_columns()
    messages = decode_messages(records, source_fields(wanted), keep=keep)
    exprs = typed_expressions()
    return messages.select(*keep, *[exprs[c].alias(c) for c in wanted])


def converted_fields() -> list[str]:
    """Raw fields that conversion can turn into NULL, in message order."""
    return [
        f
        for f in spec.MESSAGE_FIELDS
        if f in spec.INT_FIELDS or f in spec.DECIMAL_FIELDS or f in spec.DATE_FIELDS
    ]


def conversion_failures(messages: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per (message, field) whose non-blank text converts to NULL.

    The fields are checked in one pass: each becomes an optional struct in an
    array, and ``inline`` emits the present ones.
    """
    exprs = typed_expressions()
    checks = []
    for field in converted_fields():
        raw = F.col(field)
        failed = raw.isNotNull() & (raw != "") & exprs[spec.typed_column_name(field)].isNull()
        checks.append(F.when(failed, F.struct(F.lit(field).alias("field"), raw.alias("raw"))))
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return messages.select(*keep, F.inline(failures))
