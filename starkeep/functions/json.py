"""JSON encoding of flat records and tolerant decoding of messages.

Decoding binds the declared string fields by exact name.  A value counts as a
message only when it is one JSON object (white space around it allowed); every
other value is classified so it can be set aside instead of stopping a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

# Why a topic value is not a message.
PROBLEM_NULL = "null"
PROBLEM_EMPTY = "empty"
PROBLEM_NOT_OBJECT = "not_object"
PROBLEM_MALFORMED = "malformed"


def encode_json(fields: Iterable[str | Column], keep_nulls: bool = True) -> Column:
    """One flat JSON object per row from the given columns.

    With ``keep_nulls`` a NULL cell is written as JSON null instead of being
    left out, so every name appears exactly once.
    """
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false" if keep_nulls else "true"})


# One JSON string; possessive, so that long strings need no stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Whatever comes before the next number outside strings, and that number.
_BARE_NUMBER = rf'(?s)\G((?:[^"0-9-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+)'


def quote_numbers(value: Column) -> Column:
    """JSON text with its bare numbers turned into strings of the same characters.

    JSON readers turn ``1.10`` into 1.1 and ``1e2`` into 100.0; a string keeps
    the text that was sent.
    """
    return F.regexp_replace(value, _BARE_NUMBER, '$1"$2"')


def parse_message(value: Column, schema: T.StructType) -> Column:
    """Parse ``value`` into ``schema`` plus a corrupt-record flag field.

    Names match exactly, unknown names are ignored, a repeated name keeps its
    last value and a JSON number keeps its text.  Single-quoted names are not
    JSON and are flagged.
    """
    with_flag = T.StructType(schema.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])
    return F.from_json(
        quote_numbers(value),
        with_flag,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_FIELD,
            "allowSingleQuotes": "false",
        },
    )


# Closes a JSON array around a value: '[' + value + SENTINEL.  The second element
# is the sentinel exactly when the value is one complete JSON value.
SINGLE_VALUE_SENTINEL = ',"\\u0000"]'


def is_single_json_value(value: Column) -> Column:
    """True when ``value`` holds one JSON value and nothing after it.

    ``from_json`` stops after the first value and ignores what follows, so
    ``{..}{..}`` or ``{..} junk`` would pass; in an array before a sentinel,
    such text is no JSON, or something else comes second.
    """
    second = F.get_json_object(F.concat(F.lit("["), value, F.lit(SINGLE_VALUE_SENTINEL)), "$[1]")
    return F.coalesce(second == F.lit("\0"), F.lit(False))


def is_message(value: Column, parsed: Column) -> Column:
    """True when ``value`` is exactly one JSON object."""
    return (
        value.isNotNull()
        & parsed.isNotNull()
        & parsed[CORRUPT_FIELD].isNull()
        & is_single_json_value(value)
    )


def decode_message(value: Column, schema: T.StructType) -> Column:
    """The parsed struct of a message, NULL when ``value`` is not a message."""
    parsed = parse_message(value, schema)
    return F.when(is_message(value, parsed), parsed)


def message_problem(value: Column) -> Column:
    """Why a non-message value was rejected: null, empty, not_object or malformed.

    Only meaningful on values that are not messages.
    """
    parsed_any = F.try_parse_json(value)
    return (
        F.when(value.isNull(), F.lit(PROBLEM_NULL))
        .when(value.rlike(r"^\s*$"), F.lit(PROBLEM_EMPTY))
        .when(
            is_single_json_value(value) & parsed_any.isNotNull() & ~F.schema_of_variant(parsed_any).startswith("OBJECT"),
            F.lit(PROBLEM_NOT_OBJECT),
        )
        .otherwise(F.lit(PROBLEM_MALFORMED))
    )
