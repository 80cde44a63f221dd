"""Conversion and decoding rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.functions.casts import parse_mdy_date, to_decimal, to_int
from starkeep.functions.json import decode_message, message_problem
from starkeep.plans.messages import decode_messages
from starkeep.spec import MESSAGE_SCHEMA


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_to_int(spark):
    values = [" 41 ", "+33", "007", "-5", None, "", " ", "12.5", "2.0", "N/A", "three", "12a",
              "2147483648", "2147483647", "-2147483648", "1e3", "\t7", "٣"]
    want = [41, 33, 7, -5, None, None, None, None, None, None, None, None,
            None, 2147483647, -2147483648, None, None, None]
    assert _one(spark, values, to_int) == want


def test_to_decimal(spark):
    values = ["9.995", "8", "1.005", "-1.005", " 12.50 ", ".5", "5.", "$12.00", "1,299.00", "n/a",
              "five", "1e2", "", None, "99999999.995"]
    want = [Decimal("10.00"), Decimal("8.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("12.50"),
            Decimal("0.50"), Decimal("5.00"), None, None, None, None, None, None, None, None]
    assert _one(spark, values, lambda c: to_decimal(c, 10, 2)) == want


def test_rating_and_total_precision(spark):
    assert _one(spark, ["4.25", "99.95", "9.94"], lambda c: to_decimal(c, 3, 1)) == [
        Decimal("4.3"), None, Decimal("9.9")]
    assert _one(spark, ["100000000000.00", "9999999999.99"], lambda c: to_decimal(c, 12, 2)) == [
        None, Decimal("9999999999.99")]


def test_parse_mdy_date(spark):
    values = ["3/4/2025", "03/04/2025", "12/31/2021", "2/30/2025", "13/1/2024", "2025-03-04",
              " 3/4/2025", "3/4/25", "1/5/2021 x", "", None, "2/29/2024", "2/29/2023"]
    want = [dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2021, 12, 31), None, None, None,
            None, None, None, None, None, dt.date(2024, 2, 29), None]
    assert _one(spark, values, parse_mdy_date) == want


def test_decode_message_tolerance(spark):
    # Made-up message texts covering the accepted and rejected shapes.
    values = [
        '{"store_city":"a","sale_quantity":3}',
        '{"store_city":"a","store_city":"b"}',
        '  {"store_name":"x"}  ',
        "{}",
        '{"store_name":null,"other":1}',
        '{"store_name":"1"',
        "not json at all",
        "null",
        "42",
        '[{"store_name":"1"}]',
        "{'store_name':'1'}",
        "﻿{\"store_name\":\"1\"}",
        "",
        None,
        '{"store_name":"1"} x',
        '{"Store_Name":"1"}',
        '{"store_name":"caf\\u00e9\\n"}',
        '{"store_name":"1"}{"store_name":"2"}',
        '{"store_name":"1"},{"store_name":"2"}',
        '{"store_name":"}{"}',
        '{"store_name":"1"}\n',
    ]
    got = _one(spark, values, lambda c: decode_message(c, MESSAGE_SCHEMA))
    fields = [None if r is None else (r["store_name"], r["store_city"], r["sale_quantity"]) for r in got]
    assert fields == [
        (None, "a", "3"),
        (None, "b", None),
        ("x", None, None),
        (None, None, None),
        (None, None, None),
        None, None, None, None, None, None, None, None, None, None,
        (None, None, None),
        ("café\n", None, None),
        None,
        None,
        ("}{", None, None),
        ("1", None, None),
    ]


def test_message_problem(spark):
    values = [None, "", "   ", "null", "42", '"text"', "[1]", '{"a":', "plain", "{'a':'1'}", "﻿{}"]
    assert _one(spark, values, message_problem) == [
        "null", "empty", "empty", "not_object", "not_object", "not_object", "not_object",
        "malformed", "malformed", "malformed", "malformed"]


def test_decode_messages_keeps_repeats(spark):
    df = spark.createDataFrame(
        [(1, '{"id":"1"}'), (2, '{"id":"1"}'), (3, "junk"), (4, None)], "seq long, value string"
    )
    got = [(r.seq, r.id) for r in decode_messages(df, ["id"]).orderBy("seq").collect()]
    assert got == [(1, "1"), (2, "1")]


@pytest.mark.parametrize("pattern, name, ok", [
    ("MOCK_DATA*.csv", "MOCK_DATA.csv", True),
    ("MOCK_DATA*.csv", "MOCK_DATA (12).csv", True),
    ("MOCK_DATA*.csv", "MOCK_DATA (2).csv.bak - Copy.csv", True),
    ("MOCK_DATA*.csv", "MOCK_DATA (2).csv.bak", False),
    ("MOCK_DATA*.csv", "mock_data (3).csv", False),
    ("MOCK_DATA*.csv", "archive/MOCK_DATA (6).csv", False),
    ("MOCK_DATA*.csv", "MOCK_DATAXcsv", False),
])
def test_file_selection(spark, pattern, name, ok):
    from starkeep.plans.feeder import select_export_files

    df = spark.createDataFrame([(name,)], "file_path string")
    assert select_export_files(df, pattern).count() == (1 if ok else 0)


@pytest.mark.parametrize(
    "value, expected",
    [
        # Made-up messages, some of them broken on purpose.
        ('{"id": 1.10}', "1.10"),
        ('{"id": 1e2}', "1e2"),
        ('{"x": "a, \\"id\\": 7,", "id": 12345678.50}', "12345678.50"),
        ('{"x": "' + "\\u00e9" * 50_000 + '", "id": 3}', "3"),
        ('{"id":"1"},2]', None),
        ('{"id":"1"},{"id":"2"}] junk', None),
        ('{"id":01}', None),
    ],
)
def test_message_numbers_and_single_value(spark, value, expected):
    schema = T.StructType([T.StructField("id", T.StringType())])
    df = spark.createDataFrame([(value,)], "value string")
    message = df.select(decode_message(F.col("value"), schema).alias("m")).first().m
    assert (message and message.id) == expected


def test_rejected_values_and_casts(spark):
    values = ["42 records", "[1] x", "null x", '"a" "b"', "[1]"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    reasons = [r[0] for r in df.select(message_problem(F.col("value"))).collect()]
    assert reasons == ["malformed"] * 4 + ["not_object"]
    df = spark.createDataFrame([("41\n", "8\n", "1/1/0000")], "i string, d string, t string")
    assert tuple(df.select(to_int("i"), to_decimal("d", 10, 2), parse_mdy_date("t")).first()) == (None, None, None)
