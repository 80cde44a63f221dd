"""Jobs over the export records: file selection, global numbering, JSON
encoding and load validation, against plain Python over the same rows."""

from __future__ import annotations

import fnmatch
import json
import os

import pyarrow.parquet as pq
import pytest

import brute
from starkeep import jobs, spec
from starkeep.operators.numbering import number_rows
from starkeep.plans import feeder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, test_data_dir):
    data_dir = os.path.join(test_data_dir, request.param)
    rows = pq.read_table(os.path.join(data_dir, "feed_rows.parquet")).to_pylist()
    selected = sorted(
        (r for r in rows if "/" not in r["file_path"] and fnmatch.fnmatchcase(r["file_path"], "MOCK_DATA*.csv")),
        key=lambda r: (r["file_path"].encode("utf-8"), r["record_no"]),
    )
    numbered = [dict(r, global_sale_id=i) for i, r in enumerate(selected, start=1)]
    return {"dir": data_dir, "rows": rows, "numbered": numbered}


def test_row_numbering(spark, feed):
    got = sorted(tuple(r) for r in jobs.row_numbering(spark, feed["dir"]).collect())
    want = sorted((r["file_path"], r["record_no"], r["global_sale_id"]) for r in feed["numbered"])
    assert got == want


def test_file_id_ranges(spark, feed):
    files = {}
    for r in feed["numbered"]:
        n, first, last = files.get(r["file_path"], (0, None, None))
        files[r["file_path"]] = (n + 1, first or r["global_sale_id"], r["global_sale_id"])
    want = sorted((f, *v) for f, v in files.items())
    got = sorted(tuple(r) for r in jobs.file_id_ranges(spark, feed["dir"]).collect())
    assert got == want
    # Laws: ranges follow one another from 1 and cover every record.
    assert got and sorted(got, key=lambda r: r[2])[0][2] == 1
    assert max(r[3] for r in got) == len(feed["numbered"])


def test_json_encode_round_trip(spark, feed):
    got = {(r.file_path, r.record_no): json.loads(r.value) for r in jobs.json_encode(spark, feed["dir"]).collect()}
    assert len(got) == len(feed["rows"])
    for r in feed["rows"]:
        obj = got[(r["file_path"], r["record_no"])]
        assert list(obj) == list(spec.CSV_FIELDS)
        assert obj == {f: r[f] for f in spec.CSV_FIELDS}


def test_feed_validation(spark, feed):
    want = []
    for r in feed["numbered"]:
        for f in spec.CSV_FIELDS:
            raw = r[f]
            if raw in (None, ""):
                continue
            problem = None
            if f in spec.INT_FIELDS:
                problem = "not_integer" if brute.to_int(raw) is None else None
            elif f in spec.DECIMAL_FIELDS:
                problem = "not_decimal" if brute.to_decimal(raw, *spec.DECIMAL_FIELDS[f]) is None else None
            elif f in spec.DATE_FIELDS:
                problem = "not_date" if brute.to_date(raw) is None else None
            elif spec.field_width(f) is not None and len(raw) > spec.field_width(f):
                problem = "too_long"
            if problem:
                want.append((r["file_path"], r["record_no"], r["global_sale_id"], f, raw, problem))
    got = sorted(tuple(r) for r in jobs.feed_validation(spark, feed["dir"]).collect())
    assert got == sorted(want)


def test_numbering_spreads_a_hot_file_over_chunks(spark):
    # One group holding most rows is numbered in bounded chunks; the result
    # must not depend on the chunk width.
    rows = [("a", i) for i in range(1, 301)] + [("b", i) for i in range(5, 40, 3)] + [("c", 7)]
    df = spark.createDataFrame(rows, "file_path string, record_no int")
    want = {(f, n): i for i, (f, n) in enumerate(sorted(rows), start=1)}
    for width in (1, 7, 64, 1 << 20):
        got = {(r.file_path, r.record_no): r.global_sale_id for r in number_rows(df, "file_path", "record_no", "global_sale_id", width).collect()}
        assert got == want


def test_file_id_ranges_with_gaps_in_record_numbers(spark):
    rows = [("x.csv", 2), ("x.csv", 9), ("w.csv", 1)]
    df = spark.createDataFrame(rows, "file_path string, record_no int")
    got = sorted(tuple(r) for r in feeder.file_id_ranges(df, width=4).collect())
    assert got == [("w.csv", 1, 1, 1), ("x.csv", 2, 2, 3)]
