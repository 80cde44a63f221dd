"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB
over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from starkeep import jobs
from starkeep.plans import audits, feeder

CASES = [
    ("row_numbering", jobs.row_numbering, feeder.ROW_NUMBERING_SQL),
    ("file_id_ranges", jobs.file_id_ranges, feeder.FILE_ID_RANGES_SQL),
    ("late_records", jobs.late_records, audits.LATE_RECORDS_SQL),
]


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    return value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job, sql", CASES)
def test_job_matches_sql(spark, test_data_dir, folder, name, job, sql):
    data_dir = os.path.join(test_data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("feed_rows", "topic_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    want = sorted(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    got = sorted(tuple(_norm(v) for v in row) for row in job(spark, data_dir).collect())
    assert got == want
