"""Streams whose results depend on corrections: sales per hour, and a topic of several
partitions ordered by its producer.  Both in several batches, with a stop and a restart."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import brute
from starkeep import jobs, spec
from starkeep.plans.messages import NO_SEQUENCE, classify_by_producer
from starkeep.sources.topic import read_topic_stream
from starkeep.streaming import hourly_sales, star_job


def cut(table, folder, parts, order):
    table = table.sort_by(order)
    for i in range(parts):
        lo, hi = i * table.num_rows // parts, (i + 1) * table.num_rows // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))
    return str(folder)


def hours(records):
    """Sales per hour by the latest message of each sale."""
    sales = {}
    at = {r["seq"]: r["ts"] for r in records}
    for seq, message in brute.messages(records):
        row = brute.typed(message)
        if row["sale_id"] is not None:
            sales[row["sale_id"]] = at[seq].replace(minute=0, second=0, microsecond=0), row["sale_total_price"] or Decimal(0)
    out = defaultdict(lambda: [0, Decimal(0)])
    for hour, amount in sales.values():
        out[hour][0] += 1
        out[hour][1] += amount
    return sorted((hour.replace(tzinfo=None), n, total) for hour, (n, total) in out.items())


def test_hourly_sales_in_batches_with_a_restart(spark, sf001, tmp_path, monkeypatch):
    table = pq.read_table(os.path.join(sf001, "topic_records.parquet"))
    (tmp_path / "topic").mkdir()
    # By partition and offset, so that later messages also come in earlier batches.
    topic = cut(table, tmp_path / "topic", 6, [("topic_partition", "descending"), ("offset", "ascending")])
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")

    def drain():
        records = read_topic_stream(spark, topic, max_files_per_trigger=1)
        hourly_sales.run_hourly_sales_stream(records, target, checkpoint, {"availableNow": True}, compact_every=2).awaitTermination()

    publish = hourly_sales.HourlySalesWriter._publish

    def stop(self, spark, batch_id):
        if batch_id == 3:
            raise RuntimeError("stopped after two of the batch's writes")
        publish(self, spark, batch_id)

    monkeypatch.setattr(hourly_sales.HourlySalesWriter, "_publish", stop)
    with pytest.raises(StreamingQueryException):
        drain()
    monkeypatch.undo()
    drain()
    want = hours(table.to_pylist())
    assert sorted(map(tuple, hourly_sales.read_hourly_sales(spark, target).collect())) == want
    # The totals published last for each hour are the final ones.
    last = {}
    for row in spark.read.parquet(f"{target}/updates").orderBy("batch_id").collect():
        last[row.hour] = (row.n_sales, row.total_sales)
    assert sorted((hour, *total) for hour, total in last.items() if total[0]) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_sales_job(spark, test_data_dir, folder):
    folder = os.path.join(test_data_dir, folder)
    records = pq.read_table(os.path.join(folder, "topic_records.parquet")).to_pylist()
    got = jobs.stream_hourly_sales(spark, folder)
    assert dict(got.dtypes) == {"hour": "timestamp", "n_sales": "bigint", "total_sales": "decimal(22,2)"}
    assert sorted(map(tuple, got.collect())) == hours(records)


def by_producer(records):
    """Messages in the order of sending, and the records without a place in it."""
    ordered, unordered = [], 0
    for r in records:
        message = brute.decode(r["value"])
        number = None if message is None else json.loads(r["value"], parse_int=str, parse_float=str).get("producer_seq")
        if message is None or not isinstance(number, str) or not re.fullmatch("0*[0-9]{1,18}", number):
            unordered += 1
        else:
            ordered.append(((int(number), r["topic_partition"], r["offset"]), brute.typed(message)))
    return ordered, unordered


def test_partitioned_topic_in_batches(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "partition_records.parquet"))
    (tmp_path / "topic").mkdir()
    topic = cut(table, tmp_path / "topic", 5, [("offset", "descending")])
    target = str(tmp_path / "target")

    def stop(table_name, batch_id):
        if batch_id == 2 and table_name == "dim_store":
            raise RuntimeError("stopped within a batch")

    for hook in (stop, None):
        query = star_job.run_star_stream(
            read_topic_stream(spark, topic, max_files_per_trigger=1, schema=spec.PARTITION_SCHEMA), target, str(tmp_path / "checkpoint"),
            {"availableNow": True}, "report", hook, classify=classify_by_producer,
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            assert hook is not None
    ordered, unordered = by_producer(table.to_pylist())
    star, expected = star_job.read_star(spark, target), brute.star(ordered)
    for t in spec.STAR:
        want = sorted((tuple(r[c] for c in t.column_names) for r in expected[t.name].values()), key=repr)
        assert sorted(map(tuple, star[t.name].collect()), key=repr) == want, t.name
    quarantined = star_job.read_side_table(spark, target, star_job.QUARANTINE)
    assert quarantined.count() == unordered and not quarantined.where(f"reason = '{NO_SEQUENCE}'").isEmpty()


def test_partitioned_topic_job(spark, odd_dir):
    ordered, _ = by_producer(pq.read_table(os.path.join(odd_dir, "partition_records.parquet")).to_pylist())
    want = [tuple(r[c] for c in spec.DIM_PRODUCT.column_names) for r in brute.star(ordered)["dim_product"].values()]
    assert sorted(map(tuple, jobs.partitioned_topic_to_star(spark, odd_dir).collect()), key=repr) == sorted(want, key=repr)
