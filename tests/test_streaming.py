"""The streaming star job: several micro-batches, a stop in the middle of a
batch's writes, a replay from scratch, and the running table counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import brute
from starkeep import spec
from starkeep.sinks import parquet_log
from starkeep.sources.topic import read_topic_stream
from starkeep.streaming import star_job


@pytest.fixture(scope="module")
def topic(test_data_dir, tmp_path_factory):
    """The sf0.01 topic cut into six files by arrival, so a stream reading one
    file per trigger sees six batches; plus the expected star."""
    source = os.path.join(test_data_dir, "sf0.01", "topic_records.parquet")
    table = pq.read_table(source).sort_by("seq")
    folder = tmp_path_factory.mktemp("topic")
    n = table.num_rows
    for i in range(6):
        lo, hi = i * n // 6, (i + 1) * n // 6
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))
    records = table.to_pylist()
    typed = [(seq, brute.typed(m)) for seq, m in brute.messages(records)]
    return {"folder": str(folder), "star": brute.star(typed), "records": records}


def _key(row):
    return repr(row)


def _assert_star_equal(spark, target, expected):
    star = star_job.read_star(spark, target)
    for t in spec.STAR:
        got = sorted((tuple(r) for r in star[t.name].collect()), key=_key)
        want = sorted((tuple(r[c] for c in t.column_names) for r in expected[t.name].values()), key=_key)
        assert got == want, t.name


def _drain(spark, folder, target, checkpoint, on_violation="report", **kwargs):
    query = star_job.run_star_stream(
        read_topic_stream(spark, folder, max_files_per_trigger=1),
        target,
        checkpoint,
        trigger={"availableNow": True},
        on_violation=on_violation,
        **kwargs,
    )
    query.awaitTermination()
    return query


def test_batches_equal_batch_build(spark, topic, scratch):
    target = os.path.join(scratch, "target")
    _drain(spark, topic["folder"], target, os.path.join(scratch, "cp"))
    batches = {p for p in os.listdir(os.path.join(target, "fact_sales")) if p.startswith("batch_id=")}
    assert len(batches) == 6
    _assert_star_equal(spark, target, topic["star"])
    # Side tables: every non-message record is quarantined once.
    quarantined = star_job.read_side_table(spark, target, star_job.QUARANTINE)
    assert quarantined.count() == sum(1 for r in topic["records"] if brute.decode(r["value"]) is None)


def test_small_tables_take_one_file_a_batch(spark, topic, scratch):
    """However many shuffle partitions there are, a batch's few rows are not spread over them."""
    target, before = os.path.join(scratch, "target"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _drain(spark, topic["folder"], target, os.path.join(scratch, "cp"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for t in spec.STAR:
        for batch in range(6):
            files = os.listdir(parquet_log.batch_path(os.path.join(target, t.name), batch))
            assert sum(name.endswith(".parquet") for name in files) == 1, (t.name, batch)
    _assert_star_equal(spark, target, topic["star"])


def test_restart_after_stop_mid_batch(spark, topic, scratch):
    target, checkpoint = os.path.join(scratch, "target"), os.path.join(scratch, "cp")

    def stop_in_batch_two(table_name, batch_id):
        if batch_id == 2 and table_name == "dim_product":
            raise RuntimeError("stopped after three of six writes")

    with pytest.raises(StreamingQueryException):
        _drain(spark, topic["folder"], target, checkpoint, on_table_written=stop_in_batch_two)
    assert not os.path.exists(os.path.join(target, "fact_sales", "batch_id=2"))
    _drain(spark, topic["folder"], target, checkpoint)
    _assert_star_equal(spark, target, topic["star"])


def test_replay_from_scratch_changes_nothing(spark, topic, scratch):
    target = os.path.join(scratch, "target")
    _drain(spark, topic["folder"], target, os.path.join(scratch, "cp1"))
    _drain(spark, topic["folder"], target, os.path.join(scratch, "cp2"))
    _assert_star_equal(spark, target, topic["star"])


def test_compaction_is_stable(spark, topic, scratch):
    target = os.path.join(scratch, "target")
    _drain(spark, topic["folder"], target, os.path.join(scratch, "cp"))
    table_dir = star_job.table_dir(target, "fact_sales")
    once = parquet_log.compact(spark, table_dir, ["sale_id"], os.path.join(scratch, "c1"))
    twice = parquet_log.compact(spark, os.path.join(scratch, "c1"), ["sale_id"], os.path.join(scratch, "c2"))
    assert sorted(map(tuple, once.collect()), key=_key) == sorted(map(tuple, twice.collect()), key=_key)
    assert once.count() == len(topic["star"]["fact_sales"])


def test_running_counts(spark, topic, scratch):
    counts_dir = os.path.join(scratch, "counts")
    query = star_job.run_table_counts_stream(
        read_topic_stream(spark, topic["folder"], max_files_per_trigger=1),
        counts_dir,
        os.path.join(scratch, "cp"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    got = dict(tuple(r) for r in star_job.read_table_counts(spark, counts_dir).collect())
    assert got == {t.name: len(topic["star"][t.name]) for t in spec.STAR}
    deltas = parquet_log.read_log(spark, counts_dir)
    assert deltas.where("n_new < 0").count() == 0


def test_violations_fail_the_batch_before_any_write(spark, scratch):
    import datetime as dt
    import json as _json

    # A made-up message whose e-mail is longer than the customer column allows.
    message = _json.dumps({"global_sale_id": "1", "sale_customer_id": "5", "customer_email": "x" * 201 + "@example.com"})
    folder = os.path.join(scratch, "topic")
    spark.createDataFrame([(0, 0, 0, dt.datetime(2026, 3, 2), message)], spec.TOPIC_SCHEMA).coalesce(1).write.parquet(folder)
    target = os.path.join(scratch, "target")
    with pytest.raises(StreamingQueryException, match="too_long"):
        _drain(spark, folder, target, os.path.join(scratch, "cp1"), on_violation="fail")
    assert not os.path.exists(os.path.join(target, "dim_customer"))
    _drain(spark, folder, target, os.path.join(scratch, "cp2"), on_violation="report")
    violations = star_job.read_side_table(spark, target, star_job.VIOLATIONS).collect()
    assert [(v.table_name, v.column_name, v.kind, v.value_length) for v in violations] == [
        ("dim_customer", "email", "too_long", 213)
    ]


def test_sink_status(spark, topic, scratch):
    target = os.path.join(scratch, "target")
    _drain(spark, topic["folder"], target, os.path.join(scratch, "cp"))
    status = {r.table_name: r for r in star_job.sink_status(spark, target).collect()}
    assert set(status) == {t.name for t in spec.STAR}
    for t in spec.STAR:
        assert status[t.name].n_batches == 6
        assert status[t.name].n_keys == len(topic["star"][t.name])
        assert status[t.name].n_rows_written >= status[t.name].n_keys


def test_compacted_columns_end_with_seq(spark, topic, scratch):
    target = os.path.join(scratch, "target")
    _drain(spark, topic["folder"], target, os.path.join(scratch, "cp"))
    compacted = parquet_log.compact(spark, star_job.table_dir(target, "fact_sales"), ["sale_id"], os.path.join(scratch, "c"))
    assert compacted.columns == [*spec.FACT_SALES.column_names, "seq"]


def test_read_compacted_plus_later_batches(spark, topic, scratch):
    # First half of the topic, compact, then the rest: compacted table plus
    # later batch folders equals reading every folder.
    target, checkpoint = os.path.join(scratch, "target"), os.path.join(scratch, "cp")
    files = sorted(os.listdir(topic["folder"]))
    early = os.path.join(scratch, "feed")
    os.makedirs(early)
    for name in files[:3]:
        os.symlink(os.path.join(topic["folder"], name), os.path.join(early, name))
    _drain(spark, early, target, checkpoint)
    table_dir = star_job.table_dir(target, "fact_sales")
    covered = parquet_log.last_batch(spark, table_dir)
    compacted = parquet_log.compact(spark, table_dir, ["sale_id"], os.path.join(scratch, "compacted"))
    for name in files[3:]:
        os.symlink(os.path.join(topic["folder"], name), os.path.join(early, name))
    _drain(spark, early, target, checkpoint)
    both = parquet_log.read_latest(spark, table_dir, ["sale_id"], base=compacted, after_batch=covered)
    full = parquet_log.read_latest(spark, table_dir, ["sale_id"])
    assert covered == 2
    assert sorted(map(tuple, both.collect()), key=_key) == sorted(map(tuple, full.collect()), key=_key)


def test_running_counts_resume_from_checkpoint(spark, topic, scratch):
    files = sorted(os.listdir(topic["folder"]))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    counts_dir, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "cp")

    def drain():
        query = star_job.run_table_counts_stream(
            read_topic_stream(spark, feed, max_files_per_trigger=1), counts_dir, checkpoint,
            trigger={"availableNow": True},
        )
        query.awaitTermination()

    for name in files[:2]:
        os.symlink(os.path.join(topic["folder"], name), os.path.join(feed, name))
    drain()
    early = dict(tuple(r) for r in star_job.read_table_counts(spark, counts_dir).collect())
    for name in files[2:]:
        os.symlink(os.path.join(topic["folder"], name), os.path.join(feed, name))
    drain()
    final = dict(tuple(r) for r in star_job.read_table_counts(spark, counts_dir).collect())
    assert final == {t.name: len(topic["star"][t.name]) for t in spec.STAR}
    assert all(final[name] >= early[name] for name in final)


def test_read_star_skips_compacted_batches(spark, topic, scratch):
    target, checkpoint = os.path.join(scratch, "target"), os.path.join(scratch, "cp")
    files = sorted(os.listdir(topic["folder"]))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for part in (files[:3], files[3:5], files[5:]):
        for name in part:
            os.symlink(os.path.join(topic["folder"], name), os.path.join(feed, name))
        _drain(spark, feed, target, checkpoint)
        if part != files[5:]:
            star_job.compact_star(spark, target)
    for t in (spec.FACT_SALES, spec.DIM_STORE):  # their compacted batches go unread: emptied ones change nothing
        for batch in range(5):
            empty = spark.createDataFrame([], t.schema.add("seq", "long"))
            parquet_log.write_batch(empty, star_job.table_dir(target, t.name), batch)
    star = star_job.read_star(spark, target)
    for t in spec.STAR:
        want = sorted((tuple(r[c] for c in t.column_names) for r in topic["star"][t.name].values()), key=_key)
        assert sorted((tuple(r) for r in star[t.name].collect()), key=_key) == want
