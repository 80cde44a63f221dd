"""Properties of the core operators on generated rows: splitting the input into
batches, the chunk width and the number of partitions never change a result."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starkeep import jobs
from starkeep.operators.latest import latest_by_key, upsert
from starkeep.operators.numbering import number_rows, running_max_before

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "", "é"])),
        st.one_of(st.none(), st.integers(-3, 3)),
    ),
    min_size=1,
    max_size=40,
)


def _with_seq(rows):
    return [(k, v, seq) for seq, (k, v) in enumerate(rows)]


def _expected_latest(rows):
    out = {}
    for k, v, seq in rows:
        if k is not None:
            out[k] = (k, v)
    return sorted(out.values(), key=repr)


@SETTINGS
@given(rows=rows_strategy, cut=st.integers(0, 40))
def test_batches_then_upsert_equal_one_build(spark, rows, cut):
    data = _with_seq(rows)
    df = spark.createDataFrame(data, "k string, v int, seq long")
    whole = latest_by_key(df, ["k"])
    early = latest_by_key(df.where(f"seq < {cut}"), ["k"], keep_order=True)
    late = latest_by_key(df.where(f"seq >= {cut}"), ["k"], keep_order=True)
    merged = upsert(early, late, ["k"], order="seq").drop("seq")
    want = _expected_latest(data)
    assert sorted(map(tuple, whole.collect()), key=repr) == want
    assert sorted(map(tuple, merged.collect()), key=repr) == want
    # Applying the same changes again changes nothing.
    again = upsert(upsert(early, late, ["k"], order="seq"), late, ["k"], order="seq").drop("seq")
    assert sorted(map(tuple, again.collect()), key=repr) == want


@SETTINGS
@given(
    records=st.lists(st.tuples(st.sampled_from(["f1", "f10", "f2", "g"]), st.integers(1, 500)), min_size=1, max_size=60, unique=True),
    width=st.sampled_from([1, 3, 16, 1 << 20]),
)
def test_numbering_is_position_in_order(spark, records, width):
    df = spark.createDataFrame(records, "file_path string, record_no int")
    got = {(r.file_path, r.record_no): r.n for r in number_rows(df, "file_path", "record_no", "n", width).collect()}
    assert got == {key: i for i, key in enumerate(sorted(records), start=1)}


@SETTINGS
@given(values=st.lists(st.integers(0, 50), min_size=1, max_size=50), width=st.sampled_from([1, 4, 1 << 20]))
def test_running_max_before(spark, values, width):
    df = spark.createDataFrame([(i * 3, v) for i, v in enumerate(values)], "seq long, v long")
    got = {r.seq: r.prior for r in running_max_before(df, "seq", "v", "prior", width).collect()}
    want = {i * 3: (max(values[:i]) if i else None) for i in range(len(values))}
    assert got == want


def test_star_does_not_depend_on_partition_count(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted(map(tuple, jobs.dim_store(spark, data_dir).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]
