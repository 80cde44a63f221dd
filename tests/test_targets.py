"""Merges into existing target tables, references without dimension rows,
table creation and the target's constraints."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from starkeep import jobs, spec
from starkeep.plans import targets
from starkeep.plans.star import star_table_from_records
from starkeep.sinks.versioned_table import ConcurrentWrite, VersionedTable

TARGETS = {
    "dim_customer": "target_customer",
    "dim_product": "target_product",
    "dim_store": "target_store",
    "fact_sales": "target_fact",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, test_data_dir):
    data_dir = os.path.join(test_data_dir, request.param)
    records = pq.read_table(os.path.join(data_dir, "topic_records.parquet")).to_pylist()
    typed = [(seq, brute.typed(m)) for seq, m in brute.messages(records)]
    return {"dir": data_dir, "star": brute.star(typed)}


def _merged(case, table):
    t = spec.STAR_BY_NAME[table]
    rows = pq.read_table(os.path.join(case["dir"], f"{TARGETS[table]}.parquet")).to_pylist()
    merged = {tuple(r[k] for k in t.keys): {c: r[c] for c in t.column_names} for r in rows}
    merged.update(case["star"][table])
    return merged


def _key(row):
    return repr(row)


@pytest.mark.parametrize("table", list(TARGETS))
def test_merge_into_target(spark, case, table):
    t = spec.STAR_BY_NAME[table]
    got = getattr(jobs, f"merge_into_target_{table.split('_')[1] if table != 'fact_sales' else 'fact'}")(spark, case["dir"])
    assert got.columns == t.column_names
    want = sorted((tuple(r[c] for c in t.column_names) for r in _merged(case, table).values()), key=_key)
    assert sorted((tuple(r) for r in got.collect()), key=_key) == want


def test_merge_again_changes_nothing(spark, case):
    t = spec.DIM_STORE
    existing = spark.read.parquet(os.path.join(case["dir"], "target_store.parquet"))
    changes = star_table_from_records(jobs.topic_records(spark, case["dir"]), t)
    once = targets.merge_into_target(existing, changes, t)
    twice = targets.merge_into_target(once, changes, t)
    assert sorted(map(tuple, once.collect()), key=_key) == sorted(map(tuple, twice.collect()), key=_key)


def test_merges_replace_the_stored_table_in_one_step(spark, scratch):
    t = spec.DIM_STORE
    store = lambda name, city, phone="1": (name, city, None, None, None, phone, None)
    rows = lambda *made: spark.createDataFrame(list(made), t.schema)
    merge = lambda changes, **how: sorted((r.store_name, r.store_phone) for r in targets.merge_and_store(spark, scratch, changes, t, **how).collect())
    stored = VersionedTable(spark, targets.table_path(scratch, t))
    assert stored.read() is None
    assert merge(rows(store("a", "x"), store("b", "x"))) == [("a", "1"), ("b", "1")]
    changes = rows(store("b", "x", None), store("c", "x"))
    assert merge(changes) == merge(changes) == [("a", "1"), ("b", None), ("c", "1")]
    # A merge that the target would reject, or that fails while writing, leaves the table.
    with pytest.raises(targets.ConstraintViolation):
        merge(rows(store("d" * 201, "x")))
    broken = rows(store("e", "x")).withColumn("store_phone", F.raise_error(F.lit("stopped within the write")))
    with pytest.raises(Exception, match="stopped within the write"):
        stored.replace(broken, stored.version())
    assert stored.version() == 3 and stored.read().count() == 3
    # Of two writers that start from one version the second one fails.
    with pytest.raises(ConcurrentWrite):
        stored.replace(changes, 2)
    assert len(merge(rows(store("d" * 201, "x")), on_violation="report")) == 4
    assert spark.read.parquet(targets.violations_path(scratch, t)).count() == 1
    assert stored.read(1).count() == 2


def test_reconcile_target(spark, case):
    want = []
    for name, existing in TARGETS.items():
        t = spec.STAR_BY_NAME[name]
        rows = pq.read_table(os.path.join(case["dir"], f"{existing}.parquet")).to_pylist()
        old = {tuple(r[k] for k in t.keys): r for r in rows}
        for key in old.keys() | case["star"][name].keys():
            before, after = old.get(key), case["star"][name].get(key)
            columns = sorted(c for c in t.column_names if before and after and before[c] != after[c])
            if before is None or after is None or columns:
                kind = "missing" if before is None else "extra" if after is None else "changed"
                want.append((existing, str(key[0]), key[1] if len(key) > 1 else "", kind, columns))
    got = jobs.reconcile_target(spark, case["dir"])
    assert got.columns == ["table_name", "key_text", "key_city", "kind", "changed_columns"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_target_equal_to_the_messages_has_no_differences(spark, case):
    built = star_table_from_records(jobs.topic_records(spark, case["dir"]), spec.DIM_PRODUCT)
    assert targets.differences(built, built, spec.DIM_PRODUCT).isEmpty()


def test_orphan_facts(spark, case):
    dims = {name: _merged(case, name) for name in ("dim_customer", "dim_product", "dim_store")}
    sellers = case["star"]["dim_seller"]
    want = []
    for f in _merged(case, "fact_sales").values():
        checks = [
            ("customer", f["customer_id"], dims["dim_customer"], (f["customer_id"],)),
            ("seller", f["seller_id"], sellers, (f["seller_id"],)),
            ("product", f["product_id"], dims["dim_product"], (f["product_id"],)),
        ]
        for name, value, table, key in checks:
            if value is not None and key not in table:
                want.append((f["sale_id"], name, str(value)))
        if f["store_name"] is not None and f["store_city"] is not None:
            if (f["store_name"], f["store_city"]) not in dims["dim_store"]:
                want.append((f["sale_id"], "store", f"{f['store_name']}|{f['store_city']}"))
    got = sorted(tuple(r) for r in jobs.orphan_facts(spark, case["dir"]).collect())
    assert got == sorted(want)


def test_upsert_incremental_equals_full_build(spark, case):
    got = sorted((tuple(r) for r in jobs.upsert_incremental(spark, case["dir"]).collect()), key=_key)
    want = sorted((tuple(r.values()) for r in case["star"]["fact_sales"].values()), key=_key)
    assert got == want


def test_create_star_tables(spark, case, scratch):
    described = jobs.create_star_tables(spark, case["dir"])
    rows = described.collect()
    assert len(rows) == 56
    by_name = {(r.table_name, r.column_name): r for r in rows}
    assert by_name[("dim_customer", "email")].max_length == 200
    assert by_name[("dim_customer", "postal_code")].max_length == 50
    assert by_name[("dim_supplier", "supplier_address")].max_length == 300
    assert by_name[("dim_product", "description")].max_length is None
    assert by_name[("dim_store", "store_city")].key_position == 2
    assert by_name[("dim_store", "store_city")].nullable is False
    assert by_name[("fact_sales", "sale_total_price")].data_type == "decimal(12,2)"
    # Existing tables keep their rows; missing ones are created empty.
    target = os.path.join(scratch, "target")
    spark.createDataFrame([(1, None, None, None, None, None)], spec.DIM_SELLER.schema).write.parquet(
        targets.table_path(target, "dim_seller"))
    targets.create_star_tables(spark, target)
    assert spark.read.parquet(targets.table_path(target, "dim_seller")).count() == 1
    assert spark.read.parquet(targets.table_path(target, "fact_sales")).count() == 0
    targets.create_star_tables(spark, target, reset=True)
    assert spark.read.parquet(targets.table_path(target, "dim_seller")).count() == 0


def test_constraint_violations(spark, case):
    want = []
    for t in spec.STAR:
        for key, row in case["star"][t.name].items():
            key_text = "|".join("" if k is None else str(k) for k in key)
            for c in t.columns:
                if c.max_length is not None and row[c.name] is not None and len(row[c.name]) > c.max_length:
                    want.append((t.name, key_text, c.name, "too_long", len(row[c.name])))
    got = sorted(tuple(r) for r in jobs.constraint_violations(spark, case["dir"]).collect())
    assert got == sorted(want)


def test_constraint_violations_flags_bad_keys(spark):
    fact = spark.createDataFrame(
        [(1, None, None, None, "s", "c", None, None, None), (1, None, None, None, "s", "c", None, None, None),
         (None, None, None, None, "x" * 201, "c", None, None, None)],
        spec.FACT_SALES.schema.__class__([f.__class__(f.name, f.dataType, True) for f in spec.FACT_SALES.schema]),
    )
    got = sorted(tuple(r) for r in targets.constraint_violations({"fact_sales": fact}).collect())
    assert got == [
        ("fact_sales", "", "sale_id", "null_key", None),
        ("fact_sales", "", "store_name", "too_long", 201),
        ("fact_sales", "1", "sale_id", "duplicate_key", None),
    ]
