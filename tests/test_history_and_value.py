"""Product versions over time, customer scores, and joins that split a hot customer."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from starkeep import jobs, spec
from starkeep.operators.history import versions
from starkeep.plans import reports


def by_hand(rows):
    """Versions of (key, seq, attributes) rows."""
    out = {}
    for key, seq, attributes in sorted(rows, key=lambda r: r[1]):
        own = out.setdefault(key, [])
        if not own or own[-1][4] != attributes:
            if own:
                own[-1][3] = seq
            own.append([key, len(own) + 1, seq, None, attributes])
    return sorted(((*v[:4], *v[4]) for own in out.values() for v in own), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_history(spark, test_data_dir, folder):
    folder = os.path.join(test_data_dir, folder)
    typed = [(seq, brute.typed(m)) for seq, m in brute.messages(pq.read_table(f"{folder}/topic_records.parquet").to_pylist())]
    columns = spec.DIM_PRODUCT.columns[1:]
    want = by_hand([(t["product_id"], seq, tuple(t[c.source] for c in columns)) for seq, t in typed if t["product_id"] is not None])
    got = jobs.product_history(spark, folder)
    assert got.columns == ["product_id", "version", "from_seq", "to_seq", *[c.name for c in columns]]
    rows = got.collect()
    assert sorted(map(tuple, rows), key=repr) == want
    latest = {(r.product_id, *r[4:]) for r in rows if r.to_seq is None}
    assert latest == {tuple(r[c] for c in spec.DIM_PRODUCT.column_names) for r in brute.star(typed)["dim_product"].values()}


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_versions_across_chunks(spark, width):
    chosen = random.Random(width)
    made = [(chosen.choice([1, 1, 1, 2, None]), seq, chosen.choice(["a", "a", None]), chosen.choice([0, 0, 0, 1])) for seq in range(0, 600, 2)]
    got = versions(spark.createDataFrame(made, "k int, seq long, a string, b int"), "k", width=width)
    assert sorted(map(tuple, got.collect()), key=repr) == by_hand([(k, seq, rest) for k, seq, *rest in made if k is not None])


def scores(values):
    """Score of each value: 5k/N rounded up."""
    return {v: -(-5 * sum(w <= v for w in values) // len(values)) for v in set(values)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_value(spark, test_data_dir, folder):
    folder = os.path.join(test_data_dir, folder)
    typed = [(seq, brute.typed(m)) for seq, m in brute.messages(pq.read_table(f"{folder}/topic_records.parquet").to_pylist())]
    own = {}
    for sale in brute.star(typed)["fact_sales"].values():
        if sale["customer_id"] is not None:
            own.setdefault(sale["customer_id"], []).append(sale)
    rows = []
    for customer, sales in own.items():
        dates = [s["sale_date"] for s in sales if s["sale_date"]]
        rows.append((customer, len(sales), sum((s["sale_total_price"] or Decimal(0) for s in sales), Decimal(0)), max(dates, default=None)))
    number, money = scores([r[1] for r in rows]), scores([r[2] for r in rows])
    day = lambda date: date.toordinal() if date else 0
    recent = scores([day(r[3]) for r in rows])
    want = sorted((*r, recent[day(r[3])], number[r[1]], money[r[2]]) for r in rows)
    got = jobs.customer_value(spark, folder)
    assert dict(got.dtypes)["total_sales"] == "decimal(22,2)" and dict(got.dtypes)["money_score"] == "int"
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_customer_value_without_sales(spark):
    assert reports.customer_value(spark.createDataFrame([], spec.FACT_SALES.schema)).isEmpty()


def test_sales_report_splits_a_hot_customer(spark, sf001):
    """Without broadcasts, the join of written tables is split where one customer has most sales."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12", "spark.sql.files.openCostInBytes": "128m",  # a task for each file
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        report = jobs.sales_detail(spark, sf001)
        n = len(report.collect())
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert n == jobs.sales_detail(spark, sf001).count() and "skew=true" in plan
