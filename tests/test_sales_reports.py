"""Sales reports over the star against plain Python over the fact and product tables."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from starkeep import jobs
from starkeep.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, test_data_dir):
    path = os.path.join(test_data_dir, request.param)
    return path if os.path.isdir(path) else pytest.skip("no such folder")


def _totals(rows):
    return len(rows), sum(r.sale_quantity or 0 for r in rows), sum((r.sale_total_price or Decimal(0) for r in rows), Decimal(0))


def test_store_sales_by_city(spark, data_dir):
    stores = defaultdict(list)
    for row in jobs.fact_sales(spark, data_dir).collect():
        if None not in (row.store_name, row.store_city):
            stores[row.store_name, row.store_city].append(row)
    joint = defaultdict(list)
    for (name, city), rows in stores.items():
        joint[name, city.strip(" ").lower()].append(_totals(rows)[2])
    want = [
        (*key, *_totals(rows), len(same := joint[key[0], key[1].strip(" ").lower()]), sum(same)) for key, rows in stores.items()
    ]
    assert sorted(map(tuple, jobs.store_sales_by_city(spark, data_dir).collect())) == sorted(want)


def test_monthly_category_sales(spark, data_dir):
    category = {r.product_id: r.category for r in jobs.dim_product(spark, data_dir).collect()}
    months = defaultdict(list)
    for row in jobs.fact_sales(spark, data_dir).collect():
        if row.sale_date:
            months[row.sale_date.replace(day=1), category.get(row.product_id)].append(row)
    sales = {key: _totals(rows)[2] for key, rows in months.items()}
    before = lambda d: d.replace(year=d.year - (d.month == 1), month=(d.month - 2) % 12 + 1)
    want = {
        (*key, *_totals(rows), sales.get((before(key[0]), key[1]), Decimal(0)),
         sum(v for (m, c), v in sales.items() if c == key[1] and m.year == key[0].year and m <= key[0]))
        for key, rows in months.items()
    }
    assert set(map(tuple, jobs.monthly_category_sales(spark, data_dir).collect())) == want


def test_missing_sale_ids(spark):
    fact = spark.createDataFrame([(i,) for i in (-2, 3, 4, 9, 10, 27, 28, 31)], "sale_id long")
    want = [(1, 2, 2), (5, 8, 4), (11, 26, 16), (29, 30, 2)]
    for width in (4, 8, 1 << 20):
        assert sorted(map(tuple, reports.missing_sale_ids(fact, width).collect())) == want
    assert reports.missing_sale_ids(fact.where("sale_id < 0")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supplier_sales_shift(spark, test_data_dir, folder):
    folder = os.path.join(test_data_dir, folder)
    typed = [(seq, brute.typed(m)) for seq, m in brute.messages(pq.read_table(f"{folder}/topic_records.parquet").to_pylist())]
    sales = {t["sale_id"]: t for _, t in typed if t["sale_id"] is not None}
    products, out = brute.star(typed)["dim_product"], {}
    for sale in sales.values():
        for at, source in ((0, sale), (2, products.get((sale["product_id"],)))):
            if source and None not in (key := (source["supplier_name"], source["supplier_city"])):
                own = out.setdefault(key, [0, Decimal(0), 0, Decimal(0)])
                own[at] += 1
                own[at + 1] += sale["sale_total_price"] or 0
    want = sorted((*key, *own, own[3] - own[1]) for key, own in out.items())
    assert sorted(map(tuple, jobs.supplier_sales_shift(spark, folder).collect())) == want
    assert any(row[-1] for row in want)
