"""A seven-message stream whose final star state is known by hand: whole-row
overwrite, blank keys, a truncated message and a message without a sale id."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starkeep import spec
from starkeep.plans.reports import sales_detail
from starkeep.plans.star import star_from_records

# Made-up sales messages; the third is deliberately truncated.
GOLDEN = [
    '{"global_sale_id":"1","sale_customer_id":"10","customer_first_name":"Ann","customer_last_name":"Lee","customer_age":"30","sale_seller_id":"20","seller_first_name":"Sam","sale_product_id":"30","product_name":"Leash","product_price":"8.00","supplier_name":"Acme","supplier_city":"Oslo","store_name":"Paws","store_city":"Rome","sale_date":"1/5/2021","sale_quantity":"2","sale_total_price":"16.00"}',
    '{"global_sale_id":"2","sale_customer_id":"10","customer_first_name":"Anna","customer_last_name":"Lee","customer_age":"31","sale_product_id":"30","product_name":"Leash","product_price":"9.00","supplier_name":"Acme","supplier_city":"Bern","store_name":"Paws","store_city":"Nice","sale_date":"12/31/2021","sale_quantity":"1","sale_total_price":"9.00"}',
    '{"global_sale_id":"9","sale_customer_id":',
    '{"global_sale_id":"3","sale_customer_id":"","sale_product_id":"31","product_name":"Bowl","store_name":"","store_city":"","sale_date":"","sale_quantity":"","sale_total_price":""}',
    '{"sale_customer_id":"12","customer_first_name":"Cy","customer_last_name":"","extra":"ignored"}',
    '{"global_sale_id":"4","sale_customer_id":"11","customer_first_name":"Bo","sale_product_id":"31","product_name":"Bowl XL","store_name":"Paws","sale_date":"02/03/2021","sale_quantity":"3","sale_total_price":"4.5"}',
    '{"global_sale_id":"1","sale_customer_id":"10","customer_first_name":"Ann","customer_last_name":"Ray","customer_age":"","sale_product_id":"30","product_name":"Leash","product_price":"9.995","sale_date":"1/5/2021","sale_quantity":"5","sale_total_price":"50"}',
]


def golden_records(spark):
    ts = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(i, 0, i, ts, v) for i, v in enumerate(GOLDEN)], spec.TOPIC_SCHEMA
    )


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_golden_final_state(spark):
    star = star_from_records(golden_records(spark))
    assert _sorted(star["dim_customer"], ["customer_id", "first_name", "last_name", "age"]) == sorted(
        [(10, "Ann", "Ray", None), (11, "Bo", None, None), (12, "Cy", "", None)], key=repr)
    assert _sorted(star["dim_seller"], ["seller_id", "first_name"]) == [(20, "Sam")]
    assert _sorted(star["dim_product"], ["product_id", "name", "price", "supplier_name"]) == sorted(
        [(30, "Leash", Decimal("10.00"), None), (31, "Bowl XL", None, None)], key=repr)
    assert _sorted(star["dim_store"], ["store_name", "store_city"]) == sorted(
        [("", ""), ("Paws", "Nice"), ("Paws", "Rome")], key=repr)
    assert _sorted(star["dim_supplier"], ["supplier_name", "supplier_city"]) == sorted(
        [("Acme", "Bern"), ("Acme", "Oslo")], key=repr)
    fact_cols = ["sale_id", "customer_id", "product_id", "store_name", "store_city", "sale_date",
                 "sale_quantity", "sale_total_price"]
    assert _sorted(star["fact_sales"], fact_cols) == sorted([
        (1, 10, 30, None, None, dt.date(2021, 1, 5), 5, Decimal("50.00")),
        (2, 10, 30, "Paws", "Nice", dt.date(2021, 12, 31), 1, Decimal("9.00")),
        (3, None, 31, "", "", None, None, None),
        (4, 11, 31, "Paws", None, dt.date(2021, 2, 3), 3, Decimal("4.50")),
    ], key=repr)


def test_golden_sales_detail(spark):
    star = star_from_records(golden_records(spark))
    detail = sales_detail(star["fact_sales"], star["dim_customer"], star["dim_product"])
    got = sorted((r.sale_id, r.customer, r.product) for r in detail.collect())
    assert got == [(1, "Ann Ray", "Leash"), (2, "Ann Ray", "Leash"), (4, None, "Bowl XL")]


def test_split_into_batches_changes_nothing(spark):
    from starkeep.operators.latest import upsert
    from starkeep.plans.star import star_table_from_records

    records = golden_records(spark)
    whole = star_from_records(records)
    for cut in range(1, len(GOLDEN)):
        for t in spec.STAR:
            early = star_table_from_records(records.where(f"seq < {cut}"), t, keep_seq=True)
            late = star_table_from_records(records.where(f"seq >= {cut}"), t, keep_seq=True)
            merged = upsert(early, late, t.keys, order="seq").drop("seq")
            assert _sorted(merged, t.column_names) == _sorted(whole[t.name], t.column_names)
