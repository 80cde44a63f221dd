"""Every job over the message topic against a plain-Python model of the same
rules, on the sf0.01 tables and on the odd-rows copy (nulls, repeats, junk)."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from starkeep import jobs, spec


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, test_data_dir):
    data_dir = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    records = pq.read_table(os.path.join(data_dir, "topic_records.parquet")).to_pylist()
    msgs = brute.messages(records)
    typed = [(seq, brute.typed(m)) for seq, m in msgs]
    return {
        "dir": data_dir,
        "records": records,
        "messages": msgs,
        "typed": typed,
        "star": brute.star(typed),
    }


def test_json_decode(spark, case):
    got = sorted(_rows(jobs.json_decode(spark, case["dir"])))
    want = sorted((seq, *[m[f] for f in spec.MESSAGE_FIELDS]) for seq, m in case["messages"])
    assert got == want


def test_typed_view(spark, case):
    df = jobs.typed_view(spark, case["dir"])
    assert df.columns == ["seq", *spec.typed_columns()]
    got = sorted(_rows(df))
    want = sorted((seq, *[t[c] for c in spec.typed_columns()]) for seq, t in case["typed"])
    assert got == want


@pytest.mark.parametrize(
    "job, cols",
    [
        (jobs.cast_int, ["sale_id", "customer_id", "seller_id", "product_id", "customer_age",
                         "product_quantity", "product_reviews", "sale_quantity"]),
        (jobs.cast_decimal, ["product_price", "product_weight", "product_rating", "sale_total_price"]),
        (jobs.parse_date, ["sale_date", "product_release_date", "product_expiry_date"]),
    ],
)
def test_conversions(spark, case, job, cols):
    df = job(spark, case["dir"])
    assert df.columns == ["seq", *cols]
    want = sorted((seq, *[t[c] for c in cols]) for seq, t in case["typed"])
    assert sorted(_rows(df)) == want


def test_key_filter(spark, case):
    want = sorted(
        (seq, t["store_name"], t["store_city"])
        for seq, t in case["typed"]
        if t["store_name"] is not None and t["store_city"] is not None
    )
    assert sorted(_rows(jobs.key_filter(spark, case["dir"]))) == want


def test_cast_failures(spark, case):
    want = []
    for seq, m in case["messages"]:
        t = brute.typed(m)
        for f in spec.MESSAGE_FIELDS:
            if f in spec.INT_FIELDS or f in spec.DECIMAL_FIELDS or f in spec.DATE_FIELDS:
                if m[f] not in (None, "") and t[spec.typed_column_name(f)] is None:
                    want.append((seq, f, m[f]))
    assert sorted(_rows(jobs.cast_failures(spark, case["dir"]))) == sorted(want)


def test_quarantine(spark, case):
    want = sorted(
        (r["seq"], r["value"], brute.reason(r["value"]))
        for r in case["records"]
        if brute.decode(r["value"]) is None
    )
    got = sorted((seq, value, reason) for seq, _, value, reason in _rows(jobs.quarantine_bad_messages(spark, case["dir"])))
    assert got == want


def test_duplicate_messages(spark, case):
    groups = defaultdict(list)
    for r in case["records"]:
        if brute.decode(r["value"]) is not None:
            groups[r["value"]].append(r["seq"])
    want = sorted((v, len(s), min(s), max(s)) for v, s in groups.items() if len(s) >= 2)
    assert sorted(_rows(jobs.duplicate_messages(spark, case["dir"]))) == want


def test_late_records(spark, case):
    want = []
    best = None
    for r in sorted(case["records"], key=lambda r: r["seq"]):
        if best is not None and r["ts"] < best:
            lag = (best - r["ts"]).total_seconds()
            want.append((r["seq"], best, round(lag, 6)))
        best = r["ts"] if best is None else max(best, r["ts"])
    got = [(seq, mx, round(lag, 6)) for seq, _, mx, lag in _rows(jobs.late_records(spark, case["dir"]))]
    assert _naive(got) == _naive(want)


def _naive(rows):
    return sorted((seq, ts.replace(tzinfo=None), lag) for seq, ts, lag in rows)


def test_sale_id_reuse(spark, case):
    content = [c.name for c in spec.FACT_SALES.columns if c.name != "sale_id"]
    by_id = defaultdict(list)
    for seq, t in case["typed"]:
        if t["sale_id"] is not None:
            by_id[t["sale_id"]].append((seq, tuple(t[c] for c in content)))
    want = sorted(
        (sid, len(v), len({c for _, c in v}), min(s for s, _ in v), max(s for s, _ in v))
        for sid, v in by_id.items()
        if len({c for _, c in v}) >= 2
    )
    assert sorted(_rows(jobs.sale_id_reuse(spark, case["dir"]))) == want


@pytest.mark.parametrize("table", [t.name for t in spec.STAR])
def test_star_tables(spark, case, table):
    df = getattr(jobs, table)(spark, case["dir"])
    t = spec.STAR_BY_NAME[table]
    assert df.columns == t.column_names
    want = sorted(tuple(r[c] for c in t.column_names) for r in case["star"][table].values())
    assert sorted(_rows(df), key=repr) == sorted(want, key=repr)


def test_table_counts(spark, case):
    want = sorted((t.name, len(case["star"][t.name])) for t in spec.STAR)
    assert sorted(_rows(jobs.table_counts(spark, case["dir"]))) == want


def test_approx_table_counts(spark, case):
    got = dict(_rows(jobs.approx_table_counts(spark, case["dir"])))
    for t in spec.STAR:
        exact = len(case["star"][t.name])
        assert abs(got[t.name] - exact) <= max(0.02 * exact, 0.0)


def _detail(star):
    rows = []
    customers, products = star["dim_customer"], star["dim_product"]
    for f in star["fact_sales"].values():
        c = customers.get((f["customer_id"],))
        p = products.get((f["product_id"],))
        if f["customer_id"] is None or f["product_id"] is None or c is None or p is None:
            continue
        name = None if c["first_name"] is None or c["last_name"] is None else f"{c['first_name']} {c['last_name']}"
        rows.append((f["sale_id"], name, p["name"], f["sale_quantity"], f["sale_total_price"], f["sale_date"]))
    return sorted(rows, key=lambda r: r[0])


def test_sales_detail_and_preview(spark, case):
    want = _detail(case["star"])
    assert sorted(_rows(jobs.sales_detail(spark, case["dir"])), key=lambda r: r[0]) == want
    assert _rows(jobs.sales_preview(spark, case["dir"])) == want[:10]


def test_star_denormalized(spark, case):
    s = case["star"]
    want = []
    for f in s["fact_sales"].values():
        c = s["dim_customer"].get((f["customer_id"],)) or {}
        se = s["dim_seller"].get((f["seller_id"],)) or {}
        p = s["dim_product"].get((f["product_id"],)) or {}
        st = s["dim_store"].get((f["store_name"], f["store_city"])) or {}
        su = s["dim_supplier"].get((p.get("supplier_name"), p.get("supplier_city"))) or {}
        want.append((
            f["sale_id"], f["sale_date"], f["sale_quantity"], f["sale_total_price"],
            f["customer_id"], c.get("first_name"), c.get("last_name"),
            f["seller_id"], se.get("first_name"), se.get("last_name"),
            f["product_id"], p.get("name"), p.get("category"), p.get("price"),
            f["store_name"], f["store_city"], st.get("store_country"),
            p.get("supplier_name"), p.get("supplier_city"), su.get("supplier_country"),
        ))
    assert sorted(_rows(jobs.star_denormalized(spark, case["dir"])), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


def test_store_city_variants(spark, case):
    by_name = defaultdict(list)
    for name, city in case["star"]["dim_store"]:
        by_name[name].append(city)
    want = sorted((n, len(c), sorted(c)) for n, c in by_name.items() if len(c) >= 2)
    got = sorted((n, k, list(c)) for n, k, c in _rows(jobs.store_city_variants(spark, case["dir"])))
    assert got == want


def test_product_supplier_changes(spark, case):
    pairs = defaultdict(set)
    for _, t in case["typed"]:
        if t["product_id"] is not None:
            pairs[t["product_id"]].add((t["supplier_name"], t["supplier_city"]))
    sales = defaultdict(int)
    for f in case["star"]["fact_sales"].values():
        if f["product_id"] is not None:
            sales[f["product_id"]] += 1
    want = []
    for pid, ps in pairs.items():
        if len(ps) >= 2:
            cur = case["star"]["dim_product"][(pid,)]
            want.append((pid, len(ps), cur["supplier_name"], cur["supplier_city"], sales[pid]))
    assert sorted(_rows(jobs.product_supplier_changes(spark, case["dir"]))) == sorted(want)


def test_cast_failure_summary(spark, case):
    failures = defaultdict(list)
    for seq, m in case["messages"]:
        t = brute.typed(m)
        for f in spec.MESSAGE_FIELDS:
            if f in spec.INT_FIELDS or f in spec.DECIMAL_FIELDS or f in spec.DATE_FIELDS:
                if m[f] not in (None, "") and t[spec.typed_column_name(f)] is None:
                    failures[f].append((seq, m[f]))
    want = sorted((f, len(v), len({r for _, r in v}), min(v)[0], min(v)[1]) for f, v in failures.items())
    assert sorted(_rows(jobs.cast_failure_summary(spark, case["dir"]))) == want
