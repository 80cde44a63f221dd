"""Queries over the star: counts, the sample sales report, a wide sales table,
and references that point nowhere.

Joins are written declaratively; adaptive execution picks broadcast or
sort-merge from runtime sizes, so no side is broadcast on trust.  It also splits
a hot customer, if the tables given to a report are written ones
(``session.written``): a side that still is an aggregate on the join key can't
be split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep import spec
from starkeep.operators.numbering import prefix_before
from starkeep.session import literal_frame, written
from starkeep.plans.messages import decode_messages, source_fields, typed_expressions


def table_counts(star: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each of the six tables, always six rows."""
    parts = [
        star[t.name].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t.name).alias("table_name"), "n_rows")
        for t in spec.STAR
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_keys(records: DataFrame) -> DataFrame:
    """(table_name, k1, k2) for every present key of every star table, one row
    per message and table, from a single decode of the key fields.

    ``k1`` and ``k2`` are the key parts as text (``k2`` is NULL for one-part
    keys), so grouping on the three columns compares keys exactly.
    """
    key_sources = sorted({t.column(k).source for t in spec.STAR for k in t.keys})
    messages = decode_messages(records, source_fields(key_sources), keep=())
    exprs = typed_expressions()
    typed = messages.select(*[exprs[c].alias(c) for c in key_sources])
    entries = []
    for t in spec.STAR:
        parts = [F.col(t.column(k).source).cast("string") for k in t.keys]
        present = F.lit(True)
        for p in parts:
            present = present & p.isNotNull()
        second = parts[1] if len(parts) > 1 else F.lit(None).cast("string")
        entries.append(
            F.when(present, F.struct(F.lit(t.name).alias("table_name"), parts[0].alias("k1"), second.alias("k2")))
        )
    return typed.select(F.inline(F.filter(F.array(*entries), lambda x: x.isNotNull())))


def table_counts_from_records(records: DataFrame) -> DataFrame:
    """Exact row counts of the six tables without building them: distinct keys
    per table from one decode.  Partial aggregation removes repeats map-side."""
    distinct = star_keys(records).groupBy("table_name", "k1", "k2").agg(F.count(F.lit(1)).alias("_n"))
    counted = distinct.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return _all_tables(counted, "n_rows", F.lit(0).cast("long"))


def approx_table_counts(records: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of each table's distinct keys (Apache DataSketches).

    With 2^16 buckets the relative standard error is 1.04 / 256 = 0.41%, so an
    estimate lands within 2% of the exact count at about five standard errors,
    far beyond 95% confidence.  The sketch is a fixed 32 KB per table and
    partition whatever the number of keys, so the shuffle stays tiny at any
    scale, and sketches of separate batches can be merged.
    """
    # A 64-bit hash of the key parts feeds the sketch; collisions (about
    # 2^-64 per pair) are far below the sketch's own error.
    est = star_keys(records).groupBy("table_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("k1", "k2"), lg_config_k))
        .cast("double")
        .alias("n_keys_approx")
    )
    return _all_tables(est, "n_keys_approx", F.lit(0.0))


def table_names(spark) -> DataFrame:
    """The six star table names as a one-column frame."""
    schema = T.StructType([T.StructField("table_name", T.StringType(), False)])
    return literal_frame(spark, [(t.name,) for t in spec.STAR], schema)


def _all_tables(df: DataFrame, value_col: str, zero: F.Column) -> DataFrame:
    names = table_names(df.sparkSession)
    return names.join(df, "table_name", "left").select(
        "table_name", F.coalesce(F.col(value_col), zero).alias(value_col)
    )


def sales_detail(fact: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Each sale with its customer's full name and product name (inner joins;
    current dimension values apply to all past sales)."""
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return (
        fact.join(customer.select("customer_id", full_name.alias("customer")), "customer_id")
        .join(product.select("product_id", F.col("name").alias("product")), "product_id")
        .select("sale_id", "customer", "product", "sale_quantity", "sale_total_price", "sale_date")
    )


def sales_preview(detail: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows of the sales report with the smallest sale ids (a top-k,
    not a sort of the whole report)."""
    return detail.orderBy("sale_id").limit(n)


def star_denormalized(star: Mapping[str, DataFrame]) -> DataFrame:
    """Every sale with its current customer, seller, product, store and the
    product's supplier; unmatched references give NULL columns."""
    fact = star["fact_sales"]
    customer = star["dim_customer"].select(
        "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
    )
    seller = star["dim_seller"].select(
        "seller_id",
        F.col("first_name").alias("seller_first_name"),
        F.col("last_name").alias("seller_last_name"),
    )
    supplier = star["dim_supplier"].select("supplier_name", "supplier_city", "supplier_country")
    # Dimension with dimension first, so the fact joins the product once.
    product = (
        star["dim_product"]
        .select(
            "product_id",
            F.col("name").alias("product_name"),
            F.col("category").alias("product_category"),
            F.col("price").alias("product_price"),
            "supplier_name",
            "supplier_city",
        )
        .join(supplier, ["supplier_name", "supplier_city"], "left")
    )
    store = star["dim_store"].select("store_name", "store_city", "store_country")
    joined = (
        fact.join(customer, "customer_id", "left")
        .join(seller, "seller_id", "left")
        .join(product, "product_id", "left")
        .join(store, ["store_name", "store_city"], "left")
    )
    return joined.select(
        "sale_id",
        "sale_date",
        "sale_quantity",
        "sale_total_price",
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "seller_id",
        "seller_first_name",
        "seller_last_name",
        "product_id",
        "product_name",
        "product_category",
        "product_price",
        "store_name",
        "store_city",
        "store_country",
        "supplier_name",
        "supplier_city",
        "supplier_country",
    )


def _reference(name: str, parts: list[F.Column]) -> F.Column:
    """A reference entry: its kind, its key parts (exact) and their text form."""
    present = F.lit(True)
    for p in parts:
        present = present & p.isNotNull()
    text_parts = [p.cast("string") for p in parts]
    return F.when(
        present,
        F.struct(
            F.lit(name).alias("reference"),
            F.array(*text_parts).alias("key_parts"),
            F.concat_ws("|", *text_parts).alias("ref_key"),
        ),
    )


def _dimension_keys(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        F.lit(name).alias("reference"), F.array(*[F.col(k).cast("string") for k in keys]).alias("key_parts")
    )


def orphan_facts(
    fact: DataFrame,
    customer: DataFrame,
    seller: DataFrame,
    product: DataFrame,
    store: DataFrame,
) -> DataFrame:
    """(sale_id, reference, ref_key) for each non-NULL reference without a
    dimension row.

    The distinct keys that facts name are checked with one anti join against the
    union of all dimension keys.  Only the few without a row are joined back to
    the facts, so give a written ``fact``: it is read twice.
    Keys are matched as arrays of their parts, so a '|' inside a store name
    cannot make two different keys look alike.
    """
    entries = F.array(
        _reference("customer", [F.col("customer_id")]),
        _reference("seller", [F.col("seller_id")]),
        _reference("product", [F.col("product_id")]),
        _reference("store", [F.col("store_name"), F.col("store_city")]),
    )
    refs = fact.select("sale_id", F.inline(F.filter(entries, lambda x: x.isNotNull())))
    dims = (
        _dimension_keys("customer", customer, ["customer_id"])
        .unionByName(_dimension_keys("seller", seller, ["seller_id"]))
        .unionByName(_dimension_keys("product", product, ["product_id"]))
        .unionByName(_dimension_keys("store", store, ["store_name", "store_city"]))
    )
    named = refs.select("reference", "key_parts").distinct()
    orphans = written(named.join(dims, ["reference", "key_parts"], "left_anti"), "orphan_keys")
    return refs.join(orphans, ["reference", "key_parts"], "left_semi").select("sale_id", "reference", "ref_key")


def _totals() -> list[F.Column]:
    money = F.sum(F.coalesce("sale_total_price", F.lit(0))).cast("decimal(22,2)")
    return [
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(F.coalesce("sale_quantity", F.lit(0)).cast("long")).alias("total_quantity"),
        money.alias("total_sales"),
    ]


def store_sales_by_city(fact: DataFrame) -> DataFrame:
    """Sales totals per store key.  ``n_spellings`` counts the keys of one store whose
    cities differ only in case or surrounding spaces, ``joint_sales`` adds them up: a
    city spelt in two ways splits a store's sales."""
    stores = fact.where("store_name IS NOT NULL AND store_city IS NOT NULL").groupBy("store_name", "store_city").agg(*_totals())
    one_city = Window.partitionBy("store_name", F.lower(F.trim("store_city")))
    return stores.withColumn("n_spellings", F.count(F.lit(1)).over(one_city)).withColumn(
        "joint_sales", F.sum("total_sales").over(one_city).cast("decimal(22,2)")
    )


def monthly_category_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales per month and current product category, with the category's sales in the
    month before and its running total of the year."""
    dated = fact.where("sale_date IS NOT NULL").withColumn("month", F.trunc("sale_date", "month"))
    # Reduced to one row per product and month before the join, so no product is hot in it.
    by_product = dated.groupBy("month", "product_id").agg(*_totals())
    joined = by_product.join(product.select("product_id", "category"), "product_id", "left")
    months = joined.groupBy("month", "category").agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_sales").cast("decimal(22,2)").alias("total_sales"),
    )
    by_month = Window.partitionBy("category").orderBy("month")
    is_next = F.lag("month").over(by_month) == F.add_months("month", -1)
    this_year = Window.partitionBy("category", F.year("month")).orderBy("month")
    zero = F.lit(0).cast("decimal(22,2)")
    return months.withColumn(
        "previous_sales", F.when(is_next, F.lag("total_sales").over(by_month)).otherwise(zero)
    ).withColumn("year_sales", F.sum("total_sales").over(this_year).cast("decimal(22,2)"))


def missing_sale_ids(fact: DataFrame, width: int = 1 << 20) -> DataFrame:
    """Runs of sale numbers, counted from 1, that no sale carries: sales lost on the way.

    Gaps are found within ranges of ``width`` numbers; a gap across ranges shows between
    the last number of one range and the first of the next one that has any."""
    ids = fact.where("sale_id >= 1").select(F.col("sale_id").cast("long").alias("id"))
    ids = ids.withColumn("part", F.expr(f"id div {width}"))
    inner = ids.withColumn("before", F.lag("id").over(Window.partitionBy("part").orderBy("id"))).where("before IS NOT NULL")
    ends = ids.groupBy("part").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    earlier = F.lag("last", 1, 0).over(Window.orderBy("part"))  # one row a range
    outer = ends.withColumn("before", earlier.cast("long"))
    gaps = inner.select("before", "id").union(outer.select("before", "id")).where("id > before + 1")
    first, last = F.col("before") + 1, F.col("id") - 1
    return gaps.select(first.alias("first_id"), last.alias("last_id"), (last - first + 1).alias("n_missing"))


def supplier_sales_shift(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Per supplier: sales whose own message named it (``original``) against sales of the products that
    it supplies now (``current``).  The difference is the past revenue that moved when products changed
    supplier.

    ``sales`` has one row per sale with product_id, sale_total_price, supplier_name and supplier_city.
    Both sides are added up before they meet, so neither a hot product nor a hot supplier is moved whole.
    """
    supplier = ["supplier_name", "supplier_city"]
    amount = F.sum(F.coalesce("sale_total_price", F.lit(0))).cast("decimal(22,2)").alias("sales")
    original = sales.groupBy(*supplier).agg(F.count(F.lit(1)).alias("n"), amount)
    current = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), amount).join(product.select("product_id", *supplier), "product_id")
    side = lambda df, name: df.select(*supplier, "n", "sales", F.lit(name).alias("side"))
    both = side(original, "original").unionByName(side(current, "current")).where("supplier_name IS NOT NULL AND supplier_city IS NOT NULL")
    of = lambda name, value: F.sum(F.when(F.col("side") == name, F.col(value)).otherwise(0))
    totals = both.groupBy(*supplier).agg(*[
        column for name in ("original", "current")
        for column in (of(name, "n").alias(f"n_{name}"), of(name, "sales").cast("decimal(22,2)").alias(f"{name}_sales"))
    ])
    return totals.withColumn("moved_sales", (F.col("current_sales") - F.col("original_sales")).cast("decimal(22,2)"))


def customer_value(fact: DataFrame, scores: int = 5) -> DataFrame:
    """Number, amount and last date of each customer's sales, each with a score from 1 to ``scores``.

    With k of N customers at or below a value, its score is k * ``scores`` / N rounded up, so equal
    values score the same and the greatest gets the top score.  No date comes before every date.

    Ranks come from counting customers per value and adding up these counts in order, by ordered
    slices: no window holds all customers.
    """
    money = F.sum(F.coalesce("sale_total_price", F.lit(0))).cast("decimal(22,2)")
    customers = written(
        fact.where("customer_id IS NOT NULL").groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_sales"), money.alias("total_sales"), F.max("sale_date").alias("last_sale")),
        "customers",
    )
    total = customers.count()
    measures = {
        "recency_score": F.coalesce(F.unix_date("last_sale"), F.lit(-(1 << 31))), "frequency_score": F.col("n_sales"), "money_score": F.col("total_sales")
    }
    entries = [F.struct(F.lit(i).alias("measure"), value.cast("decimal(22,2)").alias("value")) for i, value in enumerate(measures.values())]
    values = written(customers.select("customer_id", F.inline(F.array(*entries))), "customer_measures")
    counted = prefix_before(values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")), ["measure", "value"], "n", "before")
    # Each measure has all customers, so those of the measures before it are known.
    upto = F.coalesce("before", F.lit(0)) + F.col("n") - F.col("measure") * F.lit(total)
    ranked = counted.select("measure", "value", (upto * scores + F.lit(total - 1)).cast("long").alias("scaled"))
    scored = written(ranked.select("measure", "value", F.expr(f"scaled div {max(total, 1)}").cast("int").alias("score")), "value_scores")
    own = values.join(scored, ["measure", "value"]).groupBy("customer_id").agg(
        *[F.max(F.when(F.col("measure") == i, F.col("score"))).alias(name) for i, name in enumerate(measures)]
    )
    return customers.join(own, "customer_id").select("customer_id", "n_sales", "total_sales", "last_sale", *measures)
