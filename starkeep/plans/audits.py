"""Audits of the message stream: replays, late records, reused sale ids, bad values.

Each audit is a grouped aggregate or a bounded-chunk window, so partial
aggregation shrinks hot keys before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep import spec
from starkeep.operators.numbering import DEFAULT_CHUNK_WIDTH, chunk_offsets, running_max_before
from starkeep.plans.messages import records_by_kind, typed_messages


def message_records(records: DataFrame) -> DataFrame:
    """Topic records whose value is a message (one JSON object), columns unchanged."""
    return records_by_kind(records, messages=True)


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Message texts delivered more than once: count, first and last arrival.

    Texts compare exactly; only values that are messages count.  Whole texts
    are shuffled only for candidates: first every value is reduced to a
    SHA-256 digest and digests seen twice are found (a shuffle of narrow keys,
    reduced map-side), then only records whose digest repeats are checked for
    being messages and grouped by their exact text.  Adaptive execution
    broadcasts the repeated digests when they turn out to be few.
    """
    digest = F.sha2(F.col("value"), 256)
    repeated = (
        records.where(F.col("value").isNotNull())
        .groupBy(digest.alias("_digest"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_digest")
    )
    candidates = records.join(repeated, digest == F.col("_digest"), "left_semi")
    return (
        message_records(candidates)
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("n_records") >= 2)
    )


def late_records(records: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Records whose producer time is before that of some earlier arrival.

    The running maximum of ``ts`` over earlier records is computed per chunk of
    ``seq`` plus a carried maximum of all earlier chunks, so no task sees the
    whole topic.
    """
    with_prior = running_max_before(
        records.select("seq", "ts"), "seq", "ts", out_col="max_prior_ts", width=chunk_width
    )
    lag = (F.unix_micros("max_prior_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return with_prior.where(F.col("ts") < F.col("max_prior_ts")).select(
        "seq", "ts", "max_prior_ts", lag.cast("double").alias("lag_seconds")
    )


FACT_CONTENT = [c.name for c in spec.FACT_SALES.columns if c.name != "sale_id"]


def sale_id_reuse(records: DataFrame) -> DataFrame:
    """Sale ids sent with differing fact content (NULLs compare equal).

    Two aggregates: distinct (sale_id, content) versions first, then versions
    per sale id; both reduce map-side before their shuffle.
    """
    typed = typed_messages(records, ["sale_id", *FACT_CONTENT]).where(F.col("sale_id").isNotNull())
    versions = typed.groupBy("sale_id", F.struct(*FACT_CONTENT).alias("content")).agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return (
        versions.groupBy("sale_id")
        .agg(
            F.sum("n").alias("n_messages"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .where(F.col("n_versions") >= 2)
        .select("sale_id", F.col("n_messages").cast("long"), "n_versions", "first_seq", "last_seq")
    )


def key_filter(records: DataFrame) -> DataFrame:
    """Typed messages that carry a complete store key (only NULL fails)."""
    typed = typed_messages(records, ["store_name", "store_city"])
    return typed.where(F.col("store_name").isNotNull() & F.col("store_city").isNotNull())


def store_city_variants(dim_store: DataFrame) -> DataFrame:
    """Store names kept under more than one city, with their cities sorted."""
    return (
        dim_store.groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("n_cities"), F.array_sort(F.collect_list("store_city")).alias("cities"))
        .where(F.col("n_cities") >= 2)
    )


def product_supplier_changes(typed: DataFrame, dim_product: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Products whose typed messages named two or more supplier pairs (NULL is
    a value), with the supplier they now point to and how many sales follow it."""
    typed = typed.select("product_id", "supplier_name", "supplier_city").where(F.col("product_id").isNotNull())
    pairs = (
        typed.groupBy("product_id", "supplier_name", "supplier_city")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_suppliers"))
        .where(F.col("n_suppliers") >= 2)
    )
    current = dim_product.select(
        "product_id",
        F.col("supplier_name").alias("current_supplier_name"),
        F.col("supplier_city").alias("current_supplier_city"),
    )
    sales = (
        fact_sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_sales"))
    )
    return (
        pairs.join(current, "product_id", "left")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "n_suppliers",
            "current_supplier_name",
            "current_supplier_city",
            F.coalesce(F.col("n_sales"), F.lit(0)).cast("long").alias("n_sales"),
        )
    )


def lower_median(df: DataFrame, col: str, chunk_width: int = DEFAULT_CHUNK_WIDTH):
    """The exact lower median of a unique numeric column.

    Values are counted per chunk; only the one chunk holding the median
    position is ranked.  Returns a Python value (one row reaches the Spark driver).
    """
    values = df.select(F.lit(0).alias("_g"), F.col(col))
    offsets = chunk_offsets(values, "_g", col, chunk_width)
    total = offsets.agg(F.sum("n")).first()[0]
    if not total:
        raise ValueError("no rows")
    position = (total + 1) // 2
    chunk = offsets.where((F.col("start") < position) & (position <= F.col("start") + F.col("n")))
    in_chunk = values.withColumn("_chunk", F.floor(F.col(col) / F.lit(chunk_width)).cast("long")).join(
        chunk.select("_chunk", "start"), "_chunk"
    )
    ranked = in_chunk.withColumn("_pos", F.col("start") + F.row_number().over(Window.orderBy(col)))
    return ranked.where(F.col("_pos") == position).select(col).first()[0]


# Late records in plain SQL over the topic (DuckDB dialect).
LATE_RECORDS_SQL = """
SELECT seq, ts, max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM (
  SELECT seq, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM topic_records
)
WHERE ts < max_prior_ts
"""


def cast_failure_summary(failures: DataFrame) -> DataFrame:
    """Per message field, how many values failed to convert, how many distinct
    texts failed, and the first failing text by arrival -- the data-quality
    view of ``conversion_failures`` output (seq, field, raw)."""
    return failures.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.count_distinct("raw").alias("n_distinct_values"),
        F.min("seq").alias("first_seq"),
        F.min_by("raw", "seq").alias("first_value"),
    )
