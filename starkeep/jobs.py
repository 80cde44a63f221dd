"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet tables
(``topic_records.parquet``, ``feed_rows.parquet``, ``target_*.parquet``) and
returns a DataFrame.  Jobs that write (merges, sinks, streams) write under a
fresh folder in the session's shared checkpoint folder and return what they
read back from it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep import spec
from starkeep.operators.history import versions
from starkeep.operators.latest import latest_by_key, upsert
from starkeep.plans import audits, feeder, messages, reports, star, targets
from starkeep.session import temporary_dir, work_dir, written
from starkeep.sinks import parquet_log
from starkeep.sinks.versioned_table import VersionedTable
from starkeep.sources.topic import read_topic, read_topic_stream
from starkeep.streaming import hourly_sales, star_job


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, os.path.join(data_dir, "topic_records.parquet"))


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


# Decoding and conversion ---------------------------------------------------


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight integer fields of every message, invalid text as NULL."""
    cols = ["sale_id", "customer_id", "seller_id", "product_id", "customer_age",
            "product_quantity", "product_reviews", "sale_quantity"]
    return messages.typed_messages(topic_records(spark, data_dir), cols)


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, weight, rating and sale total of every message as decimals."""
    cols = ["product_price", "product_weight", "product_rating", "sale_total_price"]
    return messages.typed_messages(topic_records(spark, data_dir), cols)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale, release and expiry dates of every message."""
    cols = ["sale_date", "product_release_date", "product_expiry_date"]
    return messages.typed_messages(topic_records(spark, data_dir), cols)


def typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 49-column view of every message."""
    return messages.typed_messages(topic_records(spark, data_dir))


def key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed messages with both parts of the store key present."""
    return audits.key_filter(topic_records(spark, data_dir))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into its 51 declared string fields."""
    return messages.decode_messages(topic_records(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank message fields that conversion turns into NULL."""
    decoded = messages.decode_messages(topic_records(spark, data_dir), messages.converted_fields())
    return messages.conversion_failures(decoded)


def cast_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field: failed conversions, distinct failing texts, the first one."""
    return audits.cast_failure_summary(cast_failures(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that are not messages, with the reason."""
    return messages.quarantine(topic_records(spark, data_dir))


# Audits ----------------------------------------------------------------------


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts delivered more than once."""
    return audits.duplicate_messages(topic_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records produced before some record that arrived earlier."""
    return audits.late_records(topic_records(spark, data_dir))


def sale_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids sent with differing fact content."""
    return audits.sale_id_reuse(topic_records(spark, data_dir))


# Star tables -------------------------------------------------------------------


def _star_table(spark: SparkSession, data_dir: str, table: spec.TableSpec) -> DataFrame:
    return star.star_table_from_records(topic_records(spark, data_dir), table)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest whole customer record per customer id."""
    return _star_table(spark, data_dir, spec.DIM_CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest whole seller record per seller id."""
    return _star_table(spark, data_dir, spec.DIM_SELLER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest whole product record per product id, with its current supplier."""
    return _star_table(spark, data_dir, spec.DIM_PRODUCT)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest whole store record per (store name, city)."""
    return _star_table(spark, data_dir, spec.DIM_STORE)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest whole supplier record per (supplier name, city)."""
    return _star_table(spark, data_dir, spec.DIM_SUPPLIER)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest whole sale record per sale id."""
    return _star_table(spark, data_dir, spec.FACT_SALES)


def star_tables(spark: SparkSession, data_dir: str, tables=spec.STAR) -> dict[str, DataFrame]:
    """The given star tables, from one decode of the topic staged as a typed
    Parquet table in the shared work folder."""
    staged = star.stage_typed(topic_records(spark, data_dir), temporary_dir(spark, "typed"), tables)
    return star.star_from_staged(staged, tables)


def written_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables, each written to the work folder, so that joins can split a hot key."""
    with ThreadPoolExecutor(max_workers=4) as pool:  # independent writes run side by side
        return dict(zip(tables, pool.map(lambda name: written(tables[name], name), tables)))


def _staged_typed(spark: SparkSession, data_dir: str, tables=spec.STAR) -> DataFrame:
    return star.stage_typed(topic_records(spark, data_dir), temporary_dir(spark, "typed"), tables)


# Reports -------------------------------------------------------------------------


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each star table (distinct present keys), from one decode."""
    return reports.table_counts_from_records(topic_records(spark, data_dir))


def approx_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of each star table's distinct keys."""
    return reports.approx_table_counts(topic_records(spark, data_dir))


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with its customer's full name and its product's name."""
    s = written_tables(star_tables(spark, data_dir, (spec.FACT_SALES, spec.DIM_CUSTOMER, spec.DIM_PRODUCT)))
    return reports.sales_detail(s["fact_sales"], s["dim_customer"], s["dim_product"])


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sales of the report with the smallest sale ids."""
    return reports.sales_preview(sales_detail(spark, data_dir))


def star_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its current customer, seller, product, store and supplier."""
    return reports.star_denormalized(written_tables(star_tables(spark, data_dir)))


def store_city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store names kept under more than one city."""
    return audits.store_city_variants(dim_store(spark, data_dir))


def product_supplier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose messages named more than one supplier."""
    staged = _staged_typed(spark, data_dir, (spec.DIM_PRODUCT, spec.FACT_SALES))
    return audits.product_supplier_changes(
        staged,
        star.star_table(staged, spec.DIM_PRODUCT),
        star.star_table(staged, spec.FACT_SALES),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the built star that the target's keys and widths would reject."""
    return targets.constraint_violations(star_tables(spark, data_dir))


def store_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals of each store key, and of its city however it is spelt."""
    return reports.store_sales_by_city(fact_sales(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per month and product category, with previous month and year to date."""
    s = star_tables(spark, data_dir, (spec.FACT_SALES, spec.DIM_PRODUCT))
    return reports.monthly_category_sales(s["fact_sales"], s["dim_product"])


def missing_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sale numbers that no sale carries."""
    return reports.missing_sale_ids(fact_sales(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they bought."""
    return reports.customer_value(fact_sales(spark, data_dir))


def supplier_sales_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, sales that named it against sales of the products it supplies now."""
    staged = _staged_typed(spark, data_dir, (spec.DIM_PRODUCT, spec.FACT_SALES))
    sold = staged.select("sale_id", "product_id", "sale_total_price", "supplier_name", "supplier_city", "seq")
    return reports.supplier_sales_shift(latest_by_key(sold, ["sale_id"]), star.star_table(staged, spec.DIM_PRODUCT))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each product with the span of arrivals in which it held."""
    table = spec.DIM_PRODUCT
    typed = messages.typed_messages(topic_records(spark, data_dir), [c.source for c in table.columns])
    return versions(star.project_table(typed, table), "product_id")


# Targets -------------------------------------------------------------------------


TARGETS = (
    (spec.DIM_CUSTOMER, "target_customer"),
    (spec.DIM_PRODUCT, "target_product"),
    (spec.DIM_STORE, "target_store"),
    (spec.FACT_SALES, "target_fact"),
)


def _merge_into_target(spark: SparkSession, data_dir: str, table: spec.TableSpec, existing: str) -> DataFrame:
    """Takes the existing table over into a target of its own, then merges all messages into it."""
    target = work_dir(spark, "target")
    VersionedTable(spark, targets.table_path(target, table)).replace(targets.conform(input_table(spark, data_dir, existing), table), 0)
    changes = star.star_table_from_records(topic_records(spark, data_dir), table)
    return targets.merge_and_store(spark, target, changes, table, on_violation="report")


def merge_into_target_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of all messages upserted into the existing customer table."""
    return _merge_into_target(spark, data_dir, spec.DIM_CUSTOMER, "target_customer")


def merge_into_target_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of all messages upserted into the existing product table."""
    return _merge_into_target(spark, data_dir, spec.DIM_PRODUCT, "target_product")


def merge_into_target_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores of all messages upserted into the existing store table."""
    return _merge_into_target(spark, data_dir, spec.DIM_STORE, "target_store")


def merge_into_target_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of all messages upserted into the existing sale table."""
    return _merge_into_target(spark, data_dir, spec.FACT_SALES, "target_fact")


def _merged_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    built = star_tables(
        spark, data_dir, (spec.DIM_CUSTOMER, spec.DIM_PRODUCT, spec.DIM_STORE, spec.FACT_SALES, spec.DIM_SELLER)
    )
    merged = {}
    for table, existing in TARGETS:
        merged[table.name] = targets.merge_into_target(
            input_table(spark, data_dir, existing), built[table.name], table
        )
    merged["dim_seller"] = built["dim_seller"]
    return merged


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged facts whose customer, seller, product or store has no row."""
    m = _merged_star(spark, data_dir)
    m["fact_sales"] = written(m["fact_sales"], "merged_sales")
    return reports.orphan_facts(
        m["fact_sales"], m["dim_customer"], m["dim_seller"], m["dim_product"], m["dim_store"]
    )


def reconcile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which the existing target tables and those built from all messages disagree."""
    built = star_tables(spark, data_dir, tuple(table for table, _ in TARGETS))
    parts = [
        targets.differences(input_table(spark, data_dir, existing), built[table.name], table).select(F.lit(existing).alias("table_name"), "*")
        for table, existing in TARGETS
    ]
    return reduce(DataFrame.unionByName, parts)


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four existing target tables against the star's columns
    (footers only; their rows are kept and never read), create the six tables
    in a new target folder, and return the tables' column description."""
    for table, existing in TARGETS:
        targets.check_conforms(spark, os.path.join(data_dir, f"{existing}.parquet"), table)
    return targets.create_star_tables(spark, work_dir(spark, "target"))


def upsert_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact from the earlier half of the topic, store it, then apply
    the later half as one batch of changes and store the result."""
    records = topic_records(spark, data_dir)
    cut = audits.lower_median(records, "seq")
    state = work_dir(spark, "fact_state")
    before = star.star_table_from_records(records.where(F.col("seq") < cut), spec.FACT_SALES, keep_seq=True)
    before.write.parquet(f"{state}/v0")
    changes = star.star_table_from_records(records.where(F.col("seq") >= cut), spec.FACT_SALES, keep_seq=True)
    updated = upsert(spark.read.parquet(f"{state}/v0"), changes, spec.FACT_SALES.keys, order="seq")
    updated.write.parquet(f"{state}/v1")
    return spark.read.parquet(f"{state}/v1").drop("seq")


# Feed files ----------------------------------------------------------------------


def _selected_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeder.select_export_files(input_table(spark, data_dir, "feed_rows"))


def row_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global sale numbers of the selected export records."""
    numbered = feeder.number_records(_selected_feed(spark, data_dir))
    return numbered.select("file_path", "record_no", "global_sale_id")


def file_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and first and last sale number of each selected file."""
    return feeder.file_id_ranges(_selected_feed(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export record as one JSON object of its 50 cells."""
    return feeder.encode_records(input_table(spark, data_dir, "feed_rows"))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the selected records that the star job cannot load cleanly."""
    return feeder.feed_validation(feeder.number_records(_selected_feed(spark, data_dir)))


# Streams -------------------------------------------------------------------------


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, os.path.join(data_dir, "topic_records.parquet"))


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest record into a Parquet
    folder; returns everything consumed."""
    out = work_dir(spark, "topic_copy")
    query = (
        _topic_stream(spark, data_dir)
        .writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per hour kept by a stream, after it drained the topic."""
    out = work_dir(spark, "hourly_sales")
    query = hourly_sales.run_hourly_sales_stream(
        _topic_stream(spark, data_dir), f"{out}/target", f"{out}/checkpoint", {"availableNow": True}
    )
    query.awaitTermination()
    return hourly_sales.read_hourly_sales(spark, f"{out}/target")


def partitioned_topic_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming star job drained over a topic of several partitions, ordered by the
    producer's own numbers; returns the product dimension."""
    out = work_dir(spark, "star")
    records = read_topic_stream(spark, os.path.join(data_dir, "partition_records.parquet"), schema=spec.PARTITION_SCHEMA)
    query = star_job.run_star_stream(
        records, f"{out}/target", f"{out}/checkpoint", {"availableNow": True}, on_violation="report",
        classify=messages.classify_by_producer,
    )
    query.awaitTermination()
    return star_job.read_star(spark, f"{out}/target")["dim_product"]


def _run_star(spark: SparkSession, data_dir: str) -> str:
    out = work_dir(spark, "star")
    query = star_job.run_star_stream(
        _topic_stream(spark, data_dir), f"{out}/target", f"{out}/checkpoint", {"availableNow": True}, on_violation="report"
    )
    query.awaitTermination()
    return f"{out}/target"


def stream_topic_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming star job drained over the topic; returns the fact table."""
    return star_job.read_star(spark, _run_star(spark, data_dir))["fact_sales"]


def parquet_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table read back from its per-batch Parquet folders."""
    target = _run_star(spark, data_dir)
    return parquet_log.read_latest(spark, star_job.table_dir(target, "fact_sales"), spec.FACT_SALES.keys)


def compact_upsert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact sink's batch folders compacted into one table (with seq)."""
    target = _run_star(spark, data_dir)
    return parquet_log.compact(
        spark,
        star_job.table_dir(target, "fact_sales"),
        spec.FACT_SALES.keys,
        work_dir(spark, "fact_compacted"),
    )


def sink_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming star job drained over the topic, then per table its
    batches, rows written, current keys and latest arrival applied."""
    return star_job.sink_status(spark, _run_star(spark, data_dir))


def stream_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running star table counts kept by a stream, after it drained the topic."""
    out = work_dir(spark, "counts")
    query = star_job.run_table_counts_stream(
        _topic_stream(spark, data_dir), f"{out}/counts", f"{out}/checkpoint", trigger={"availableNow": True}
    )
    query.awaitTermination()
    return star_job.read_table_counts(spark, f"{out}/counts")
