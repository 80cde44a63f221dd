"""The streaming star job: topic records in, six keyed tables kept current.

One ``foreachBatch`` query fans each micro-batch out to all tables:

1. records that are not messages go to a ``_quarantine`` side table;
2. each record is parsed once and the parse is persisted for the batch;
3. values that fail to convert go to a ``_cast_failures`` side table;
4. per table, the batch is reduced to the latest row per key and written to
   the table's Parquet upsert log; independent writes run as concurrent Spark
   jobs, and the fact is written only after the five dimensions.

Every write replaces the batch's own folder, so a batch redone after a failure
-- even one that stopped after some of its writes -- ends as if it ran once,
and the checkpoint's committed offsets decide where a restart resumes.  State
lives in the target, not in executor memory, so losing executors loses nothing
but work in flight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep import spec
from starkeep.plans.messages import classify_records, conversion_failures, messages_of, quarantine_of, typed_view
from starkeep.plans.reports import star_keys, table_names
from starkeep.plans.star import star_table
from starkeep.plans.targets import ConstraintViolation, constraint_violations
from starkeep.sinks import parquet_log

QUARANTINE = "_quarantine"
CAST_FAILURES = "_cast_failures"
VIOLATIONS = "_violations"
CACHED_PARTITIONING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def table_dir(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


@contextmanager
def few_cached_partitions(spark: SparkSession) -> Iterator[None]:
    """Lets adaptive execution join the small partitions of tables that are cached, too.  Else each
    table of each batch has as many tasks and files as there are shuffle partitions, however few
    its rows."""
    before = spark.conf.get(CACHED_PARTITIONING)
    spark.conf.set(CACHED_PARTITIONING, "true")
    try:
        yield
    finally:
        spark.conf.set(CACHED_PARTITIONING, before)


class StarBatchWriter:
    """The ``foreachBatch`` function of the star job.

    ``on_violation`` is 'fail' (fail the batch before any table is written) or
    'report' (write offending rows to ``_violations`` and go on).
    ``on_table_written(table_name, batch_id)`` is called after each table
    write, for progress reporting (from the writing thread).
    ``parallel_writes`` bounds the writes submitted at once.
    ``classify`` parses the records and gives them their arrival order.
    """

    def __init__(
        self,
        target: str,
        on_violation: str = "fail",
        on_table_written: Callable[[str, int], None] | None = None,
        parallel_writes: int = 4,
        classify: Callable[[DataFrame], DataFrame] = classify_records,
    ) -> None:
        if on_violation not in ("report", "fail"):
            raise ValueError("on_violation must be 'report' or 'fail'")
        self.target = target
        self.on_violation = on_violation
        self.on_table_written = on_table_written
        self.parallel_writes = parallel_writes
        self.classify = classify

    def _written(self, name: str, batch_id: int) -> None:
        if self.on_table_written is not None:
            self.on_table_written(name, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with few_cached_partitions(batch.sparkSession):
            self._write(batch, batch_id)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        # One parse per record serves both the quarantine and the messages.
        classified = self.classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        messages = messages_of(classified)
        typed = typed_view(messages)
        # Each reduced table is small (one row per key in the batch) and is
        # both checked and written, so it is cached for the batch.
        tables = {
            t.name: star_table(typed, t, keep_seq=True).persist(StorageLevel.MEMORY_AND_DISK)
            for t in spec.STAR
        }
        cached: list[DataFrame] = [classified, *tables.values()]
        # Tables are reduced per key, so only row-level checks can fire.
        violations = constraint_violations({k: v.drop("seq") for k, v in tables.items()}, check_duplicates=False)
        try:
            if self.on_violation == "fail":
                first = violations.first()
                if first is not None:
                    raise ConstraintViolation(f"batch {batch_id}: {first.asDict()}")
            # Independent writes run as concurrent Spark jobs, so small batches
            # keep every core busy; the fact is written only after all five
            # dimensions have been.
            with ThreadPoolExecutor(max_workers=self.parallel_writes) as pool:
                side = [
                    pool.submit(parquet_log.write_batch, quarantine_of(classified), table_dir(self.target, QUARANTINE), batch_id),
                    pool.submit(parquet_log.write_batch, conversion_failures(messages), table_dir(self.target, CAST_FAILURES), batch_id),
                ]
                if self.on_violation == "report":
                    side.append(pool.submit(parquet_log.write_batch, violations, table_dir(self.target, VIOLATIONS), batch_id))
                dims = [pool.submit(self._write_table, tables[t.name], t.name, batch_id) for t in spec.DIMENSIONS]
                for future in dims:
                    future.result()
                self._write_table(tables[spec.FACT_SALES.name], spec.FACT_SALES.name, batch_id)
                for future in side:
                    future.result()
        finally:
            for df in cached:
                df.unpersist()

    def _write_table(self, rows: DataFrame, name: str, batch_id: int) -> None:
        parquet_log.write_batch(rows, table_dir(self.target, name), batch_id)
        self._written(name, batch_id)


def run_star_stream(
    records: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_violation: str = "fail",
    on_table_written: Callable[[str, int], None] | None = None,
    query_name: str | None = None,
    classify: Callable[[DataFrame], DataFrame] = classify_records,
) -> StreamingQuery:
    """Start the star job on a streaming DataFrame of topic records.

    For a topic of several partitions pass ``classify=classify_by_producer``: then the
    producer's own numbers, not ``seq``, say which record is the latest.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    ``{'processingTime': '2 seconds'}`` keeps running, ``{'availableNow': True}``
    drains what is there and stops (backfills, tests).
    """
    writer = StarBatchWriter(target, on_violation, on_table_written, classify=classify)
    stream = (
        records.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
    )
    if query_name:
        stream = stream.queryName(query_name)
    return stream.start()


def compacted_dir(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/_compacted/{name}"


def last_compacted(spark: SparkSession, target: str, name: str) -> tuple[DataFrame | None, int | None]:
    """The newest compacted state of a table (with ``seq``) and the last batch in it."""
    states = parquet_log.read_states(spark, compacted_dir(target, name))
    if states is None:
        return None, None
    upto = states.agg(F.max(parquet_log.UPTO_COLUMN)).first()[0]
    return states.where(F.col(parquet_log.UPTO_COLUMN) == upto).drop(parquet_log.UPTO_COLUMN), upto


def compact_star(spark: SparkSession, target: str) -> None:
    """Write each table's current state next to its batch folders, from the last such state
    and the batches since.  Run it now and then, in any job of its own: ``read_star`` then
    opens only later batches.  Nothing is deleted."""
    for t in spec.STAR:
        last = parquet_log.last_batch(spark, table_dir(target, t.name))
        base, upto = last_compacted(spark, target, t.name)
        if last is None or last == upto:
            continue
        state = parquet_log.read_latest(
            spark, table_dir(target, t.name), t.keys, keep_order=True, base=base, after_batch=upto, upto_batch=last
        )
        state.write.parquet(f"{compacted_dir(target, t.name)}/{parquet_log.UPTO_COLUMN}={last}")


def read_star(spark: SparkSession, target: str, keep_seq: bool = False) -> dict[str, DataFrame]:
    """The current six tables of a star target (empty tables before any batch): the last
    compacted state, if there is one, and the batches written since."""
    out = {}
    for t in spec.STAR:
        base, upto = last_compacted(spark, target, t.name)
        latest = parquet_log.read_latest(
            spark, table_dir(target, t.name), t.keys, keep_order=keep_seq, base=base, after_batch=upto
        )
        if latest is None:
            schema = t.schema.add("seq", "long") if keep_seq else t.schema
            latest = spark.createDataFrame([], schema)
        out[t.name] = latest
    return out


def read_side_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """All rows of a side table (quarantine, cast failures, violations)."""
    return parquet_log.read_log(spark, table_dir(target, name))


def sink_status(spark: SparkSession, target: str) -> DataFrame:
    """Per star table of a streaming target: batches written, rows written,
    current keys and the latest arrival applied, for watching the job."""
    parts = []
    for t in spec.STAR:
        try:
            log = spark.read.parquet(table_dir(target, t.name))
            log.schema
        except AnalysisException:  # no batch has written the table yet
            continue
        latest = parquet_log.read_latest(spark, table_dir(target, t.name), t.keys)
        written = log.groupBy(F.lit(t.name).alias("table_name")).agg(
            F.count_distinct(parquet_log.BATCH_COLUMN).alias("n_batches"),
            F.count(F.lit(1)).alias("n_rows_written"),
            F.max("seq").alias("max_seq"),
        )
        keys = latest.groupBy(F.lit(t.name).alias("table_name")).agg(F.count(F.lit(1)).alias("n_keys"))
        parts.append(written.join(keys, "table_name"))
    names = table_names(spark)
    if not parts:
        return names.select(
            "table_name",
            F.lit(0).cast("long").alias("n_batches"),
            F.lit(0).cast("long").alias("n_rows_written"),
            F.lit(None).cast("long").alias("max_seq"),
            F.lit(0).cast("long").alias("n_keys"),
        )
    status = parts[0]
    for p in parts[1:]:
        status = status.unionByName(p)
    return names.join(status, "table_name", "left").select(
        "table_name",
        F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches"),
        F.coalesce("n_rows_written", F.lit(0)).cast("long").alias("n_rows_written"),
        F.col("max_seq").cast("long").alias("max_seq"),
        F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
    )


# Running table counts -------------------------------------------------------


def _write_count_delta(counts_dir: str) -> Callable[[DataFrame, int], None]:
    def write(touched: DataFrame, batch_id: int) -> None:
        # A key touched in this batch is new exactly when it was first seen
        # in this batch, i.e. its first and last batch times are equal.
        new_keys = touched.where(F.col("first_seen") == F.col("last_seen"))
        delta = new_keys.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_new"))
        parquet_log.write_batch(delta, counts_dir, batch_id)

    return write


def run_table_counts_stream(
    records: DataFrame,
    counts_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the six table counts current: each batch publishes how many keys
    it adds per table.

    A streaming aggregate per (table, key parts) keeps the first and last
    micro-batch time (``current_timestamp()`` is fixed per batch in a stream)
    in the state store; in update mode each batch emits the keys it touched,
    and those whose first time is this batch's are new.  The aggregate is
    partial before its shuffle, so a hot key is reduced map-side, and a key is
    counted once however often it recurs.
    """
    touched = (
        star_keys(records)
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy("table_name", "k1", "k2")
        .agg(F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen"))
    )
    return (
        touched.writeStream.foreachBatch(_write_count_delta(counts_dir))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )


def read_table_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current counts: the sum of all published increases, six rows always."""
    names = table_names(spark)
    log = parquet_log.read_log(spark, counts_dir)
    if log is None:
        return names.select("table_name", F.lit(0).cast("long").alias("n_rows"))
    totals = log.groupBy("table_name").agg(F.sum("n_new").cast("long").alias("n_rows"))
    return names.join(totals, "table_name", "left").select(
        "table_name", F.coalesce(F.col("n_rows"), F.lit(0).cast("long")).alias("n_rows")
    )
