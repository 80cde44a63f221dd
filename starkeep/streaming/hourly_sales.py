"""Sales per hour, kept current by a stream while sales are still being corrected.

A sale counts once, in the hour of its latest message.  When a later message replaces it,
the old hour loses it with its old amount.  So each batch needs what its sales counted for
before: the target keeps, per batch, the latest message of every sale it touched, and each
batch writes by how much it changes the hours.

    <target>/sales/batch_id=N                 sale_id, hour, amount, seq
    <target>/_compacted/sales/upto_batch=N    the same for all sales so far, now and then
    <target>/hours/batch_id=N                 hour, n_sales, total_sales: the changes
    <target>/updates/batch_id=N               the new totals of the hours that changed

A batch reads only what earlier ones have written and replaces its own folders, so it can be
redone after any failure.  Sales of a batch lie close together in number; of the kept sales
only files with numbers in that range are read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.operators.latest import latest_by_key
from starkeep.plans.messages import typed_messages
from starkeep.sinks import parquet_log

KEY = ("sale_id",)
COMPACT_EVERY = 50
HOURS_SCHEMA = "hour timestamp, n_sales long, total_sales decimal(22,2)"


def hour_of(ts: F.Column) -> F.Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def counted_sales(records: DataFrame) -> DataFrame:
    """What each sale counts for by its latest message: its hour and amount, with ``seq``."""
    typed = typed_messages(records, ["sale_id", "sale_total_price"], keep=("seq", "ts"))
    amount = F.coalesce("sale_total_price", F.lit(0)).cast("decimal(12,2)")
    return latest_by_key(typed.select("sale_id", hour_of(F.col("ts")).alias("hour"), amount.alias("amount"), "seq"), KEY, keep_order=True)


def _sum_hours(changes: DataFrame) -> DataFrame:
    return changes.groupBy("hour").agg(
        F.sum("n_sales").alias("n_sales"), F.sum("total_sales").cast("decimal(22,2)").alias("total_sales")
    )


class HourlySalesWriter:
    """The ``foreachBatch`` function of the stream."""

    def __init__(self, target: str, compact_every: int = COMPACT_EVERY) -> None:
        self.sales, self.hours, self.updates, self.compacted = (
            f"{target.rstrip('/')}/{name}" for name in ("sales", "hours", "updates", "_compacted/sales")
        )
        self.compact_every = compact_every

    def known_sales(self, spark: SparkSession, before_batch: int) -> DataFrame | None:
        """The latest message of every sale in the batches before one."""
        base, upto = None, None
        states = parquet_log.read_states(spark, self.compacted)
        if states is not None:
            states = states.where(F.col(parquet_log.UPTO_COLUMN) < before_batch)
            upto = states.agg(F.max(parquet_log.UPTO_COLUMN)).first()[0]
            if upto is not None:
                base = states.where(F.col(parquet_log.UPTO_COLUMN) == upto).drop(parquet_log.UPTO_COLUMN)
        log = parquet_log.read_log(spark, self.sales, after_batch=upto, upto_batch=before_batch - 1)
        return base if log is None else log if base is None else base.unionByName(log)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = counted_sales(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            low, high = new.agg(F.min("sale_id"), F.max("sale_id")).first()
            known = self.known_sales(spark, batch_id)
            if known is None or low is None:
                known = spark.createDataFrame([], new.schema)
            else:
                known = latest_by_key(known.where(F.col("sale_id").between(low, high)), KEY, keep_order=True)
            old = known.select("sale_id", F.struct("hour", "amount", "seq").alias("old"))
            both = new.join(old, "sale_id", "left").where("old IS NULL OR seq > old.seq")
            one = lambda sign, hour, amount: F.struct(
                F.col(hour).alias("hour"), F.lit(sign).cast("long").alias("n_sales"), (F.col(amount) * sign).alias("total_sales")
            )
            moves = F.array_compact(F.array(one(1, "hour", "amount"), F.when(F.col("old").isNotNull(), one(-1, "old.hour", "old.amount"))))
            changes = _sum_hours(both.select(F.inline(moves))).where("n_sales != 0 OR total_sales != 0")
            parquet_log.write_batch(changes, self.hours, batch_id)
            parquet_log.write_batch(new.sort("sale_id"), self.sales, batch_id)
            self._publish(spark, batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                state = latest_by_key(self.known_sales(spark, batch_id + 1), KEY, keep_order=True)
                state.sort("sale_id").write.mode("overwrite").parquet(f"{self.compacted}/{parquet_log.UPTO_COLUMN}={batch_id}")
        finally:
            new.unpersist()

    def _publish(self, spark: SparkSession, batch_id: int) -> None:
        """Writes the new totals of the hours that this batch changed (0 sales: the hour is gone)."""
        log = parquet_log.read_log(spark, self.hours, upto_batch=batch_id)
        touched = spark.read.schema(HOURS_SCHEMA).parquet(parquet_log.batch_path(self.hours, batch_id)).select("hour")
        parquet_log.write_batch(_sum_hours(log.join(touched, "hour", "left_semi")), self.updates, batch_id)


def run_hourly_sales_stream(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keeps the sales per hour in ``target`` current from a stream of topic records."""
    return (
        records.writeStream.foreachBatch(HourlySalesWriter(target, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )


def read_hourly_sales(spark: SparkSession, target: str) -> DataFrame:
    """The current number and amount of sales of each hour that has any."""
    log = parquet_log.read_log(spark, f"{target.rstrip('/')}/hours")
    if log is None:
        return spark.createDataFrame([], HOURS_SCHEMA)
    return _sum_hours(log).where("n_sales > 0")
