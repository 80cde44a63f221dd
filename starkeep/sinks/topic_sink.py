"""Publish messages to the sales topic: Kafka, or an offline topic folder.

An offline topic is a folder of JSON-lines files with the topic record layout
(seq, topic_partition, offset, ts, value).  Each publish appends new files, and
``seq`` continues after the records already there, so a second run of the
feeder arrives after the first.
"""

from __future__ import annotations

import dataclasses
import datetime
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starkeep.plans.messages import classify_records, producer_number
from starkeep.session import literal_frame
from starkeep.sources.topic import RUN_HEADER
from starkeep.spec import PARTITION_SCHEMA, PRODUCER_SEQ_FIELD, TOPIC_SCHEMA

ENDS = "_ends"


@dataclasses.dataclass(frozen=True)
class TopicEnd:
    """The greatest numbers in an offline topic: arrival (-1 if none), offset (-1) and producer
    sequence (0), from all files up to the time ``as_of`` (epoch seconds)."""

    seq: int
    offset: int
    producer_seq: int
    as_of: int


def topic_end(spark: SparkSession, folder: str) -> TopicEnd:
    """Where an offline topic ends, without parsing all of it.

    The result is noted beside the messages (in ``_ends``, which readers of the topic skip), and the
    next call reads only files written since.  Files are looked at again for some time after
    their writing, so a note that was made during a write misses nothing.
    """
    folder = folder.rstrip("/")
    overlap = 3600
    try:
        notes = spark.read.schema(_ends_type()).json(f"{folder}/{ENDS}")
        known = TopicEnd(*notes.agg(F.max("seq"), F.max("offset"), F.max("producer_seq"), F.max("as_of")).first())
    except AnalysisException:
        known = TopicEnd(-1, -1, 0, 0)
    now = int(time.time())
    records = spark.read.schema(StructType([*TOPIC_SCHEMA[:1], *PARTITION_SCHEMA]))
    if known.as_of:
        since = datetime.datetime.fromtimestamp(known.as_of - overlap, datetime.timezone.utc)
        records = records.options(modifiedAfter=since.strftime("%Y-%m-%dT%H:%M:%S"), timeZone="UTC")
    try:
        new = records.json(folder)
    except AnalysisException:  # no topic yet
        return known
    number = producer_number(F.col("_message")[PRODUCER_SEQ_FIELD])
    latest = classify_records(new, [PRODUCER_SEQ_FIELD]).agg(F.max("seq"), F.max("offset"), F.max(number)).first()
    end = TopicEnd(*[max(old, old if value is None else value) for old, value in zip(dataclasses.astuple(known), latest)], now)
    literal_frame(spark, [(end.seq, end.offset, end.producer_seq, end.as_of)], _ends_type()).write.mode("append").json(f"{folder}/{ENDS}")
    return end


def _ends_type() -> StructType:
    return StructType([StructField(field.name, LongType()) for field in dataclasses.fields(TopicEnd)])


def publish_to_folder(messages: DataFrame, folder: str, order_col: str = "global_sale_id") -> int:
    """Append ``messages`` (a ``value`` column) to an offline topic in
    ``order_col`` order (1-based, gapless).  Returns the number of the first
    record written.  The write is complete when this returns."""
    start = topic_end(messages.sparkSession, folder).seq + 1
    seq = (F.lit(start) + F.col(order_col) - F.lit(1)).cast("long")
    records = messages.select(
        seq.alias("seq"),
        F.lit(0).alias("topic_partition"),
        seq.alias("offset"),
        F.current_timestamp().alias("ts"),
        F.col("value"),
    )
    records.write.mode("append").json(folder)
    return start


def publish_in_sequence(messages: DataFrame, folder: str, end: TopicEnd, order_col: str = "global_sale_id") -> None:
    """Append ``messages``, which carry their own ``producer_seq``, to an offline topic of several
    partitions that ends at ``end``.  All go to partition 0."""
    messages.select(
        F.lit(0).cast("long").alias("topic_partition"),
        (F.lit(end.offset).cast("long") + F.col(order_col)).alias("offset"),
        F.current_timestamp().alias("ts"),
        "value",
    ).write.mode("append").json(folder)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, run: int) -> None:
    """Send ``value`` to Kafka with acknowledgement by all in-sync replicas.

    Executors send in parallel, so offsets don't follow sale numbers.  Each
    message carries ``run``, the number of this feeder run, in a header: with
    the sale number it gives the order of sending (``sources.topic.sent_order``).
    Use a greater number for every run.  Needs the spark-sql-kafka package.
    """
    (
        kafka_messages(messages, run)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("includeHeaders", "true")
        .option("topic", topic)
        .save()
    )


def kafka_messages(messages: DataFrame, run: int) -> DataFrame:
    """Messages with the columns that the Kafka writer takes."""
    header = F.struct(F.lit(RUN_HEADER).alias("key"), F.lit(str(run)).cast("binary").alias("value"))
    return messages.select(F.col("value").cast("string").alias("value"), F.array(header).alias("headers"))
