"""Read the sales topic as a batch table or as a stream.

A topic record carries its arrival order in ``seq``.  With Kafka, ``seq`` is the
offset when the topic has one partition; a topic with several partitions has no
total arrival order, so the producer must put a run-spanning sequence into the
record.  ``plans.messages.classify_by_producer`` orders records by such a number;
other numbers the caller maps to ``seq``.  Offline, a topic is a folder of
Parquet or JSON-lines files with the columns of ``TOPIC_SCHEMA``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkeep.spec import TOPIC_SCHEMA

#: The message header that holds the number of the feeder run, and the room for sale numbers in a run.
RUN_HEADER = "feeder_run"
SALES_PER_RUN = 1 << 40

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every record of an offline topic (a Parquet file or folder, or JSON lines)."""
    reader = spark.read.schema(TOPIC_SCHEMA) if fmt == "json" else spark.read
    return reader.format(fmt).load(path).select(*TOPIC_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int = 64,
    schema: StructType = TOPIC_SCHEMA,
) -> DataFrame:
    """An offline topic as a stream that starts at its first record and keeps
    listening for new files.  Progress is kept by the query's checkpoint; a batch
    takes ``max_files_per_trigger`` files at most, so the first one is no larger
    than the others.  A topic of several partitions has the ``schema`` PARTITION_SCHEMA."""
    reader = spark.readStream.schema(schema).format(fmt)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # A file stream source lists a folder or a glob; a one-name glob
        # alternation selects exactly this file.
        path = f"{_glob_escape(os.path.dirname(path))}/{{{_glob_escape(os.path.basename(path))}}}"
    return reader.load(path).select(*schema.names)


def _glob_escape(text: str) -> str:
    return "".join(f"\\{ch}" if ch in "*?[]{},\\" else ch for ch in text)


def sent_order() -> F.Column:
    """The order in which feeder runs sent their messages, over the Kafka columns
    ``value`` and ``headers``: by run, then by sale number, whatever the offsets."""
    run = F.filter("headers", lambda h: h["key"] == RUN_HEADER)[0]["value"].cast("string").cast("long")
    number = F.get_json_object(F.col("value").cast("string"), "$.global_sale_id").cast("long")
    return run * F.lit(SALES_PER_RUN) + number


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
    seq: F.Column | None = None,
) -> DataFrame:
    """The Kafka topic from its earliest offset, shaped like an offline topic.

    ``seq`` defaults to the offset, which orders arrivals only within one
    partition.  For a topic with several partitions pass an expression over
    the Kafka columns (``value``, ``timestamp``, ``partition``, ``offset``)
    that is unique and increases in arrival order across partitions:
    ``sent_order()`` for messages that this library's feeder has sent.  Needs the
    spark-sql-kafka package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .option("maxOffsetsPerTrigger", "5000000")
        .option("includeHeaders", "true")
    )
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        (seq if seq is not None else F.col("offset")).cast("long").alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )
