"""Session helpers: a configured SparkSession and shared work folders.

Jobs that write intermediate tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) so they survive executor loss and
are visible to every node.  Only when the session names none (local runs and
tests) does the library pick a local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Running counts keep every key ever seen: on disk, not on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starkeep", conf: dict | None = None) -> SparkSession:
    """A SparkSession with the settings the jobs assume (AQE on, UTC, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the session names none, a local run gets a fresh temporary folder; a
    cluster run fails, because a machine-local folder is not visible to every
    executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all nodes")
        configured = tempfile.mkdtemp(prefix="starkeep-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def temporary_dir(spark: SparkSession, name: str) -> str:
    """Like ``work_dir``, for intermediate tables: what is written there goes when the
    application ends."""
    folder = work_dir(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/data"


def written(df: "DataFrame", name: str) -> "DataFrame":
    """``df`` written once to a temporary Parquet table and read back.  Lineage ends there, and
    in a join of such tables adaptive execution can split a hot key, which it can't do for a side
    that still is an aggregate on the join key."""
    folder = temporary_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def literal_frame(spark: SparkSession, rows: list[tuple], schema) -> "DataFrame":
    """A small DataFrame of constant rows built from literals in the JVM, so no
    Python worker is started for it.  ``schema`` is a StructType."""
    from pyspark.sql import functions as F

    structs = [
        F.struct(*[F.lit(v).cast(field.dataType).alias(field.name) for v, field in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs))).select(*[f.name for f in schema.fields])
