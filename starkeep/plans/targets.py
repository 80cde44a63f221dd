"""The target side of the star: table creation, merges into existing tables,
the checks the target's keys and text widths impose, and a comparison of a
target with the tables that the messages build.

A target is a folder holding one Parquet table per star table
(``<target>/<table_name>``).  Tables that merges keep current are versioned
(``sinks.versioned_table``): each merge replaces the table in one step.  Parquet has no primary keys or text widths, so
``constraint_violations`` checks what a relational target would reject.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep import spec
from starkeep.operators.latest import keys_present, upsert
from starkeep.session import literal_frame, written
from starkeep.sinks.versioned_table import VersionedTable


def conform(df: DataFrame, table: spec.TableSpec) -> DataFrame:
    """Columns of ``table`` in DDL order and types (e.g. bigint ids to int)."""
    return df.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in table.columns])


def merge_into_target(existing: DataFrame, changes: DataFrame, table: spec.TableSpec) -> DataFrame:
    """Upsert ``changes`` (one row per key, all newer) into ``existing``:
    changed keys take the whole new row, other rows stay, nothing is deleted."""
    return upsert(conform(existing, table), conform(changes, table), table.keys)


def violations_path(target: str, table: spec.TableSpec) -> str:
    return f"{target.rstrip('/')}/_violations/{table.name}"


def merge_and_store(
    spark: SparkSession, target: str, changes: DataFrame, table: spec.TableSpec, on_violation: str = "fail"
) -> DataFrame:
    """Upsert ``changes`` (one row per key, all newer) into the versioned table of a target and
    return the new table.  Until it is complete, readers see the old one; a failed merge leaves it.

    Rows that the target's keys and widths would reject fail the merge before anything is written;
    with ``on_violation='report'`` they are listed in ``<target>/_violations`` and merged.
    """
    stored = VersionedTable(spark, table_path(target, table))
    version = stored.version()
    changes = written(conform(changes, table), "changes")
    check_constraints({table.name: changes}, on_violation, lambda found: found.write.mode("append").parquet(violations_path(target, table)))
    existing = stored.read(version)
    return stored.replace(changes if version == 0 else merge_into_target(existing, changes, table), version)


def table_path(target: str, table: spec.TableSpec | str) -> str:
    name = table if isinstance(table, str) else table.name
    return f"{target.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


DESCRIPTION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("max_length", T.IntegerType(), True),
        T.StructField("key_position", T.IntegerType(), True),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def describe_star(spark: SparkSession) -> DataFrame:
    """One row per column of the six tables: type, width, key position, nullability."""
    rows = []
    for table in spec.STAR:
        for ordinal, column in enumerate(table.columns, start=1):
            key_position = table.keys.index(column.name) + 1 if column.name in table.keys else None
            rows.append(
                (
                    table.name,
                    column.name,
                    ordinal,
                    column.data_type,
                    column.max_length,
                    key_position,
                    key_position is None,
                )
            )
    return literal_frame(spark, rows, DESCRIPTION_SCHEMA)


def check_conforms(spark: SparkSession, path: str, table: spec.TableSpec) -> None:
    """Raise unless the table at ``path`` has every column of ``table`` (by
    name).  Reads only the file footers, never the rows."""
    columns = set(spark.read.parquet(path).schema.fieldNames())
    missing = [c for c in table.column_names if c not in columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing} of {table.name}")


def create_star_tables(spark: SparkSession, target: str, reset: bool = False) -> DataFrame:
    """Create the six empty tables in ``target``.  Existing tables keep their rows
    unless ``reset`` asks to drop and recreate them -- which deletes their rows,
    so it is never the default.  Returns their description."""
    for table in spec.STAR:
        path = table_path(target, table)
        if reset or not table_exists(spark, path):
            mode = "overwrite" if reset else "errorifexists"
            spark.createDataFrame([], table.schema).write.mode(mode).parquet(path)
    return describe_star(spark)


class ConstraintViolation(RuntimeError):
    """Rows to be written break the target's keys or text widths."""


def check_constraints(
    tables: Mapping[str, DataFrame], on_violation: str, report: Callable[[DataFrame], object], check_duplicates: bool = True
) -> None:
    """Before tables are written: 'fail' raises if any row breaks the target's constraints,
    'report' hands all such rows to ``report`` and goes on."""
    if on_violation not in ("report", "fail"):
        raise ValueError("on_violation must be 'report' or 'fail'")
    found = constraint_violations(tables, check_duplicates)
    if on_violation == "report":
        report(found)
    elif (first := found.first()) is not None:
        raise ConstraintViolation(str(first.asDict()))


def differences(existing: DataFrame, built: DataFrame, table: spec.TableSpec) -> DataFrame:
    """The keys on which a target table and the one built from the messages disagree.

    ``kind`` is 'missing' (only built), 'extra' (only in the target) or 'changed', with the names
    of the differing columns in ascending order.  Text compares exactly, two NULLs are equal.
    """
    rest = sorted(set(table.column_names) - set(table.keys))
    side = lambda df, name: conform(df, table).select(*table.keys, F.struct(*rest).alias(name))
    both = side(existing, "_old").join(side(built, "_new"), list(table.keys), "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in rest]))
    kind = F.when(F.col("_old").isNull(), "missing").when(F.col("_new").isNull(), "extra").when(F.size("_changed") > 0, "changed")
    second = F.col(table.keys[1]) if len(table.keys) > 1 else F.lit("")
    return both.withColumn("_changed", changed).withColumn("kind", kind).where("kind IS NOT NULL").select(
        F.col(table.keys[0]).cast("string").alias("key_text"),
        second.alias("key_city"),
        "kind",
        F.when(F.col("kind") == "changed", F.col("_changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def constraint_violations(star: Mapping[str, DataFrame], check_duplicates: bool = True) -> DataFrame:
    """Rows the target's keys and text widths would reject.

    ``star`` maps table names to tables; any subset of the six may be given.
    ``too_long`` counts characters, not bytes.  ``null_key`` and
    ``duplicate_key`` never occur in a correctly built table; the duplicate
    check needs an aggregate per table and can be skipped for tables that are
    reduced per key by construction.
    """
    out = None
    for table in spec.STAR:
        if table.name not in star:
            continue
        df = star[table.name]
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in table.keys])
        checks = []
        for column in table.columns:
            if column.max_length is not None:
                length = F.char_length(F.col(column.name))
                checks.append(
                    F.when(
                        length > column.max_length,
                        F.struct(
                            F.lit(column.name).alias("column_name"),
                            F.lit("too_long").alias("kind"),
                            length.cast("int").alias("value_length"),
                        ),
                    )
                )
        for k in table.keys:
            checks.append(
                F.when(
                    F.col(k).isNull(),
                    F.struct(
                        F.lit(k).alias("column_name"),
                        F.lit("null_key").alias("kind"),
                        F.lit(None).cast("int").alias("value_length"),
                    ),
                )
            )
        row_checks = df.select(
            F.lit(table.name).alias("table_name"),
            key_text.alias("key_text"),
            F.inline(F.filter(F.array(*checks), lambda x: x.isNotNull())),
        )
        duplicates = (
            df.where(keys_present(table.keys))
            .groupBy(*table.keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(
                F.lit(table.name).alias("table_name"),
                key_text.alias("key_text"),
                F.lit(",".join(table.keys)).alias("column_name"),
                F.lit("duplicate_key").alias("kind"),
                F.lit(None).cast("int").alias("value_length"),
            )
        )
        part = row_checks.unionByName(duplicates) if check_duplicates else row_checks
        out = part if out is None else out.unionByName(part)
    return out
