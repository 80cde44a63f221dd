"""Keyed tables in a relational database: stage each batch, then MERGE by key.

Spark's JDBC writer can only append or overwrite.  An upsert therefore runs in
two steps: executors load the batch (already one row per key) into a staging
table with ``DataFrame.write.jdbc``, then one ``MERGE`` statement on the
Spark driver replaces matching rows whole and inserts new ones.  Re-applying a
batch after a failure produces the same table, and because ``foreachBatch``
returns only after the merge, the stream commits its read position only then.

The database must be reachable from every executor and the Spark driver.  The MERGE
is standard SQL (PostgreSQL 15+, Derby, Oracle, SQL Server, DB2).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starkeep import spec
from starkeep.plans.targets import constraint_violations

_SQL_TYPES = {"int": "INTEGER", "date": "DATE", "string": "TEXT"}


def sql_type(column: spec.Column) -> str:
    if column.data_type.startswith("decimal"):
        return column.data_type.upper().replace("DECIMAL", "NUMERIC")
    if column.data_type == "string" and column.max_length is not None:
        return f"VARCHAR({column.max_length})"
    return _SQL_TYPES[column.data_type]


def create_table_sql(table: spec.TableSpec, name: str | None = None) -> str:
    """CREATE TABLE with the table's types, text widths, NOT NULL keys and primary key."""
    cols = [
        f"{c.name} {sql_type(c)}{' NOT NULL' if c.name in table.keys else ''}" for c in table.columns
    ]
    cols.append(f"PRIMARY KEY ({', '.join(table.keys)})")
    return f"CREATE TABLE {name or table.name} (\n    " + ",\n    ".join(cols) + "\n)"


def merge_sql(table: spec.TableSpec, staging: str) -> str:
    """MERGE the staging table into the target: whole-row replace per key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in table.keys)
    non_keys = [c.name for c in table.columns if c.name not in table.keys]
    names = ", ".join(table.column_names)
    values = ", ".join(f"s.{c}" for c in table.column_names)
    source = ", ".join(f"CAST({c.name} AS {sql_type(c)}) AS {c.name}" for c in table.columns)
    return (
        f"MERGE INTO {table.name} t USING (SELECT {source} FROM {staging}) s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in non_keys)} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


class JdbcTarget:
    """A database holding the star tables, reached with ``url`` and ``properties``
    (user, password, driver)."""

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str]) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties)

    def _execute(self, statements: list[str]) -> None:
        # Statements run on the Spark driver through the JVM's JDBC driver, the
        # same one the executors use for staging.
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def _exists(self, name: str) -> bool:
        try:
            self.spark.read.jdbc(self.url, f"(SELECT 1 AS x FROM {name} WHERE 1 = 0) probe", properties=self.properties).schema
            return True
        except Exception:
            return False

    def create_tables(self, reset: bool = False) -> None:
        """Create the six tables when missing; drop and recreate them on reset."""
        for table in spec.STAR:
            exists = self._exists(table.name)
            statements = [f"DROP TABLE {table.name}"] if exists and reset else []
            if reset or not exists:
                statements.append(create_table_sql(table))
            if statements:
                self._execute(statements)

    def upsert(self, rows: DataFrame, table: spec.TableSpec, check: bool = True) -> None:
        """Merge one batch (one row per key) into ``table``.

        With ``check`` a text value longer than its column allows fails the
        batch before anything is written, as the database would.
        """
        rows = rows.select(*table.column_names)
        if check:
            bad = constraint_violations({table.name: rows}, check_duplicates=False).first()
            if bad is not None:
                raise ValueError(f"{table.name}: {bad.asDict()}")
        staging = f"{table.name}_staging"
        rows.write.jdbc(self.url, staging, mode="overwrite", properties={**self.properties, "batchsize": "500"})
        self._execute([merge_sql(table, staging)])

    def read(self, table: spec.TableSpec) -> DataFrame:
        return self.spark.read.jdbc(self.url, table.name, properties=self.properties)


def jdbc_batch_writer(target: JdbcTarget, tables=spec.STAR):
    """A ``foreachBatch`` function that merges every star table of a batch of
    topic records, the fact last."""
    from starkeep.plans.messages import typed_messages
    from starkeep.plans.star import star_table

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = typed_messages(batch).persist()
        try:
            for table in tables:
                target.upsert(star_table(typed, table), table)
        finally:
            typed.unpersist()

    return write
