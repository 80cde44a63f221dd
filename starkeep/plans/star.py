"""The star tables: five dimensions and one fact, each the latest row per key.

Every table is the same three steps over the typed messages: keep rows whose
key parts are all present, project the table's columns, and keep the row of
the latest arrival per key (``latest_by_key``).  Tables filter independently:
a message without a sale id still updates the dimensions, and a sale with
missing references is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep import spec
from starkeep.operators.latest import latest_by_key
from starkeep.plans.messages import typed_messages


def project_table(typed: DataFrame, table: spec.TableSpec, order: str = "seq") -> DataFrame:
    """The table's columns from typed messages, with the arrival order column."""
    return typed.select(order, *[F.col(c.source).alias(c.name) for c in table.columns])


def star_table(typed: DataFrame, table: spec.TableSpec, keep_seq: bool = False) -> DataFrame:
    """One star table from typed messages: latest whole row per present key."""
    return latest_by_key(project_table(typed, table), table.keys, "seq", keep_order=keep_seq)


def star_table_from_records(records: DataFrame, table: spec.TableSpec, keep_seq: bool = False) -> DataFrame:
    """One star table straight from topic records, decoding only its fields."""
    typed = typed_messages(records, [c.source for c in _distinct_sources(table)])
    return star_table(typed, table, keep_seq)


def _distinct_sources(table: spec.TableSpec) -> list[spec.Column]:
    seen: dict[str, spec.Column] = {}
    for c in table.columns:
        seen.setdefault(c.source, c)
    return list(seen.values())


def build_star(typed: DataFrame, keep_seq: bool = False) -> dict[str, DataFrame]:
    """All six tables from one typed input (persist it first if it is reused)."""
    return {t.name: star_table(typed, t, keep_seq) for t in spec.STAR}


def star_from_records(records: DataFrame, keep_seq: bool = False) -> dict[str, DataFrame]:
    """All six tables from topic records, each decoding only its own fields."""
    return {t.name: star_table_from_records(records, t, keep_seq) for t in spec.STAR}


def stage_typed(records: DataFrame, folder: str, tables=spec.STAR) -> DataFrame:
    """Decode the records once into a Parquet table of the typed columns the
    given star tables need, and read it back.

    Jobs that build several tables from one topic then parse the JSON once;
    each table reads only its own columns from the staged file (column
    pruning), and the lineage is cut at a written table that survives the
    loss of executors.  ``folder`` must be new and should be in the cluster's
    shared folder.
    """
    columns = sorted({c.source for t in tables for c in t.columns})
    typed_messages(records, columns).write.mode("errorifexists").parquet(folder)
    return records.sparkSession.read.parquet(folder)


def star_from_staged(staged: DataFrame, tables=spec.STAR, keep_seq: bool = False) -> dict[str, DataFrame]:
    """Star tables from a staged typed table (see ``stage_typed``)."""
    return {t.name: star_table(staged, t, keep_seq) for t in tables}
