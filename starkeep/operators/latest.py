"""Last-arrival-wins: the newest whole row per key, and upserts built on it.

The winner per key is chosen with ``max_by(struct(row), order)`` in a grouped
aggregate.  Spark splits it into a partial aggregate before the shuffle and a
final one after, so a hot key (one customer on a third of all sales) is reduced
to one row per input partition before it moves, and no task ever holds all the
rows of one key.  The whole row travels inside the struct, so a later NULL
replaces an earlier value: nothing is coalesced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "_latest"


def keys_present(keys: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    keep_order: bool = False,
) -> DataFrame:
    """One row per distinct key whose parts are all non-NULL: the row with the
    greatest ``order`` value.  ``order`` must be unique per row for a
    deterministic winner.  Column order of ``df`` is kept."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c != order]
    winner = F.max_by(F.struct(*payload, F.col(order)), F.col(order))
    reduced = df.where(keys_present(keys)).groupBy(*keys).agg(winner.alias(_WINNER))
    out_cols = [c for c in df.columns if keep_order or c != order]
    return reduced.select(
        *[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in out_cols]
    )


def upsert(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: str | None = None,
) -> DataFrame:
    """Apply ``changes`` to ``current``: per key the newer whole row wins.

    With ``order`` both sides carry that column and the greater value wins, so
    re-applying old changes is harmless.  Without it every change is newer than
    every current row.  Keys only in ``current`` stay; nothing is deleted.
    """
    columns = current.columns
    if order is None:
        rank = "_upsert_rank"
        both = current.select(*columns, F.lit(0).alias(rank)).unionByName(
            changes.select(*columns, F.lit(1).alias(rank))
        )
        # Changes are already one row per key, so rank is unique per key.
        return latest_by_key(both, keys, order=rank)
    both = current.select(*columns).unionByName(changes.select(*columns))
    return latest_by_key(both, keys, order=order, keep_order=True)
