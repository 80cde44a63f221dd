"""Reusable relational operators: latest row per key, upsert, versions over time, global numbering."""

from starkeep.operators.history import versions
from starkeep.operators.latest import latest_by_key, upsert
from starkeep.operators.numbering import number_rows, running_max_before

__all__ = ["latest_by_key", "number_rows", "running_max_before", "upsert", "versions"]
