"""Joins against small reference tables.

A reference table (a dictionary, a product nomenclature) does not grow with the facts, but its
size is still checked before it is broadcast: one count of the small side decides between a
broadcast hash join and a shuffled join that adaptive execution can re-plan and de-skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference rows above this count are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 5_000_000


def join_reference(facts: DataFrame, reference: DataFrame, on, how: str = "inner",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to a small ``reference`` table, broadcasting it when its size allows."""
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        return facts.join(reference, on, how)
    small = reference.count() <= max_broadcast_rows
    return facts.join(F.broadcast(reference) if small else reference, on, how)
