"""Joins of a large table with a small derived one.

Lookups such as label dictionaries, rare-value sets or per-month thresholds are keyed on
low-cardinality values. Planned as a shuffle join, every row with a popular value would land
in one task, so the small side is broadcast instead — but only after its row count has been
checked. The small side is checkpointed first so counting does not compute it twice; above the
limit the join falls back to a regular shuffle join (with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import checkpointed

BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = True) -> DataFrame:
    """``big.join(small, on, how)`` on key names, broadcasting ``small`` when it has at most
    ``max_rows`` rows. Pass ``materialize=False`` when ``small`` is already a stored table."""
    if materialize:
        small = checkpointed(small)
    return join_lookup(big, small, on, how, is_small(small, max_rows))


def is_small(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a stored table has few enough rows to be broadcast."""
    return table.limit(max_rows + 1).count() <= max_rows


def join_lookup(big: DataFrame, lookup: DataFrame, on: str | list[str], how: str, small: bool) -> DataFrame:
    """Join a lookup that is known to be ``small``, or not: several parts of one counted table need no count each."""
    return big.join(F.broadcast(lookup) if small else lookup, on, how)
