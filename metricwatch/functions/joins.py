"""Join helpers that keep broadcasting behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest configuration table (slices, routes) that is shipped to every task.
MAX_BROADCAST_ROWS = 100_000


def checked_rows(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> int:
    """Row count of ``df`` capped at ``max_rows + 1``, computed once per
    DataFrame object (reading at most ``max_rows + 1`` rows)."""
    n = getattr(df, "_metricwatch_checked_rows", None)
    if n is None:
        n = df.limit(max_rows + 1).count()
        try:
            df._metricwatch_checked_rows = n
        except AttributeError:
            pass
    return n


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      source: DataFrame | None = None) -> DataFrame:
    """Mark ``small`` for broadcast only when it provably has at most
    ``max_rows`` rows; otherwise leave the choice to the planner (shuffle join).

    ``source`` is a table ``small`` was derived from by filters, projections
    or de-duplication, so it has no more rows than ``source``: checking the
    source once bounds every frame derived from it.
    """
    if checked_rows(source if source is not None else small, max_rows) <= max_rows:
        return F.broadcast(small)
    return small
