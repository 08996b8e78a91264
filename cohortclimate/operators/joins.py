"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows shipped to every executor. Station tables, cohort
# lists and per-group statistics stay far below it; beyond it the join falls
# back to a shuffle join, where adaptive execution splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The check runs a ``limit(max_rows + 1)`` count, which stops reading as soon
    as the bound is passed.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def fixed_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction.

    For tables with one row per statistic group drawn from fixed lists, such as
    cohort x measure, where the bound does not depend on the data.
    """
    return F.broadcast(df)
