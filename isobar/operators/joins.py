"""Joins of a large table with a keyed summary whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest summary, in rows, sent whole to every task.  Summaries keyed by
# station and a calendar slot grow with the number of stations, not with the
# number of observations, and stay far below this bound.
MAX_BROADCAST_ROWS = 5_000_000


def join_summary(big: DataFrame, summary: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``summary`` on ``on``, broadcasting the summary when its row count is within ``max_rows``.

    Broadcasting keeps the large side where it is, so a key holding a large
    share of the rows (one busy station) never lands in a single task.  A
    larger summary falls back to a shuffled join, where adaptive execution
    splits skewed partitions.
    """
    if summary.count() <= max_rows:
        return big.join(F.broadcast(summary), on, how)
    return big.join(summary, on, how)
