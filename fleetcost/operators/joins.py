"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast on purpose.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is proven to hold at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the side is large. Beyond the bound the side is returned unhinted and
    the join shuffles both sides, with AQE splitting skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
