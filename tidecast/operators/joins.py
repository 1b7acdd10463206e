"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting ``small`` only when it is proven small.

    The row count of ``small`` is measured first (one cheap job over a
    bounded side such as a per-day context table); above ``limit`` the join
    falls back to a shuffle join planned by Catalyst.
    """
    if small.limit(limit + 1).count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
