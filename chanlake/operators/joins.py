"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup side is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its counted size is at most ``max_rows``, else unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df
