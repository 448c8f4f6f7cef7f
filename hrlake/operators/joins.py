"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup we ship to every executor. Lookups (departments, roles,
# programs, benefits, surveys) hold tens of rows; anything larger than this
# joins by shuffle instead.
LOOKUP_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so checking a large table is
    cheap; above the bound the frame is returned unchanged and Spark plans a
    shuffle join (or adaptive execution broadcasts it if it turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
