"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every executor as a broadcast.
# Country, note and codelist lookups are a few thousand rows; anything above the
# bound is joined by a regular shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


def is_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether the frame has at most ``max_rows`` rows (reads at most one more)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def broadcast_checked(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the dimension against ``max_rows``.

    The count reads at most ``max_rows + 1`` rows.  File-size estimates are
    not used as proof: a dictionary-encoded column can hold many rows in few
    bytes.  Above the bound the frame is returned unhinted, so the planner
    (and AQE at run time) picks a shuffle join.
    """
    return F.broadcast(dim) if is_small(dim, max_rows) else dim
