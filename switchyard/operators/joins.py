"""Joins against lookup tables with a checked broadcast.

A lookup side (branches, staff, managers, per-file header maps, per-name resolutions) is
broadcast only after counting it and finding it under a row bound. Beyond the bound the
join is left to Spark as a shuffle join; adaptive execution then splits skewed partitions
of the large side, so a hot key (one hunt-group name carrying a large share of all calls)
does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a lookup side.
DEFAULT_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when df has at most max_rows rows (counting stops early past the bound).

    Counted anew each time, as a table may have grown since.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """df with a broadcast hint when its row count is within max_rows, else df unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = DEFAULT_BROADCAST_ROWS):
    """big JOIN small, broadcasting small only when its size is proven under max_rows."""
    return big.join(bounded(small, max_rows), on, how)


def derived_hint(*sources: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, per_row: int = 8):
    """A broadcast hint for lookups derived from small dimension tables.

    Lookups built from a dimension hold at most a few rows per dimension row (a staff
    member yields at most five extension-suffix rows); counting the sources once proves the
    bound for all of them, instead of counting every derived lookup. The returned function
    marks a lookup for broadcast when every source has at most max_rows / per_row rows.
    """
    small = all(is_small(src, max_rows // per_row) for src in sources)
    return (lambda df: F.broadcast(df)) if small else (lambda df: df)
