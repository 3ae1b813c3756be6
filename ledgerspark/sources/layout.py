"""How rows are dealt to tasks before they are written to one folder per value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Shares that the rows are first dealt into. Adaptive execution merges small ones, and splits one above
# its target size with all the folders in it. So there are enough to keep each far below that size.
SHARES = 2048


def together(rows: DataFrame, column: str, shares: int = SHARES) -> DataFrame:
    """``rows`` with those of one folder in one task, so that each folder gets one file; only a very large one gets several."""
    return rows.hint("rebalance", shares, column)
