"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it is cheap on the
    dimension tables it is meant for; a larger side falls back to a shuffle
    join planned by Catalyst and adaptive execution.
    """
    seen = df.limit(max_rows + 1).count()
    return F.broadcast(df) if seen <= max_rows else df
