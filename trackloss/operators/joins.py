"""Join strategy helpers.

Tables whose size grows with the telemetry are always joined by shuffling both sides on the
join keys (sort-merge), never broadcast, whatever the optimizer's size estimate says.  A
catalogue-like side (plants, sub-units, terms, per-plant-day limits) is broadcast only after
a bounded count shows it is small; beyond the bound it is shuffled like the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a data-sized side: sort-merge join, no broadcast."""
    return df.hint("shuffle_merge")


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else treat it as data-sized.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for large inputs."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else shuffled(df)
