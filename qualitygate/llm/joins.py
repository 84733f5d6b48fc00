"""Joins of a large table with one that is usually, but not provably, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitygate.sources.tables import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000


def checked_join(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Joins on ``on``; ``small`` (narrow rows) is broadcast only if it has at most ``broadcast_rows`` rows.

    ``small`` is checkpointed and counted first.  Beyond the bound the join
    shuffles both sides, and Spark splits skewed partitions.
    """
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint()
    return large.join(F.broadcast(small) if small.count() <= broadcast_rows else small, on, how)
