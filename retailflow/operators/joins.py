"""Joining against a derived table whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest derived key table broadcast to every executor (about 100 bytes a row).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The table is written once with ``checkpoint()`` to the session's shared
    checkpoint folder, so the row count and the join read the same materialised
    rows and the lineage is cut.  Beyond the bound it is returned unmarked and
    Spark joins it by shuffle (sort-merge, with skewed partitions split by
    adaptive execution).
    """
    materialised = df.checkpoint()
    if materialised.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(materialised)
    return materialised
