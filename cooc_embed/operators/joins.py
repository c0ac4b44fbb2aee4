"""Size-checked broadcast joins.

A side is broadcast only when its row count, times a per-row size estimate,
is under a limit; beyond it the join stays a shuffle join, where adaptive query
execution can still split skewed keys.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def broadcast_limit(spark) -> int:
    """The session's threshold, but no less than the default here; -1 allows none."""
    configured = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))
    number, unit = re.fullmatch(r"\s*(-?\d+)\s*([kmgt]?)i?b?\s*", configured.lower()).groups()
    value = int(number) * 1024 ** " kmgt".index(unit or " ")
    return max(value, DEFAULT_BROADCAST_LIMIT) if value >= 0 else -1


def broadcast_if_small(df: DataFrame, rows: int, bytes_per_row: int, limit: int | None = None) -> DataFrame:
    """``broadcast(df)`` when rows * bytes_per_row fits the limit, else ``df``."""
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    return F.broadcast(df) if rows * bytes_per_row <= limit else df
