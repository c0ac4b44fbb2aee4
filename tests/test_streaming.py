"""Streaming jobs: results equal the batch jobs, also across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def _drop(spark, folder, name, rows):
    """Write one arrival file of the feed."""
    table = pa.table(
        {
            "file_id": pa.array([r[0] for r in rows], pa.int64()),
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": pa.array([r[2] for r in rows], pa.string()),
            "ingested_at": pa.array([r[3] for r in rows], pa.timestamp("us")),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_broadcast_threshold_forms(spark):
    from cooc_embed.operators.joins import DEFAULT_BROADCAST_LIMIT, broadcast_limit

    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        for value, limit in (("-1", -1), ("200MB", 200 << 20), ("10MB", DEFAULT_BROADCAST_LIMIT), ("1g", 1 << 30)):
            spark.conf.set(name, value)
            assert broadcast_limit(spark) == limit
    finally:
        spark.conf.set(name, before)
