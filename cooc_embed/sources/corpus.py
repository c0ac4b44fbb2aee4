"""The corpus as loaded line by line, and its clean form.

The raw feed may hold re-ingested copies of a line and lines that keep the
carriage return of a CRLF ending.  The clean corpus has one row per
(file_id, line_no): among copies the one with the greatest ``ingested_at`` wins,
then the greatest line text (a null line lowest); one trailing CR is removed.
The corpus order, used by every job that reads the token stream, is
(file_id, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.functions.text import strip_one_cr

KEY = ["file_id", "line_no"]


def latest_copies(raw: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): the copy that arrived last (ties: greatest line)."""
    best = F.max(F.struct("ingested_at", "line")).alias("best")
    return raw.groupBy(*KEY).agg(best).select(
        *KEY, F.col("best.line").alias("line"), F.col("best.ingested_at").alias("ingested_at")
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """The clean corpus: latest copy per key, one trailing CR removed."""
    return latest_copies(raw).select(
        *KEY, strip_one_cr("line").alias("line"), "ingested_at"
    )


def read_text_files(spark, paths: str | list[str], partitions: int | None = None) -> DataFrame:
    """Text files as corpus lines: (file_id, line_no, line, ingested_at).

    ``paths`` is a path, glob or list of them.  file_id numbers the files by
    path; line_no counts lines from 1 within each file, in file order (split
    start, then position within the split); ingested_at is the file's
    modification time.  Line numbers come from a distributed running count, so
    one very large file is spread over many tasks.
    """
    from cooc_embed.operators.ordering import dense_index, grouped_running

    text = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.monotonically_increasing_id().alias("row_in_split"),
    )
    files, _ = dense_index(text.select("path").distinct(), ["path"], "file_index", partitions)
    numbered = grouped_running(
        text.withColumn("one", F.lit(1)), ["path"], ["block_start", "row_in_split"], "one", "sum", "before", partitions
    )
    return numbered.join(files, "path").select(
        (F.col("file_index") + 1).alias("file_id"),
        (F.coalesce(F.col("before"), F.lit(0)) + 1).cast("long").alias("line_no"),
        "line",
        "ingested_at",
    )
