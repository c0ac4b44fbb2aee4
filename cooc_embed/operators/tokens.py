"""The token stream: every token of the clean corpus with its global position.

Positions number all tokens from 0 without gaps, by (file_id, line_no) and then
by place within the line.  They come from a distributed running sum of the
per-line token counts, so no step holds the whole corpus in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.functions.text import token_array
from cooc_embed.operators.ordering import running_offsets

KEY = ["file_id", "line_no"]


def with_token_counts(lines: DataFrame) -> DataFrame:
    """Add ``ntok``, the number of tokens of each line."""
    return lines.withColumn("ntok", F.size(token_array("line")))


def line_starts(lines: DataFrame, partitions: int | None = None) -> tuple[DataFrame, int]:
    """(file_id, line_no, ntok, start) for every line, and the total token count.

    ``lines`` needs file_id, line_no and either ntok or line.
    """
    meta = lines if "ntok" in lines.columns else with_token_counts(lines)
    meta = meta.select(*KEY, "ntok")
    return running_offsets(meta, KEY, "ntok", "start", partitions)


def explode_tokens(lines: DataFrame) -> DataFrame:
    """One row per token of each line, without positions: (file_id, line_no, token)."""
    return lines.select(*KEY, F.explode(token_array("line")).alias("token"))


def positioned_tokens(lines: DataFrame, starts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(pos, token, *extra) for every token; ``starts`` from :func:`line_starts`."""
    extra = extra or []
    joined = lines.select(*KEY, "line").join(
        starts.select(*KEY, "start", *[c for c in extra if c not in KEY]), KEY
    )
    return joined.select(
        "start", *extra, F.posexplode(token_array("line")).alias("idx", "token")
    ).select((F.col("start") + F.col("idx")).alias("pos"), "token", *extra)


def word_counts(tokens: DataFrame) -> DataFrame:
    """(token, n): occurrences of every distinct token; partial counts merge before the shuffle."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
