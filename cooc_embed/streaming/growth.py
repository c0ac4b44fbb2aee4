"""Daily growth of the corpus from the first arrival of each line.

Every (file_id, line_no) counts once, on the UTC date of its first arrival.
For each date with a first arrival the report gives cumulative lines, tokens,
distinct tokens and vocabulary (tokens seen ``min_count`` times or more that
are two or more ASCII a-z characters) up to the end of that date.

Per-token cumulative counts use a window per token over its dates, which is
bounded by the number of dates; the running totals over dates run on a table
with one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooc_embed.functions.text import is_word, token_array

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts_col: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def growth_report(first_copies: DataFrame, min_count: int = 5) -> DataFrame:
    """(day, lines, tokens, distinct_tokens, vocabulary) from first-arrival lines."""
    lines = first_copies.select(utc_date("ingested_at").alias("day"), token_array("line").alias("toks"))
    per_day = lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("d_lines"), F.sum(F.size("toks")).cast("long").alias("d_tokens")
    )
    token_day = lines.select("day", F.explode("toks").alias("token")).groupBy("token", "day").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_token = Window.partitionBy("token").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = token_day.withColumn("cum", F.sum("n").over(by_token))
    first_seen = cum.groupBy("token").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("d_distinct")
    )
    became_word = (
        cum.where((F.col("cum") >= min_count) & is_word("token"))
        .groupBy("token").agg(F.min("day").alias("day"))
        .groupBy("day").agg(F.count(F.lit(1)).alias("d_vocab"))
    )
    days = per_day.join(first_seen, "day", "left").join(became_word, "day", "left")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "day",
        F.sum("d_lines").over(upto).cast("long").alias("lines"),
        F.sum("d_tokens").over(upto).cast("long").alias("tokens"),
        F.sum(F.coalesce("d_distinct", F.lit(0))).over(upto).cast("long").alias("distinct_tokens"),
        F.sum(F.coalesce("d_vocab", F.lit(0))).over(upto).cast("long").alias("vocabulary"),
    )
