"""Global running sums and dense row numbers without a one-task window.

``Window.orderBy(...)`` with no partition moves a whole table into one task.
Instead the table is range-partitioned on the ordering, each range partition
computes its own running sum, and a small table of per-partition totals (one
row per partition, so bounded by the partition count, not by the data) supplies
each partition's starting offset.  The range assignment is checkpointed so that
both passes see the same partitions, as ``RDD.zipWithIndex`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooc_embed.workspace import cut


def running_offsets(
    df: DataFrame,
    order: list[Column | str],
    weight: Column | str,
    out_col: str,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``out_col``: the sum of ``weight`` over all rows ordered before the row.

    ``order`` must be a total order (unique keys) for the result to be
    deterministic.  Returns the new DataFrame (checkpointed) and the grand total.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weight_col = F.col(weight) if isinstance(weight, str) else weight
    ranged = (
        df.withColumn("_w", weight_col.cast("long"))
        .repartitionByRange(n_parts, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    ranged = cut(ranged)
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_tot"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = cut(
        totals.select("_part", "_tot", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_base"))
    )
    grand = bases.agg(F.coalesce(F.sum("_tot"), F.lit(0))).first()[0]
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    local = Window.partitionBy("_part").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = (
        ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
        .join(F.broadcast(bases.select("_part", "_base")), "_part")
        .withColumn(out_col, F.col("_base") + F.col("_local"))
        .drop("_part", "_base", "_local", "_w")
    )
    return out, int(grand)


def dense_index(
    df: DataFrame, order: list[Column | str], out_col: str, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Number the rows 0, 1, ... in ``order``; returns the DataFrame and the row count."""
    return running_offsets(df, order, F.lit(1), out_col, partitions)


def place_within(
    df: DataFrame, group: str, order: list[Column | str], out_col: str = "place", partitions: int | None = None
) -> DataFrame:
    """Add ``out_col``: the 0-based place of each row within its ``group`` in ``order``.

    Works for groups of any size: a place is the number of earlier rows of the group, so no
    group is ever sorted inside a single task.  The rows are stored once and shuffled twice.
    """
    placed = grouped_running(df, [group], order, F.lit(1), "sum", out_col, partitions)
    return placed.withColumn(out_col, F.coalesce(out_col, F.lit(0)).cast("long"))


_RUNNING = {"min": F.min, "max": F.max, "sum": F.sum}


def grouped_running(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    value: Column | str,
    fn: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: ``fn`` (min, max or sum) of ``value`` over the rows of the
    same group that come before this row in ``order`` (null for the first row).

    Groups may be arbitrarily large: the table is range-partitioned on
    (group, order), each partition aggregates its own slice, and a table with
    one row per (partition, group) carries the results of earlier partitions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    agg = _RUNNING[fn]
    ranged = cut(df.repartitionByRange(n_parts, *group, *order).withColumn("_part", F.spark_partition_id()))
    per_part = ranged.groupBy("_part", *group).agg(agg(value).alias("_pv"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_part.select("_part", *group, agg("_pv").over(earlier).alias("_prior"))
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    local = Window.partitionBy("_part", *group).orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", agg(value).over(local)).join(prior, ["_part", *group], "left")
    if fn == "sum":
        combined = F.when(
            F.col("_local").isNull() & F.col("_prior").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_local", F.lit(0)) + F.coalesce("_prior", F.lit(0)))
    else:
        pick = F.least if fn == "min" else F.greatest
        combined = pick("_local", "_prior")
    return with_local.withColumn(out_col, combined).drop("_part", "_local", "_prior")
