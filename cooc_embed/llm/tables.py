"""Table helpers that the operations share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooc_embed.operators.joins import broadcast_if_small
from cooc_embed.workspace import cut


def text_code() -> Column:
    """Tells apart different texts that were stored under one id."""
    return F.coalesce(F.crc32("text"), F.lit(0)).alias("text_code")


def code_filter(codes: DataFrame, bits: int) -> np.ndarray:
    """A bit set of ``2**bits`` slots that has the slot of every code in the only column
    of ``codes``.  Its size is fixed, so it can be broadcast for any input; codes that
    share a slot pass as well, and the joins behind it decide."""
    slot = f"(`{codes.columns[0]}` & {2**bits - 1})"
    words = (
        codes.select(F.expr(f"{slot} div 64").alias("word"), F.expr(f"shiftleft(1L, cast({slot} & 63 AS int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    found = np.zeros(2**bits // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def passes(found: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which ``codes`` have their slot set in a filter made by :func:`code_filter`."""
    slot = codes & np.uint64(len(found) * 64 - 1)
    return (found[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def join_small(left: DataFrame, table: DataFrame, on: list[str], how: str, row_bytes: int = 64) -> DataFrame:
    """Join a stored table; null keys match.  It is broadcast when its measured size
    allows, so that texts on the left stay where they are, and shuffled otherwise."""
    right = table.select(*(F.col(c).alias(f"__{c}") if c in on else F.col(c) for c in table.columns))
    right = broadcast_if_small(right, table.count(), row_bytes)
    same = F.lit(True)
    for c in on:
        same = same & left[c].eqNullSafe(right[f"__{c}"])
    return left.join(right, same, how).drop(*(f"__{c}" for c in on))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of the graph with the links ``(a, b)``: the smallest node
    that can be reached.  Labels travel along links and then jump to the label of their
    label, so the number of steps grows with the logarithm of a chain's length."""
    links = cut(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut(links.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = (
            links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        )
        step = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        step = cut(
            step.join(jump, "next").select("node", "component", F.least("next", "beyond").alias("next"))
        )
        changed = step.where("component <> next").limit(1).count()
        labels = step.select("node", F.col("next").alias("component"))
        if not changed:
            return labels


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of a stored table that have an equal
    ``group``; nulls are a group of their own.  A sum beyond a long is null.

    Totals are broadcast when they are few.  Otherwise only those of groups with more than
    a ten-thousandth of the rows are, fewer than 10,000, and no large group is shuffled."""
    totals = cut(rows.groupBy(group).agg(F.try_sum(value).alias(name), F.count("*").alias("group_rows")))
    groups, all_rows = totals.agg(F.count("*"), F.sum("group_rows")).first()
    totals = totals.withColumnRenamed(group, "__group")
    same = F.col(group).eqNullSafe(F.col("__group"))
    if groups <= 10_000:
        return rows.join(F.broadcast(totals), same).drop("__group", "group_rows")
    is_large = F.col("group_rows") * 10_000 > all_rows
    large = F.broadcast(totals.where(is_large))
    rest = rows.join(large, same, "left_anti").join(totals.where(~is_large), same)
    return rows.join(large, same).unionByName(rest).drop("__group", "group_rows")
