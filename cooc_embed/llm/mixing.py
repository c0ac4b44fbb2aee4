"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixture over its share
of the documents.  A document's number of copies is the inverse Poisson distribution
function at a uniform number hashed from seed and id, so a run can be repeated on any
cluster.  Copies are then shuffled over the whole table by a hashed key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooc_embed.operators.joins import broadcast_if_small
from cooc_embed.workspace import cut

#: Without given weights a source weighs its number of documents to this power.
FLATTEN = 0.5


def poisson_steps(rate: float) -> np.ndarray:
    """The distribution function at 0, 1, 2, ... up to where it is 1 in doubles."""
    if not rate > 0:
        return np.ones(1)
    k = np.arange(1, int(rate + 12 * np.sqrt(rate) + 40))
    logs = np.concatenate([[0.0], np.cumsum(np.log(rate) - np.log(k))]) - rate
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


def _add_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(steps=[poisson_steps(r) for r in batch["rate"]])


def uniform(seed: int, *columns: str) -> Column:
    """A repeatable number in [0, 1) for each value of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def source_rates(documents: DataFrame, weights: DataFrame | None = None, size: float = 1.0) -> DataFrame:
    """``(source, rate)``; ``weights`` has ``(source, weight)``, any positive scale.

    ``size`` is the expected size of the mixture over that of ``documents``.  With given
    weights, sources that they lack get rate 0.  Documents without a source are one."""
    counts = cut(documents.groupBy("source").agg(F.count("*").alias("n")))
    if weights is None:
        shares = counts.withColumn("weight", F.pow("n", F.lit(FLATTEN)))
    else:
        given = weights.groupBy(F.col("source").alias("s")).agg(F.sum("weight").alias("weight"))
        shares = counts.join(given, F.col("source").eqNullSafe(F.col("s")), "left").select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = shares.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.nullif("all_weight", F.lit(0.0)) * F.col("all_n") / F.col("n") * size
    return shares.crossJoin(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """``documents`` with each row repeated by its number of copies, in random order.

    Columns stay, followed by ``copy`` (from 0), which replaces a column of that name.
    Rows of one id draw the same number.  An empty table gives an empty mixture."""
    documents = documents.drop("copy")
    rates = source_rates(documents, weights, size)
    steps = cut(rates.mapInPandas(_add_steps, "source string, rate double, steps array<double>"))
    held = steps.agg(F.count("*"), F.coalesce(F.sum(F.size("steps")), F.lit(0))).first()
    table = broadcast_if_small(steps.select(F.col("source").alias("__source"), F.col("steps").alias("__steps")), 1, 64 * held[0] + 8 * held[1])
    draw = uniform(seed, "doc_id")
    copies = F.size(F.filter("__steps", lambda s: s <= F.col("__draw")))
    return (
        documents.withColumn("__draw", draw).join(table, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("__copies", copies).where("__copies > 0")
        .select(*documents.columns, F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("copy"))
        .withColumn("__order", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
        .repartition(F.col("__order")).sortWithinPartitions("__order").drop("__order")
    )
