"""The most similar rows of a table of vectors, by a join in blocks.

Vectors are packed some thousand to a row.  Each block meets every other one once and keeps
only the best partners of each vector; those short lists are merged.  So no table of pairs
is written, and what is shuffled is blocks and lists.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooc_embed.workspace import cut

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS, DECIMALS = 2048, 9


def best_kernel(k: int):
    """Pairs of blocks -> the ``k`` best partners in the second block of each row of the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                take = lambda name: batch.column(name)[row].values.to_numpy()
                ids, others = take("ids"), take("other_ids")
                one, two = take("vectors").reshape(len(ids), -1), take("other_vectors").reshape(len(others), -1)
                similarity = (one @ two.T) / np.outer(np.linalg.norm(one, axis=1), np.linalg.norm(two, axis=1))
                similarity[ids[:, None] == others] = -np.inf
                # ids rise within a block, so a stable order breaks ties by the smaller one
                best = np.argsort(-np.round(similarity, DECIMALS), axis=1, kind="stable")[:, :k]
                values = np.take_along_axis(similarity, best, axis=1).ravel()
                found = np.isfinite(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, best.shape[1])[found]), pa.array(others[best].ravel()[found]), pa.array(values[found])],
                    ["id", "other_id", "similarity"],
                )

    return run


def most_similar(vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, rank, other_id, similarity)``: the ``k`` other rows of ``(id, vector)`` with the
    greatest cosine.  Ranks count from 1 by the cosine to 9 decimals, then the smaller id.

    Ids are unique and vectors of one length; null and zero vectors must be left out."""
    vectors = cut(vectors.select("id", "vector"))
    blocks = max(1, -(-vectors.count() // block_rows))
    members = F.sort_array(F.collect_list(F.struct("id", "vector")))
    packed = vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(members.alias("m"))
    packed = cut(packed.select("block", F.col("m.id").alias("ids"), F.flatten("m.vector").alias("vectors")))
    others = packed.select(F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))
    pairs = packed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(others, "other")
    lists = pairs.select("ids", "vectors", "other_ids", "other_vectors").mapInArrow(best_kernel(k), "id long, other_id long, similarity double")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc(F.round("similarity", DECIMALS)), "other_id"))
    return lists.withColumn("rank", place).where(F.col("rank") <= k).select("id", "rank", "other_id", "similarity")
