"""Near-duplicate vectors, found through a pivot-permutation index.

A vector is described by the reference vectors (pivots) nearest to it.  Pivots lie apart:
among many in one dense group, near copies would each pick others.  Inverted lists
hold the vectors of each label, length and pivot; vectors that meet in a list and share two
pivots or more are candidates, and their cosine is then computed in double precision.
A pair counts in the list of its first common pivot only, so nothing is counted twice
and no pairs are written out: a list yields, for each vector, its number of links and
one vector that links lead to.  Long lists are cut into blocks, and each two blocks meet
in a task of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.llm.tables import components
from cooc_embed.llm.wordhash import longs, nested
from cooc_embed.workspace import cut

#: Pivots, from a sample of the vectors; how many describe each vector; how many to share.
PIVOTS, NEAREST, SHARED = 128, 8, 2
#: Vectors drawn for each pivot, and the cosine to another pivot from which one is passed over.
DRAWN, APART = 8, 0.8
BLOCK = 2000
SIMILARITY = 0.93


def usable(vectors: DataFrame) -> DataFrame:
    """One row per id, those that can be compared: with id and label, only finite
    components and not all of them zero."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))


def _unit(column) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in column])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sample(vectors: DataFrame, n: int) -> dict[int, np.ndarray]:
    """About ``n`` unit vectors of each length, by a hash of the id, or all if there are fewer."""
    sized = vectors.select("vec_id", "embedding", F.size("embedding").alias("size"))
    share = F.broadcast(sized.groupBy("size").agg((n / F.count("*")).alias("share")))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(2**40)) / 2**40
    drawn = sized.withColumn("place", place).join(share, "size").where("place < share").select("size", "place", "embedding").toPandas()
    return {size: _unit(part["embedding"]) for size, part in drawn.sort_values("place").groupby("size")}


def lying_apart(drawn: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` unit vectors whose cosine to all chosen before is below ``APART``."""
    free, chosen = np.ones(len(drawn), bool), []
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= drawn @ drawn[chosen[-1]] < APART
        free[chosen[-1]] = False
    return drawn[chosen]


def index_kernel(pivots: dict[int, np.ndarray], nearest: int):
    """Vectors -> their nearest pivots of the same length, as a list and as two longs of bits."""

    def kernel(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("embedding").to_pandas()
            sizes = vectors.map(len).to_numpy()
            near = [None] * len(vectors)
            bits = np.zeros((len(vectors), 2), np.uint64)
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                order = np.argsort(-(_unit(vectors.iloc[same]) @ pivots[size].T), axis=1, kind="stable")[:, :nearest]
                for k in order.T:
                    bits[same, k // 64] |= np.uint64(1) << (k % 64).astype(np.uint64)
                for row, pivots_of_row in zip(same, order.astype(np.uint64)):
                    near[row] = pivots_of_row
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("vec_id", "label", "embedding")] + [nested(near), longs(bits[:, 0]), longs(bits[:, 1])],
                ["vec_id", "label", "embedding", "near", "low_bits", "high_bits"],
            )

    return kernel


def _least_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row that links lead to."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_lists(similarity: float, shared: int):
    """Two blocks of an inverted list -> links of each vector and one it leads to."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pivot, first, second = rows[["pivot", "first", "second"]].iloc[0]
        rows = rows.sort_values("vec_id")
        x = _unit(rows["embedding"])
        linked = x @ x.T >= similarity
        common, before = np.zeros(linked.shape, np.int64), np.zeros(linked.shape, bool)
        for k, name in enumerate(("low_bits", "high_bits")):
            bits = rows[name].to_numpy().view(np.uint64)
            both = bits[:, None] & bits[None, :]
            common += np.bitwise_count(both)
            earlier = max(0, min(64, int(pivot) - 64 * k))
            before |= (both & np.uint64(2**earlier - 1)) != 0
        # a vector shares all its pivots with itself: fewer than ``shared`` if there are no more
        linked &= (common >= min(shared, common[0, 0])) & ~before
        if first != second:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        n = linked.sum(axis=1)
        ids = rows["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids, "n": n, "to": ids[_least_reached(linked)]})[n > 0]

    return compare


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, pivots: int = PIVOTS, nearest: int = NEAREST) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per id of ``(vec_id, embedding, label)``.

    Vectors link if their labels are equal and their cosine is at least ``similarity``.
    ``component_id`` is the smallest id that links reach.  Vectors that are null or zero
    or hold null or non-finite components, and those without a label, link with nothing.
    Of rows that repeat an id the greatest counts; rows without an id become one row.
    At most 128 ``pivots`` are chosen for each length of vectors, from a sample by a hash
    of the id; vectors of different lengths never link."""
    rows = cut(vectors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*"))
    whole = usable(rows)
    most = min(pivots, 128)
    points = {size: lying_apart(x, most) for size, x in sample(whole, DRAWN * most).items()}
    kind = dict(rows.dtypes)
    schema = f"vec_id long, label {kind['label']}, embedding {kind['embedding']}, near array<long>, low_bits long, high_bits long"
    index = cut(whole.select("vec_id", "label", "embedding").mapInArrow(index_kernel(points, nearest), schema))
    index = index.withColumn("size", F.size("embedding"))
    posts = index.withColumn("pivot", F.explode("near")).drop("near")
    blocks = index.select("label", "size", F.explode("near").alias("pivot")).groupBy("label", "size", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    posts = posts.join(blocks, ["label", "size", "pivot"])
    posts = posts.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    posts = posts.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    found = cut(posts.groupBy("label", "size", "pivot", "first", "second").applyInPandas(compare_lists(similarity, SHARED), "vec_id long, n long, to long"))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(found.where("vec_id <> to").select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    return (
        rows.select("vec_id").join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
