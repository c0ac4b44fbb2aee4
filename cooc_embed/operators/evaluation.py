"""Analogy evaluation and nearest-neighbour search over word vectors.

Rule for a question "a is to b as c is to ?": with
cosdist(u, v) = 1 - u.v / (|u| |v|) (null if a norm is 0), the target is
cosdist(a, b) and every word w with a vector scores |target - cosdist(c, w)|.
Candidates are ordered by the score rounded to 6 decimals, nulls last, then by
word; places count from 0.  The question's own words are candidates too.

Scoring every question against every word is the heart of the job, so it runs
as a matrix product per partition of the vector table: the resolved question
vectors (a small, size-checked block; larger question sets are split into
blocks) are broadcast, and each task reduces its scores to a local top k and a
count of words ranked before the expected word.  Only those partial results are
shuffled, never one row per question and word (except for the full ranking,
whose output is exactly that).
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooc_embed.functions.vectors import cosine_distance, norm
from cooc_embed.operators.joins import broadcast_limit
from cooc_embed.workspace import cut

QUESTION_WORDS = ["a", "b", "c", "expected"]

ROUND = 6
#: Questions scored at a time at most, and scores worked out at a time.
QUESTION_CHUNK, CHUNK_SCORES = 256, 1 << 19

# The per-partition scoring kernels below travel to the Python workers by value,
# so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_vectors(model: DataFrame) -> DataFrame:
    """(word, vector, norm) from model rows (word, vector, ...)."""
    return model.select("word", "vector", norm(F.col("vector")).alias("norm"))


def question_status(questions: DataFrame, known_words: DataFrame) -> DataFrame:
    """Questions with a status: invalid, unknown_word, unknown_expected or ok.

    ``known_words`` has one column ``word``; ``missing`` lists, in the order a, b,
    c, expected, the question words that are not known (null when invalid).
    """
    known = known_words.select("word").distinct().withColumn("_known", F.lit(True))
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).alias("word")) for i, c in enumerate(QUESTION_WORDS)])
    words = questions.where(F.col("status") == "ok").select("question_id", F.inline(slots))
    flagged = words.join(known, "word", "left").groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("_known").isNull(), F.struct("slot", "word")))).alias("_miss")
    )
    out = questions.join(flagged, "question_id", "left")
    missing = F.when(F.col("status") == "ok", F.transform("_miss", lambda s: s["word"]))
    missing_slots = F.transform("_miss", lambda s: s["slot"])
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.exists(missing_slots, lambda s: s < 3), F.lit("unknown_word"))
        .when(F.size(missing_slots) > 0, F.lit("unknown_expected"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "question_id", "section", *QUESTION_WORDS, status.alias("status"), missing.alias("missing")
    )


def resolve_questions(questions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Questions with status and, where known, the vectors and distances they need.

    Adds v_c, n_c (vector and norm of c), target = cosdist(a, b) and
    expected_distance = cosdist(c, expected).
    """
    status = question_status(questions, vectors.select("word"))
    out = status
    for c in QUESTION_WORDS:
        side = vectors.select(
            F.col("word").alias(c), F.col("vector").alias(f"v_{c}"), F.col("norm").alias(f"n_{c}")
        )
        out = out.join(side, c, "left")
    return out.select(
        "question_id", "section", *QUESTION_WORDS, "status", "missing",
        "v_c", "n_c",
        cosine_distance(F.col("v_a"), F.col("v_b"), norm_a=F.col("n_a"), norm_b=F.col("n_b")).alias("target"),
        cosine_distance(F.col("v_c"), F.col("v_expected"), norm_a=F.col("n_c"), norm_b=F.col("n_expected")).alias(
            "expected_distance"
        ),
    )


def _chunks(questions: int, words: int) -> Iterator[slice]:
    """Questions whose scores for so many words are held at once: few if there are many words."""
    step = min(max(CHUNK_SCORES // max(words, 1), 1), QUESTION_CHUNK)
    return (slice(first, first + step) for first in range(0, questions, step))


def _rounded(x: np.ndarray) -> np.ndarray:
    return np.round(x, ROUND)


def _sort_key(rs: np.ndarray) -> np.ndarray:
    """Rounded scores with NaN (null) moved last."""
    return np.where(np.isnan(rs), np.inf, rs)


def _distances(vectors: np.ndarray, norms: np.ndarray, queries: np.ndarray, qnorms: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        denom = norms[:, None] * qnorms[None, :]
        dist = 1.0 - (vectors @ queries.T) / denom
    dist[denom == 0] = np.nan
    return dist


def _batch_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = pdf["word"].to_numpy(dtype=object).astype(str)
    mat = np.stack(pdf["vector"].to_numpy()) if len(pdf) else np.zeros((0, 0))
    norms = pdf["norm"].to_numpy(dtype=float)
    return words, mat.astype(float), norms


def _local_top(key: np.ndarray, words: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k smallest (key, word) pairs."""
    n = key.shape[0]
    if n <= k:
        cand = np.arange(n)
    else:
        kth = np.partition(key, k - 1)[k - 1]
        cand = np.nonzero(key <= kth)[0]
    order = np.lexsort((words[cand], key[cand]))
    return cand[order[:k]]


SCORE_SCHEMA = "question_id long, kind string, word string, score double, rscore double, before long"
RANK_SCHEMA = "question_id long, word string, score double, rscore double"


def _question_block(resolved_rows: list) -> dict:
    qids = np.array([r["question_id"] for r in resolved_rows], dtype=np.int64)
    dim = max((len(r["v_c"]) for r in resolved_rows), default=0)
    vc = np.array([r["v_c"] for r in resolved_rows], dtype=float).reshape(len(resolved_rows), dim)
    nc = np.array([r["n_c"] for r in resolved_rows], dtype=float)
    target = np.array([np.nan if r["target"] is None else r["target"] for r in resolved_rows], dtype=float)
    exp_dist = np.array(
        [np.nan if r["expected_distance"] is None else r["expected_distance"] for r in resolved_rows], dtype=float
    )
    exp_word = np.array([r["expected"] if r["status"] == "ok" else "" for r in resolved_rows], dtype=object).astype(str)
    exp_key = _sort_key(_rounded(np.abs(target - exp_dist)))
    return {
        "qids": qids, "vc": vc, "nc": nc, "target": target, "exp_word": exp_word,
        "exp_key": exp_key, "ok": np.array([r["status"] == "ok" for r in resolved_rows], dtype=bool),
    }


def _score_summary(block_bc, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = block_bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            words, mat, norms = _batch_arrays(pdf)
            for sl in _chunks(len(block["qids"]), len(words)):
                dist = _distances(mat, norms, block["vc"][sl], block["nc"][sl])
                score = np.abs(block["target"][sl][None, :] - dist)
                rs = _rounded(score)
                key = _sort_key(rs)
                ek = block["exp_key"][sl]
                before = (key < ek[None, :]) | ((key == ek[None, :]) & (words[:, None] < block["exp_word"][sl][None, :]))
                counts = before.sum(axis=0)
                out_q, out_kind, out_w, out_s, out_r, out_b = [], [], [], [], [], []
                for j, qid in enumerate(block["qids"][sl]):
                    top = _local_top(key[:, j], words, k)
                    out_q.extend([qid] * len(top))
                    out_kind.extend(["top"] * len(top))
                    out_w.extend(words[top].tolist())
                    out_s.extend(score[top, j].tolist())
                    out_r.extend(rs[top, j].tolist())
                    out_b.extend([None] * len(top))
                    if block["ok"][sl][j]:
                        out_q.append(qid)
                        out_kind.append("count")
                        out_w.append(None)
                        out_s.append(None)
                        out_r.append(None)
                        out_b.append(int(counts[j]))
                frame = pd.DataFrame(
                    {"question_id": out_q, "kind": out_kind, "word": out_w, "score": out_s, "rscore": out_r,
                     "before": pd.array(out_b, dtype="Int64")}
                )
                frame["score"] = frame["score"].astype(float)
                frame["rscore"] = frame["rscore"].astype(float)
                frame.loc[frame["score"].isna(), ["score", "rscore"]] = None
                yield frame

    return run


def _score_all(block_bc):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = block_bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            words, mat, norms = _batch_arrays(pdf)
            for sl in _chunks(len(block["qids"]), len(words)):
                dist = _distances(mat, norms, block["vc"][sl], block["nc"][sl])
                score = np.abs(block["target"][sl][None, :] - dist)
                rs = _rounded(score)
                nq = score.shape[1]
                frame = pd.DataFrame(
                    {
                        "question_id": np.repeat(block["qids"][sl][None, :], len(words), axis=0).ravel(),
                        "word": np.repeat(words, nq),
                        "score": score.ravel(),
                        "rscore": rs.ravel(),
                    }
                )
                yield frame

    return run


def _blocks(spark, resolved: DataFrame, dim_hint: int):
    """Driver-side blocks of resolved questions, each within the broadcast limit."""
    limit = broadcast_limit(spark)
    per_row = 8 * max(dim_hint, 1) + 96
    rows_per_block = max(1, limit // per_row)
    ordered = resolved.orderBy("question_id")
    total = resolved.count()
    for start in range(0, total, rows_per_block):
        part = ordered.offset(start).limit(rows_per_block).collect() if total > rows_per_block else ordered.collect()
        yield part


def _spread(vectors: DataFrame) -> DataFrame:
    spark = vectors.sparkSession
    return vectors.repartition(max(spark.sparkContext.defaultParallelism, 1))


def score_questions(resolved: DataFrame, vectors: DataFrame, k: int = 10, dim_hint: int = 50) -> DataFrame:
    """Partial results per question: local top-k rows and counts of words before the expected word.

    ``resolved`` are questions from :func:`resolve_questions` with status ok or
    unknown_expected.  Returns rows of SCORE_SCHEMA.
    """
    spark = resolved.sparkSession
    spread = _spread(vectors.where(F.col("vector").isNotNull()))
    parts = []
    for rows in _blocks(spark, resolved, dim_hint):
        if not rows:
            continue
        bc = spark.sparkContext.broadcast(_question_block(rows))
        # the partial results are small: materialise them and release the block
        parts.append(cut(spread.mapInPandas(_score_summary(bc, k), SCORE_SCHEMA)))
        bc.unpersist()
    if not parts:
        return spark.createDataFrame([], SCORE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_all(resolved: DataFrame, vectors: DataFrame, dim_hint: int = 50) -> DataFrame:
    """(question_id, word, score, rscore) for every question and word."""
    spark = resolved.sparkSession
    spread = _spread(vectors.where(F.col("vector").isNotNull()))
    parts = []
    for rows in _blocks(spark, resolved, dim_hint):
        if not rows:
            continue
        bc = spark.sparkContext.broadcast(_question_block(rows))
        parts.append(spread.mapInPandas(_score_all(bc), RANK_SCHEMA))
    if not parts:
        return spark.createDataFrame([], RANK_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_from_partials(partials: DataFrame, k: int = 10) -> DataFrame:
    """(question_id, place, word, score) of the k best words per question."""
    w = Window.partitionBy("question_id").orderBy(F.asc_nulls_last("rscore"), F.asc("word"))
    return (
        partials.where(F.col("kind") == "top")
        .withColumn("place", F.row_number().over(w) - 1)
        .where(F.col("place") < k)
        .select("question_id", F.col("place").cast("long").alias("place"), "word", "score")
    )


def places_from_partials(partials: DataFrame) -> DataFrame:
    """(question_id, place) of the expected word."""
    return partials.where(F.col("kind") == "count").groupBy("question_id").agg(
        F.sum("before").cast("long").alias("place")
    )


NEIGHBOUR_SCHEMA = "word string, neighbour string, distance double"


def _nearest(block_bc, k: int, single_precision: bool = False):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = block_bc.value
        for pdf in batches:
            pdf = pdf[pdf["norm"] > 0]
            if pdf.empty:
                continue
            words, mat, norms = _batch_arrays(pdf)
            for sl in _chunks(len(block["words"]), len(words)):
                qwords = block["words"][sl]
                if single_precision:
                    # float32 products pick twice the needed candidates; exact distances decide
                    rough = _distances(
                        mat.astype(np.float32), norms.astype(np.float32),
                        block["vecs"][sl].astype(np.float32), block["norms"][sl].astype(np.float32),
                    )
                    rough[words[:, None] == qwords[None, :]] = np.inf
                dist = _distances(mat, norms, block["vecs"][sl], block["norms"][sl])
                dist[words[:, None] == qwords[None, :]] = np.inf
                out_q, out_w, out_d = [], [], []
                for j, qw in enumerate(qwords):
                    if single_precision:
                        cand = _local_top(rough[:, j], words, 2 * k)
                        top = cand[_local_top(dist[cand, j], words[cand], k)]
                    else:
                        top = _local_top(dist[:, j], words, k)
                    top = top[np.isfinite(dist[top, j])]
                    out_q.extend([qw] * len(top))
                    out_w.extend(words[top].tolist())
                    out_d.extend(dist[top, j].tolist())
                yield pd.DataFrame({"word": out_q, "neighbour": out_w, "distance": out_d})

    return run


def nearest_words(
    query_words: DataFrame, vectors: DataFrame, k: int = 10, dim_hint: int = 50, single_precision: bool = False
) -> DataFrame:
    """(word, rank, neighbour, distance): the k nearest other words of each query word.

    Words whose norm is 0 are neither queries nor neighbours; ties in distance
    break by neighbour word.
    """
    spark = vectors.sparkSession
    queries = query_words.select("word").distinct().join(vectors, "word").where(F.col("norm") > 0)
    spread = _spread(vectors.where(F.col("norm") > 0))
    limit = broadcast_limit(spark)
    per_block = max(1, limit // (8 * max(dim_hint, 1) + 64))
    ordered = queries.orderBy("word")
    total = queries.count()
    parts = []
    for start in range(0, total, per_block):
        rows = ordered.offset(start).limit(per_block).collect() if total > per_block else ordered.collect()
        if not rows:
            continue
        block = {
            "words": np.array([r["word"] for r in rows], dtype=object).astype(str),
            "vecs": np.array([r["vector"] for r in rows], dtype=float),
            "norms": np.array([r["norm"] for r in rows], dtype=float),
        }
        bc = spark.sparkContext.broadcast(block)
        parts.append(cut(spread.mapInPandas(_nearest(bc, k, single_precision), NEIGHBOUR_SCHEMA)))
        bc.unpersist()
    if not parts:
        return spark.createDataFrame([], "word string, rank int, neighbour string, distance double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("word").orderBy("distance", "neighbour")
    return (
        out.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("word", F.col("rank").cast("int").alias("rank"), "neighbour", "distance")
    )
