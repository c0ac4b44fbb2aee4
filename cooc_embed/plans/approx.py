"""Approximate queries: cheaper answers with stated error bounds.

* heavy-hitter token counts: Spark's frequent-items summary (a mergeable
  counter summary, one pass, no shuffle of all distinct tokens) proposes the
  candidates, which are then counted exactly against a broadcast list whose
  size is bounded by 1/support;
* distinct tokens: HyperLogLog++ (``approx_count_distinct``) per collection;
* total cost: a keyed Bernoulli sample of a fixed expected number of cells, scaled up;
* nearest words: float32 matrix products choose the candidates, exact float64
  arithmetic gives the reported values;
* expected places: the words ahead are counted, no vocabulary is ranked;
* top pairs: rare words cannot be in a large cell, so their pairs are never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooc_embed.functions.random import keyed_uniform
from cooc_embed.functions.text import token_array
from cooc_embed.operators import evaluation as ev
from cooc_embed.operators import gradient_kernels
from cooc_embed.operators.joins import broadcast_if_small
from cooc_embed.operators.objective import attach_parameters, with_weights
from cooc_embed.plans.corpus import CorpusCount
from cooc_embed.plans.corpus_reports import _collection_of_lines
from cooc_embed.plans.counting import top_pairs
from cooc_embed.plans.evaluation import Evaluation, RUN_ID
from cooc_embed.plans.saved_inputs import SavedInputs
from cooc_embed.sources.tables import read_table

#: Expected number of sampled cells.  The error depends on it, not on the matrix size.
SAMPLE_CELLS = 200_000


def approx_word_counts(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """(token, n) for every token with at least ``share`` of all tokens; n is exact."""
    job = CorpusCount(read_table(spark, data_dir, "corpus_lines"))
    tokens = job.lines.select(F.explode(token_array("line")).alias("token"))
    total = job.total_tokens
    frequent = tokens.stat.freqItems(["token"], support=share).first()[0]
    candidates = spark.createDataFrame([(t,) for t in frequent], "token string")
    side = broadcast_if_small(candidates, len(frequent), 64)
    counted = tokens.join(side, "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= F.lit(share * total))


def approx_distinct_tokens(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """(collection, distinct_tokens, tokens) per collection and for 'all'; distinct counts by HyperLogLog++."""
    job = CorpusCount(read_table(spark, data_dir, "corpus_lines"))
    lines = _collection_of_lines(spark, data_dir, job.lines)
    tokens = lines.select("collection", F.explode(token_array("line")).alias("token"))
    rolled = tokens.rollup("collection").agg(
        F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("tokens"),
        F.grouping("collection").alias("_all"),
    )
    return rolled.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("collection")).alias("collection"),
        "distinct_tokens",
        "tokens",
    )


def approx_total_cost(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, sample_cells: int = SAMPLE_CELLS) -> DataFrame:
    """(cost, cells): the cost of a checkpoint estimated from a sample of cells; cells is exact."""
    inputs = SavedInputs(spark, data_dir)
    run = inputs.run(run_id)
    dim = int(run["dim"]) if run is not None else 1
    model = inputs.checkpoint(run_id).kept
    ids = model.select("word_id")
    n_ids = ids.count()
    cells = inputs.cells
    used = (
        cells.join(broadcast_if_small(ids.withColumnRenamed("word_id", "word_i"), n_ids, 16), "word_i")
        .join(broadcast_if_small(ids.withColumnRenamed("word_id", "word_j"), n_ids, 16), "word_j")
    )
    n_used = used.count()
    fraction = min(1.0, sample_cells / max(n_used, 1))
    key = F.concat(F.lit("cost:"), F.col("word_i").cast("string"), F.lit(":"), F.col("word_j").cast("string"))
    sample = used.where(keyed_uniform(key) < F.lit(fraction))
    joined = attach_parameters(with_weights(sample), model, dim, n_ids).select(
        "weight", "log_x", "v_i", "b_i", "v_j", "b_j"
    )
    total = joined.mapInArrow(gradient_kernels.cost_kernel(dim), "cost double, cells long").agg(F.sum("cost")).first()[0]
    estimate = (total or 0.0) / fraction
    return spark.createDataFrame([(float(estimate), int(n_used))], "cost double, cells bigint")


def approx_nearest_words(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, k: int = 10) -> DataFrame:
    """(word, rank, neighbour, distance): float32 candidates, exact float64 distances."""
    job = Evaluation.for_run(spark, data_dir, run_id)
    ok = job.questions.where(F.col("status") == "ok")
    words = ok.select(F.explode(F.array("a", "b", "c", "expected")).alias("word"))
    return ev.nearest_words(words, job.vectors, k, job.dim, single_precision=True)


def approx_expected_rank(spark: SparkSession, data_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """(question_id, place, candidates): the words ahead of the expected one, counted without a ranking."""
    job = Evaluation.for_run(spark, data_dir, run_id)
    ok = job.resolved.where(F.col("status") == "ok")
    places = ev.places_from_partials(ev.score_questions(ok, job.vectors, 1, job.dim))
    return ok.select("question_id").join(places, "question_id", "left").select(
        "question_id", F.coalesce("place", F.lit(0)).cast("long").alias("place"), F.lit(job.candidates).cast("long").alias("candidates")
    )


def approx_top_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(rank, word_a, word_b, x): the largest cells, from the pairs of words frequent enough to be in one."""
    job = CorpusCount(read_table(spark, data_dir, "corpus_lines"))
    return top_pairs(job.largest_cells(k), job.vocab, k)
