"""Objective and training jobs on the saved matrix and dictionary."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooc_embed.functions.random import TWO_POW_32, keyed_uniform
from cooc_embed.operators import training as tr
from cooc_embed.operators.matrix import both_ends
from cooc_embed.operators.objective import attach_parameters, with_losses, with_weights
from cooc_embed.plans.counting import extend_matrix
from cooc_embed.plans.runs import next_run_id, save_run
from cooc_embed.plans.saved_inputs import SavedInputs
from cooc_embed.sources.saved import load_all_checkpoints
from cooc_embed.sources.tables import read_table
from cooc_embed.workspace import cut, new_output_dir, write_table

RUN_ID = 13
STEP_SIZE = 0.1  # a step of 1 diverges on the test data within a few iterations
DEFAULTS = tr.TrainParams(step_size=STEP_SIZE)

HISTORY_SCHEMA = (
    "iteration int, step double, batch_cells bigint, words_hit bigint, cost double, cost_per_word double"
)


def init_model(spark: SparkSession, data_dir: str, dim: int = 50, seed: int = 0) -> DataFrame:
    """Repeatable starting model for every dictionary word."""
    return tr.init_model(SavedInputs(spark, data_dir).vocab, dim, seed)


def _checked_model(inputs: SavedInputs, run_id: int) -> DataFrame:
    return inputs.checkpoint(run_id).kept


def cell_losses(
    spark: SparkSession, data_dir: str, run_id: int = RUN_ID, x_max: float = 100.0, alpha: float = 0.75
) -> DataFrame:
    """(word_i, word_j, x, weight, residual, loss) for cells whose words both have model rows."""
    inputs = SavedInputs(spark, data_dir)
    model = cut(_checked_model(inputs, run_id))
    run = inputs.run(run_id)
    dim = int(run["dim"]) if run is not None else None
    cells = with_weights(inputs.cells, x_max, alpha)
    joined = attach_parameters(cells, model, dim or 0, model.count())
    return with_losses(joined, dim).select("word_i", "word_j", "x", "weight", "residual", "loss")


def total_cost(
    spark: SparkSession, data_dir: str, x_max: float = 100.0, alpha: float = 0.75, run_ids: list[int] | None = None
) -> DataFrame:
    """Cost of saved checkpoints on the saved matrix: (run_id, cells_used, cells_skipped, cost, cost_per_word).

    All checkpoints, or those of ``run_ids``."""
    inputs = SavedInputs(spark, data_dir)
    saved_vectors = inputs.table("saved_vectors")
    if run_ids is not None:
        saved_vectors = saved_vectors.where(F.col("run_id").isin(run_ids))
    models = cut(load_all_checkpoints(saved_vectors, inputs.table("train_runs"), inputs.vocab))
    cells = with_weights(inputs.cells, x_max, alpha)
    n_cells, words = inputs.cells.count(), inputs.vocab_size
    per_run = tr.costs_of_runs(cells, models, words)
    runs = saved_vectors.select("run_id").distinct()
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("cells_used", F.lit(0)).cast("long").alias("cells_used"),
        (F.lit(n_cells) - F.coalesce("cells_used", F.lit(0))).cast("long").alias("cells_skipped"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.coalesce("cost", F.lit(0.0)) / F.lit(float(words))).alias("cost_per_word"),
    )


def word_losses(spark: SparkSession, data_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """(word_id, word, cells, loss): each word's share of the cost; a cell counts for both words."""
    inputs = SavedInputs(spark, data_dir)
    losses = cell_losses(spark, data_dir, run_id)
    per_word = both_ends(losses.select("word_i", "word_j", F.col("loss").alias("x"))).groupBy("word_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("x").alias("loss")
    )
    model = _checked_model(inputs, run_id).select("word_id", "word")
    return model.join(per_word, "word_id", "left").select(
        "word_id",
        "word",
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("loss", F.lit(0.0)).alias("loss"),
    )


def sample_minibatch(spark: SparkSession, data_dir: str, iteration: int = 1, fraction: float = 0.3) -> DataFrame:
    return tr.sample_batch(SavedInputs(spark, data_dir).cells, iteration, fraction)


def word_gradients(
    spark: SparkSession, data_dir: str, run_id: int = RUN_ID, iteration: int = 1, fraction: float = 0.3
) -> DataFrame:
    """(word_id, grad, grad_bias, hits) of one mini-batch under a saved checkpoint."""
    inputs = SavedInputs(spark, data_dir)
    run = inputs.run(run_id)
    params = DEFAULTS.with_(dim=int(run["dim"]), fraction=fraction)
    model = cut(_checked_model(inputs, run_id))
    cells = with_weights(inputs.cells, params.x_max, params.alpha)
    return tr.gradient_pass(cells, model, iteration, params, model.count())


def batch_stats(
    spark: SparkSession, data_dir: str, iterations: int = 15, fraction: float = 0.3, sample_offset: int = 34
) -> DataFrame:
    """(iteration, batch_cells, words_hit, hits) for every iteration of a schedule, in one pass."""
    cells = SavedInputs(spark, data_dir).cells
    def u(t):
        key = F.concat(
            F.lit("batch:"), (t + sample_offset).cast("string"), F.lit(":"),
            F.col("word_i").cast("string"), F.lit(":"), F.col("word_j").cast("string"),
        )
        return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)

    picks = cells.select(
        "word_i", "word_j",
        F.explode(F.filter(F.sequence(F.lit(1), F.lit(iterations)), lambda t: u(t) < F.lit(float(fraction)))).alias("iteration"),
    )
    picks = cut(picks)
    sizes = picks.groupBy("iteration").agg(F.count(F.lit(1)).alias("batch_cells"))
    words = (
        picks.select("iteration", F.explode(F.array("word_i", "word_j")).alias("word_id"))
        .distinct()
        .groupBy("iteration")
        .agg(F.count(F.lit(1)).alias("words_hit"))
    )
    all_t = spark.range(1, iterations + 1).select(F.col("id").cast("int").alias("iteration"))
    return all_t.join(sizes, "iteration", "left").join(words, "iteration", "left").select(
        "iteration",
        F.coalesce("batch_cells", F.lit(0)).cast("long").alias("batch_cells"),
        F.coalesce("words_hit", F.lit(0)).cast("long").alias("words_hit"),
        (2 * F.coalesce("batch_cells", F.lit(0))).cast("long").alias("hits"),
    )


def training_step(
    spark: SparkSession, data_dir: str, run_id: int = RUN_ID, iteration: int = 1,
    step_size: float = STEP_SIZE, fraction: float = 0.3,
) -> DataFrame:
    """One synchronous update of a saved checkpoint: (word_id, word, vector, bias)."""
    inputs = SavedInputs(spark, data_dir)
    run = inputs.run(run_id)
    params = DEFAULTS.with_(dim=int(run["dim"]), fraction=fraction)
    model = cut(_checked_model(inputs, run_id))
    cells = with_weights(inputs.cells, params.x_max, params.alpha)
    grads = cut(tr.gradient_pass(cells, model, iteration, params, model.count()))
    return tr.apply_update(model, grads, step_size / math.sqrt(iteration), params.dim).select(
        "word_id", "word", "vector", "bias"
    )


def history_frame(spark: SparkSession, records: list[tr.IterationRecord], words: int) -> DataFrame:
    rows = [
        (r.iteration, r.step, r.batch_cells, r.words_hit, r.cost,
         (r.cost / words) if (r.cost is not None and words) else None)
        for r in records
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _train_saved(spark, data_dir, params: tr.TrainParams, out_dir: str | None, job: str):
    started_at = datetime.now(timezone.utc)
    inputs = SavedInputs(spark, data_dir)
    start = tr.init_model(inputs.vocab, params.dim, params.seed)
    model, history, _ = tr.train(inputs.cells, start, params)
    out_dir = out_dir or new_output_dir(spark, job)
    run_id = next_run_id(spark, data_dir, out_dir)
    hist = write_table(history_frame(spark, history, inputs.vocab_size), f"{out_dir}/history-{run_id}")
    save_run(model, params, run_id, out_dir, started_at)
    return model.select("word_id", "word", "vector", "bias"), hist


def train_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Training job: 15 synchronous mini-batch steps from the seeded start; writes model and history."""
    model, _ = _train_saved(spark, data_dir, DEFAULTS.with_(**params), out_dir, "train_vectors")
    return model


def training_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Full cost before training and after every iteration, with step, batch size and words moved."""
    _, hist = _train_saved(spark, data_dir, DEFAULTS.with_(**params), out_dir, "training_history")
    return hist


class CheckpointMismatch(ValueError):
    """The checkpoint to resume from does not fit the dictionary or its run's dimension."""


def _resume(
    spark, data_dir: str, run_id: int, iterations: int, start_iteration: int, step_size: float,
    out_dir: str, track_cost: bool,
) -> tuple[DataFrame, list[tr.IterationRecord], SavedInputs]:
    """Train on from a saved checkpoint and save the result as a run whose parent it is."""
    started_at = datetime.now(timezone.utc)
    inputs = SavedInputs(spark, data_dir)
    run = inputs.run(run_id)
    if run is None:
        raise CheckpointMismatch(f"run {run_id} has no train_runs row")
    loaded = inputs.checkpoint(run_id)
    bad_dim = loaded.rejected.where(F.col("reason") == "wrong_dim").limit(1).count()
    if bad_dim:
        raise CheckpointMismatch(f"checkpoint {run_id} has vectors whose length is not {run['dim']}")
    start = cut(loaded.kept)
    lacking = inputs.vocab.join(start.select("word_id"), "word_id", "left_anti").limit(1).count()
    if lacking:
        raise CheckpointMismatch(f"checkpoint {run_id} lacks dictionary words")
    params = tr.TrainParams(
        dim=int(run["dim"]), x_max=float(run["x_max"]), alpha=float(run["alpha"]),
        fraction=float(run["fraction"]), iterations=iterations, step_size=step_size,
        start_iteration=start_iteration,
    )
    model, history, _ = tr.train(inputs.cells, start, params, track_cost=track_cost)
    save_run(model, params, next_run_id(spark, data_dir, out_dir), out_dir, started_at, run_id)
    return model.select("word_id", "word", "vector", "bias"), history, inputs


def resume_training(
    spark: SparkSession,
    data_dir: str,
    run_id: int = RUN_ID,
    iterations: int = 15,
    start_iteration: int = 1,
    step_size: float = STEP_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Continue a saved checkpoint for more iterations; the new one names it as its parent."""
    out_dir = out_dir or new_output_dir(spark, "resume_training")
    return _resume(spark, data_dir, run_id, iterations, start_iteration, step_size, out_dir, False)[0]


def refresh_model(
    spark: SparkSession, data_dir: str, run_id: int = RUN_ID, dim: int = 50, out_dir: str | None = None, **params
) -> DataFrame:
    """Bring a saved model up to date with the text in ``corpus_lines``.

    The dictionary and matrix grow by the new text first.  Saved words start with what the
    checkpoint learned, new words and those without a sound vector with a drawn start; a
    saved vector under the id of a new word belongs to no word and is not used.  The matrix,
    the new checkpoint, which names ``run_id`` as its parent, and the cost before and after
    training are written."""
    started_at = datetime.now(timezone.utc)
    inputs = SavedInputs(spark, data_dir)
    run = inputs.run(run_id)
    if run is None or run["dim"] != dim:
        raise CheckpointMismatch(f"run {run_id} has no checkpoint of {dim} dimensions")
    out_dir = out_dir or new_output_dir(spark, "refresh_model")
    cells = extend_matrix(spark, data_dir, out_dir=out_dir)
    vocab = read_table(spark, out_dir, "saved_vocab")
    learned = cut(inputs.checkpoint(run_id).kept)
    settings = DEFAULTS.with_(dim=dim, **params)
    drawn = tr.init_model(vocab.join(learned.select("word_id"), "word_id", "left_anti"), dim, settings.seed)
    start = learned.select("word_id", "word", "vector", "bias").unionByName(drawn)
    model, history, _ = tr.train(cells, start, settings)
    new_id = next_run_id(spark, data_dir, out_dir)
    write_table(history_frame(spark, history, vocab.count()), f"{out_dir}/history-{new_id}")
    save_run(model, settings, new_id, out_dir, started_at, run_id)
    return model.select("word_id", "word", "vector", "bias")


def choose_vector_size(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (10, 25, 50, 100), held_back: float = 0.1, **params
) -> DataFrame:
    """Train with several vector sizes and compare how well each predicts cells held back.

    (dim, train_loss, holdout_loss, diverged): mean losses of a cell, null if there are none
    or the run diverged.  Which cells are held back depends on their words only."""
    inputs = SavedInputs(spark, data_dir)
    draw = keyed_uniform(F.concat(F.lit("holdout:"), F.col("word_i").cast("string"), F.lit(":"), F.col("word_j").cast("string")))
    cells = with_weights(inputs.cells).withColumn("held", draw < F.lit(held_back))
    parts = [cut(cells.where(which).drop("held")) for which in (~F.col("held"), F.col("held"))]
    counts = [part.count() for part in parts]
    settings = [DEFAULTS.with_(dim=dim, **params) for dim in sizes]
    starts = [tr.init_model(inputs.vocab, dim, p.seed) for dim, p in zip(sizes, settings)]
    models, trained = tr.train_together(parts[0], starts, settings, track_cost=False, fail_on_divergence=False)
    models = cut(models)
    sums = [tr.total_costs(part, models, tuple(sizes), inputs.vocab_size) for part in parts]
    rows = []
    for dim, result, *costs in zip(sizes, trained, *sums):
        losses = [cost / n if n else None for cost, n in zip(costs, counts)]
        diverged = result.diverged or not all(math.isfinite(loss) for loss in losses if loss is not None)
        rows.append((dim, *([None, None] if diverged else losses), diverged))
    return spark.createDataFrame(rows, "dim int, train_loss double, holdout_loss double, diverged boolean")


RESUMED_SCHEMA = (
    "iteration int, run_id bigint, t int, step double, batch_cells bigint, words_hit bigint, "
    "cost double, cost_per_word double"
)


def training_history_resumed(
    spark: SparkSession,
    data_dir: str,
    run_id: int = RUN_ID,
    iterations: int = 15,
    start_iteration: int = 1,
    step_size: float = STEP_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """The cost at the end of a run's ancestors and of the run, then after each new iteration; written.

    ``iteration`` counts through the whole chain.  Runs whose model was not saved have no
    row, but their iterations count."""
    out_dir = out_dir or new_output_dir(spark, "training_history_resumed")
    _, history, inputs = _resume(spark, data_dir, run_id, iterations, start_iteration, step_size, out_dir, True)
    chain, at = [], inputs.run(run_id)
    while at is not None and at["run_id"] not in [r["run_id"] for r in chain]:
        chain.append(at)
        at = inputs.run(at["parent_run_id"]) if at["parent_run_id"] is not None else None
    costs = total_cost(spark, data_dir, run_ids=[r["run_id"] for r in chain])
    costs = {r["run_id"]: r for r in costs.collect()}  # one row for each run of the chain
    rows, done = [], 0
    for run in reversed(chain):
        done += run["iterations"]
        if run["run_id"] in costs:
            saved = costs[run["run_id"]]
            rows.append((done, run["run_id"], None, None, None, None, saved["cost"], saved["cost_per_word"]))
    for k, r in enumerate(history[1:], 1):
        rows.append((done + k, None, r.iteration, r.step, r.batch_cells, r.words_hit, r.cost, r.cost / inputs.vocab_size))
    return write_table(spark.createDataFrame(rows, RESUMED_SCHEMA), f"{out_dir}/history-after-{run_id}")


def step_size_sweep(
    spark: SparkSession, data_dir: str, step_sizes: tuple[float, ...] = (1.0, 0.3, 0.1, 0.03), **params
) -> DataFrame:
    """Train from the same start with several step sizes: (step_size, initial_cost, final_cost, diverged)."""
    inputs = SavedInputs(spark, data_dir)
    base = DEFAULTS.with_(**params)
    start = cut(tr.init_model(inputs.vocab, base.dim, base.seed))
    settings = [base.with_(step_size=step) for step in step_sizes]
    _, trained = tr.train_together(inputs.cells, [start] * len(settings), settings, fail_on_divergence=False)
    rows = []
    for step, result in zip(step_sizes, trained):
        initial = result.history[0].cost if result.history else None
        final = None if result.diverged else result.history[-1].cost
        rows.append((float(step), initial, final, result.diverged))
    return spark.createDataFrame(rows, "step_size double, initial_cost double, final_cost double, diverged boolean")


def learn_word_vectors(
    spark: SparkSession, data_dir: str, dim: int = 50, max_rounds: int = 6, out_dir: str | None = None
) -> DataFrame:
    """Fit vectors until the cost is at most half that of the seeded start.

    Full-batch steps (every cell every iteration) with a step of 0.1, in rounds
    of 15 iterations that continue the step schedule; stops at the first round
    that reaches the target, and raises if ``max_rounds`` do not reach it.
    """
    inputs = SavedInputs(spark, data_dir)
    params = tr.TrainParams(dim=dim, fraction=1.0, step_size=STEP_SIZE, iterations=15)
    model = cut(tr.init_model(inputs.vocab, dim, params.seed))
    weighted = with_weights(inputs.cells)
    rows = model.count()
    target = tr.total_cost(weighted, model, dim, rows) / 2.0
    for round_no in range(max_rounds):
        model, _, _ = tr.train(
            inputs.cells, model, params.with_(start_iteration=1 + 15 * round_no), track_cost=False
        )
        if tr.total_cost(weighted, model, dim, rows) <= target:
            break
    else:
        raise RuntimeError(f"the cost is still above {target:.6g}, half of its start, after {max_rounds} rounds")
    out_dir = out_dir or new_output_dir(spark, "learn_word_vectors")
    return write_table(model.select("word_id", "word", "vector", "bias"), f"{out_dir}/model")
