"""Evaluation jobs: checkpoints, questions, distances, rankings and summaries."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooc_embed.functions.vectors import all_finite, cosine_distance, is_finite
from cooc_embed.operators import evaluation as ev
from cooc_embed.operators.joins import broadcast_if_small
from cooc_embed.operators import training as tr
from cooc_embed.operators.ordering import place_within
from cooc_embed.operators.similarity import most_similar
from cooc_embed.operators.tokens import explode_tokens
from cooc_embed.plans.corpus import CorpusCount
from cooc_embed.plans.saved_inputs import SavedInputs
from cooc_embed.plans.training import DEFAULTS, history_frame, training_history, training_history_resumed
from cooc_embed.sources.corpus import clean_lines
from cooc_embed.sources.tables import read_table
from cooc_embed.sources.saved import QUESTION_WORDS, missing_words, normalised
from cooc_embed.workspace import cut, new_output_dir, write_table

RUN_ID = 13
TOP_K = 10


class Evaluation:
    """Questions resolved against one model's word vectors."""

    def __init__(
        self, inputs: SavedInputs | None, model: DataFrame, questions: DataFrame | None = None, dim: int = 50
    ):
        self.inputs = inputs
        self.spark = model.sparkSession
        self.model = model
        self.dim = dim
        self._questions = questions

    @classmethod
    def for_run(cls, spark: SparkSession, data_dir: str, run_id: int = RUN_ID) -> "Evaluation":
        inputs = SavedInputs(spark, data_dir)
        run = inputs.run(run_id)
        dim = int(run["dim"]) if run is not None else 50
        return cls(inputs, inputs.checkpoint(run_id).kept, dim=dim)

    @cached_property
    def questions(self) -> DataFrame:
        return cut(self._questions if self._questions is not None else self.inputs.questions())

    @cached_property
    def vectors(self) -> DataFrame:
        """(word, vector, norm) of every word with a kept model row."""
        return cut(ev.word_vectors(self.model))

    @cached_property
    def candidates(self) -> int:
        return self.vectors.count()

    @cached_property
    def resolved(self) -> DataFrame:
        return cut(ev.resolve_questions(self.questions, self.vectors))

    @property
    def ranked_questions(self) -> DataFrame:
        return self.resolved.where(F.col("status").isin("ok", "unknown_expected"))

    @cached_property
    def partials(self) -> DataFrame:
        return cut(ev.score_questions(self.ranked_questions, self.vectors, TOP_K, self.dim))

    def top(self, k: int = TOP_K) -> DataFrame:
        return ev.top_from_partials(self.partials, k)

    def expected_places(self) -> DataFrame:
        """(question_id, place, gap, score) for questions with status ok."""
        places = ev.places_from_partials(self.partials)
        ok = self.resolved.where(F.col("status") == "ok").select(
            "question_id",
            (F.col("target") - F.col("expected_distance")).alias("gap"),
            F.abs(F.col("target") - F.col("expected_distance")).alias("score"),
        )
        return ok.join(places, "question_id", "left").select(
            "question_id", F.coalesce("place", F.lit(0)).cast("long").alias("place"), "gap", "score"
        )

    def report(self) -> DataFrame:
        """(question_id, status, gap, place, top_words) for every question."""
        top = self.top().groupBy("question_id").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda s: s["word"]).alias("top_words")
        )
        exp = self.expected_places().select("question_id", "gap", "place")
        return (
            self.resolved.select("question_id", "status")
            .join(exp, "question_id", "left")
            .join(top, "question_id", "left")
            .select(
                "question_id",
                "status",
                "gap",
                "place",
                F.when(F.col("status").isin("ok", "unknown_expected"),
                       F.coalesce("top_words", F.array().cast("array<string>"))).alias("top_words"),
            )
        )


def load_checkpoint(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, out_dir: str | None = None) -> DataFrame:
    """Checked model rows of one run with their words; writes the rejected rows and the missing words."""
    inputs = SavedInputs(spark, data_dir)
    loaded = inputs.checkpoint(run_id)
    out_dir = out_dir or new_output_dir(spark, "load_checkpoint")
    kept = write_table(loaded.kept, f"{out_dir}/model")
    write_table(loaded.rejected, f"{out_dir}/rejected")
    write_table(missing_words(kept, inputs.vocab), f"{out_dir}/missing_words")
    return kept


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SavedInputs(spark, data_dir).questions()


def export_word_vectors(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, out_dir: str | None = None) -> DataFrame:
    """(word, vector, norm) of a checkpoint, written for jobs that join by word."""
    vectors = Evaluation.for_run(spark, data_dir, run_id).vectors
    out_dir = out_dir or new_output_dir(spark, "export_word_vectors")
    return write_table(vectors, f"{out_dir}/word_vectors")


def question_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """(question_id, status, missing) against the checked dictionary."""
    inputs = SavedInputs(spark, data_dir)
    return ev.question_status(inputs.questions(), inputs.vocab).select("question_id", "status", "missing")


def word_pair_distances(spark: SparkSession, data_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """Two rows per ok question: cosine distance of (a, b) and of (c, expected)."""
    resolved = Evaluation.for_run(spark, data_dir, run_id).resolved
    ok = resolved.where(F.col("status") != "invalid")
    return ok.select(
        "question_id",
        F.inline(
            F.array(
                F.struct(F.lit("ab").alias("pair"), F.col("a").alias("word_1"), F.col("b").alias("word_2"),
                         F.col("target").alias("distance")),
                F.struct(F.lit("c_expected").alias("pair"), F.col("c").alias("word_1"),
                         F.col("expected").alias("word_2"), F.col("expected_distance").alias("distance")),
            )
        ),
    )


def answer_gap(spark: SparkSession, data_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """(question_id, gap): cosdist(a, b) - cosdist(c, expected) for every ok question."""
    resolved = Evaluation.for_run(spark, data_dir, run_id).resolved
    return resolved.where(F.col("status") != "invalid").select(
        "question_id", (F.col("target") - F.col("expected_distance")).alias("gap")
    )


def rank_candidates(spark: SparkSession, data_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """(question_id, word, score, place) for every answerable question and every word."""
    job = Evaluation.for_run(spark, data_dir, run_id)
    scored = ev.score_all(job.ranked_questions, job.vectors, job.dim)
    placed = place_within(scored, "question_id", [F.asc_nulls_last("rscore"), F.asc("word")])
    return placed.select("question_id", "word", "score", "place")


def top_candidates(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, k: int = TOP_K) -> DataFrame:
    """(question_id, place, word, score) for the k best answers of each answerable question."""
    return Evaluation.for_run(spark, data_dir, run_id).top(k)


def expected_rank(spark: SparkSession, data_dir: str, run_id: int = RUN_ID) -> DataFrame:
    """(question_id, place, score, candidates) of the expected word for every ok question."""
    job = Evaluation.for_run(spark, data_dir, run_id)
    return job.expected_places().select(
        "question_id", "place", "score", F.lit(job.candidates).cast("long").alias("candidates")
    )


def nearest_words(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, k: int = TOP_K) -> DataFrame:
    """(word, rank, neighbour, distance): the k nearest words of every question word."""
    job = Evaluation.for_run(spark, data_dir, run_id)
    ok = job.questions.where(F.col("status") == "ok")
    words = ok.select(F.explode(F.array(*QUESTION_WORDS)).alias("word"))
    return ev.nearest_words(words, job.vectors, k, job.dim)


def nearest_words_for(
    spark: SparkSession, data_dir: str, run_id: int = RUN_ID, k: int = TOP_K, out_dir: str | None = None
) -> DataFrame:
    """(word, rank, neighbour, distance): the k nearest words of every word in ``lookup_words``.

    Case, repeats and spaces around a word do not matter.  Listed words without a usable
    vector are written to ``without_vector``."""
    job = Evaluation.for_run(spark, data_dir, run_id)
    words = read_table(spark, data_dir, "lookup_words").select(normalised("word")).where("word <> ''").distinct()
    usable = job.vectors.where("norm > 0").select("word")
    out_dir = out_dir or new_output_dir(spark, "nearest_words_for")
    write_table(words.join(usable, "word", "left_anti"), f"{out_dir}/without_vector")
    return ev.nearest_words(words, job.vectors, k, job.dim)


def evaluate_analogies(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, out_dir: str | None = None) -> DataFrame:
    """Evaluation job: status, signed gap, place of the expected word and top 10 per question; written."""
    report = Evaluation.for_run(spark, data_dir, run_id).report()
    out_dir = out_dir or new_output_dir(spark, "evaluate_analogies")
    return write_table(report, f"{out_dir}/report")


def finished_runs(inputs: SavedInputs) -> list[int]:
    rows = inputs.table("train_runs").where(F.col("status") == "finished").select("run_id").orderBy("run_id").collect()
    return [int(r["run_id"]) for r in rows]


def _per_run(spark: SparkSession, data_dir: str):
    inputs = SavedInputs(spark, data_dir)
    questions = cut(inputs.questions())
    for run_id in finished_runs(inputs):
        run = inputs.run(run_id)
        yield run_id, Evaluation(inputs, inputs.checkpoint(run_id).kept, questions, int(run["dim"]))


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, question_id, place, gap) for every finished run and every question ok for it."""
    parts = [
        job.expected_places().select(F.lit(run_id).cast("long").alias("run_id"), "question_id", "place", "gap")
        for run_id, job in _per_run(spark, data_dir)
    ]
    if not parts:
        return spark.createDataFrame([], "run_id bigint, question_id bigint, place bigint, gap double")
    return reduce(DataFrame.unionByName, parts)


def analogy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished run and section: questions, answerable, top10 and mean place."""
    parts = []
    for run_id, job in _per_run(spark, data_dir):
        places = job.expected_places().select("question_id", "place")
        per_q = job.questions.select("question_id", "section").join(places, "question_id", "left")
        parts.append(
            per_q.groupBy("section").agg(
                F.count(F.lit(1)).alias("questions"),
                F.count("place").alias("answerable"),
                F.count(F.when(F.col("place") < 10, True)).alias("top10"),
                F.avg("place").alias("mean_place"),
            ).select(F.lit(run_id).cast("long").alias("run_id"), "section", "questions", "answerable", "top10", "mean_place")
        )
    if not parts:
        return spark.createDataFrame(
            [], "run_id bigint, section string, questions bigint, answerable bigint, top10 bigint, mean_place double"
        )
    return reduce(DataFrame.unionByName, parts)


def checkpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved run: rows, dictionary coverage, wrong shapes, non-finite and zero vectors."""
    inputs = SavedInputs(spark, data_dir)
    vocab_ids = inputs.vocab.select("word_id", F.lit(True).alias("_known"))
    runs = inputs.table("train_runs").select("run_id", F.col("dim").alias("_dim"))
    runs = broadcast_if_small(runs, runs.count(), 32)
    rows = inputs.table("saved_vectors").join(runs, "run_id", "left").join(vocab_ids, "word_id", "left")
    per_run = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_known").alias("known_words"),
        F.count(F.when(F.col("_known").isNull(), True)).alias("extra_ids"),
        F.count(F.when(F.col("_dim").isNull() | (F.size("vector") != F.col("_dim")), True)).alias("wrong_dim"),
        F.count(F.when(~(all_finite(F.col("vector")) & is_finite(F.col("bias"))), True)).alias("non_finite"),
        F.count(F.when(F.forall("vector", lambda v: v == 0.0), True)).alias("zero_vectors"),
    )
    size = inputs.vocab_size
    known_distinct = (
        rows.where(F.col("_known")).select("run_id", "word_id").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("_kd"))
    )
    return per_run.join(known_distinct, "run_id", "left").select(
        "run_id", "rows", "known_words",
        (F.lit(size) - F.coalesce("_kd", F.lit(0))).cast("long").alias("missing_words"),
        "extra_ids", "wrong_dim", "non_finite", "zero_vectors",
    )


def checkpoint_drift(spark: SparkSession, data_dir: str, before: int = 12, after: int = 13) -> DataFrame:
    """(word_id, word, distance, bias_change) between two checkpoints of one chain."""
    inputs = SavedInputs(spark, data_dir)
    a = inputs.checkpoint(before).kept.select("word_id", "word", F.col("vector").alias("v0"), F.col("bias").alias("b0"))
    b = inputs.checkpoint(after).kept.select("word_id", F.col("vector").alias("v1"), F.col("bias").alias("b1"))
    return a.join(b, "word_id").select(
        "word_id", "word",
        cosine_distance(F.col("v0"), F.col("v1")).alias("distance"),
        (F.col("b1") - F.col("b0")).alias("bias_change"),
    )


def corpus_to_analogies(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 5,
    window: int = 15,
    out_dir: str | None = None,
    **params,
) -> DataFrame:
    """End to end: count the lines, train on the new matrix, score the questions.

    Writes the vocabulary, the matrix, the model and the report below one run
    folder.  Training follows the saved-matrix job (seeded start, keyed batches,
    step 0.1) with the ids of the new vocabulary; words in no cell keep their
    starting vectors and remain candidates.
    """
    out_dir = out_dir or new_output_dir(spark, "corpus_to_analogies")
    job = CorpusCount(read_table(spark, data_dir, "corpus_lines"), min_count=min_count, window=window)
    vocab, matrix, _ = job.write(out_dir)
    train_params = DEFAULTS.with_(**params)
    start = tr.init_model(vocab.select("word_id", "word"), train_params.dim, train_params.seed)
    model, history, _ = tr.train(matrix, start, train_params)
    model = write_table(model.select("word_id", "word", "vector", "bias"), f"{out_dir}/model")
    write_table(history_frame(spark, history, job.vocab_size), f"{out_dir}/history")
    inputs = SavedInputs(spark, data_dir)
    report = Evaluation(inputs, model, inputs.questions(), train_params.dim).report()
    return write_table(report, f"{out_dir}/report")


def three_run_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Count a corpus, train, resume twice and score analogies after each run.

    Every stage reads what the one before it wrote to ``out_dir``.  Returns (run,
    initial_cost, final_cost, cost_per_word, answerable, mean_place); the report of each
    run on the single questions is written as ``report-{run}``."""
    out_dir = out_dir or new_output_dir(spark, "three_run_experiment")
    CorpusCount(read_table(spark, data_dir, "corpus_lines")).write(out_dir)
    questions = cut(load_questions(spark, data_dir))
    rows = []
    for run in (1, 2, 3):
        if run == 1:
            history = training_history(spark, out_dir, out_dir, **params)
            first, last = history.agg(F.min_by("cost", "iteration"), F.max_by("cost", "iteration")).first()
        else:
            steps = {k: v for k, v in params.items() if k in ("iterations", "step_size")}
            history = training_history_resumed(spark, out_dir, run - 1, out_dir=out_dir, **steps)
            first = history.where(F.col("run_id") == run - 1).first()["cost"]
            last = history.agg(F.max_by("cost", "iteration")).first()[0]
        inputs = SavedInputs(spark, out_dir)
        job = Evaluation(inputs, inputs.checkpoint(run).kept, questions, int(inputs.run(run)["dim"]))
        report = write_table(job.report(), f"{out_dir}/report-{run}")
        ok = report.where("status = 'ok'").agg(F.count("*"), F.avg("place")).first()
        rows.append((run, first, last, last / inputs.vocab_size, *ok))
    return spark.createDataFrame(
        rows, "run int, initial_cost double, final_cost double, cost_per_word double, answerable bigint, mean_place double"
    )


def similar_files(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, k: int = 10) -> DataFrame:
    """(file_id, rank, other_file_id, similarity): the files most alike by their mean word vector.

    Words are counted per file before vectors are joined, so a long file costs no more than
    its different words.  Files without a known word, or with a mean of zero, are left out."""
    vectors = cut(Evaluation.for_run(spark, data_dir, run_id).vectors.select("word", "vector"))
    n_words, dim = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    words = explode_tokens(clean_lines(read_table(spark, data_dir, "corpus_lines"))).groupBy("file_id", F.col("token").alias("word")).count()
    known = words.join(broadcast_if_small(vectors, n_words, 8 * dim + 64), "word")
    total = F.array(*(F.sum(F.col("count") * F.col("vector")[i]) for i in range(dim)))
    files = known.groupBy(F.col("file_id").alias("id")).agg(F.sum("count").alias("n"), total.alias("total"))
    files = files.select("id", F.transform("total", lambda x: x / F.col("n")).alias("vector")).where(F.exists("vector", lambda x: x != 0))
    return most_similar(files, k).select(F.col("id").alias("file_id"), "rank", F.col("other_id").alias("other_file_id"), "similarity")
