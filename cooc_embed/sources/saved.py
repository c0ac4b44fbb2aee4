"""Validated loaders for the saved dictionary, matrix, model checkpoints and
analogy questions.

Each loader returns the rows it keeps; loaders that reject rows also return
them, with a ``reason`` column, as a quarantine table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooc_embed.functions.text import is_word
from cooc_embed.functions.vectors import all_finite, is_finite
from cooc_embed.operators.joins import broadcast_if_small


class Loaded(NamedTuple):
    kept: DataFrame
    rejected: DataFrame


def load_vocabulary(saved_vocab: DataFrame) -> Loaded:
    """Keep dictionary rows whose word is well formed and maps one-to-one to an id.

    A row is rejected when word or word_id is null ('null'), when the word is not
    two or more ASCII a-z characters ('bad_shape'), or when its word or its id
    occurs in another row ('repeated_word', 'repeated_id'; every such row goes).
    """
    per_word = saved_vocab.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.count(F.lit(1)).alias("_word_rows")
    )
    per_id = saved_vocab.where(F.col("word_id").isNotNull()).groupBy("word_id").agg(
        F.count(F.lit(1)).alias("_id_rows")
    )
    tagged = saved_vocab.join(per_word, "word", "left").join(per_id, "word_id", "left")
    reason = (
        F.when(F.col("word").isNull() | F.col("word_id").isNull(), F.lit("null"))
        .when(~is_word("word"), F.lit("bad_shape"))
        .when(F.col("_word_rows") > 1, F.lit("repeated_word"))
        .when(F.col("_id_rows") > 1, F.lit("repeated_id"))
    )
    tagged = tagged.select("word", "word_id", reason.alias("reason"))
    kept = tagged.where(F.col("reason").isNull()).select("word", "word_id")
    rejected = tagged.where(F.col("reason").isNotNull())
    return Loaded(kept, rejected)


def _known(ids: DataFrame, col: str) -> DataFrame:
    return ids.select(F.col("word_id").alias(col), F.lit(True).alias(f"_known_{col}"))


def tag_cooccurrence_rows(saved_cooc: DataFrame, vocab: DataFrame) -> DataFrame:
    """Raw matrix rows in canonical orientation with a rejection reason (or null).

    Columns: word_i, word_j (larger id first), x, reversed, reason.
    """
    ids = vocab.select("word_id")
    oriented = saved_cooc.select(
        F.greatest("word_i", "word_j").alias("word_i"),
        F.least("word_i", "word_j").alias("word_j"),
        "x",
        (F.col("word_i") < F.col("word_j")).alias("reversed"),
        (F.col("word_i").isNull() | F.col("word_j").isNull() | F.col("x").isNull()).alias("_null"),
    )
    joined = oriented.join(_known(ids, "word_i"), "word_i", "left").join(
        _known(ids, "word_j"), "word_j", "left"
    )
    reason = (
        F.when(F.col("_null"), F.lit("null"))
        .when(F.col("_known_word_i").isNull() | F.col("_known_word_j").isNull(), F.lit("unknown_id"))
        .when(F.col("word_i") == F.col("word_j"), F.lit("self"))
        .when(F.col("x") < 1, F.lit("bad_count"))
    )
    return joined.select("word_i", "word_j", "x", "reversed", reason.alias("reason"))


def load_cooccurrence(saved_cooc: DataFrame, vocab: DataFrame) -> Loaded:
    """One row per cell: word_i > word_j, both dictionary ids, x >= 1.

    Reversed rows are turned round; rows identical after that (a retried write)
    count once; different rows of one pair are summed.  The pair key is the
    shuffle key of a single exchange: both the de-duplication and the sum reuse it.
    """
    tagged = tag_cooccurrence_rows(saved_cooc, vocab)
    valid = tagged.where(F.col("reason").isNull()).select("word_i", "word_j", "x")
    cells = (
        valid.repartition("word_i", "word_j")
        .dropDuplicates(["word_i", "word_j", "x"])
        .groupBy("word_i", "word_j")
        .agg(F.sum("x").alias("x"))
    )
    rejected = tagged.where(F.col("reason").isNotNull()).drop("reversed")
    return Loaded(cells, rejected)


def load_checkpoint(
    saved_vectors: DataFrame, train_runs: DataFrame, vocab: DataFrame, run_id: int
) -> Loaded:
    """Model rows of one run, checked against the run's dimension and the dictionary.

    A row is kept when its word_id is a dictionary id, its vector has the run's
    dim, and every entry and the bias are finite; it carries the dictionary word.
    Without a train_runs row for the run nothing is kept.
    """
    run = train_runs.where(F.col("run_id") == F.lit(run_id)).select(
        "run_id", F.col("dim").alias("_dim")
    )
    rows = saved_vectors.where(F.col("run_id") == F.lit(run_id))
    # run_id is unique in train_runs, so ``run`` has at most one row
    tagged = rows.join(F.broadcast(run), "run_id", "left").join(vocab, "word_id", "left")
    reason = (
        F.when(F.col("_dim").isNull(), F.lit("unknown_run"))
        .when(F.col("word").isNull(), F.lit("unknown_id"))
        .when(F.size("vector") != F.col("_dim"), F.lit("wrong_dim"))
        .when(~(all_finite(F.col("vector")) & is_finite(F.col("bias"))), F.lit("non_finite"))
    )
    tagged = tagged.select("run_id", "word_id", "word", "vector", "bias", reason.alias("reason"))
    kept = tagged.where(F.col("reason").isNull()).select("word_id", "word", "vector", "bias")
    rejected = tagged.where(F.col("reason").isNotNull())
    return Loaded(kept, rejected)


def missing_words(model: DataFrame, vocab: DataFrame) -> DataFrame:
    """Dictionary words that have no row in ``model``."""
    return vocab.join(model.select("word_id"), "word_id", "left_anti")


def normalised(c: str) -> Column:
    # Trim Unicode white space at both ends, then lower-case; inner characters stay.
    return F.lower(F.regexp_replace(F.col(c), r"(?U)\A\s+|\s+\z", "")).alias(c)


QUESTION_WORDS = ["a", "b", "c", "expected"]


def load_questions(analogy_questions: DataFrame) -> DataFrame:
    """One row per question_id with normalised words and a status ('ok' or 'invalid')."""
    distinct = analogy_questions.dropDuplicates(["question_id"])
    norm = distinct.select("question_id", "section", *[normalised(c) for c in QUESTION_WORDS])
    bad = None
    for c in QUESTION_WORDS:
        cond = F.col(c).isNull() | (F.col(c) == "")
        bad = cond if bad is None else (bad | cond)
    return norm.withColumn("status", F.when(bad, F.lit("invalid")).otherwise(F.lit("ok")))


def load_all_checkpoints(saved_vectors: DataFrame, train_runs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Kept model rows of every run at once: (run_id, word_id, word, vector, bias).

    The same checks as :func:`load_checkpoint`, each row against its own run.
    """
    runs = train_runs.select("run_id", F.col("dim").alias("_dim"))
    tagged = saved_vectors.join(broadcast_if_small(runs, runs.count(), 32), "run_id").join(vocab, "word_id")
    ok = (F.size("vector") == F.col("_dim")) & all_finite(F.col("vector")) & is_finite(F.col("bias"))
    return tagged.where(ok).select("run_id", "word_id", "word", "vector", "bias")
