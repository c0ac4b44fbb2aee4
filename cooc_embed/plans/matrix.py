"""Jobs and reports over the saved dictionary and co-occurrence matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooc_embed.operators import matrix as ops
from cooc_embed.operators.joins import broadcast_if_small
from cooc_embed.operators.objective import with_weights
from cooc_embed.plans.saved_inputs import SavedInputs
from cooc_embed.workspace import new_output_dir, write_table


def load_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked dictionary (word, word_id); rejected rows are written with their reason."""
    loaded = SavedInputs(spark, data_dir).vocabulary()
    out_dir = out_dir or new_output_dir(spark, "load_vocabulary")
    write_table(loaded.rejected, f"{out_dir}/rejected")
    return write_table(loaded.kept, f"{out_dir}/vocabulary")


def load_cooccurrence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked matrix (word_i > word_j, x); rejected rows are written with their reason."""
    loaded = SavedInputs(spark, data_dir).cooccurrence()
    out_dir = out_dir or new_output_dir(spark, "load_cooccurrence")
    write_table(loaded.rejected, f"{out_dir}/rejected")
    return write_table(loaded.kept, f"{out_dir}/matrix")


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = SavedInputs(spark, data_dir)
    return ops.matrix_stats(inputs.cells, inputs.vocab)


def matrix_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = SavedInputs(spark, data_dir)
    return ops.matrix_quality(inputs.table("saved_cooc"), inputs.vocab)


def cell_count_distribution(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    return ops.count_distribution(SavedInputs(spark, data_dir).cells, cap)


def word_cooccurrence_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    inputs = SavedInputs(spark, data_dir)
    return ops.top_partners(inputs.cells, inputs.vocab, k)


def word_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = SavedInputs(spark, data_dir)
    return ops.degrees(inputs.cells, inputs.vocab)


def cell_weights(spark: SparkSession, data_dir: str, x_max: float = 100.0, alpha: float = 0.75) -> DataFrame:
    return with_weights(SavedInputs(spark, data_dir).cells, x_max, alpha)


def pair_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word_a, word_b, x, expected, pmi): each cell against the count that chance would give it."""
    inputs = SavedInputs(spark, data_dir)
    words = broadcast_if_small(ops.degrees(inputs.cells, inputs.vocab), inputs.vocab_size, 64)
    total = inputs.cells.agg(F.sum("x")).first()[0] or 0
    side_a = words.select(F.col("word_id").alias("word_i"), F.col("word").alias("word_a"), F.col("mass").alias("mass_a"))
    side_b = words.select(F.col("word_id").alias("word_j"), F.col("word").alias("word_b"), F.col("mass").alias("mass_b"))
    expected = F.col("mass_a").cast("double") * F.col("mass_b") / F.lit(2.0 * total)
    return (
        inputs.cells.join(side_a, "word_i").join(side_b, "word_j").withColumn("expected", expected)
        .select("word_a", "word_b", "x", "expected", F.log(F.col("x") / F.col("expected")).alias("pmi"))
    )
