"""Descriptive operators over a co-occurrence matrix and its dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooc_embed.sources.saved import tag_cooccurrence_rows


def both_ends(cells: DataFrame) -> DataFrame:
    """Each cell seen from both of its words: (word_id, partner_id, x)."""
    return cells.select(
        F.explode(
            F.array(
                F.struct(F.col("word_i").alias("word_id"), F.col("word_j").alias("partner_id")),
                F.struct(F.col("word_j").alias("word_id"), F.col("word_i").alias("partner_id")),
            )
        ).alias("e"),
        "x",
    ).select("e.word_id", "e.partner_id", "x")


def matrix_stats(cells: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: cells, vocabulary, max_word_id, sum_x, max_x, words_in_no_cell."""
    spark = cells.sparkSession
    cell_row = cells.agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum("x"), F.lit(0)).cast("long").alias("sum_x"),
        F.max("x").alias("max_x"),
    ).first()
    vocab_row = vocab.agg(F.count(F.lit(1)).alias("vocabulary"), F.max("word_id").alias("max_word_id")).first()
    used = both_ends(cells).select("word_id").distinct()
    lonely = vocab.join(used, "word_id", "left_anti").count()
    return spark.createDataFrame(
        [(cell_row["cells"], vocab_row["vocabulary"], vocab_row["max_word_id"], cell_row["sum_x"], cell_row["max_x"], lonely)],
        "cells bigint, vocabulary bigint, max_word_id bigint, sum_x bigint, max_x bigint, words_in_no_cell bigint",
    )


def matrix_quality(saved_cooc: DataFrame, vocab: DataFrame) -> DataFrame:
    """(reason, rows, sum_x) over raw matrix rows; each row gets its first defect.

    Order of reasons: null, unknown_id, self, bad_count, repeat (rows identical
    after orientation, all but one per group; a row in normal orientation is the
    one kept), reversed, ok.  Repeat groups are counted by aggregation, so a
    heavily repeated cell never lands in one task as a group.
    """
    tagged = tag_cooccurrence_rows(saved_cooc, vocab)
    rejected = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("x").cast("long").alias("sum_x")
    )
    groups = (
        tagged.where(F.col("reason").isNull())
        .groupBy("word_i", "word_j", "x")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("reversed"), True)).alias("rev"))
    )
    kinds = groups.select(
        F.explode(
            F.array(
                F.struct(F.lit("repeat").alias("reason"), (F.col("n") - 1).alias("rows"), "x"),
                F.struct(
                    F.when(F.col("rev") == F.col("n"), F.lit("reversed")).otherwise(F.lit("ok")).alias("reason"),
                    F.lit(1).cast("long").alias("rows"),
                    "x",
                ),
            )
        ).alias("k")
    ).select("k.reason", "k.rows", "k.x")
    kept = kinds.where(F.col("rows") > 0).groupBy("reason").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum(F.col("rows") * F.col("x")).cast("long").alias("sum_x")
    )
    return rejected.unionByName(kept)


def count_distribution(cells: DataFrame, cap: int = 100) -> DataFrame:
    """(band, low, cells, sum_x, capped) by power-of-two band of x."""
    band = (F.length(F.bin("x")) - 1).cast("int")
    return (
        cells.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("x").cast("long").alias("sum_x"),
            F.count(F.when(F.col("x") >= cap, True)).alias("capped"),
        )
        .select("band", F.expr("shiftleft(cast(1 as bigint), band)").alias("low"), "cells", "sum_x", "capped")
    )


def top_partners(cells: DataFrame, vocab: DataFrame, k: int = 10) -> DataFrame:
    """(word, rank, partner, x): each word's k partners with the largest x, ties by partner.

    ``row_number() <= k`` lets Spark keep only k rows per word in each task
    before the shuffle, so a word that partners with most of the vocabulary
    does not bring all its cells to one task.
    """
    words = vocab.select("word_id", "word")
    ends = both_ends(cells).join(words, "word_id").join(
        words.select(F.col("word_id").alias("partner_id"), F.col("word").alias("partner")), "partner_id"
    )
    w = Window.partitionBy("word").orderBy(F.desc("x"), F.asc("partner"))
    return (
        ends.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("word", F.col("rank").cast("int").alias("rank"), "partner", "x")
    )


def degrees(cells: DataFrame, vocab: DataFrame) -> DataFrame:
    """(word_id, word, degree, mass) for every dictionary word."""
    per_word = both_ends(cells).groupBy("word_id").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("x").cast("long").alias("mass")
    )
    return vocab.select("word_id", "word").join(per_word, "word_id", "left").select(
        "word_id",
        "word",
        F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
        F.coalesce("mass", F.lit(0)).cast("long").alias("mass"),
    )
