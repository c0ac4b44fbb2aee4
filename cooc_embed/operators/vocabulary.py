"""The counting vocabulary: frequent, well-formed words with dense ids.

A token is a word when it occurs at least ``min_count`` times and is two or more
characters, all ASCII a-z.  Ids number the words from 0 by count descending,
then word ascending, using a distributed dense index rather than a one-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.functions.text import is_word, rejection_reason
from cooc_embed.operators.ordering import dense_index


def filter_min_count(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Tokens seen at least ``min_count`` times (inclusive)."""
    return counts.where(F.col("n") >= min_count)


def filter_word_shape(counts: DataFrame) -> DataFrame:
    """Tokens of two or more characters, all ASCII a-z (the whole token)."""
    return counts.where(is_word("token"))


def assign_word_ids(words: DataFrame, partitions: int | None = None) -> tuple[DataFrame, int]:
    """(word, word_id, n): ids from 0 by n descending, then word; no gaps."""
    vocab, size = dense_index(words, [F.desc("n"), F.asc("word")], "word_id", partitions)
    return vocab.select("word", "word_id", "n"), size


def build_vocabulary(counts: DataFrame, min_count: int = 5, partitions: int | None = None) -> tuple[DataFrame, int]:
    """(word, word_id, n) from token counts; also returns the vocabulary size."""
    words = filter_word_shape(filter_min_count(counts, min_count)).select(F.col("token").alias("word"), "n")
    return assign_word_ids(words, partitions)


def rejected_tokens(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """(token, reason, n) for frequent tokens that the word-shape rule rejects."""
    return counts.where(F.col("n") >= min_count).select(
        "token", rejection_reason("token").alias("reason"), "n"
    ).where(F.col("reason").isNotNull())
