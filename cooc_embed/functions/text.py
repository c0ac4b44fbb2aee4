"""Tokenising and word-shape expressions.

A line is lower-cased (Unicode default mapping) and split at the U+0020 space
only, with the splitting rules of Java's ``String.split``: empty strings at the
end of a line are dropped, leading and inner ones are kept, the empty line is
one empty token and a line of spaces has none.  Tabs, no-break spaces and
punctuation stay inside tokens, so ``cat,`` and ``cat`` are different tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vocabulary word: two or more characters, all ASCII a-z (the whole token).
WORD_PATTERN = r"\A[a-z]{2,}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (the CR of a CRLF line end)."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def token_array(line: Column | str) -> Column:
    """array<string> of the tokens of ``line``; empty for a null line."""
    line = _col(line)
    trimmed = F.rtrim(F.lower(line))  # rtrim removes U+0020 only
    return (
        F.when(line.isNull(), F.array().cast("array<string>"))
        .when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_count(line: Column | str) -> Column:
    return F.size(token_array(line))


def is_word(token: Column | str) -> Column:
    """True when the token is two or more characters, all ASCII a-z."""
    return _col(token).rlike(WORD_PATTERN)


def rejection_reason(token: Column | str) -> Column:
    """Why a token cannot be a vocabulary word: empty, short or not_a_z."""
    token = _col(token)
    return (
        F.when(token == "", F.lit("empty"))
        .when(F.length(token) == 1, F.lit("short"))
        .when(~token.rlike(r"\A[a-z]+\z"), F.lit("not_a_z"))
    )
