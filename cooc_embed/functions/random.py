"""Repeatable, partition-independent random numbers.

``u(key)`` reads the first 8 hex digits of the MD5 of the UTF-8 key as an
integer and divides it by 2^32, giving a uniform number in [0, 1) that depends
only on the key.  Model initialisation and mini-batch sampling use it so that a
run gives the same result on any cluster layout and can be checked elsewhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(key: Column) -> Column:
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def drawn_below(key: Column, share: float) -> Column:
    """``keyed_uniform(key) < share``, read off the hex digits without making a number of them."""
    limit = math.ceil(share * TWO_POW_32)
    if limit <= 0 or limit >= TWO_POW_32:
        return F.lit(limit > 0)
    return F.md5(key) < F.lit(f"{limit:08x}")


def init_key(seed: int, word: Column, k: Column | int) -> Column:
    """Key of entry ``k`` of a word's starting vector: init:{seed}:{word}:{k}."""
    return F.concat(F.lit(f"init:{seed}:"), word, F.lit(":"), F.lit(k).cast("string") if isinstance(k, int) else k.cast("string"))


def bias_key(seed: int, word: Column) -> Column:
    """Key of a word's starting bias: bias:{seed}:{word}."""
    return F.concat(F.lit(f"bias:{seed}:"), word)


def batch_key(sample_seed: int, word_i: Column, word_j: Column) -> Column:
    """Key deciding whether a cell is in the batch: batch:{34+t}:{word_i}:{word_j}."""
    return F.concat(
        F.lit(f"batch:{sample_seed}:"), word_i.cast("string"), F.lit(":"), word_j.cast("string")
    )
