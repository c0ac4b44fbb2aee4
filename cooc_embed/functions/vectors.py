"""Vector arithmetic on array<double> columns.

Short vectors (up to ``UNROLL_LIMIT`` entries) are unrolled into plain
arithmetic; longer ones use higher-order array functions, because a long
unrolled sum makes a generated method too large for the JIT compiler.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

UNROLL_LIMIT = 8


def dot(a: Column, b: Column, dim: int | None = None) -> Column:
    if dim and dim <= UNROLL_LIMIT:
        return reduce(add, [a[k] * b[k] for k in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column, dim: int | None = None) -> Column:
    return F.sqrt(dot(a, a, dim))


def cosine_distance(
    a: Column, b: Column, dim: int | None = None, norm_a: Column | None = None, norm_b: Column | None = None
) -> Column:
    """1 - a.b / (|a| |b|); null when either norm is 0."""
    na = norm(a, dim) if norm_a is None else norm_a
    nb = norm(b, dim) if norm_b is None else norm_b
    denom = na * nb
    return F.when(denom != 0, F.lit(1.0) - dot(a, b, dim) / denom)


def scale(a: Column, s: Column, dim: int | None = None) -> Column:
    """s * a, element-wise."""
    if dim and dim <= UNROLL_LIMIT:
        return F.array(*[a[k] * s for k in range(dim)])
    return F.transform(a, lambda v: v * s)


def all_finite(a: Column) -> Column:
    """True when no entry is NaN or infinite (and the array is not null)."""
    return F.forall(a, lambda v: ~(F.isnan(v) | v.isin(float("inf"), float("-inf")) | v.isNull()))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & ~x.isin(float("inf"), float("-inf"))
