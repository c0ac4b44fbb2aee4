"""The fitting objective on a co-occurrence matrix.

For a cell (i, j, x) with vectors v and biases b:

* weight   f = (x / x_max)^alpha if x < x_max, else 1
* residual r = v_i . v_j + b_i + b_j - ln x
* loss     f * r^2, and the cost is the sum of losses over the cells

The per-cell terms are plain column arithmetic; the dot product is unrolled
over the known dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooc_embed.functions.vectors import dot
from cooc_embed.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Objective:
    x_max: float = 100.0
    alpha: float = 0.75


def weight_expr(x: Column, x_max: float, alpha: float) -> Column:
    return F.when(x < F.lit(x_max), F.pow(x / F.lit(float(x_max)), F.lit(float(alpha)))).otherwise(F.lit(1.0))


def with_weights(cells: DataFrame, x_max: float = 100.0, alpha: float = 0.75) -> DataFrame:
    """Add ``weight`` and ``log_x`` to every cell."""
    return cells.withColumn("weight", weight_expr(F.col("x"), x_max, alpha)).withColumn("log_x", F.log(F.col("x")))


def model_side(model: DataFrame, suffix: str, model_rows: int | None, dim: int) -> DataFrame:
    side = model.select(
        F.col("word_id").alias(f"word_{suffix}"),
        F.col("vector").alias(f"v_{suffix}"),
        F.col("bias").alias(f"b_{suffix}"),
    )
    if model_rows is None:
        return side
    return broadcast_if_small(side, model_rows, 8 * dim + 48)


def attach_parameters(
    cells: DataFrame, model: DataFrame, dim: int, model_rows: int | None = None, how: str = "inner"
) -> DataFrame:
    """Give each cell the vector and bias of both words (v_i, b_i, v_j, b_j).

    The model side is broadcast when its checked size allows; otherwise both
    joins shuffle, and adaptive execution splits the partitions of very frequent
    words.
    """
    return cells.join(model_side(model, "i", model_rows, dim), "word_i", how).join(
        model_side(model, "j", model_rows, dim), "word_j", how
    )


def residual_expr(dim: int) -> Column:
    return dot(F.col("v_i"), F.col("v_j"), dim) + F.col("b_i") + F.col("b_j") - F.col("log_x")


def with_losses(cells_with_params: DataFrame, dim: int) -> DataFrame:
    """Add ``residual`` and ``loss`` (needs weight, log_x, v_i, b_i, v_j, b_j)."""
    return cells_with_params.withColumn("residual", residual_expr(dim)).withColumn(
        "loss", F.col("weight") * F.col("residual") * F.col("residual")
    )
