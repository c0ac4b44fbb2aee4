"""Arrow-batched NumPy kernels for the cost of cells.

Each cell needs a dot product of some 50 terms.  As Spark expressions these compile into
methods too large for the JIT or run as interpreted lambdas, so whole Arrow batches are
worked out here: rows arrive from Spark's join of cells and parameters.
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The kernels travel to the Python workers by value; executors need numpy and
# pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matrix(column: pa.Array, n: int, dim: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, dim)


def cost_kernel(dim: int):
    """Cells with parameters -> one row per batch with the sum of weighted squared residuals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            vi = _matrix(b.column("v_i"), n, dim)
            vj = _matrix(b.column("v_j"), n, dim)
            r = (
                np.einsum("ij,ij->i", vi, vj)
                + b.column("b_i").to_numpy()
                + b.column("b_j").to_numpy()
                - b.column("log_x").to_numpy()
            )
            cost = float((b.column("weight").to_numpy() * r * r).sum())
            yield pa.RecordBatch.from_arrays([pa.array([cost]), pa.array([n], type=pa.int64())], names=["cost", "cells"])

    return run
