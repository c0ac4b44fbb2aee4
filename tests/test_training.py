"""Training: one step by hand, a brute-force loop, resumption and divergence."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime

import numpy as np
import pytest
from cooc_embed.plans import training
from cooc_embed.schemas import TRAIN_RUNS

STARTED = datetime(2020, 1, 1)


def frames(spark):
    # The hand-sized one-step fixture: four words in two dimensions, three cells.
    model = spark.createDataFrame(
        [(0, [0.1, 0.2], 0.1), (1, [0.3, 0.4], 0.2), (2, [0.5, 0.6], 0.3), (3, [0.7, 0.8], 0.4)],
        "word_id bigint, vector array<double>, bias double",
    )
    cells = spark.createDataFrame([(1, 0, 10), (2, 0, 100), (2, 1, 1)], "word_i bigint, word_j bigint, x bigint")
    return model, cells


def _u(key: str) -> float:
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) / 2**32


@pytest.fixture
def saved(spark, tmp_path):
    """A folder with a dictionary and a matrix of six words, and two saved runs, one of which lacks a word."""
    vocab = [("ab", 0), ("cd", 1), ("ef", 2), ("gh", 3), ("ij", 5), ("kl", 8)]
    ids = [k for _, k in vocab]
    cells = [(i, j, 3 + 5 * i + j) for i in ids for j in ids if j < i]
    vectors = [(run, k, [0.1 * k + d for d in range(dim)], 0.5) for run, dim in ((1, 2), (2, 3)) for k in ids if (run, k) != (2, 8)]
    tables = {
        "saved_vocab": (vocab, "word string, word_id bigint"),
        "saved_cooc": (cells, "word_i bigint, word_j bigint, x bigint"),
        "saved_vectors": (vectors, "run_id bigint, word_id bigint, vector array<double>, bias double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    runs = [(run, None, None, None, 0.1, 0.3, 100.0, 0.75, 15, dim, "finished") for run, dim in ((1, 2), (2, 3))]
    runs = [tuple(STARTED if c == "started_at" else v for c, v in zip(TRAIN_RUNS.fieldNames(), run)) for run in runs]
    spark.createDataFrame(runs, TRAIN_RUNS).write.parquet(f"{tmp_path}/train_runs.parquet")
    return str(tmp_path), cells, vectors


def test_cost_of_runs_joins_no_vector_to_a_cell(spark, saved):
    data_dir, cells, vectors = saved
    table = training.total_cost(spark, data_dir)
    got = {r.run_id: r for r in table.collect()}
    for run in (1, 2):
        model = {k: (np.array(v), b) for r, k, v, b in vectors if r == run}
        known = [(i, j, x) for i, j, x in cells if i in model and j in model]
        want = sum(min(x / 100, 1) ** 0.75 * (model[i][0] @ model[j][0] + model[i][1] + model[j][1] - math.log(x)) ** 2 for i, j, x in known)
        assert (got[run].cells_used, got[run].cells_skipped) == (len(known), len(cells) - len(known))
        assert abs(got[run].cost - want) < 1e-9 * want and abs(got[run].cost_per_word - want / 6) < 1e-9 * want
    assert "word_j" not in table._jdf.queryExecution().executedPlan().toString()
