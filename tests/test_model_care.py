"""Refreshing a model, choosing its vector size, and files that are alike."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cooc_embed.operators.similarity import most_similar
from cooc_embed.plans import training
from cooc_embed.plans.saved_inputs import SavedInputs
from cooc_embed.sources.tables import read_table


def test_most_similar_equals_all_pairs(spark):
    draw = random.Random(6)
    rows = [(k, [float(draw.randrange(-3, 4)) for _ in range(4)]) for k in range(90)]
    rows = [(k, v) for k, v in rows if any(v)] + [(200 + k, rows[0][1]) for k in range(5)]  # ties
    unit = lambda v: np.array(v) / np.linalg.norm(v)
    want = []
    for k, v in rows:
        others = sorted((-round(float(unit(v) @ unit(w)), 9), j) for j, w in rows if j != k)[:4]
        want += [(k, rank, j, -s) for rank, (s, j) in enumerate(others, 1)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    for block_rows in (1000, 20):  # one block, and several
        got = [(r.id, r.rank, r.other_id, round(r.similarity, 9)) for r in most_similar(table, 4, block_rows).collect()]
        assert sorted(got) == sorted(want)


def test_refresh_keeps_what_was_learned(spark, data_root, tmp_path):
    data_dir, out = f"{data_root}/sf0.001", str(tmp_path / "refreshed")
    inputs = SavedInputs(spark, data_dir)
    learned = {r.word: (r.vector, r.bias) for r in inputs.checkpoint(13).kept.collect()}
    got = {r.word: (r.vector, r.bias) for r in training.refresh_model(spark, data_dir, iterations=0, out_dir=out).collect()}
    words = {r.word for r in read_table(spark, out, "saved_vocab").collect()}
    assert set(got) == words and words > set(learned)
    assert all(got[word] == learned[word] for word in learned)
    # saved_vectors also holds rows under ids that no saved word has
    u = lambda key: int(hashlib.md5(key.encode()).hexdigest()[:8], 16) / 2**32
    for word in words - set(learned):
        assert got[word] == ([u(f"init:0:{word}:{k}") for k in range(50)], u(f"bias:0:{word}"))
    run = read_table(spark, out, "train_runs").first()
    assert run.parent_run_id == 13 and read_table(spark, out, "saved_vectors").where(F.col("run_id") == run.run_id).count() == len(words)
    assert spark.read.parquet(f"{out}/history-{run.run_id}").count() == 1
    with pytest.raises(training.CheckpointMismatch):
        training.refresh_model(spark, data_dir, run_id=999)
