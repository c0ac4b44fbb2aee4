"""Jobs that build on each other's tables, and the reports on them."""

from __future__ import annotations

import pytest

from cooc_embed.plans import evaluation, matrix, training


def test_resuming_refuses_a_checkpoint_that_does_not_fit(spark, data_root):
    with pytest.raises(training.CheckpointMismatch):
        training.resume_training(spark, f"{data_root}/sf0.001", run_id=999)


def test_three_runs_start_where_the_last_one_ended(spark, data_root, tmp_path):
    out_dir = str(tmp_path / "experiment")
    rows = evaluation.three_run_experiment(spark, f"{data_root}/sf0.001", out_dir, iterations=2).orderBy("run").collect()
    assert [r.run for r in rows] == [1, 2, 3]
    for before, after in zip(rows, rows[1:]):
        assert after.initial_cost == pytest.approx(before.final_cost, rel=1e-12)
        assert after.final_cost < after.initial_cost
