"""Saved dictionary, matrix and objective queries against their reference SQL."""

from __future__ import annotations

import pytest

from cooc_embed.plans import matrix, training
from cooc_embed.plans import saved_sql as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (matrix.load_vocabulary, S.VOCABULARY_CHECK_SQL),
    (matrix.load_cooccurrence, S.MATRIX_CHECK_SQL),
    (matrix.matrix_stats, S.MATRIX_STATS_SQL),
    (matrix.matrix_quality_report, S.MATRIX_QUALITY_SQL),
    (matrix.cell_count_distribution, S.COUNT_DISTRIBUTION_SQL),
    (matrix.word_cooccurrence_neighbours, S.TOP_PARTNERS_SQL),
    (matrix.word_degrees, S.DEGREES_SQL),
    (matrix.cell_weights, S.CELL_WEIGHTS_SQL),
    (training.init_model, S.INIT_MODEL_SQL),
    (training.cell_losses, S.CELL_LOSSES_SQL),
    (training.total_cost, S.TOTAL_COST_SQL),
    (training.word_losses, S.WORD_LOSSES_SQL),
    (training.sample_minibatch, S.SAMPLE_SQL),
    (training.word_gradients, S.WORD_GRADIENTS_SQL),
    (training.batch_stats, S.BATCH_STATS_SQL),
    (training.training_step, S.TRAINING_STEP_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_saved_queries_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    for query, sql in CASES:
        assert_same_rows(query(spark, data_dir), con, sql)


def test_quarantine_keeps_reasons(spark):
    from cooc_embed.sources.saved import load_cooccurrence, load_vocabulary

    vocab = spark.createDataFrame(
        [("aa", 1), ("bb", 2), ("bb", 3), ("Cc", 4), ("dd", 5), ("ee", 5), (None, 6)], "word string, word_id bigint"
    )
    loaded = load_vocabulary(vocab)
    assert {(r.word, r.word_id) for r in loaded.kept.collect()} == {("aa", 1)}
    reasons = {(r.word, r.word_id, r.reason) for r in loaded.rejected.collect()}
    assert ("Cc", 4, "bad_shape") in reasons and ("bb", 2, "repeated_word") in reasons
    assert ("dd", 5, "repeated_id") in reasons and (None, 6, "null") in reasons
    words = spark.createDataFrame([("aa", 1), ("bb", 2), ("cc", 3)], "word string, word_id bigint")
    cooc = spark.createDataFrame(
        [(2, 1, 5), (1, 2, 5), (1, 2, 3), (3, 3, 1), (9, 1, 1), (3, 1, 0), (3, 2, None)],
        "word_i bigint, word_j bigint, x bigint",
    )
    cells = load_cooccurrence(cooc, words)
    assert {(r.word_i, r.word_j, r.x) for r in cells.kept.collect()} == {(2, 1, 8)}
    assert {r.reason for r in cells.rejected.collect()} == {"self", "unknown_id", "bad_count", "null"}
