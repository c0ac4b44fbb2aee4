"""Evaluation: the hand-sized analogy fixture and the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cooc_embed.plans import evaluation as E
from cooc_embed.plans import evaluation_sql as S
from cooc_embed.sources.saved import load_questions
from tests.conftest import assert_same_rows, duck


def fixture(spark, expected="queen", a="man"):
    words = [("pear", [3.0, 4.0]), ("queen", [-3.0, 4.0]), ("apple", [5.0, 12.0]), ("king", [0.0, 1.0]),
             ("woman", [4.0, 3.0]), ("man", [1.0, 0.0]), ("stone", [0.0, -1.0])]
    model = spark.createDataFrame(
        [(i, w, v, 0.0) for i, (w, v) in enumerate(words)], "word_id bigint, word string, vector array<double>, bias double"
    )
    raw = spark.createDataFrame(
        [(1, "s", a, "woman", "king", expected), (1, "s", a, "woman", "king", expected)],
        "question_id bigint, section string, a string, b string, c string, expected string",
    )
    return E.Evaluation(None, model, load_questions(raw), dim=2)


def test_places_gap_and_ties(spark):
    job = fixture(spark)
    report = job.report().collect()[0]
    assert report.status == "ok" and report.place == 1 and abs(report.gap) < 1e-12
    assert report.top_words == ["pear", "queen", "apple", "king", "woman", "man", "stone"]
    top = [(r.place, r.word) for r in job.top(3).orderBy("place").collect()]
    assert top == [(0, "pear"), (1, "queen"), (2, "apple")]


def test_expected_woman(spark):
    r = fixture(spark, expected=" Woman ").report().collect()[0]
    assert r.place == 4 and abs(r.gap + 0.2) < 1e-12


def test_unknown_words(spark):
    r = fixture(spark, a="nobody").report().collect()[0]
    assert r.status == "unknown_word" and r.top_words is None and r.place is None
    r = fixture(spark, expected="nobody").report().collect()[0]
    assert r.status == "unknown_expected" and r.place is None and r.gap is None and len(r.top_words) == 7


CASES = [
    ("load_questions", S.QUESTIONS_SQL),
    ("question_coverage", S.COVERAGE_SQL),
    ("load_checkpoint", S.CHECKPOINT_SQL),
    ("export_word_vectors", S.EXPORT_VECTORS_SQL),
    ("word_pair_distances", S.PAIR_DISTANCES_SQL),
    ("answer_gap", S.ANSWER_GAP_SQL),
    ("rank_candidates", S.RANK_CANDIDATES_SQL),
    ("top_candidates", S.TOP_CANDIDATES_SQL),
    ("expected_rank", S.EXPECTED_RANK_SQL),
    ("nearest_words", S.NEAREST_WORDS_SQL),
    ("evaluate_analogies", S.EVALUATE_SQL),
    ("compare_checkpoints", S.COMPARE_CHECKPOINTS_SQL),
    ("analogy_summary", S.ANALOGY_SUMMARY_SQL),
    ("checkpoint_health", S.CHECKPOINT_HEALTH_SQL),
    ("checkpoint_drift", S.CHECKPOINT_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_evaluation_queries_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    for name, sql in CASES:
        assert_same_rows(getattr(E, name)(spark, data_dir), con, sql)


def test_memory_of_scoring_does_not_grow_with_the_words_of_a_batch():
    import tracemalloc
    from types import SimpleNamespace

    import numpy as np
    import pandas as pd

    from cooc_embed.operators import evaluation as ev

    rng, n = np.random.default_rng(1), 400
    vectors = rng.random((10_000, 8))
    words = pd.DataFrame({"word": [f"w{k:05}" for k in range(len(vectors))], "vector": list(vectors), "norm": np.linalg.norm(vectors, axis=1)})
    rows = [
        {"question_id": k, "v_c": vectors[k], "n_c": 1.0, "target": 0.5, "expected_distance": 0.2, "expected": f"w{k:05}", "status": "ok"}
        for k in range(n)
    ]
    score = ev._score_summary(SimpleNamespace(value=ev._question_block(rows)), 10)
    tracemalloc.start()
    found = sum(len(frame) for frame in score(iter([words])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 11 * n  # ten words and a count for each question
    assert peak < 64 << 20, peak
