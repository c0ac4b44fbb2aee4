"""Reference SQL (DuckDB dialect) for the evaluation queries: it ranks every
candidate word with window functions, which states the rules plainly; the Spark
jobs reach the same places without sorting whole rankings."""

from cooc_embed.plans.saved_sql import SAVED_CTES

EVAL_CTES = SAVED_CTES + r"""
, qraw AS (
  SELECT question_id, any_value(section) AS section, any_value(a) AS a, any_value(b) AS b,
         any_value(c) AS c, any_value(expected) AS expected
  FROM analogy_questions GROUP BY question_id
),
questions AS (
  SELECT question_id, section,
         lower(regexp_replace(a, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS a,
         lower(regexp_replace(b, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS b,
         lower(regexp_replace(c, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS c,
         lower(regexp_replace(expected, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS expected
  FROM qraw
),
qs AS (
  SELECT *, CASE WHEN a IS NULL OR a = '' OR b IS NULL OR b = '' OR c IS NULL OR c = ''
                      OR expected IS NULL OR expected = '' THEN 'invalid' ELSE 'ok' END AS status
  FROM questions
),
vecs AS (
  SELECT run_id, word, vector, sqrt(list_dot_product(vector, vector)) AS norm FROM models
),
finished AS (SELECT run_id FROM train_runs WHERE status = 'finished' UNION SELECT 13),
resolved AS (
  SELECT f.run_id, q.question_id, q.section, q.expected,
         CASE WHEN q.status = 'invalid' THEN 'invalid'
              WHEN va.word IS NULL OR vb.word IS NULL OR vc.word IS NULL THEN 'unknown_word'
              WHEN ve.word IS NULL THEN 'unknown_expected' ELSE 'ok' END AS status,
         vc.vector AS v_c, vc.norm AS n_c,
         CASE WHEN va.norm * vb.norm <> 0 THEN 1 - list_dot_product(va.vector, vb.vector) / (va.norm * vb.norm) END AS target,
         CASE WHEN vc.norm * ve.norm <> 0 THEN 1 - list_dot_product(vc.vector, ve.vector) / (vc.norm * ve.norm) END AS exp_dist
  FROM qs q CROSS JOIN finished f
  LEFT JOIN vecs va ON va.run_id = f.run_id AND va.word = q.a
  LEFT JOIN vecs vb ON vb.run_id = f.run_id AND vb.word = q.b
  LEFT JOIN vecs vc ON vc.run_id = f.run_id AND vc.word = q.c
  LEFT JOIN vecs ve ON ve.run_id = f.run_id AND ve.word = q.expected
),
ranked AS (
  SELECT r.run_id, r.question_id, w.word,
         abs(r.target - CASE WHEN r.n_c * w.norm <> 0 THEN 1 - list_dot_product(r.v_c, w.vector) / (r.n_c * w.norm) END) AS score
  FROM resolved r JOIN vecs w ON w.run_id = r.run_id
  WHERE r.status IN ('ok', 'unknown_expected')
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, question_id ORDER BY round(score, 6) ASC NULLS LAST, word) - 1 AS place
  FROM ranked
),
expected_places AS (
  SELECT r.run_id, r.question_id, r.section, p.place, r.target - r.exp_dist AS gap, abs(r.target - r.exp_dist) AS score
  FROM resolved r JOIN placed p ON p.run_id = r.run_id AND p.question_id = r.question_id AND p.word = r.expected
  WHERE r.status = 'ok'
)
"""

QUESTIONS_SQL = "WITH" + EVAL_CTES + "SELECT question_id, section, a, b, c, expected, status FROM qs"

COVERAGE_SQL = "WITH" + EVAL_CTES + r"""
, vl AS (SELECT list(word) AS words FROM vocab)
SELECT question_id,
       CASE WHEN status = 'invalid' THEN 'invalid'
            WHEN NOT list_contains(vl.words, a) OR NOT list_contains(vl.words, b) OR NOT list_contains(vl.words, c)
              THEN 'unknown_word'
            WHEN NOT list_contains(vl.words, expected) THEN 'unknown_expected' ELSE 'ok' END AS status,
       CASE WHEN status = 'invalid' THEN NULL
            ELSE [w FOR w IN [a, b, c, expected] IF NOT list_contains(vl.words, w)] END AS missing
FROM qs, vl
"""

CHECKPOINT_SQL = "WITH" + EVAL_CTES + "SELECT word_id, word, vector, bias FROM model"

EXPORT_VECTORS_SQL = "WITH" + EVAL_CTES + "SELECT word, vector, norm FROM vecs WHERE run_id = 13"

PAIR_DISTANCES_SQL = "WITH" + EVAL_CTES + r"""
, d AS (
  SELECT q.question_id, q.a, q.b, q.c, q.expected,
         CASE WHEN va.norm * vb.norm <> 0 THEN 1 - list_dot_product(va.vector, vb.vector) / (va.norm * vb.norm) END AS ab,
         CASE WHEN vc.norm * ve.norm <> 0 THEN 1 - list_dot_product(vc.vector, ve.vector) / (vc.norm * ve.norm) END AS ce
  FROM qs q
  LEFT JOIN vecs va ON va.run_id = 13 AND va.word = q.a LEFT JOIN vecs vb ON vb.run_id = 13 AND vb.word = q.b
  LEFT JOIN vecs vc ON vc.run_id = 13 AND vc.word = q.c LEFT JOIN vecs ve ON ve.run_id = 13 AND ve.word = q.expected
  WHERE q.status = 'ok'
)
SELECT question_id, 'ab' AS pair, a AS word_1, b AS word_2, ab AS distance FROM d
UNION ALL SELECT question_id, 'c_expected', c, expected, ce FROM d
"""

ANSWER_GAP_SQL = "WITH" + EVAL_CTES + r"""
SELECT r.question_id, r.target - r.exp_dist AS gap FROM resolved r JOIN qs q USING (question_id)
WHERE r.run_id = 13 AND q.status = 'ok'
"""

RANK_CANDIDATES_SQL = "WITH" + EVAL_CTES + "SELECT question_id, word, score, place FROM placed WHERE run_id = 13"

TOP_CANDIDATES_SQL = "WITH" + EVAL_CTES + r"""
SELECT question_id, place, word, score FROM placed WHERE run_id = 13 AND place < 10
"""

EXPECTED_RANK_SQL = "WITH" + EVAL_CTES + r"""
SELECT question_id, place, score, (SELECT count(*) FROM vecs WHERE run_id = 13) AS candidates
FROM expected_places WHERE run_id = 13
"""

EVALUATE_SQL = "WITH" + EVAL_CTES + r"""
, tops AS (
  SELECT question_id, list(word ORDER BY place) AS top_words FROM placed WHERE run_id = 13 AND place < 10
  GROUP BY question_id
)
SELECT r.question_id, r.status, e.gap, e.place,
       CASE WHEN r.status IN ('ok', 'unknown_expected') THEN coalesce(t.top_words, []) END AS top_words
FROM resolved r LEFT JOIN expected_places e ON e.run_id = 13 AND e.question_id = r.question_id
LEFT JOIN tops t ON t.question_id = r.question_id
WHERE r.run_id = 13
"""

COMPARE_CHECKPOINTS_SQL = "WITH" + EVAL_CTES + r"""
SELECT run_id, question_id, place, gap FROM expected_places
WHERE run_id IN (SELECT run_id FROM train_runs WHERE status = 'finished')
"""

ANALOGY_SUMMARY_SQL = "WITH" + EVAL_CTES + r"""
SELECT f.run_id, q.section, count(*) AS questions, count(e.place) AS answerable,
       count(*) FILTER (WHERE e.place < 10) AS top10, avg(e.place) AS mean_place
FROM qs q CROSS JOIN (SELECT run_id FROM train_runs WHERE status = 'finished') f
LEFT JOIN expected_places e ON e.run_id = f.run_id AND e.question_id = q.question_id
GROUP BY f.run_id, q.section
"""

NEAREST_WORDS_SQL = "WITH" + EVAL_CTES + r"""
, qw AS (
  SELECT DISTINCT w AS word FROM (SELECT unnest([a, b, c, expected]) AS w FROM qs WHERE status = 'ok')
),
pairs AS (
  SELECT q.word, n.word AS neighbour,
         1 - list_dot_product(v.vector, n.vector) / (v.norm * n.norm) AS distance
  FROM qw q JOIN vecs v ON v.run_id = 13 AND v.word = q.word AND v.norm > 0
  JOIN vecs n ON n.run_id = 13 AND n.norm > 0 AND n.word <> q.word
)
SELECT word, rank::INTEGER AS rank, neighbour, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY distance, neighbour) AS rank FROM pairs)
WHERE rank <= 10
"""

CHECKPOINT_HEALTH_SQL = "WITH" + EVAL_CTES + r"""
SELECT s.run_id, count(*) AS rows, count(v.word_id) AS known_words,
       (SELECT count(*) FROM vocab) - count(DISTINCT v.word_id) AS missing_words,
       count(*) - count(v.word_id) AS extra_ids,
       count(*) FILTER (WHERE r.dim IS NULL OR len(s.vector) <> r.dim) AS wrong_dim,
       count(*) FILTER (WHERE NOT isfinite(s.bias) OR NOT list_bool_and([isfinite(e) FOR e IN s.vector])) AS non_finite,
       count(*) FILTER (WHERE list_bool_and([e = 0 FOR e IN s.vector])) AS zero_vectors
FROM saved_vectors s LEFT JOIN train_runs r ON r.run_id = s.run_id LEFT JOIN vocab v ON v.word_id = s.word_id
GROUP BY s.run_id
"""

CHECKPOINT_DRIFT_SQL = "WITH" + EVAL_CTES + r"""
SELECT a.word_id, a.word,
       CASE WHEN sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector)) <> 0
            THEN 1 - list_dot_product(a.vector, b.vector)
                 / (sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector))) END AS distance,
       b.bias - a.bias AS bias_change
FROM models a JOIN models b ON b.word_id = a.word_id AND b.run_id = 13 WHERE a.run_id = 12
"""

NEAREST_LISTED_SQL = "WITH" + EVAL_CTES + r"""
, listed AS (SELECT DISTINCT lower(regexp_replace(word, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS word FROM lookup_words),
pairs AS (
  SELECT q.word, n.word AS neighbour,
         1 - list_dot_product(v.vector, n.vector) / (v.norm * n.norm) AS distance
  FROM listed q JOIN vecs v ON v.run_id = 13 AND v.word = q.word AND v.norm > 0
  JOIN vecs n ON n.run_id = 13 AND n.norm > 0 AND n.word <> q.word
)
SELECT word, rank::INTEGER AS rank, neighbour, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY distance, neighbour) AS rank FROM pairs)
WHERE rank <= 10
"""
