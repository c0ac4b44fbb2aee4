"""Reference SQL (DuckDB dialect) for the queries over the saved dictionary,
matrix and checkpoints.  Tests run it over the same Parquet tables, registered
as views under their table names, and compare it with the Spark jobs."""

# u(key): first 8 hex digits of md5(key) as an integer, divided by 2^32.
U = "(('0x' || substr(md5({key}), 1, 8))::BIGINT / 4294967296.0)"

SAVED_CTES = r"""
vocab AS (
  SELECT v.word, v.word_id FROM saved_vocab v
  WHERE v.word IS NOT NULL AND v.word_id IS NOT NULL AND regexp_full_match(v.word, '[a-z]{2,}')
    AND (SELECT count(*) FROM saved_vocab w WHERE w.word = v.word) = 1
    AND (SELECT count(*) FROM saved_vocab w WHERE w.word_id = v.word_id) = 1
),
oriented AS (
  SELECT greatest(word_i, word_j) AS word_i, least(word_i, word_j) AS word_j, x FROM saved_cooc
  WHERE word_i IS NOT NULL AND word_j IS NOT NULL AND x IS NOT NULL AND word_i <> word_j AND x >= 1
    AND word_i IN (SELECT word_id FROM vocab) AND word_j IN (SELECT word_id FROM vocab)
),
cells AS (
  SELECT word_i, word_j, sum(x)::BIGINT AS x FROM (SELECT DISTINCT word_i, word_j, x FROM oriented)
  GROUP BY word_i, word_j
),
weighted AS (
  SELECT word_i, word_j, x,
         CASE WHEN x < 100 THEN pow(x / 100.0, 0.75) ELSE 1.0 END AS weight, ln(x) AS log_x
  FROM cells
),
models AS (
  SELECT s.run_id, s.word_id, v.word, s.vector, s.bias FROM saved_vectors s
  JOIN train_runs r ON r.run_id = s.run_id JOIN vocab v ON v.word_id = s.word_id
  WHERE len(s.vector) = r.dim AND isfinite(s.bias)
    AND list_bool_and([isfinite(e) FOR e IN s.vector])
),
model AS (SELECT word_id, word, vector, bias FROM models WHERE run_id = 13),
losses AS (
  SELECT c.word_i, c.word_j, c.x, c.weight,
         list_dot_product(mi.vector, mj.vector) + mi.bias + mj.bias - c.log_x AS residual
  FROM weighted c JOIN model mi ON mi.word_id = c.word_i JOIN model mj ON mj.word_id = c.word_j
)
"""

VOCABULARY_CHECK_SQL = "WITH" + SAVED_CTES + "SELECT word, word_id FROM vocab"

MATRIX_CHECK_SQL = "WITH" + SAVED_CTES + "SELECT word_i, word_j, x FROM cells"

MATRIX_STATS_SQL = "WITH" + SAVED_CTES + r"""
SELECT (SELECT count(*) FROM cells) AS cells, (SELECT count(*) FROM vocab) AS vocabulary,
       (SELECT max(word_id) FROM vocab) AS max_word_id, (SELECT coalesce(sum(x), 0) FROM cells)::BIGINT AS sum_x,
       (SELECT max(x) FROM cells) AS max_x,
       (SELECT count(*) FROM vocab WHERE word_id NOT IN (SELECT word_i FROM cells UNION SELECT word_j FROM cells))
         AS words_in_no_cell
"""

MATRIX_QUALITY_SQL = "WITH" + SAVED_CTES + r"""
, tagged AS (
  SELECT greatest(word_i, word_j) AS oi, least(word_i, word_j) AS oj, x, word_i < word_j AS rev,
    CASE WHEN word_i IS NULL OR word_j IS NULL OR x IS NULL THEN 'null'
         WHEN word_i NOT IN (SELECT word_id FROM vocab) OR word_j NOT IN (SELECT word_id FROM vocab) THEN 'unknown_id'
         WHEN word_i = word_j THEN 'self'
         WHEN x < 1 THEN 'bad_count' END AS reason
  FROM saved_cooc
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY oi, oj, x ORDER BY rev) AS rn FROM tagged WHERE reason IS NULL
),
final AS (
  SELECT coalesce(reason, '') AS reason, x FROM tagged WHERE reason IS NOT NULL
  UNION ALL
  SELECT CASE WHEN rn > 1 THEN 'repeat' WHEN rev THEN 'reversed' ELSE 'ok' END, x FROM ranked
)
SELECT reason, count(*) AS rows, sum(x)::BIGINT AS sum_x FROM final GROUP BY reason
"""

COUNT_DISTRIBUTION_SQL = "WITH" + SAVED_CTES + r"""
SELECT floor(log2(x))::INTEGER AS band, (2 ** floor(log2(x)))::BIGINT AS low, count(*) AS cells,
       sum(x)::BIGINT AS sum_x, count(*) FILTER (WHERE x >= 100) AS capped
FROM cells GROUP BY 1, 2
"""

TOP_PARTNERS_SQL = "WITH" + SAVED_CTES + r"""
, ends AS (
  SELECT word_i AS w, word_j AS p, x FROM cells UNION ALL SELECT word_j, word_i, x FROM cells
),
named AS (SELECT a.word AS word, b.word AS partner, x FROM ends JOIN vocab a ON a.word_id = w JOIN vocab b ON b.word_id = p)
SELECT word, rank::INTEGER AS rank, partner, x FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY x DESC, partner) AS rank FROM named)
WHERE rank <= 10
"""

DEGREES_SQL = "WITH" + SAVED_CTES + r"""
, ends AS (SELECT word_i AS w, x FROM cells UNION ALL SELECT word_j, x FROM cells)
SELECT v.word_id, v.word, count(e.w) AS degree, coalesce(sum(e.x), 0)::BIGINT AS mass
FROM vocab v LEFT JOIN ends e ON e.w = v.word_id GROUP BY v.word_id, v.word
"""

CELL_WEIGHTS_SQL = "WITH" + SAVED_CTES + "SELECT word_i, word_j, x, weight, log_x FROM weighted"

INIT_MODEL_SQL = "WITH" + SAVED_CTES + r"""
SELECT word_id, word,
       [""" + U.format(key="'init:0:' || word || ':' || k::VARCHAR") + r""" FOR k IN range(50)] AS vector,
       """ + U.format(key="'bias:0:' || word") + r""" AS bias
FROM vocab
"""

CELL_LOSSES_SQL = "WITH" + SAVED_CTES + r"""
SELECT word_i, word_j, x, weight, residual, weight * residual * residual AS loss FROM losses
"""

TOTAL_COST_SQL = "WITH" + SAVED_CTES + r"""
, per_run AS (
  SELECT mi.run_id, count(*) AS used,
         sum(c.weight * pow(list_dot_product(mi.vector, mj.vector) + mi.bias + mj.bias - c.log_x, 2)) AS cost
  FROM weighted c JOIN models mi ON mi.word_id = c.word_i
  JOIN models mj ON mj.word_id = c.word_j AND mj.run_id = mi.run_id
  GROUP BY mi.run_id
)
SELECT r.run_id, coalesce(p.used, 0) AS cells_used, (SELECT count(*) FROM cells) - coalesce(p.used, 0) AS cells_skipped,
       coalesce(p.cost, 0.0) AS cost, coalesce(p.cost, 0.0) / (SELECT count(*) FROM vocab) AS cost_per_word
FROM (SELECT DISTINCT run_id FROM saved_vectors) r LEFT JOIN per_run p ON p.run_id = r.run_id
"""

WORD_LOSSES_SQL = "WITH" + SAVED_CTES + r"""
, l AS (SELECT word_i, word_j, weight * residual * residual AS loss FROM losses),
ends AS (SELECT word_i AS w, loss FROM l UNION ALL SELECT word_j, loss FROM l)
SELECT m.word_id, m.word, count(e.w) AS cells, coalesce(sum(e.loss), 0.0) AS loss
FROM model m LEFT JOIN ends e ON e.w = m.word_id GROUP BY m.word_id, m.word
"""

SAMPLE_SQL = "WITH" + SAVED_CTES + r"""
SELECT word_i, word_j, x FROM cells
WHERE """ + U.format(key="'batch:35:' || word_i::VARCHAR || ':' || word_j::VARCHAR") + r""" < 0.3
"""

_BATCH_CTES = r"""
, batch AS (
  SELECT l.*, l.weight * l.residual AS g, mi.vector AS vi, mj.vector AS vj FROM losses l
  JOIN model mi ON mi.word_id = l.word_i JOIN model mj ON mj.word_id = l.word_j
  WHERE """ + U.format(key="'batch:35:' || l.word_i::VARCHAR || ':' || l.word_j::VARCHAR") + r""" < 0.3
),
receipts AS (
  SELECT word_i AS word_id, g, vj AS v FROM batch
  UNION ALL SELECT word_j, g, vi FROM batch
),
entries AS (
  SELECT word_id, t.k, sum(g * v[t.k + 1]) AS s FROM receipts, range(50) t(k) GROUP BY word_id, t.k
),
grads AS (
  SELECT e.word_id, list(e.s ORDER BY e.k) AS grad, any_value(b.grad_bias) AS grad_bias, any_value(b.hits) AS hits
  FROM entries e JOIN (SELECT word_id, sum(g) AS grad_bias, count(*) AS hits FROM receipts GROUP BY word_id) b
    ON b.word_id = e.word_id
  GROUP BY e.word_id
)
"""

WORD_GRADIENTS_SQL = "WITH" + SAVED_CTES + _BATCH_CTES + "SELECT word_id, grad, grad_bias, hits FROM grads"

TRAINING_STEP_SQL = "WITH" + SAVED_CTES + _BATCH_CTES + r"""
SELECT m.word_id, m.word,
       CASE WHEN g.hits > 0 THEN [m.vector[k + 1] - 0.1 / g.hits * g.grad[k + 1] FOR k IN range(50)]
            ELSE m.vector END AS vector,
       CASE WHEN g.hits > 0 THEN m.bias - 0.1 / g.hits * g.grad_bias ELSE m.bias END AS bias
FROM model m LEFT JOIN grads g ON g.word_id = m.word_id
"""

BATCH_STATS_SQL = "WITH" + SAVED_CTES + r"""
, its AS (SELECT range::INTEGER AS iteration FROM range(1, 16)),
picked AS (
  SELECT i.iteration, c.word_i, c.word_j FROM cells c, its i
  WHERE """ + U.format(key="'batch:' || (34 + i.iteration)::VARCHAR || ':' || c.word_i::VARCHAR || ':' || c.word_j::VARCHAR") + r""" < 0.3
),
sizes AS (SELECT iteration, count(*) AS n FROM picked GROUP BY iteration),
words AS (
  SELECT iteration, count(DISTINCT w) AS n FROM
    (SELECT iteration, word_i AS w FROM picked UNION ALL SELECT iteration, word_j FROM picked) GROUP BY iteration
)
SELECT i.iteration, coalesce(s.n, 0) AS batch_cells, coalesce(w.n, 0) AS words_hit, 2 * coalesce(s.n, 0) AS hits
FROM its i LEFT JOIN sizes s USING (iteration) LEFT JOIN words w USING (iteration)
"""

PAIR_ASSOCIATIONS_SQL = "WITH" + SAVED_CTES + r"""
, ends AS (SELECT word_i AS w, x FROM cells UNION ALL SELECT word_j, x FROM cells),
mass AS (SELECT w, sum(x) AS mass FROM ends GROUP BY w),
chance AS (
  SELECT a.word AS word_a, b.word AS word_b, x,
         ma.mass::DOUBLE * mb.mass / (2.0 * (SELECT sum(x) FROM cells)) AS expected
  FROM cells JOIN vocab a ON a.word_id = word_i JOIN vocab b ON b.word_id = word_j
  JOIN mass ma ON ma.w = word_i JOIN mass mb ON mb.w = word_j
)
SELECT word_a, word_b, x, expected, ln(x / expected) AS pmi FROM chance
"""
