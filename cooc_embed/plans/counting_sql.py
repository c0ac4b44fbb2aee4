"""Reference SQL (DuckDB dialect) stating what the count-side queries return.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare them with the Spark jobs.  They are written for
clarity, not speed: the token stream is numbered with one global window and
pairs come from a range self-join.
"""

CORPUS_CTES = r"""
clean AS (
  SELECT file_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line,
         ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no
                                 ORDER BY ingested_at DESC, line DESC NULLS LAST) AS rn
    FROM corpus_lines)
  WHERE rn = 1
),
line_tokens AS (
  SELECT file_id, line_no,
         CASE WHEN line IS NULL THEN []::VARCHAR[]
              WHEN line = '' THEN ['']
              WHEN rtrim(lower(line), ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lower(line), ' '), ' ') END AS toks
  FROM clean
),
starts AS (
  SELECT file_id, line_no, toks, len(toks) AS ntok,
         coalesce(sum(len(toks)) OVER (ORDER BY file_id, line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM line_tokens
),
tokens AS (
  SELECT file_id, line_no, start + generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token
  FROM starts
),
counts AS (SELECT token, count(*) AS n FROM tokens GROUP BY token),
vocab AS (
  SELECT token AS word, row_number() OVER (ORDER BY n DESC, token) - 1 AS word_id, n
  FROM counts WHERE n >= 5 AND regexp_full_match(token, '[a-z]{2,}')
),
ids AS (SELECT t.file_id, t.line_no, t.pos, v.word_id FROM tokens t JOIN vocab v ON t.token = v.word),
last_pos AS (SELECT count(*) - 1 AS last_pos FROM tokens),
pairs AS (
  SELECT greatest(a.word_id, b.word_id) AS word_i, least(a.word_id, b.word_id) AS word_j,
         a.file_id AS file_a, a.line_no AS line_a, b.file_id AS file_b, b.line_no AS line_b
  FROM ids a JOIN ids b ON b.pos > a.pos AND b.pos <= a.pos + 14, last_pos
  WHERE a.pos + 14 <= last_pos.last_pos AND a.word_id <> b.word_id
),
matrix AS (SELECT word_i, word_j, count(*) AS x FROM pairs GROUP BY word_i, word_j)
"""

TOKEN_STREAM_SQL = "WITH" + CORPUS_CTES + "SELECT pos, token FROM tokens"

TOKEN_COUNTS_SQL = "WITH" + CORPUS_CTES + "SELECT token, n FROM counts"

VOCABULARY_SQL = "WITH" + CORPUS_CTES + "SELECT word, word_id, n FROM vocab"

CLEAN_LINES_SQL = "WITH" + CORPUS_CTES + "SELECT file_id, line_no, line, ingested_at FROM clean"

COOCCURRENCE_MATRIX_SQL = "WITH" + CORPUS_CTES + "SELECT word_i, word_j, x FROM matrix"

TOP_PAIRS_SQL = "WITH" + CORPUS_CTES + r"""
SELECT CAST(row_number() OVER (ORDER BY x DESC, a.word, b.word) AS INTEGER) AS rank,
       a.word AS word_a, b.word AS word_b, x
FROM matrix m JOIN vocab a ON a.word_id = m.word_i JOIN vocab b ON b.word_id = m.word_j
ORDER BY x DESC, a.word, b.word LIMIT 20
"""

REJECTED_TOKENS_SQL = "WITH" + CORPUS_CTES + r"""
SELECT token,
       CASE WHEN token = '' THEN 'empty' WHEN length(token) = 1 THEN 'short' ELSE 'not_a_z' END AS reason,
       n
FROM counts WHERE n >= 5 AND NOT regexp_full_match(token, '[a-z]{2,}')
"""

CORPUS_PROFILE_SQL = "WITH" + CORPUS_CTES + r"""
SELECT (SELECT count(DISTINCT file_id) FROM clean) AS files,
       (SELECT count(*) FROM clean) AS lines,
       (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(*) FROM counts) AS distinct_tokens,
       (SELECT count(*) FROM vocab) AS vocabulary,
       (SELECT n FROM vocab WHERE word_id = 0) AS top_word_n,
       (SELECT count(*) FROM matrix) AS cells,
       (SELECT coalesce(sum(x), 0) FROM matrix)::BIGINT AS sum_x,
       (SELECT max(x) FROM matrix) AS max_x,
       (SELECT count(*) FROM matrix WHERE x >= 100) AS cells_x_ge_100,
       (SELECT count(*) FROM vocab WHERE word_id NOT IN (SELECT word_i FROM matrix UNION SELECT word_j FROM matrix)) AS words_in_no_cell
"""

CROSS_FILE_PAIRS_SQL = "WITH" + CORPUS_CTES + r"""
SELECT count(*) AS pairs,
       count(*) FILTER (WHERE file_a <> file_b OR line_a <> line_b) AS cross_line,
       count(*) FILTER (WHERE file_a <> file_b) AS cross_file
FROM pairs
"""

GROWTH_SQL = r"""
WITH first AS (
  SELECT CAST(ingested_at AS DATE) AS day,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM (SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY ingested_at, line NULLS FIRST) AS rn
        FROM corpus_lines)
  WHERE rn = 1
),
lt AS (
  SELECT day,
         CASE WHEN line IS NULL THEN []::VARCHAR[]
              WHEN line = '' THEN ['']
              WHEN rtrim(lower(line), ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lower(line), ' '), ' ') END AS toks
  FROM first
),
days AS (SELECT day, count(*) AS d_lines, sum(len(toks)) AS d_tokens FROM lt GROUP BY day),
td AS (SELECT token, day, count(*) AS n FROM (SELECT day, unnest(toks) AS token FROM lt) GROUP BY token, day),
cum AS (SELECT token, day, sum(n) OVER (PARTITION BY token ORDER BY day) AS c FROM td),
fs AS (SELECT token, min(day) AS day FROM td GROUP BY token),
fw AS (SELECT token, min(day) AS day FROM cum WHERE c >= 5 AND regexp_full_match(token, '[a-z]{2,}') GROUP BY token)
SELECT d.day,
       sum(d.d_lines) OVER w AS lines, sum(d.d_tokens) OVER w AS tokens,
       (SELECT count(*) FROM fs WHERE fs.day <= d.day) AS distinct_tokens,
       (SELECT count(*) FROM fw WHERE fw.day <= d.day) AS vocabulary
FROM days d WINDOW w AS (ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LINE_QUALITY_SQL = r"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY ingested_at DESC, line DESC NULLS LAST) AS rn
    FROM corpus_lines)
  WHERE rn = 1
)
SELECT file_id, count(*) AS lines,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND rtrim(line, ' ') = '') AS blank_lines,
       count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines,
       count(*) FILTER (WHERE contains(line, chr(9))) AS tab_lines,
       count(*) FILTER (WHERE NOT (line <> '' AND rtrim(line, ' ') = '') AND (prefix(line, ' ') OR suffix(line, ' ')))
         AS edge_space_lines,
       count(*) FILTER (WHERE contains(line, '  ')) AS double_space_lines,
       count(*) FILTER (WHERE regexp_matches(line, '[^\x00-\x7F]')) AS non_ascii_lines
FROM kept GROUP BY file_id
"""

LATE_LINES_SQL = r"""
WITH per_line AS (
  SELECT file_id, line_no, count(*) AS c, min(ingested_at) AS f FROM corpus_lines GROUP BY file_id, line_no
),
w AS (
  SELECT *, min(f) OVER (PARTITION BY file_id ORDER BY line_no DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later
  FROM per_line
),
times AS (SELECT file_id, min(ingested_at) AS first_at, max(ingested_at) AS last_at FROM corpus_lines GROUP BY file_id)
SELECT w.file_id, count(*) AS lines, (sum(w.c) - count(*))::BIGINT AS copies,
       any_value(t.first_at) AS first_at, any_value(t.last_at) AS last_at,
       count(*) FILTER (WHERE w.f > w.later) AS late_lines
FROM w JOIN times t ON t.file_id = w.file_id GROUP BY w.file_id
"""

FILE_PROFILE_SQL = "WITH" + CORPUS_CTES + r"""
, per_file AS (SELECT file_id, count(*) AS lines, coalesce(sum(length(line)), 0)::BIGINT AS chars FROM clean GROUP BY file_id),
toks AS (
  SELECT file_id, count(*) AS tokens, count(*) FILTER (WHERE token IN (SELECT word FROM vocab)) AS word_tokens
  FROM tokens GROUP BY file_id
)
SELECT p.file_id, f.path, f.collection, p.lines, p.chars,
       coalesce(t.tokens, 0) AS tokens, coalesce(t.word_tokens, 0) AS word_tokens
FROM per_file p LEFT JOIN toks t ON t.file_id = p.file_id LEFT JOIN corpus_files f ON f.file_id = p.file_id
"""

WORD_FREQUENCY_SQL = "WITH" + CORPUS_CTES + r"""
, tc AS (SELECT t.token, f.collection FROM tokens t LEFT JOIN corpus_files f ON f.file_id = t.file_id),
totals AS (SELECT collection, count(*) AS total FROM tc GROUP BY collection),
per AS (SELECT collection, token AS word, count(*) AS n FROM tc WHERE token IN (SELECT word FROM vocab) GROUP BY 1, 2)
SELECT p.collection, p.word, p.n, p.n / t.total AS share
FROM per p JOIN totals t ON p.collection IS NOT DISTINCT FROM t.collection
"""

VOCABULARY_DIFF_SQL = "WITH" + CORPUS_CTES + r"""
, per AS (
  SELECT token AS word, count(*) FILTER (collection = 'magazine') AS n_before,
         count(*) FILTER (collection = 'newspaper') AS n_after
  FROM tokens JOIN corpus_files USING (file_id) GROUP BY token
)
SELECT word, CASE WHEN n_after >= 5 THEN 'enters' ELSE 'leaves' END AS change, n_before, n_after
FROM per WHERE regexp_full_match(word, '[a-z]{2,}') AND (n_before >= 5) <> (n_after >= 5)
"""
