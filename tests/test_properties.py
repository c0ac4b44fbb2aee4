"""Properties checked on generated inputs: tokenising rules and distributed ordering."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cooc_embed.functions.text import token_array
from cooc_embed.operators.cooccurrence import count_cells, count_crossings, merge_kernel, partial_cells
from cooc_embed.operators.ordering import dense_index, grouped_running, place_within, running_offsets
from cooc_embed.workspace import cut


def python_tokens(line):
    """The splitting rule stated plainly: lower-case, split at U+0020, drop trailing empties."""
    if line is None:
        return []
    if line == "":
        return [""]
    parts = line.lower().split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab CÉ,\t .z")), max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=20))
def test_tokens_follow_the_split_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, line string")
    got = {r.i: list(r.t) for r in df.select("i", token_array("line").alias("t")).collect()}
    assert all(got[i] == python_tokens(v) for i, v in enumerate(values))
    upper = {r.i: list(r.t) for r in df.select("i", token_array(F.upper("line")).alias("t")).collect()}
    assert all(upper[i] == got[i] for i, v in enumerate(values) if v is None or v.upper().lower() == v.lower())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=0, max_size=60),
       st.integers(1, 7))
def test_running_sums_match_sequential(spark, weights, parts):
    rows = [(k, w) for k, (_, w) in enumerate(weights)]
    df = spark.createDataFrame(rows, "k long, w long")
    out, total = running_offsets(df, ["k"], "w", "before", parts)
    got = {r.k: r.before for r in out.collect()}
    expected = dict(zip([k for k, _ in rows], itertools.accumulate([0] + [w for _, w in rows][:-1]))) if rows else {}
    assert got == expected and total == sum(w for _, w in rows)
    idx, n = dense_index(df, [F.desc("w"), "k"], "i", parts)
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert {r.k: r.i for r in idx.collect()} == {k: i for i, (k, _) in enumerate(order)} and n == len(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50)), min_size=1, max_size=40), st.integers(1, 5))
def test_grouped_running_minimum(spark, values, parts):
    rows = [(g, k, v) for k, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "g long, k long, v long")
    got = {r.k: r.m for r in grouped_running(df, ["g"], [F.desc("k")], "v", "min", "m", parts).collect()}
    for g, k, v in rows:
        later = [v2 for g2, k2, v2 in rows if g2 == g and k2 > k]
        assert got[k] == (min(later) if later else None)


def test_large_rows_are_stored_in_small_groups(spark):
    rows = spark.range(0, 60, 1, 1).select("id", F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda k: F.xxhash64("id", k)).alias("codes"))
    stored = cut(rows, "zstd", large_rows=True)
    (path,) = stored.inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).num_row_groups > 2
    assert stored.where(F.size("codes") == 100_000).count() == 60


def test_partial_counts_equal_pair_rows(spark):
    """Made-up token positions with gaps, in two corpora, counted a few tokens at a time."""
    draw = random.Random(5)
    tokens = [(c, p, draw.randrange(6) * 10**10) for c in (0, 1) for p in range(300) if draw.random() < 0.7]
    want = Counter()
    for c, p, word in tokens:
        for other_c, q, other in tokens:
            if c == other_c and p < q <= p + 4 and p + 4 <= 299 and word != other:
                want[c, max(word, other), min(word, other)] += 1
    ids = spark.createDataFrame(tokens, "c long, pos long, word_id long")
    parts = partial_cells(ids, 5, 16, F.col("pos") + 4 <= 299, F.col("c"), most=20)
    got = parts.groupBy("corpus", "word_i", "word_j").agg(F.sum("x")).collect()
    assert {tuple(r)[:3]: r[3] for r in got} == want


def test_counts_are_added_to_a_saved_matrix(spark):
    """Made-up tokens with ids far apart; two saved cells occur in them, one does not."""
    draw = random.Random(6)
    tokens = [(p, draw.choice((0, 7, 2**61))) for p in range(2500) if draw.random() < 0.8]
    word, want = dict(tokens), Counter({(7, 0): 5, (2**61, 7): 1, (9, 8): 2})
    saved = spark.createDataFrame([(*pair, x) for pair, x in want.items()], "word_i long, word_j long, x long")
    for p, one in tokens:
        for two in (word.get(q) for q in range(p + 1, p + 5) if p + 4 <= 2499):
            if two is not None and one != two:
                want[max(one, two), min(one, two)] += 1
    ids = spark.createDataFrame(tokens, "pos long, word_id long")
    cells = count_cells(ids, 2499, 5, saved=saved, saved_size=3)
    assert sorted(tuple(r) for r in cells.collect()) == sorted((*pair, x) for pair, x in want.items())


def test_pairs_across_lines_and_files_need_no_row_each(spark):
    """Made-up tokens, four to a line and ten lines to a file, counted a few at a time."""
    draw = random.Random(7)
    tokens = [(p, draw.randrange(5), p // 40, p // 4 % 10) for p in range(2500) if draw.random() < 0.8]
    at, want = {t[0]: t[1:] for t in tokens}, [0, 0, 0]
    for p, word, *line in tokens:
        for other, *other_line in (at[q] for q in range(p + 1, p + 5) if p + 4 <= 2499 and q in at):
            if word != other:
                want = [n + more for n, more in zip(want, (1, line != other_line, line[0] != other_line[0]))]
    ids = spark.createDataFrame(tokens, "pos long, word_id long, file_id long, line_no long")
    assert list(count_crossings(ids, 2499, 5, most=20).first()) == want


def test_counts_of_a_part_are_added_up_in_steps():
    row = lambda part, i, x: pa.RecordBatch.from_pylist([{"part": part, "word_i": i, "word_j": [0] * len(i), "x": x}])
    rows = [row(0, [3, 1], [1, 1]), row(0, [3, 2], [4, 1]), row(0, [1], [7]), row(2, [3], [9])]
    got = [tuple(r.values()) for batch in merge_kernel(most=2)(iter(rows)) for r in batch.to_pylist()]
    assert got == [(1, 0, 8), (2, 0, 1), (3, 0, 5), (3, 0, 9)]


def test_places_within_groups_sort_the_rows_once(spark):
    rows = spark.createDataFrame([(g, v) for g in (1, 2) for v in (5, 3, 9)], "g long, v long")
    placed = place_within(rows, "g", ["v"])
    assert sorted(tuple(r) for r in placed.select("g", "v", "place").collect()) == [(g, v, k) for g in (1, 2) for k, v in enumerate((3, 5, 9))]
    plan = placed._jdf.queryExecution().sparkPlan().toString()
    assert len([line for line in plan.splitlines() if "Window [" in line and "[v#" in line]) == 1
