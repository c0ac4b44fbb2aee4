"""Counting: clean lines, token stream, vocabulary and co-occurrence matrix."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cooc_embed import schemas
from cooc_embed.plans.corpus import CorpusCount

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def lines_frame(spark, rows):
    """rows: (file_id, line_no, line[, ingested_at])."""
    full = [(f, n, s, r[3] if len(r) > 3 else T0) for r in rows for (f, n, s) in [r[:3]]]
    return spark.createDataFrame(full, schemas.CORPUS_LINES)


def small_corpus(spark):
    # The three documents of the hand-sized counting fixture, one row per line.
    return lines_frame(
        spark,
        [
            (0, 1, "The cat sat"),
            (0, 2, "the cat, a dog "),
            (1, 1, "dog  the the cat a"),
            (2, 1, "sat dog cat"),
        ],
    )


def test_tokens_keep_positions_empty_tokens_and_punctuation(spark):
    job = CorpusCount(small_corpus(spark), min_count=2, window=3)
    tokens = [r.token for r in job.tokens().orderBy("pos").collect()]
    assert tokens == ["the", "cat", "sat", "the", "cat,", "a", "dog", "dog", "", "the", "the", "cat", "a", "sat", "dog", "cat"]
    assert [r.pos for r in job.tokens().orderBy("pos").collect()] == list(range(16))


def test_vocabulary_and_matrix_of_small_corpus(spark):
    job = CorpusCount(small_corpus(spark), min_count=2, window=3)
    vocab = {(r.word, r.word_id, r.n) for r in job.vocab.collect()}
    assert vocab == {("the", 0, 4), ("cat", 1, 3), ("dog", 2, 3), ("sat", 3, 2)}
    cells = {(r.word_i, r.word_j, r.x) for r in job.matrix.collect()}
    # (2, 1) is absent: positions 14 and 15 are adjacent but 14 starts no full window.
    assert cells == {(1, 0, 4), (2, 0, 1), (3, 0, 2), (3, 1, 3), (3, 2, 1)}


def test_matrix_does_not_depend_on_block_size(spark, data_root):
    raw = spark.read.schema(schemas.CORPUS_LINES).parquet(f"{data_root}/sf0.001/corpus_lines.parquet")
    base = CorpusCount(raw).matrix
    small = CorpusCount(raw, block=20).matrix
    assert base.exceptAll(small).count() == 0 and small.exceptAll(base).count() == 0
    assert base.where(F.col("word_i") <= F.col("word_j")).count() == 0


def test_line_rules(spark):
    later = T0 + dt.timedelta(days=1)
    # Made-up lines covering copies, CRLF ends, blank, empty and null lines.
    raw = lines_frame(
        spark,
        [
            (1, 1, "old copy", T0),
            (1, 1, "New Copy\r", later),
            (1, 2, "", T0),
            (1, 3, "    ", T0),
            (1, 4, None, T0),
            (1, 5, " lead\ttab  naïve  ", T0),
            (1, 6, "b", T0),
            (1, 6, "a", T0),
        ],
    )
    job = CorpusCount(raw, min_count=1, window=3)
    lines = {(r.line_no, r.line) for r in job.lines.collect()}
    assert lines == {(1, "New Copy"), (2, ""), (3, "    "), (4, None), (5, " lead\ttab  naïve  "), (6, "b")}
    tokens = [r.token for r in job.tokens().orderBy("pos").collect()]
    assert tokens == ["new", "copy", "", "", "lead\ttab", "", "naïve", "b"]


def test_empty_and_tiny_corpus_have_no_cells(spark):
    tiny = lines_frame(spark, [(1, 1, "aa bb aa bb")] * 1)
    assert CorpusCount(tiny, min_count=1).matrix.count() == 0
    empty = spark.createDataFrame([], schemas.CORPUS_LINES)
    job = CorpusCount(empty)
    assert job.matrix.count() == 0 and job.total_tokens == 0


def test_text_files_become_numbered_lines(spark, tmp_path):
    from cooc_embed.sources.corpus import read_text_files

    (tmp_path / "a.txt").write_text("".join(f"line {i} of a\n" for i in range(1, 40)))
    (tmp_path / "b.txt").write_text("first b\r\nsecond b\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        rows = read_text_files(spark, str(tmp_path / "*.txt")).orderBy("file_id", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 41
    assert all(r.line == f"line {r.line_no} of a" for r in rows if r.file_id == 1)
    assert [r.line for r in rows if r.file_id == 2] == ["first b", "second b"]


def random_lines(spark, seed, n_lines):
    """Lines of short words, of which a few are frequent."""
    rng = random.Random(seed)
    words = ["aa", "bb", "cc", "dd", "ee", "ff", "gg", "hh", "x1", ""]
    pick = lambda: words[min(int(rng.expovariate(0.5)), len(words) - 1)]
    return lines_frame(spark, [(k % 5, k, " ".join(pick() for _ in range(rng.randrange(12)))) for k in range(n_lines)])


def test_largest_cells_equal_those_of_the_whole_matrix(spark):
    job = CorpusCount(random_lines(spark, 1, 60), min_count=2, window=4)
    cells = [tuple(r) for r in job.matrix.collect()]
    for k in (1, 5, 1000):
        least = sorted((x for *_, x in cells), reverse=True)[: k][-1] if k <= len(cells) else 1
        for words in (1, 3, 100):
            got = sorted(tuple(r) for r in job.largest_cells(k, words).collect())
            assert got == sorted(c for c in cells if c[2] >= least)


def test_each_task_adds_up_one_part_of_the_matrix(spark):
    from pyspark.sql import functions as F

    from cooc_embed.operators.cooccurrence import add_up, pack_cells

    parts = 16
    cells = spark.range(4000).select((F.col("id") % 500 + 500).alias("word_i"), (F.col("id") % 500).alias("word_j"), F.lit(1).cast("long").alias("x"))
    found = add_up(pack_cells(cells, parts), parts).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 500 and all(row.x == 8 for row in found)
    assert len({row.task for row in found}) == parts
