"""Removal of passages that occurred before, by seed and extend.

A word goes if it lies in ``length`` consecutive words whose sequence also starts
earlier in the table: in a document with a smaller id, or earlier in the same one.

Every run of ``length`` words holds one anchor, the least code among its sequences of
``anchor`` words, so equal runs have equal anchors.  Anchors are counted over all
documents; those seen twice are the seeds.  From each seed the match is extended to
both sides over all runs that hold it, and overlapping runs merge into maximal repeats.

Only the first place of each run's words is looked for, which is a plain minimum: large
groups never meet in one task, and copies send nothing on.  A document gets back the
runs that are first in it; all its other runs around seeds are repeats.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.llm.tables import code_filter, join_small, passes, text_code
from cooc_embed.llm.wordhash import WordHasher, longs, sequence_codes, texts
from cooc_embed.workspace import cut

LENGTH = 20
ANCHOR = 8
FILTER_BITS = 27


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    least = values[:n].copy()
    for k in range(1, width):
        np.minimum(least, values[k : k + n], out=least)
    return least


def anchor_kernel(length: int, anchor: int):
    """Texts -> the code of every anchor, once for each place."""
    width = length - anchor + 1

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for text in texts(batch.column("text")):
                codes = sequence_codes(hasher.words(text)[0], anchor)
                if len(codes) < width:
                    continue
                least = _least(codes, width)
                # a sequence is an anchor if it is the least of any run that holds it
                edge = np.zeros(width - 1, np.uint64)
                held = ~_least(~np.concatenate([edge, least, edge]), width)
                yield pa.RecordBatch.from_arrays([longs(codes[codes == held])], ["code"])

    return kernel


def seeded(words: np.ndarray, length: int, anchor: int, seeds: np.ndarray) -> np.ndarray:
    """The word numbers, from 0, at which a run of ``length`` words around a seed starts."""
    if len(words) < length:
        return np.empty(0, np.int64)
    return np.flatnonzero(passes(seeds, _least(sequence_codes(words, anchor), length - anchor + 1)))


def run_kernel(length: int, anchor: int, seeds):
    """Texts -> code and place of every run of words around a seed."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), texts(batch.column("text"))):
                words = hasher.words(text)[0]
                start = seeded(words, length, anchor, seeds.value)
                if len(start):
                    place = start + ((zlib.crc32(text) & 0x7FFFFFFF) << 32)
                    yield pa.RecordBatch.from_arrays(
                        [longs(sequence_codes(words, length)[start]), pa.array([doc_id.as_py()] * len(start), pa.int64()), pa.array(place)],
                        ["code", "doc_id", "place"],
                    )

    return kernel


def range_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of numbers -> their ranges, as first and one past the last of each in turn."""
    for batch in batches:
        ranges = []
        for starts in batch.column("starts"):
            starts = np.sort(starts.values.to_numpy())
            gaps = np.flatnonzero(np.diff(starts) != 1)
            ranges.append(np.column_stack([starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + 1]).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_code"), pa.array(ranges, pa.list_(pa.int32()))], ["doc_id", "text_code", "firsts"]
        )


def first_runs(documents: DataFrame, seeds, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, text_code, firsts)``: the ranges of word numbers at which runs around
    ``seeds`` start that do not start earlier.  Documents without any are absent."""
    runs = documents.select("doc_id", "text").mapInArrow(run_kernel(length, anchor, seeds), "code long, doc_id long, place long")
    return (
        runs.groupBy("code").agg(F.min(F.struct("doc_id", "place")).alias("first")).select("first.*")
        .groupBy("doc_id", F.expr("shiftright(place, 32)").alias("text_code"))
        .agg(F.collect_set(F.expr("cast(place & 4294967295 AS int)")).alias("starts"))
        .mapInArrow(range_kernel, "doc_id long, text_code long, firsts array<int>")
    )


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the numbers below ``n`` lie in a range."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0


def keep_kernel(length: int, anchor: int, seeds, digest: bool):
    """Texts and their first runs -> the words that no repeated run covers."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            total, gone, kept = [], [], []
            for text, firsts in zip(texts(batch.column("text")), batch.column("firsts")):
                words = text.tobytes().split()
                n = len(words)
                starts = seeded(hasher.words(text)[0], length, anchor, seeds.value) if n >= length else ()
                if len(starts) and firsts.is_valid:
                    ranges = firsts.values.to_numpy()
                    starts = starts[~_covered(n, ranges[::2], ranges[1::2])[starts]]
                if len(starts):
                    removed = _covered(n, starts, starts + length)
                    words = [w for w, out in zip(words, removed.tolist()) if not out]
                total.append(n)
                gone.append(n - len(words))
                joined = b" ".join(words)
                kept.append(hashlib.sha256(joined).hexdigest() if digest else joined.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return kernel


def remove_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, digest: bool = False, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``, one row per row of ``documents``.

    ``kept`` holds the words that stay, joined by single spaces, or their SHA-256 if
    ``digest``.  Words are what white space (space, tab to carriage return) separates.
    A null or empty text has no words.  Rows that repeat an id with the same text count
    as one document and get equal results; different texts under one id are told apart
    and ordered by their CRC-32.  A null id sorts first."""
    rows = documents.select("doc_id", "text", text_code().bitwiseAND(0x7FFFFFFF).alias("text_code"))
    anchors = rows.select("text").mapInArrow(anchor_kernel(length, anchor), "code long")
    repeated = anchors.groupBy("code").count().where("count > 1").select("code")
    seeds = documents.sparkSession.sparkContext.broadcast(code_filter(repeated, filter_bits))
    firsts = cut(first_runs(documents, seeds, length, anchor))
    size = firsts.agg(F.avg(F.size("firsts"))).first()[0] or 0
    rows = join_small(rows, firsts, ["doc_id", "text_code"], "left", 64 + int(4 * size))
    return rows.select("doc_id", "text", "firsts").mapInArrow(
        keep_kernel(length, anchor, seeds, digest), "doc_id long, n_words long, n_removed long, kept string"
    )
