"""Word-pair occurrences over the global token stream and the co-occurrence matrix.

Window rule: every position p with p + (window - 1) at most the last position
starts a window; the token at p pairs with each token at p+1 ... p+window-1.
Windows cross line and file boundaries, and rejected tokens still take up
positions.  A pair counts when both tokens are vocabulary words and they are
different words; each unordered pair is one cell (larger id first), and every
occurrence adds 1 whatever its distance.

Plan: vocabulary tokens are mapped to ids, then cut into blocks of consecutive
positions.  The first window-1 positions of each block are copied into the
previous block, so every block holds every partner of every anchor it owns.
Blocks have a bounded size whatever the data.  Where only counts are wanted, each
task counts the pairs of some hundred thousand tokens at a time, and only those
partial counts are shuffled; there is never a row for a single pair.  For a whole
matrix they travel as arrays: cells are dealt to parts by their words, one row holds
what a task counted for a part, and the rows of a part are added up together.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooc_embed.operators.joins import broadcast_if_small

# The kernel travels to the Python workers by value; executors need numpy and pyarrow only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens of which a task counts the pairs at once, and rows of a batch of counts.
COUNT_TOKENS, COUNT_ROWS = 1 << 19, 1 << 17
#: Pairs of tokens for each part of a matrix at most, parts at most, and entries added up at once.
PART_PAIRS, MOST_PARTS, MERGE_ENTRIES = 1 << 23, 1 << 16, 1 << 21
PACKED = "part int, word_i array<long>, word_j array<long>, x array<long>"
MIN_BLOCK = 1024
MAX_BLOCK = 1 << 22


def choose_block(total_tokens: int, parallelism: int, window: int) -> int:
    """Block length in positions: a few blocks per core, bounded above and below."""
    target = math.ceil(max(total_tokens, 1) / max(4 * parallelism, 1))
    return max(MIN_BLOCK, window, min(MAX_BLOCK, target))


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of two different words (word_id, partner_id)."""
    return pairs.where(F.col("partner_id") != F.col("word_id"))


def canonical_pairs(pairs: DataFrame, *keep: str) -> DataFrame:
    """Each pair as (word_i, word_j) with the larger id first."""
    return pairs.select(
        F.greatest("word_id", "partner_id").alias("word_i"), F.least("word_id", "partner_id").alias("word_j"), *keep
    )


def vocabulary_ids(tokens: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """Keep vocabulary tokens and replace them by their ids: (pos, word_id, *rest).

    One inner join does both the known-word check and the encoding, once per
    token rather than once per pair.
    """
    side = broadcast_if_small(vocab.select(F.col("word").alias("token"), "word_id"), vocab_size, 64)
    return tokens.join(side, "token").drop("token")


def pair_occurrences(
    ids: DataFrame,
    last_pos: int | None,
    window: int = 15,
    block: int | None = None,
    carry: list[str] | None = None,
    within: list[str] | None = None,
) -> DataFrame:
    """One row per counted pair occurrence.

    ``ids`` has pos and word_id (vocabulary tokens only).  Returns anchor_pos,
    partner_pos, word_i (larger id), word_j, plus ``carry`` columns of the anchor
    and, prefixed with ``partner_``, of the partner.  Without ``last_pos`` windows
    need not be full; it then takes a ``block``.  Columns ``within``, which are among
    the carried ones, keep apart position ranges of their own.
    """
    carry = carry or []
    reach = window - 1
    if block is None:
        block = choose_block(last_pos + 1, ids.sparkSession.sparkContext.defaultParallelism, window)
    own_block = F.expr(f"pos div {int(block)}")
    blocks = F.when(
        (F.col("pos") % block < reach) & (own_block > 0), F.array(own_block, own_block - 1)
    ).otherwise(F.array(own_block))
    spread = ids.select("pos", "word_id", *carry, own_block.alias("_own"), F.explode(blocks).alias("_blk"))
    w = Window.partitionBy(*(within or []), "_blk").orderBy("pos")
    leads = []
    for k in range(1, reach + 1):
        leads.append(
            F.struct(
                F.lead("pos", k).over(w).alias("partner_pos"),
                F.lead("word_id", k).over(w).alias("partner_id"),
                *[F.lead(c, k).over(w).alias(f"partner_{c}") for c in carry],
            )
        )
    framed = spread.select("pos", "word_id", "_own", "_blk", *carry, F.array(*leads).alias("_next"))
    anchors = framed.where(F.col("_own") == F.col("_blk"))
    if last_pos is not None:
        anchors = anchors.where(F.col("pos") + reach <= last_pos)
    pairs = anchors.select("pos", "word_id", *carry, F.inline("_next")).where(
        F.col("partner_pos").isNotNull() & (F.col("partner_pos") - F.col("pos") <= reach)
    )
    return canonical_pairs(
        drop_self_pairs(pairs).withColumnRenamed("pos", "anchor_pos"),
        "anchor_pos", "partner_pos", *carry, *[f"partner_{c}" for c in carry],
    )


def as_rows(corpus: int, word_i: np.ndarray, word_j: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts as rows (corpus, word_i, word_j, x)."""
    for k in range(0, len(x), COUNT_ROWS):
        part = slice(k, k + COUNT_ROWS)
        of = np.full(len(x[part]), corpus)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (of, word_i[part], word_j[part], x[part])], ["corpus", "word_i", "word_j", "x"])


def in_parts(parts: int):
    """Counts as rows of ``PACKED``, one for each part that has any."""

    def emit(_, word_i: np.ndarray, word_j: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        mixed = (word_i.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ word_j.astype(np.uint64)
        mixed = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)
        part = (mixed % np.uint64(parts)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
        some = np.flatnonzero(np.diff(starts))
        ends = pa.array(np.append(starts[some], len(x)), pa.int32())
        arrays = [pa.ListArray.from_arrays(ends, pa.array(v[order].astype(np.int64))) for v in (word_i, word_j, x)]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *arrays], ["part", "word_i", "word_j", "x"])

    return emit


def count_kernel(reach: int, most: int = COUNT_TOKENS, emit=as_rows):
    """Tokens in order of corpus, block and position -> counts of the pairs in reach."""

    def cells(block, anchor, pos, word, new):
        """Pairs of which the second token is at ``new`` or later."""
        ids, at = np.unique(word, return_inverse=True)
        found = [np.empty(0, np.int64)]
        for k in range(1, min(reach, len(pos) - 1) + 1):
            first = max(new - k, 0)
            a, b = slice(first, len(pos) - k), slice(first + k, None)
            counts = anchor[a] & (block[a] == block[b]) & (pos[b] - pos[a] <= reach) & (at[a] != at[b])
            one, two = at[a][counts], at[b][counts]
            found.append(np.maximum(one, two) * len(ids) + np.minimum(one, two))
        pairs, x = np.unique(np.concatenate(found), return_counts=True)
        return ids[pairs // len(ids)], ids[pairs % len(ids)], x

    def counted(columns, new):
        corpus, *rest = columns
        edges = [0, *(np.flatnonzero(np.diff(corpus)) + 1), len(corpus)]
        for start, end in zip(edges, edges[1:]):
            if end > new:
                yield from emit(corpus[start], *cells(*(column[start:end] for column in rest), max(new - start, 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, known = [], 0, 0
        for batch in batches:
            if batch.num_rows:
                held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
                size += batch.num_rows
            if size >= most:
                columns = [np.concatenate(parts) for parts in zip(*held)]
                yield from counted(columns, known)
                held, size = [[column[-reach:] for column in columns]], 0
                known = len(held[0][0])
        if size:
            yield from counted([np.concatenate(parts) for parts in zip(*held)], known)

    return run


def crossing_kernel(reach: int, most: int = COUNT_TOKENS):
    """Tokens with numbers of their line and file, in order of block and position -> how many
    pairs in reach there are, and how many of them lie in two lines or two files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, held, size, known = np.zeros(3, np.int64), [], 0, 0

        def add(columns):
            _, block, anchor, pos, word, file, line = columns
            for k in range(1, min(reach, len(pos) - 1) + 1):
                first = max(known - k, 0)
                a, b = slice(first, len(pos) - k), slice(first + k, None)
                counts = anchor[a] & (block[a] == block[b]) & (pos[b] - pos[a] <= reach) & (word[a] != word[b])
                files = counts & (file[a] != file[b])
                totals[:] += [counts.sum(), (files | counts & (line[a] != line[b])).sum(), files.sum()]

        for batch in batches:
            if batch.num_rows:
                held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
                size += batch.num_rows
            if size >= most:
                columns = [np.concatenate(parts) for parts in zip(*held)]
                add(columns)
                held, size = [[column[-reach:] for column in columns]], 0
                known = len(held[0][0])
        if size:
            add([np.concatenate(parts) for parts in zip(*held)])
        yield pa.RecordBatch.from_arrays([pa.array([n]) for n in totals.tolist()], ["pairs", "cross_line", "cross_file"])

    return run


def count_crossings(ids: DataFrame, last_pos: int, window: int = 15, most: int = COUNT_TOKENS) -> DataFrame:
    """One row (pairs, cross_line, cross_file) for tokens ``ids`` (pos, word_id, file_id, line_no)."""
    cores = ids.sparkSession.sparkContext.defaultParallelism
    ids = ids.select("pos", "word_id", "file_id", "line_no")
    block = choose_block((last_pos + 1) // 8, cores, window)
    rows = block_rows(ids, window, block, F.col("pos") + (window - 1) <= last_pos, tasks=max(3 * cores, -(-last_pos // MAX_BLOCK)))
    sums = rows.mapInArrow(crossing_kernel(window - 1, most), "pairs long, cross_line long, cross_file long")
    return sums.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums.columns))


def block_rows(ids: DataFrame, window: int, block: int, is_full: Column, corpus: Column | None = None, tasks: int | None = None) -> DataFrame:
    """(corpus, block, anchor, pos, word_id, *rest of ids), each block with the tokens that its last ones
    reach, in order of corpus, block and position."""
    rest = [c for c in ids.columns if c not in ("pos", "word_id")] if corpus is None else []
    own = F.expr(f"pos div {int(block)}")
    blocks = F.when((F.col("pos") % block < window - 1) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    corpus = F.lit(0) if corpus is None else corpus
    spread = ids.select(corpus.cast("long").alias("corpus"), F.explode(blocks).alias("block"), own.alias("own"), is_full.alias("full"), "pos", "word_id", *rest)
    rows = spread.select("corpus", "block", (F.col("full") & (F.col("own") == F.col("block"))).alias("anchor"), "pos", "word_id", *rest)
    dealt = rows.repartition(tasks, "corpus", "block") if tasks else rows.repartition("corpus", "block")
    return dealt.sortWithinPartitions("corpus", "block", "pos")


def partial_cells(
    ids: DataFrame, window: int, block: int, is_full: Column, corpus: Column | None = None, most: int = COUNT_TOKENS
) -> DataFrame:
    """(corpus, word_i, word_j, x): counts of pairs, several rows for one cell.

    ``ids`` has pos and word_id (vocabulary tokens only); ``is_full`` says whether the window
    at a position counts.  Numbers ``corpus`` keep apart position ranges of their own."""
    rows = block_rows(ids.select("pos", "word_id") if corpus is None else ids, window, block, is_full, corpus)
    return rows.mapInArrow(count_kernel(window - 1, most), "corpus long, word_i long, word_j long, x long")


def _added_up(held: list[list[np.ndarray]]) -> list[np.ndarray]:
    """One entry for each cell: word_i, word_j and the sum of x."""
    word_i, word_j, x = (np.concatenate(arrays) for arrays in zip(*held))
    if not len(x):
        return [word_i, word_j, x]
    low, span = int(word_j.min()), int(word_j.max()) - int(word_j.min()) + 1
    first = int(word_i.min())
    if (int(word_i.max()) - first + 1) * span < 1 << 63:
        key = (word_i - first) * span + (word_j - low)
    else:  # ids far apart: their places among the ids take less room
        ids = np.unique(np.concatenate([word_i, word_j]))
        key = np.searchsorted(ids, word_i) * len(ids) + np.searchsorted(ids, word_j)
    order = np.argsort(key)
    key = key[order]
    starts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])
    return [word_i[order[starts]], word_j[order[starts]], np.add.reduceat(x[order], starts)]


def merge_kernel(most: int = MERGE_ENTRIES):
    """Rows of ``PACKED`` in order of their part -> cells.  Holds little more than the cells of one part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, size, limit = None, [], 0, most

        def finished():
            word_i, word_j, x = _added_up(held)
            for k in range(0, len(x), COUNT_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(v[k : k + COUNT_ROWS]) for v in (word_i, word_j, x)], ["word_i", "word_j", "x"])

        for batch in batches:
            for k, part in enumerate(batch.column("part").to_pylist()):
                if part != at and held:
                    yield from finished()
                    held, size, limit = [], 0, most
                at = part
                # copies, as a view would keep the whole batch
                held.append([batch.column(name)[k].values.to_numpy().copy() for name in ("word_i", "word_j", "x")])
                size += len(held[-1][0])
                if size > limit:
                    held = [_added_up(held)]
                    size = len(held[0][0])
                    limit = max(most, 2 * size)
        if held:
            yield from finished()

    return run


def choose_parts(pairs: int, parallelism: int) -> int:
    """Parts of a matrix that so many pairs of tokens make."""
    return min(max(-(-pairs // PART_PAIRS), parallelism), MOST_PARTS)


def pack_cells(cells: DataFrame, parts: int) -> DataFrame:
    """Cells (word_i, word_j, x) as rows of ``PACKED``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([column.to_numpy() for column in batch.columns])
            size += batch.num_rows
            if size >= MERGE_ENTRIES:
                yield from emit(0, *(np.concatenate(arrays) for arrays in zip(*held)))
                held, size = [], 0
        if size:
            yield from emit(0, *(np.concatenate(arrays) for arrays in zip(*held)))

    emit = in_parts(parts)
    return cells.select("word_i", "word_j", "x").mapInArrow(run, PACKED)


def count_cells(
    ids: DataFrame, last_pos: int, window: int = 15, block: int | None = None, saved: DataFrame | None = None, saved_size: int = 0
) -> DataFrame:
    """(word_i, word_j, x): the co-occurrence matrix of the tokens ``ids`` (pos, word_id).

    The counts are added to those of a ``saved`` matrix of ``saved_size`` cells, if there is one."""
    cores = ids.sparkSession.sparkContext.defaultParallelism
    if block is None:
        # several blocks for each task, so that the tasks are alike
        block = choose_block((last_pos + 1) // 8, cores, window)
    parts = choose_parts((last_pos + 1) * (window - 1) + saved_size, cores)
    tasks = max(3 * cores, -(-last_pos // MAX_BLOCK))
    rows = block_rows(ids.select("pos", "word_id"), window, block, F.col("pos") + (window - 1) <= last_pos, tasks=tasks)
    packed = rows.mapInArrow(count_kernel(window - 1, emit=in_parts(parts)), PACKED)
    if saved is not None:
        packed = packed.unionByName(pack_cells(saved, parts))
    return add_up(packed, parts)


def add_up(packed: DataFrame, parts: int) -> DataFrame:
    """Rows of ``PACKED`` with so many parts -> one row (word_i, word_j, x) for each cell.

    Each task gets one part, so what it holds does not grow with the matrix."""
    return packed.repartitionById(parts, "part").sortWithinPartitions("part").mapInArrow(merge_kernel(), "word_i long, word_j long, x long")
