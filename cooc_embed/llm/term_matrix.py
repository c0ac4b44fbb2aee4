"""A sparse document-term matrix over one dictionary for the whole table.

Documents are read in shards of about two megabytes of text, and each shard counts its words
against a sorted list of its own.  To number words globally, the lists are cut at the same
places of the code range; whoever gets one piece of all lists numbers its different words.
So the words of a shard travel once, in arrays, and no task needs the whole dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.llm.wordhash import WordHasher, longs, texts
from cooc_embed.workspace import cut

SHARD_BYTES = 1 << 21
#: Words of all lists together that one piece of the code range holds, about.
PIECE_WORDS = 1 << 20


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The pieces of UTF-8 ``data`` from ``starts`` to ``ends``."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    taken = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def count_shard(hasher: WordHasher, documents: list[np.ndarray]) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts and their codes in rising order, and the matrix of
    their counts as row ends, places in the word list, and counts."""
    space = np.full(1, 32, np.uint8)
    data = np.concatenate([part for text in documents for part in (text, space)])
    codes, starts, ends = hasher.words(data)
    codes, first, place = np.unique(codes, return_index=True, return_inverse=True)
    row = np.searchsorted(np.cumsum([len(text) + 1 for text in documents]), starts, side="right")
    cell, n = np.unique(row * max(len(first), 1) + place, return_counts=True)
    row, place = np.divmod(cell, max(len(first), 1))
    row_end = np.searchsorted(row, np.arange(len(documents)), side="right")
    return strings(data, starts[first], ends[first]), longs(codes), row_end, place, n


def shard_kernel(shard_bytes: int):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, shard = WordHasher(), TaskContext.get().partitionId() << 32
        for batch in batches:
            others = [k for k, name in enumerate(batch.schema.names) if name != "__text"]
            start, found, size = 0, [], 0
            for k, text in enumerate(texts(batch.column("__text"))):
                found.append(text)
                size += len(text)
                if size < shard_bytes and k + 1 < batch.num_rows:
                    continue
                words, codes, ends, place, n = count_shard(hasher, found)
                rows = batch.slice(start, len(found)).select(others).to_struct_array()
                columns = [rows, pa.array(ends, pa.int32()), pa.array(place, pa.int32()), pa.array(n, pa.int32()), words, codes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), *map(one_list, columns)], ["shard", "documents", "row_end", "place", "n", "words", "codes"]
                )
                start, found, size, shard = k + 1, [], 0, shard + 1

    return kernel


def number_words(lists: DataFrame, piece_words: int = PIECE_WORDS) -> DataFrame:
    """``(shard, word_id)`` for word lists ``(shard, codes)`` in rising order of their codes.

    Equal codes get equal ids, others different ones; ids rise with the codes, with gaps.
    How many pieces there are follows the number of words, so each stays as small."""
    pieces = 1 + int(lists.agg(F.coalesce(F.sum(F.size("codes")), F.lit(0))).first()[0]) // piece_words
    bounds = np.array([k * 2**64 // pieces for k in range(1, pieces)], np.uint64)

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, codes in zip(batch.column("shard").to_pylist(), batch.column("codes")):
                codes = codes.values
                cuts = [0, *np.searchsorted(codes.to_numpy().view(np.uint64), bounds), len(codes)]
                filled = np.flatnonzero(np.diff(cuts))
                offsets = pa.array([*(cuts[k] for k in filled), len(codes)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled), pa.array([shard] * len(filled), pa.int64()), pa.ListArray.from_arrays(offsets, codes)], ["piece", "shard", "codes"]
                )

    def numbered(piece: pa.Table) -> pa.Table:
        codes = piece["codes"].combine_chunks()
        _, rank = np.unique(codes.flatten().to_numpy().view(np.uint64), return_inverse=True)
        ids = rank + (piece["piece"][0].as_py() << 32)
        offsets = np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy())]).astype(np.int32)
        return piece.set_column(2, "word_id", pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))

    cut_up = lists.select("shard", "codes").mapInArrow(pieces_of, "piece long, shard long, codes array<long>")
    ids = cut_up.groupBy("piece").applyInArrow(numbered, "piece long, shard long, word_id array<long>")
    in_order = F.sort_array(F.collect_list(F.struct("piece", "word_id")))
    return ids.groupBy("shard").agg(in_order.alias("pieces")).select("shard", F.flatten("pieces.word_id").alias("word_id"))


@dataclass
class TermMatrix:
    """Each row of ``shards`` holds some documents and their part of the matrix in compressed
    rows: document ``k`` has the entries from ``row_end[k - 1]`` to ``row_end[k]`` of
    ``word_id`` and ``n``.  ``dictionary`` is ``(word_id, word)``."""

    dictionary: DataFrame
    shards: DataFrame

    def row_totals(self) -> DataFrame:
        """The other columns of each document, with ``n_words``, the sum of its row, and
        ``n_distinct``, the number of its entries that are not zero."""

        def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    documents, ends, n = (batch.column(name)[k].values for name in ("documents", "row_end", "n"))
                    ends = np.concatenate([[0], ends.to_numpy()])
                    sums = np.concatenate([[0], np.cumsum(n.to_numpy(), dtype=np.int64)])
                    yield pa.RecordBatch.from_arrays(
                        [*documents.flatten(), pa.array(np.diff(sums[ends])), pa.array(np.diff(ends))],
                        [*(field.name for field in documents.type), "n_words", "n_distinct"],
                    )

        kept = self.shards.schema["documents"].dataType.elementType
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
        return self.shards.select("documents", "row_end", "n").mapInArrow(kernel, f"{schema}, n_words long, n_distinct long")


def term_matrix(documents: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES) -> TermMatrix:
    """Count the words of the column ``text``, which the other columns of ``documents`` go with.

    Words are what white space separates, upper and lower case apart.  Null and empty texts
    have an empty row, repeated rows a row each; a very long text makes a shard of its own."""
    rows = documents.withColumnRenamed(text, "__text")
    kept = ", ".join(f"`{name}`: {kind}" for name, kind in rows.dtypes if name != "__text")
    matrix = f"shard long, documents array<struct<{kept}>>, row_end array<int>"
    shards = rows.mapInArrow(shard_kernel(shard_bytes), f"{matrix}, place array<int>, n array<int>, words array<string>, codes array<long>")
    shards = cut(shards, "zstd", large_rows=True)
    ids = cut(number_words(shards), "zstd", large_rows=True)
    dictionary = shards.select("shard", "words").join(ids, "shard").select(F.inline(F.arrays_zip("word_id", "words"))).distinct()

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ids = row.column("ids")[0].values
                word_id = ids.take(row.column("place")[0].values) if ids is not None else pa.array([], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(c) for c in ("shard", "documents", "row_end")), one_list(word_id), row.column("n")],
                    ["shard", "documents", "row_end", "word_id", "n"],
                )

    counted = shards.drop("words", "codes").join(ids.withColumnRenamed("word_id", "ids"), "shard", "left")
    return TermMatrix(dictionary.withColumnRenamed("words", "word"), counted.mapInArrow(numbered, f"{matrix}, word_id array<long>, n array<int>"))
