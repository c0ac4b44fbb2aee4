"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become integers, so the codes do not depend on the order of sums or on the
machine.  The products behind the distances run as floating-point matrix products all the
same: integers are split into limbs so short that every sum of products stays below 2^53,
where float64 is exact, and the results are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Vectors whose distances are worked out at once.
BLOCK = 4096


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as float64 digits to the base ``2**bits``, the lowest first; the last is signed."""
    found = []
    while x.size and max(-int(x.min()), int(x.max())) > 2**bits:
        found.append((x & (2**bits - 1)).astype(float))
        x = x >> bits
    return [*found, x.astype(float)]


def exact_products(a: np.ndarray, b: np.ndarray, bits: int | None = None) -> np.ndarray:
    """Inner products of the integer rows of ``a`` with those of ``b``, without rounding."""
    bits = bits or (53 - a.shape[1].bit_length()) // 2
    right = limbs(b, bits)
    total = np.zeros((len(a), len(b)), np.int64)
    for i, high in enumerate(limbs(a, bits)):
        for k, low in enumerate(right):
            total += (high @ low.T).astype(np.int64) << (bits * (i + k))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of its nearest entries, and the squared distance to it."""
    squares = (rows * rows).sum(axis=1)[:, None] + (entries * entries).sum(axis=1)
    distance = squares - 2 * exact_products(rows, entries)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(rows)), best]


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """Lists of finite numbers as integer rows of ``size``, with zeros behind short ones."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # distances between components up to this bound fit 64 bits
    bound = 2 ** ((61 - size.bit_length()) // 2)
    table = np.zeros((len(column), size), np.int64)
    table[row, place] = np.floor(np.clip(values, -bound / SCALE, bound / SCALE) * SCALE)
    return table


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: (x > -infinite) & (x < infinite))
    return F.coalesce(finite, F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, whole_numbers(part.column("embedding"), size)


@dataclass
class Codebooks:
    """``entries[part, index]`` are the integer components that an index stands for."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each part (columns) of each row."""
        width = self.entries.shape[2]
        found = [nearest(rows[:, k * width : (k + 1) * width], book) for k, book in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def encode(self, vectors: DataFrame) -> DataFrame:
        """``(vec_id, label, code, error)`` of the usable rows of ``vectors``: the indexes as
        two hexadecimal digits each, and the squared distance between vector and entries."""
        books = self

        def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, rows in _blocks(batches, books.entries[:, 0].size):
                index, distance = books.assign(rows)
                codes = [bytes(row).hex() for row in index.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))],
                    ["vec_id", "label", "code", "error"],
                )

        rows = vectors.where(usable("embedding")).select("vec_id", "label", "embedding")
        types = dict(rows.dtypes)
        return rows.mapInArrow(kernel, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``vectors`` ``(vec_id, embedding)``, one for each of ``parts`` equal parts.

    They start as the vectors with the smallest ids.  In each round every entry moves to
    the mean, rounded down, of the parts that are nearest to it; entries without any stay.
    Each task sums its own vectors, so a round shuffles one row per entry and task and
    brings one row per entry to the driver, however many vectors there are.

    Components are ``floor(1024 * x)``.  Vectors that are null or hold a null, NaN or
    infinite component are left out.  Shorter vectors count as if zeros followed, also
    where the length is no multiple of ``parts``.  Components past a bound (131,072 for
    64 dimensions) count as that bound, so that distances fit 64 bits.  Rows without an
    id start no codebook before others do; of rows with one id the smaller vector comes
    first.  Without usable vectors the codebooks are empty."""
    rows = vectors.where(usable("embedding"))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return Codebooks(np.zeros((parts, 0, 1), np.int64))
    width = max(1, -(-longest // parts))
    first = rows.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries)
    start = whole_numbers(pa.array([r.embedding for r in first.collect()], pa.list_(pa.float64())), width * parts)
    books = Codebooks(np.ascontiguousarray(start.reshape(len(start), parts, width).transpose(1, 0, 2)))
    many = len(start)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * many, width), np.int64), np.zeros(parts * many, np.int64)
        for _, block in _blocks(batches, width * parts):
            slot = books.assign(block)[0] + np.arange(parts) * many
            for part in range(parts):
                order = np.argsort(slot[:, part], kind="stable")
                slots, begin, n = np.unique(slot[order, part], return_index=True, return_counts=True)
                total[slots] += np.add.reduceat(block[order, part * width : (part + 1) * width], begin)
                count[slots] += n
        used = np.flatnonzero(count)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * width), pa.array(total[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), lists, pa.array(count[used])], ["slot", "total", "n"])

    for _ in range(rounds):
        partial = rows.select("embedding").mapInArrow(sums, "slot long, total array<long>, n long")
        total = F.array(*(F.sum(F.col("total")[k]) for k in range(width)))
        moved = partial.groupBy("slot").agg(total.alias("total"), F.sum("n").alias("n")).collect()
        new = books.entries.reshape(parts * many, width).copy()
        for slot, sums_of_slot, n in moved:
            new[slot] = np.array(sums_of_slot, np.int64) // n
        books = Codebooks(new.reshape(parts, many, width))
    return books
