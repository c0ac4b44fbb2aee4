"""Documents that hold benchmark items, also with their passages in another order.

Greedy string tiling: the longest common run of words of an item and a document is
marked in both, then the longest of what is left, until no run of ``tile`` words
remains.  A document is contaminated if the tiles cover ``coverage`` of the item.

Common runs lie where sequences of ``tile`` words of the benchmark occur in a document,
so documents are first cut down to those places, and only documents and items that
share a sequence meet.  Words are runs of letters and digits, whatever their case.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.llm.tables import code_filter, join_small, passes, text_code
from cooc_embed.llm.wordhash import NOT_LETTERS, WordHasher, longs, nested, sequence_codes, texts
from cooc_embed.workspace import cut

TILE = 5
COVERAGE = 0.8
FILTER_BITS = 24


def lower(text: np.ndarray) -> np.ndarray:
    """Lower case in every alphabet; plain ASCII needs no decoding."""
    if len(text) and text.max() < 128:
        return text
    return np.frombuffer(text.tobytes().decode().lower().encode(), np.uint8)


def item_kernel(tile: int):
    """Items -> their word codes, the codes of their sequences and how often each occurs."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_LETTERS, fold=True)
        for batch in batches:
            words = [hasher.words(lower(text))[0] for text in texts(batch.column("text"))]
            seeds = [np.unique(sequence_codes(w, tile), return_counts=True) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), nested(words), nested([s for s, _ in seeds]), nested([n.astype(np.uint64) for _, n in seeds])],
                ["item_id", "item", "seeds", "times"],
            )

    return kernel


def place_kernel(tile: int, benchmark):
    """Texts -> the words around benchmark sequences, places kept apart by a 0."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found = WordHasher(NOT_LETTERS, fold=True), benchmark.value
        for batch in batches:
            rows, words_at, seeds_at = [], [], []
            for k, text in enumerate(texts(batch.column("text"))):
                words = hasher.words(lower(text))[0]
                codes = sequence_codes(words, tile)
                hit = np.flatnonzero(passes(found, codes))
                if not len(hit):
                    continue
                near = np.zeros(len(words) + 1, bool)
                for j in range(tile):
                    near[hit + j] = True
                ends = np.flatnonzero(near[:-1] & ~near[1:]) + 1
                words = np.insert(words, ends, 0)
                rows.append(k)
                words_at.append(words[np.insert(near[:-1], ends, True)])
                seeds_at.append(np.unique(codes[hit]))
            if rows:
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [kept.column("doc_id"), kept.column("text_code"), nested(words_at), nested(seeds_at)],
                    ["doc_id", "text_code", "places", "seeds"],
                )

    return kernel


def unmarked(words: np.ndarray, tile: int) -> list[tuple[int, int]]:
    """Place and code of the runs of ``tile`` words without a 0."""
    marked = np.concatenate([[0], np.cumsum(words == 0)])
    free = np.flatnonzero(marked[tile:] == marked[:-tile])
    return list(zip(free.tolist(), sequence_codes(words, tile)[free].tolist()))


def tiles(item: np.ndarray, places: np.ndarray, tile: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: ``(first word in the item, in the places, length)``, longest first.

    Each turn looks up the running hashes of unmarked runs of ``tile`` words, extends the
    matches to the right while words agree and are unmarked, and marks the longest."""
    item, places = item.copy(), places.copy()
    found = []
    while True:
        index = defaultdict(list)
        for k, code in unmarked(places, tile):
            index[code].append(k)
        best = (0, 0, 0)
        for i, code in unmarked(item, tile):
            for k in index.get(code, ()):
                if i and k and item[i - 1] == places[k - 1] != 0:
                    continue  # part of a longer match that starts before
                n = min(len(item) - i, len(places) - k)
                apart = np.flatnonzero((item[i : i + n] != places[k : k + n]) | (item[i : i + n] == 0))
                length = int(apart[0]) if len(apart) else n
                if length > best[2]:
                    best = (i, k, length)
        i, k, length = best
        if length < tile:
            return found
        found.append(best)
        # marked words match nothing: 0 never matches, in neither of the two
        item[i : i + length] = 0
        places[k : k + length] = 0


def tiling_kernel(tile: int):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered, n_tiles = [], []
            for item, places in zip(batch.column("item"), batch.column("places")):
                found = tiles(item.values.to_numpy().view(np.uint64), places.values.to_numpy().view(np.uint64), tile)
                covered.append(sum(t[2] for t in found))
                n_tiles.append(len(found))
            sizes = pa.array([len(item) for item in batch.column("item")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "text_code", "item_id")] + [sizes, pa.array(covered, pa.int64()), pa.array(n_tiles, pa.int64())],
                ["doc_id", "text_code", "item_id", "n_words", "n_covered", "n_tiles"],
            )

    return kernel


def contaminated(documents: DataFrame, benchmark: DataFrame, tile: int = TILE, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, text_code, item_id, n_words, n_covered, n_tiles)`` for every document
    and benchmark item whose tiles cover at least ``coverage`` of the item's words.

    Items of fewer than ``tile`` words, null and empty texts match nothing.  Repeated
    rows give one result; different texts under one id are told apart by ``text_code``."""
    spark = documents.sparkSession
    items = cut(benchmark.select("item_id", "text").dropDuplicates().mapInArrow(
        item_kernel(tile), "item_id long, item array<long>, seeds array<long>, times array<long>"
    ))
    codes = items.select(F.explode(F.arrays_zip("seeds", "times")).alias("s"), "item_id").select(F.col("s.seeds").alias("seed"), "s.times", "item_id")
    found = spark.sparkContext.broadcast(code_filter(codes.select("seed"), FILTER_BITS))
    places = cut(documents.select("doc_id", "text", text_code()).mapInArrow(
        place_kernel(tile, found), "doc_id long, text_code long, places array<long>, seeds array<long>"
    ))
    met = (
        places.select("doc_id", "text_code", F.explode("seeds").alias("seed")).distinct().join(codes, "seed")
        .groupBy("doc_id", "text_code", "item_id").agg(F.sum("times").alias("shared"))
    )
    # tiles of the least length share the fewest sequences: one each, repeats in the item included
    fewest = F.col("shared") * tile >= coverage * F.size("item")
    pairs = met.join(items.select("item_id", "item"), "item_id").where(fewest)
    places = places.select(F.col("doc_id").alias("d"), F.col("text_code").alias("t"), "places").dropDuplicates(["d", "t"])
    pairs = pairs.join(places, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_code") == F.col("t")))
    return (
        pairs.select("doc_id", "text_code", "item_id", "item", "places")
        .mapInArrow(tiling_kernel(tile), "doc_id long, text_code long, item_id long, n_words long, n_covered long, n_tiles long")
        .where(F.col("n_covered") >= coverage * F.col("n_words")).dropDuplicates(["doc_id", "text_code", "item_id"])
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones."""
    found = cut(contaminated(documents, benchmark).select("doc_id", F.col("text_code").alias("__code")).distinct())
    rows = documents.withColumn("__code", text_code())
    return join_small(rows, found, ["doc_id", "__code"], "left_anti", 24).select(documents.columns)
