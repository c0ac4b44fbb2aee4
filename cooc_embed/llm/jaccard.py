"""Groups of documents with similar word sequences, by a join on sketches of their sets.

A document's set holds its distinct sequences of five words.  Two documents link when
their sets have a Jaccard similarity of at least 0.8; groups are what links connect.

Members are known by codes that are as good as random, so the lowest codes of a set are a
fair draw from it, and of two linked sets the same draw: at least 8 of the 32 lowest codes
are common to both, and 27 of the 64 lowest, but for one link in 10^11.  Sets of which too
few of the lowest codes occur elsewhere are therefore left alone.  The others are joined on
their 64 lowest codes, however large they are, and of those each needs only its rarest:
with all that linked sets may lack and one more, they still have one in common.  Codes that
come from a common passage drop out.

Equal sets become one before that join.  Of each code one set becomes the leader.  Sets are
first compared with their leaders only, in rounds: each set keeps one link a round, so groups
of copies join up without their pairs being listed.  At last, sets that have a leader in
common and are still in different groups are compared pair by pair.  Similar sets share many
codes but few leaders, so a pair comes up a few times at most.  In both steps parity bits rule
out most pairs before their sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooc_embed.llm.tables import code_filter, components, join_small, passes, text_code
from cooc_embed.llm.wordhash import WordHasher, longs, mix, nested, sequence_codes, texts
from cooc_embed.operators.joins import broadcast_if_small
from cooc_embed.workspace import cut

WORDS = 5
#: Lowest codes that decide whether a set may link with any, and that it is joined on.
LOW, CELLS = 32, 64
#: The part of all links that may be missed.
MISSED = 1e-11
#: Rounds of comparisons with leaders, at most; they end early once they join up little.
ROUNDS = 4
#: Longs of 64 parity bits for each set.
PARITY = 8
#: Slots, as a power of two, of the filter for sets to compare (16 MB).
FILTER_BITS = 27


def shingles(hasher: WordHasher, text: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct codes of the runs of ``length`` words; of all words if fewer."""
    words = hasher.words(text)[0]
    return np.unique(sequence_codes(words, min(length, len(words)))) if len(words) else words


def profile_kernel(length: int):
    """Texts -> size of the set, a code for the whole set, and its lowest members."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=True)
        for batch in batches:
            sizes, wholes, lows = [], [], []
            for text in texts(batch.column("text")):
                members = shingles(hasher, text, length)
                sizes.append(len(members))
                wholes.append(mix(members * np.uint64(3)).sum(dtype=np.uint64))
                lows.append(members[:LOW])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_code"), pa.array(sizes, pa.int64()), longs(np.array(wholes, np.uint64)), nested(lows)],
                ["doc_id", "text_code", "n_shingles", "set_code", "low"],
            )

    return kernel


def member_kernel(length: int):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=True)
        for batch in batches:
            members = [shingles(hasher, text, length) for text in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("set_code"), nested(members)], ["set_code", "members"])

    return kernel


def least_shared(lowest: int, percent: int) -> int:
    """How many of their ``lowest`` lowest codes two linked sets have in common at least."""
    part, missed = percent / 100, 0.0
    for n in range(lowest + 1):
        missed += comb(lowest, n) * part**n * (1 - part) ** (lowest - n)
        if missed > MISSED:
            return max(n, 1)
    return lowest


def sketch(members: np.ndarray) -> dict[str, np.ndarray]:
    """The lowest codes of a set, and for each bit whether an odd number of members fall on it."""
    slot = mix(members) % np.uint64(64 * PARITY)
    bits = np.bincount(slot.astype(np.int64), minlength=64 * PARITY) & 1
    return {"cells": members[:CELLS], "parity": np.packbits(bits.astype(np.uint8)).view(np.uint64)}


def sketch_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        found = [sketch(members.values.to_numpy().view(np.uint64)) for members in batch.column("members")]
        parity = np.stack([one["parity"] for one in found])
        size = batch.column("members").value_lengths().cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_code"), size, nested([one["cells"] for one in found]), *(longs(parity[:, k]) for k in range(PARITY))],
            ["node", "size", "cells", *(f"p{k}" for k in range(PARITY))],
        )


def chosen_kernel(wanted):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted.value, batch.column("set_code").to_numpy().view(np.uint64))))

    return kernel


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``(a, b)`` whose sets are similar enough, by their exact intersection.

    Only sets that occur in a pair are shuffled."""
    pairs = cut(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = sets.sparkSession.sparkContext.broadcast(code_filter(nodes, FILTER_BITS))
    sets = sets.mapInArrow(chosen_kernel(wanted), "set_code long, members array<long>")
    one = sets.select(F.col("set_code").alias("a"), F.col("members").alias("of_a"))
    two = sets.select(F.col("set_code").alias("b"), F.col("members").alias("of_b"))
    common, both = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return (
        pairs.join(one, "a").join(two, "b").withColumn("common", common)
        .where(100 * F.col("common") >= percent * (both - F.col("common"))).select("a", "b")
    )


def _open_rows(cells: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``cells`` with the group of each set, without cells that lie in one group.  Groups only
    grow, so later rounds need no more than these rows."""
    if groups is None:
        return cells.withColumn("component", F.col("node"))
    rows = cut(cells.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    ends = rows.groupBy("cell").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return cut(rows.join(ends.where("least < most").select("cell"), "cell"))


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``(node, component)`` for the sets ``(set_code, members)`` that link with others."""
    parity = [f"p{k}" for k in range(PARITY)]
    sketches = cut(sets.mapInArrow(sketch_kernel, "node long, size long, cells array<long>, " + ", ".join(f"{p} long" for p in parity)))
    bits = sketches.drop("cells")
    cells = sketches.select("node", F.size("cells").alias("filled"), F.explode("cells").alias("cell"))
    repeated = cut(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"))
    cells = cells.join(broadcast_if_small(repeated, repeated.count(), 32), "cell")
    of_set = Window.partitionBy("node")
    alone = F.col("filled") - F.count("*").over(of_set)
    rarest = alone + F.row_number().over(of_set.orderBy("n", "cell"))
    shared = F.greatest(F.floor(F.col("filled") * least_shared(CELLS, percent) / CELLS), F.lit(1))
    # what copies were made from has the most codes in common with others
    common = (F.sum("n").over(of_set) + alone) / F.col("filled")
    cells = cells.withColumn("place", rarest).withColumn("common", common).where(F.col("place") <= F.col("filled") - shared + 1)
    cells = cut(cells.select("cell", "node", "common"))
    # bits that differ come from as many members that differ, at least
    distance = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_b"))) for p in parity), F.lit(0))
    fits = (100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b")) & (
        (100 + percent) * distance <= (100 - percent) * (F.col("size") + F.col("size_b"))
    )
    other = lambda rows: rows.select(*(F.col(c).alias({"node": "b"}.get(c, f"{c}_b")) if c != "leader" else F.col(c) for c in rows.columns))
    groups = None
    for turn in range(ROUNDS + 1):
        rows = cells = _open_rows(cells, groups)
        # at first the set with most in common leads, later another one each time
        order = F.struct(F.xxhash64(F.lit(turn), "node") if turn else -F.col("common"), "node")
        leaders = rows.groupBy("cell").agg(F.min(order)["node"].alias("leader"))
        led = cut(rows.join(leaders, "cell").select("leader", "node", "component").distinct().join(bits, "node"))
        if turn == ROUNDS:
            break
        heads = other(led.where("node = leader"))
        pairs = led.join(heads, "leader").where((F.col("component") != F.col("component_b")) & fits)
        new = _verified(pairs.select(F.col("node").alias("a"), "b"), sets, percent)
        new = cut(new.groupBy("a").agg(F.min("b").alias("b")))
        if not new.limit(1).count():
            break
        known = new if groups is None else new.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = cut(components(known))
    pairs = led.join(other(led), "leader").where((F.col("component") < F.col("component_b")) & fits)
    new = _verified(pairs.select(F.col("node").alias("a"), "b").distinct(), sets, percent)
    return components(new if groups is None else new.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def similar_documents(documents: DataFrame, length: int = WORDS, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, text_code)``, one row per row of ``documents``.

    ``component_id`` is the smallest id that links reach, the document's own included.
    Letters A-Z count as a-z; words are what white space separates.  A text of fewer
    than ``length`` words is one sequence; a null or empty one has an empty set and
    links with nothing.  Rows without an id take part, but name no group."""
    rows = documents.select("doc_id", "text", text_code())
    profile = cut(rows.mapInArrow(
        profile_kernel(length), "doc_id long, text_code long, n_shingles long, set_code long, low array<long>"
    ))
    filled = profile.where("n_shingles > 0")
    classes = cut(filled.groupBy("set_code").agg(
        F.min(F.struct("doc_id", "text_code")).alias("first"), F.min("doc_id").alias("doc_id"), F.first("low").alias("low"), F.first("n_shingles").alias("n")
    ))
    low = classes.select("set_code", F.explode("low").alias("code"))
    elsewhere = low.groupBy("code").count().where("count > 1").select("code")
    near = (
        low.join(elsewhere, "code").groupBy("set_code").count()
        .join(classes, "set_code").where(F.col("count") * LOW >= F.least("n", F.lit(LOW)) * least_shared(LOW, percent)).select("set_code", "first.*")
    )
    chosen = join_small(rows, cut(near), ["doc_id", "text_code"], "inner", 32)
    sets = chosen.select("set_code", "text").mapInArrow(member_kernel(length), "set_code long, members array<long>")
    sets = cut(sets.dropDuplicates(["set_code"]))
    groups = similar_sets(sets, percent)
    named = classes.select("set_code", "doc_id").join(groups.withColumnRenamed("node", "set_code"), "set_code", "left")
    named = named.withColumn("component", F.coalesce("component", "set_code"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("set_code", "component_id")
    alone = profile.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return filled.join(named, "set_code").unionByName(alone, True).select("doc_id", "n_shingles", "component_id", "text_code")


def keep_one_of_each(documents: DataFrame, length: int = WORDS, percent: int = 80) -> DataFrame:
    """``documents`` without those that have a similar one with a smaller id.  Exact repeats
    of a kept row stay, as do rows without an id, null and empty texts, and of different
    texts under one id those that are no copies."""
    groups = similar_documents(documents, length, percent)
    copies = cut(groups.where("component_id < doc_id").select("doc_id", "text_code").distinct())
    coded = documents.withColumn("__code", text_code())
    return join_small(coded, copies.withColumnRenamed("text_code", "__code"), ["doc_id", "__code"], "left_anti", 24).drop("__code")
