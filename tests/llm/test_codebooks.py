"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cooc_embed.llm import codebooks
from cooc_embed.llm.tables import with_group_total

SCHEMA = "vec_id long, embedding array<float>, label string, code string, error long"


def vectors(n: int = 300, size: int = 8) -> list[tuple]:
    draw = random.Random(3)
    rows = [(k, [draw.uniform(-1, 1) for _ in range(size)], draw.choice(["a", "b", None]), "x", 0) for k in range(n)]
    rows += [(1000 + k, rows[7][1], "a", "x", 0) for k in range(40)]  # copies
    rows += [(2000, None, "a", "", 0), (2001, [0.5, None] * 4, "a", "", 0), (2002, [math.nan] * size, "b", "", 0), (2003, [math.inf] * size, "b", "", 0)]
    return rows + [(2004, [0.0] * size, "c", "", 0), (2005, [90000.0, -90000.0] * 4, "c", "", 0), rows[5]]


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    """The same rule with Python integers, one vector after the other."""
    kept = [(i, [math.floor(1024 * np.float32(x).item()) for x in v], label) for i, v, label, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    piece = lambda v, p: v[p * width : (p + 1) * width]
    books = [[piece(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def assign(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(piece(v, p), entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        found = [[assign(v, p)[1] for _, v, _ in kept] for p in range(parts)]
        for p in range(parts):
            for k in set(found[p]):
                mine = [piece(v, p) for (_, v, _), at in zip(kept, found[p]) if at == k]
                books[p][k] = [sum(column) // len(mine) for column in zip(*mine)]
    coded = []
    for i, v, label in kept:
        best = [assign(v, p) for p in range(parts)]
        coded.append((i, label, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best)))
    return coded, hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def test_codes_equal_plain_arithmetic(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = codebooks.fit_codebooks(table, parts=4, entries=20, rounds=3)
    want, digest = plain_codes(rows, 4, 20, 3)
    assert books.digest() == digest
    assert sorted(map(tuple, books.encode(table).collect()), key=str) == sorted(want, key=str)


def test_lengths_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0], "a", "", 0), (2, [1.0], "a", "", 0), (3, [], "a", "", 0)], SCHEMA)
    coded = {r.vec_id: r.error for r in codebooks.fit_codebooks(table, rounds=0).encode(table).collect()}
    assert coded == {1: 0, 2: 0, 3: 0}
    nothing = table.where("false")
    assert codebooks.fit_codebooks(nothing).encode(nothing).count() == 0


def test_products_of_long_integers_are_exact():
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-(2**27), 2**27, (50, 16)) for _ in range(2))
    want = [[sum(int(x) * int(y) for x, y in zip(r, c)) for c in b] for r in a]
    for bits in (None, 5, 11):
        assert codebooks.exact_products(a, b, bits).tolist() == want


def test_group_totals(spark):
    few = [(k % 3 or None, k) for k in range(100)]
    many = [(k, 1) for k in range(12_000)] + [(None, 2)] * 30 + [(5, 1)] * 50
    for rows in (few, many):
        totals = {}
        for group, value in rows:
            totals[group] = totals.get(group, 0) + value
        got = with_group_total(spark.createDataFrame(rows, "g long, v long"), "g", "v", "total").collect()
        assert sorted(map(tuple, got), key=str) == sorted(((g, v, totals[g]) for g, v in rows), key=str)
