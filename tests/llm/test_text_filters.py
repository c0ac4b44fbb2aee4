"""Rules that vote on texts, and the audit of filters, against plain Python.

All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cooc_embed.llm import filter_audit, rule_votes, term_matrix

SCHEMA = "doc_id long, text string, source string, n_words long, part string"


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(5)
    word = lambda: draw.choice("the of and Éa stone river ox a mouse lamp".split()) + draw.choice(["", "", "s", "ly", str(draw.randrange(9))])
    prose = lambda n: " ".join(word() + draw.choice(["", "", "", ".", "\n"]) for _ in range(n))
    texts = [prose(draw.randrange(1, 150)) for _ in range(60)]
    texts += [" | ".join(prose(120).split()) for _ in range(12)]  # lists of links
    texts += [prose(80).upper() for _ in range(5)] + [texts[0]] * 6 + [None, "", " \t\n", None, "a a a a", "x " * 60, "one two\x85three"]
    texts += [prose(20_000), "é𝒳" * 30_000, "a b c\na b c\n\n\na b c d"]
    found = [(k, text, draw.choice(["a", "b", None, ""]), 7, "z") for k, text in enumerate(texts)]
    return found + [found[3], (3, "another text", "a", 7, "z"), (None, texts[0], "a", 7, "z")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def repeated(words: list[str], run: int = 3) -> int:
    runs = Counter(tuple(words[k : k + run]) for k in range(len(words) - run + 1))
    return len({k + j for k in range(len(words) - run + 1) if runs[tuple(words[k : k + run])] > 1 for j in range(run)})


def test_measures(documents, rows):
    want = []
    for i, text, *_ in rows:
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated(words)))
    got = rule_votes.judge(documents)
    columns = got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, columns), key=str) == sorted(want, key=str)
    for r in got.collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and r.good >= 0.5)


def test_votes_find_poor_texts_without_labels(spark):
    draw = random.Random(2)
    words = "the of and to in it was for stone river mouse lamp garden winter letter".split()
    rows = []
    for k in range(400):
        text = " ".join(draw.choice(words) + draw.choice(["", "", "", "", ".", str(draw.randrange(100))]) for _ in range(150))
        if k % 10 == 0:
            text = " | ".join(word for word in text.split() if len(word) > 4)
        rows.append((k, text, "a", 0, ""))
    kept = {r.doc_id: r.kept for r in rule_votes.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[k] == (k % 10 != 0) for k in kept)


def test_vote_weights_follow_the_counts(spark):
    """Two rules that agree outweigh one that votes at random."""
    draw = random.Random(1)
    votes = []
    for k in range(2000):
        poor = k % 5 == 0
        votes.append(([-1 if poor else 1, -1 if poor and k % 3 else 1, draw.choice([1, -1, 0, 1])],))
    good, also, noise = rule_votes.fit_votes(spark.createDataFrame(votes, "votes array<int>")).weights
    assert good[1] - good[-1] > 3 and also[1] - also[-1] > 3 and abs(noise[1] - noise[-1]) < 1


def test_term_matrix(documents, rows):
    matrix = term_matrix.term_matrix(documents.select("doc_id", "source", "text"), shard_bytes=2000)
    words = {r.word_id: r.word for r in matrix.dictionary.collect()}
    assert matrix.dictionary.count() == len(words) == len(set(words.values()))
    got, want = [], [(r[0], sorted(Counter(words_of(r[1])).items())) for r in rows]
    for shard in matrix.shards.collect():
        start = 0
        for document, end in zip(shard.documents, shard.row_end):
            got.append((document.doc_id, sorted(zip((words[k] for k in shard.word_id[start:end]), shard.n[start:end]))))
            start = end
    assert sorted(got, key=str) == sorted(want, key=str)


def test_word_numbers_do_not_depend_on_pieces(spark):
    draw = random.Random(4)
    codes = [draw.randrange(-(2**63), 2**63) for _ in range(300)]
    lists = [(k, sorted(draw.sample(codes, 40), key=lambda code: code % 2**64)) for k in range(20)] + [(20, [])]
    for piece_words in (10, 10**6):
        ids = {r.shard: r.word_id for r in term_matrix.number_words(spark.createDataFrame(lists, "shard long, codes array<long>"), piece_words).collect()}
        pairs = {(code, i) for k, codes_of in lists[:-1] for code, i in zip(codes_of, ids[k], strict=True)}
        assert len(pairs) == len({code for code, _ in pairs}) == len({i for _, i in pairs})


def test_filter_audit(spark, documents, rows):
    labels = [(k, k % 3 == 0, k % 4 == 0) for k in range(0, 90, 2)] + [(4, 1, None), (None, 1, 1)]
    known = defaultdict(lambda: [0, 0])
    for k, *marks in labels:
        known[k] = [max(a, int(b or 0)) for a, b in zip(known[k], marks)]
    known[None] = [0, 0]
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, source, *_ in rows:
        text, words = text or "", words_of(text)
        failed = (
            "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text))
            + "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * (i is not None and first[text] < i)
        )
        parts[source or ""].append((failed, *known[i]))
    want = []
    for part, documents_of_part in parts.items():
        steps, worth = [], Counter()
        for order in permutations("ABCDE"):
            left, gone = documents_of_part, []
            for at, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[0]]
                redundant = sum(letter in r[0] for r in gone)
                left, gone = [r for r in left if letter not in r[0]], gone + removed
                worth[letter] += len(removed)
                only = sum(r[0] == letter for r in documents_of_part)
                steps.append((letter, part, "".join(order), at, len(left), len(removed), redundant, only, sum(r[1] for r in removed), sum(r[2] for r in removed)))
        want += [(*step, worth[letter]) for letter, *step in steps]
    labelled = spark.createDataFrame([(k, int(q), None if t is None else int(t)) for k, q, t in labels], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(documents, labelled)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_nothing_in_nothing_out(documents, spark):
    nothing = documents.where("false")
    assert rule_votes.judge(nothing).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(nothing, labels).count() == 0
