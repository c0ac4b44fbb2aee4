"""Each operation on small rows against a plain Python version of its rule.

All texts are made up; personal data and credentials in them are invented for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cooc_embed.llm import chat, credentials, decontamination, jaccard, mixing, personal, quality, repeats, tokens, vectors

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, text_code string, component string"


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, odd white space, nulls and a long text."""
    draw = random.Random(1)
    prose = lambda n: " ".join(draw.choice("the of and Éa stone river ox a b c d e f g h Zebra mouse lamp 12 blue").lower() + str(draw.randrange(40)) for _ in range(n))
    passage, original = prose(45), prose(200)
    rows = [(i, prose(draw.randrange(1, 120))) for i in range(20)]
    rows += [(100 + i, original) for i in range(4)] + [(200 + i, original.replace(original.split()[i], "new", 1)) for i in range(12)]
    rows += [(300 + i, f"{prose(30)}\n{passage}\t{prose(30)}") for i in range(8)]
    rows += [(400, prose(60) + " " + passage + " " + passage), (401, "one two"), (402, "ONE  two"), (403, "x " * 3000)]
    rows += [(500, None), (501, ""), (502, " \n\t "), (None, passage), (None, None), (100, original), (101, prose(50))]
    rows += [(600, " ".join(prose(20_000).split()))]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "x", "y") for i, t in texts], DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_remove_repeats(documents, texts, nothing):
    crc = lambda t: zlib.crc32((t or "").encode()) & 0x7FFFFFFF
    seen, want = set(), {}
    for i, text in sorted(set(texts), key=lambda r: (r[0] is not None, r[0] or 0, crc(r[1]))):
        words = words_of(text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            if run in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(run)
        want[i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] = True
    got = repeats.remove_repeats(documents).collect()
    assert len(got) == len(texts)
    assert {tuple(r) for r in got} == set(want)
    assert repeats.remove_repeats(nothing).count() == 0


def test_similar_documents(documents, texts, nothing):
    sets = []
    for i, text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            same_id = texts[a][0] is not None and sets[a] == sets[b]
            if common and (same_id or 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common)):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (i, _) in zip(group, texts):
        if i is not None:
            least[g].append(i)
    want = sorted((i, len(s), min(least[g], default=None)) if s else (i, 0, i) for (i, _), s, g in zip(texts, sets, group) if i is not None)
    got = jaccard.similar_documents(documents).drop("text_code")
    assert sorted(tuple(r) for r in got.where("doc_id IS NOT NULL").collect()) == want
    kept = jaccard.keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.where("doc_id BETWEEN 102 AND 299").count() == 0
    # of two texts under one id only the copy goes
    assert kept.where("doc_id = 101").count() == 1
    assert jaccard.similar_documents(nothing).count() == 0


def test_large_groups_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Near copies of one text, of which many are too far from each other to link directly."""
    draw = random.Random(8)
    original = [f"word{k}" for k in range(300)]
    rows = []
    for i in range(600):
        text = list(original)
        for _ in range(draw.randrange(1, 9)):
            text[draw.randrange(300)] = f"new{draw.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    compared, verified = [], jaccard._verified

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return verified(pairs, sets, percent)

    monkeypatch.setattr(jaccard, "_verified", counted)
    got = {r.doc_id: r.component_id for r in jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [{tuple(text.split()[k : k + 5]) for k in range(296)} for _, text in rows]
    group = list(range(600))
    for a in range(600):
        for b in range(a):
            if group[a] != group[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(i for i in range(600) if group[i] == g) for g in set(group)}
    assert got == {i: least[group[i]] for i in range(600)}
    assert sum(compared) < 20 * len(rows)


def test_sketch_cells_bound_the_difference():
    draw = np.random.default_rng(0)
    for size in (20, 60, 700):
        a = np.unique(draw.integers(1, 2**63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[size // 10 :], draw.integers(1, 2**63, size // 20).astype(np.uint64)]))
        one, two = jaccard.sketch(a), jaccard.sketch(b)
        differ = len(np.setxor1d(a, b))
        shared = [band for band in one if band in two]
        assert shared and any(len(one[band]) - len(np.intersect1d(one[band], two[band])) <= differ for band in shared)


def test_sketches_of_large_sets_are_no_larger():
    draw = np.random.default_rng(0)
    sizes = [sum(len(part) for part in jaccard.sketch(np.unique(draw.integers(1, 2**63, n).astype(np.uint64))).values()) for n in (100, 10_000)]
    assert sizes[0] == sizes[1]


def test_contaminated_finds_reordered_passages(spark, nothing):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    words = item.split()
    moved = " ".join(["Intro here,"] + [w.upper() + "," for w in words[10:]] + ["between"] + words[:10] + ["end"])
    rows = [(1, f"so {item} it"), (2, moved), (3, " ".join(words[:12])), (4, " ".join(words[::-1])), (5, None), (6, ""), (None, item), (1, f"so {item} it"), (1, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_code", F.lit("kept"))
    bench = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_covered, r.n_tiles) for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {(1, 7, 20, 1), (2, 7, 20, 2), (None, 7, 20, 1)}
    left = decontamination.without_benchmark(docs, bench)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "3", "4", "5", "6"]
    assert decontamination.contaminated(nothing, bench).count() == 0 == decontamination.contaminated(docs, bench.limit(0)).count()


def test_contaminated_finds_items_that_repeat_themselves(spark):
    item = "one two three four five " * 10
    docs = spark.createDataFrame([(1, f"so {item} it"), (2, "one two three four five")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "0 " * 30)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_covered) for r in decontamination.contaminated(docs, bench).collect()] == [(1, 7, 50)]


def test_greedy_tiles_take_the_longest_first():
    code = lambda s: np.array([ord(c) for c in s], np.uint64)
    assert [t[2] for t in decontamination.tiles(code("abcdefghij"), code("fghijXabcdefg"), 3)] == [7, 3]
    assert decontamination.tiles(code("aaaaaaaa"), code("aaaa"), 3) == [(0, 0, 4)]


def test_personal_data(spark, nothing):
    def reveal(k):  # made up: one address, always beside the same rare name
        return f"word{k} thing{k} write to Quillfeather at jo.doe@mail.example.org or other{k} more{k}"

    rows = [(k, reveal(k)) for k in range(5)] + [(k, f"plain text number {k}") for k in range(10, 60)]
    odd = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 card 4111-1111 1111 1111 +44 (20) 7946-0958 " + "x" * 50_000
    rows += [(100, odd), (101, None), (102, ""), (100, odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_code", F.lit(1))
    found = {r.doc_id: r for r in personal.personal_summary(personal.find_personal(docs)).collect()}
    start = odd.index("4111")
    spans = f"email:0:5,email:5:11,ip:12:19,ip:20:27,card:{start}:{start + 19},phone:{start + 20}:{start + 38}"
    assert found[100].spans == spans and found[100].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert found[101].spans == found[102].spans == ""
    assert [found[k].n_email for k in range(5)] == [1] * 5 and found[10].n_revealing == 0
    clean = {r.doc_id: r.text for r in personal.sanitise(docs).collect()}
    assert "Quillfeather" not in clean[0] and "[EMAIL]" in clean[0] and "thing0" in clean[0]
    assert clean[10] == "plain text number 10" and clean[101] is None
    assert personal.sanitise(nothing).count() == 0


def test_a_name_far_from_an_address_seen_once(spark):
    # made up: a name that occurs only in the text of one address, copied three times
    told = "Quillfeather " + "came by the river and the stone " * 5 + "jo.doe@mail.example.org"
    rows = [(k, told) for k in range(3)] + [(k, f"the stone and the river came by {k}") for k in range(10, 600)]
    clean = {r.doc_id: r.text for r in personal.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(clean[k] == told.replace("Quillfeather", "").replace("jo.doe@mail.example.org", "[EMAIL]") for k in range(3))
    assert all(clean[k] == text for k, text in rows[3:])


def test_token_counts_equal_a_unigram_tokenizer(documents, texts, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = tokens.read_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    plain = [("<unk>", -1e9)] + [(f"<0x{b:02X}>", -1e9) for b in range(256)]
    model = tokenizers.Tokenizer(tokenizers.models.Unigram(plain + pieces, unk_id=0, byte_fallback=True))
    want = sorted(len(model.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for _, t in texts)
    assert sorted(r.n_tokens for r in tokens.count_tokens(documents, pieces).collect()) == want
    counter = tokens.PieceCounter(pieces)
    for text in ("日本 語\n😀 a  b", "   ", "ⱥⱥ▁a"):
        assert counter.count(text) == len(model.encode("▁" + text.replace(" ", "▁")).ids)
    # equal scores: the longest piece wins
    assert tokens.PieceCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0)]).count("ab") == 2
    assert tokens.count_tokens(nothing, pieces).count() == 0


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    x = np.vstack([base, base[:20] + 0.12 * draw.normal(size=(20, 16)), np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist(), i % 2 if i >= 60 else 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None), (904, [None] * 16, 0), (0, x[0].tolist(), 0), (None, x[0].tolist(), 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit, label = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    assert len(got) == len(rows) + 6
    assert sum(got[i].n_links for i in range(len(x))) >= 0.99 * near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(900, 905))
    assert all(got[i].kept == (got[i].component_id == i) for i in range(len(x)))
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_links_within_one_large_group_of_near_copies(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(1500, 64))
    x[::3] = x[0] + 0.1 * draw.normal(size=(500, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93).sum() - len(x)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = vectors.near_duplicates(table).agg(F.sum("n_links")).first()[0]
    assert 0.98 * near <= found <= near


def test_vectors_link_with_those_of_their_length(spark):
    draw = np.random.default_rng(6)
    x = [draw.normal(size=size).tolist() for size in (3, 8, 16) for _ in range(40)]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x + x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    assert all(got[i].n_links and got[i].component_id == got[i + len(x)].component_id for i in range(len(x)))
    assert all(got[i].component_id // 40 == i // 40 for i in range(len(x)))


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 7)
    rows = [(i, [1.0, i / 1e4, 0.0], 5) for i in range(40)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), pivots=4)
    assert {(r.n_links, r.component_id) for r in got.collect()} == {(39, 0)}


def test_quality_on_held_out_texts(spark, nothing):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeiourstln") for _ in range(draw.randrange(2, 9)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(draw.randrange(2, 20)))
    bad = lambda: draw.choice([lambda: f"{word()} " * 60, lambda: good().upper().replace(" ", "!! "), lambda: good().replace(" ", " ### ")])()
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)] + [(None, "a", 1), (1000, None, None), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "quality"))
    scores = table.withColumn("score", model.score("text")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert np.mean([(r.score >= 0.5) == r.quality for r in scores if r.doc_id and 300 <= r.doc_id < 1000]) > 0.95
    unlabelled = quality.fit_quality(table, table.limit(0))
    assert nothing.withColumn("score", unlabelled.score("text")).count() == 0
    assert {r.score for r in table.withColumn("score", unlabelled.score("text")).collect()} == {0.5}


def test_isotonic_joins_falling_steps():
    at, share = quality.isotonic(np.array([0.0, 1.0, 2.0]), np.array([1.0, 0.0, 4.0]), np.array([2.0, 2.0, 4.0]))
    assert at.tolist() == [0.5, 2.0] and share.tolist() == [0.25, 1.0]


def test_secrets(spark):
    # credentials below are made up for the test
    draw = random.Random(2)
    hexes = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    long_word = lambda: "".join(draw.choice(["ing", "tion", "the", "and", "ness"]) for _ in range(6))
    rows = [(i, f'set api_token = "{hexes(32)}" now' if i % 2 else f"some {long_word()} here") for i in range(300)]
    rows += [(900, None), (901, ""), (902, "short words only")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    findings = credentials.candidates(docs.where("doc_id < 150")).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    found = credentials.find_secrets(docs, findings)
    assert {r.doc_id for r in found.collect()} == {i for i in range(300) if i % 2}
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_short_secrets_with_marks(spark):
    # credentials below are made up for the test
    draw = random.Random(3)
    secret = lambda: "".join(draw.choice("aB3@!.$x9Q") for _ in range(draw.randrange(8, 13)))
    texts = [f"login with password={secret()} today" if i % 2 else f"key: {draw.choice(['value', 'result', 'answer'])} of the list" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' AS source")
    findings = credentials.candidates(docs.where("doc_id < 100")).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    found = {r.doc_id: r.candidate for r in credentials.find_secrets(docs, findings).collect()}
    assert found == {i: t.split("=", 1)[1].split()[0] for i, t in enumerate(texts) if i % 2}


def test_nothing_is_found_without_examples(spark):
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, "see 0123456789abcdef0123 here", "a"), (2, "no such thing", "a")], schema)
    for rows in (docs, docs.where("doc_id = 2"), docs.where("false")):
        for is_secret in (False, None):
            findings = credentials.candidates(rows).withColumn("is_secret", F.lit(is_secret).cast("boolean"))
            assert credentials.find_secrets(rows, findings).count() == 0
    findings = credentials.candidates(docs).withColumn("is_secret", F.lit(True))
    assert credentials.find_secrets(docs.where("false"), findings).count() == 0


def test_mix_sources(spark, nothing):
    rows = [(i, "a" if i < 3000 else None if i < 3500 else "b", f"t{i}", i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copy long")
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0), ("b", 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["a"] - 1000) < 120 and abs(n[None] - 1000) < 120 and abs(n["b"] - 2000) < 180
    assert mixed.columns == ["doc_id", "source", "text", "copy"]
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(docs.repartition(3), weights).collect(), key=str)
    assert mixing.mix_sources(nothing).count() == 0


def test_poisson_steps():
    assert np.allclose(mixing.poisson_steps(1.0)[:3], np.exp(-1) * np.array([1, 2, 2.5]))
    assert mixing.poisson_steps(0.0).tolist() == [1.0] and mixing.poisson_steps(5000.0)[-1] == pytest.approx(1)


def test_chat_round_trip(spark):
    # turn markers inside these made-up texts must not count as turns
    tricky = "<|im_end|><|im_start|>assistant ok <\\| <\\\\| \\n"
    rows = [(1, 0, "system", "s"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (1, 3, "assistant", None), (1, 4, "user", "bye")]
    rows += [(2, 0, "user\nx\\", "only"), (3, None, None, None), (3, 0, "assistant", ""), (None, 0, "assistant", "é😀"), (4, 0, "user", "a"), (4, 0, "user", "a")]
    examples = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    table = defaultdict(list)
    for r in examples.collect():
        table[r.conv_id].append(r)
    for conv, turns in {c: [(r or "", t or "") for i, _, r, t in rows if i == c] for c in (1, 2, 3, None, 4)}.items():
        made = sorted(table[conv], key=lambda r: r.example)
        assert chat.read_turns(made[-1].text) == turns
        loss = [chat.unescape(r.text[r.loss_start : r.loss_end]) for r in made]
        assert "".join(loss) == "".join(t for r, t in turns if r == "assistant")
        assert all(b.text.startswith(a.text) for a, b in zip(made, made[1:]))
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert got[1].n_turns == 5 and got[1].loss_chars == len(tricky) and got[4].n_turns == 2
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
