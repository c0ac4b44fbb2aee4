"""Personal data in texts, and the terms that would give it away.

Patterns find mail and IP addresses, card and phone numbers.  Those values are protected
entities.  Blanking them is not enough where other words point to the same person, so
co-occurrence over the corpus tells how much a term reveals: the pointwise mutual
information of term and entity, as a part of the entity's information content.  At 1 the
term occurs with that entity only.  Terms that reveal enough of an entity in their text are
generalised to their kind, or removed if they reveal nearly all.

Term and entity meet if one text holds both, however far apart.  Each distinct text counts
once, so copies of a document prove nothing.  Any text has some rare words, so a term only
counts if chance would hardly make one of the entity's terms meet it as often; this also
judges entities seen once.  Only texts that hold an entity change.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.llm.tables import code_filter, join_small, passes, text_code
from cooc_embed.llm.wordhash import NOT_LETTERS, WordHasher, longs, texts
from cooc_embed.workspace import cut

KINDS = ("email", "ip", "card", "phone")
#: Greatest probability that any term of an entity meets it so often by chance.
CHANCE = 0.05
GENERALISE, REMOVE = 0.6, 0.9
FILTER_BITS = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back over the local part, so that long runs cost no more than short."""
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all entities, by start and then kind as in ``KINDS``."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def free_words(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(number, start, end)`` of the words that no entity touches."""
    starts, ends = [f[1] for f in found], list(accumulate((f[2] for f in found), max))
    for k, match in enumerate(_WORD.finditer(text)):
        before = bisect_left(starts, match.end())
        if not before or ends[before - 1] <= match.start():
            yield k, match.start(), match.end()


def entity_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts -> their entities, a code for each distinct one, and the words around them."""
    hasher = WordHasher(NOT_LETTERS, fold=True)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    word = pa.struct([(n, pa.int64()) for n in ("term", "start", "end")])
    for batch in batches:
        spans, held, words = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = entities(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            held.append(sorted({zlib.crc32(text[a:b].encode()) << 8 | KINDS.index(kind) for kind, a, b in found}))
            codes = hasher.words(np.frombuffer(text.encode(), np.uint8))[0].view(np.int64).tolist() if found else []
            words.append([{"term": codes[k], "start": a, "end": b} for k, a, b in free_words(text, found)] if found else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "text_code", "content")]
            + [pa.array(spans, pa.list_(span)), pa.array(held, pa.list_(pa.int64())), pa.array(words, pa.list_(word))],
            ["doc_id", "text_code", "content", "base", "entities", "words"],
        )


def frequency_kernel(wanted):
    """Texts that count ``times`` -> the wanted terms and the sum of their texts in a batch."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found = WordHasher(NOT_LETTERS, fold=True), wanted.value
        for batch in batches:
            held, times = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text, n in zip(texts(batch.column("text")), batch.column("times").to_pylist()):
                codes = hasher.words(text)[0]
                held.append(np.unique(codes[passes(found, codes)]))
                times.append(np.full(len(held[-1]), n))
            terms, place = np.unique(np.concatenate(held), return_inverse=True)
            n = np.bincount(place, np.concatenate(times), len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([longs(terms), pa.array(n, pa.int64())], ["term", "n"])

    return kernel


def distinct_texts_with(terms: DataFrame, rows: DataFrame, copies: DataFrame) -> DataFrame:
    """``(term, in_documents)``: all texts are counted, then the copies taken off again, so
    that only texts with copies are shuffled."""
    wanted = rows.sparkSession.sparkContext.broadcast(code_filter(terms, FILTER_BITS))
    repeated = join_small(rows.select("text", "content"), cut(copies.where("n > 1")), ["content"], "inner", 24)
    repeated = repeated.dropDuplicates(["content"]).select("text", (1 - F.col("n")).alias("times"))
    counted = rows.select("text", F.lit(1).cast("long").alias("times")).unionByName(repeated)
    return counted.mapInArrow(frequency_kernel(wanted), "term long, n long").groupBy("term").agg(F.sum("n").alias("in_documents"))


def find_personal(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_code, base, revealing)``, one row per row of ``documents``.

    ``base`` has the entities and ``revealing`` the terms to blank besides, as arrays of
    ``(kind, start, end)`` in code points.  Kinds of terms are ``term`` (to generalise)
    and ``removed``.  Null and empty texts have none.  Different texts under one id are
    told apart by ``text_code``."""
    rows = documents.select("doc_id", "text", text_code(), F.xxhash64("text").alias("content"))
    struct = "array<struct<kind:string,start:long,end:long>>"
    words = "array<struct<term:long,start:long,end:long>>"
    found = cut(rows.mapInArrow(entity_kernel, f"doc_id long, text_code long, content long, base {struct}, entities array<long>, words {words}"))
    holding = found.where(F.size("entities") > 0)
    once = cut(holding.select("content", "entities", F.array_distinct("words.term").alias("terms")).dropDuplicates(["content"]))
    met = once.select(F.explode("entities").alias("entity"), "terms").select("entity", F.explode("terms").alias("term"))
    met = cut(met.groupBy("entity", "term").agg(F.count("*").alias("together")))
    copies = cut(rows.groupBy("content").agg(F.count("*").alias("n")))
    held = distinct_texts_with(met.select("term"), rows, copies)
    contexts = once.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("contexts"))
    judged = met.groupBy("entity").agg(F.count("*").alias("judged"))
    n = F.lit(float(max(copies.count(), 2)))
    information = F.log2(n / F.col("contexts"))
    shared = F.log2(F.col("together") * n / (F.col("contexts") * F.greatest("in_documents", "together")))
    # Poisson: k meetings where m are expected have at most the probability m^k / k!
    expected = F.col("contexts") * F.greatest("in_documents", "together") / n
    chance = F.col("judged") * F.pow(expected, "together") / F.factorial(F.least("together", F.lit(20)).cast("int"))
    revealing = cut(
        met.join(held, "term").join(contexts, "entity").join(judged, "entity")
        .where((information > 0) & (chance < CHANCE)).withColumn("reveals", shared / information).where(F.col("reveals") >= GENERALISE)
        .select("entity", "term", "reveals")
    )
    terms = holding.select("doc_id", "text_code", "words", F.explode("entities").alias("entity"))
    terms = terms.select("doc_id", "text_code", "entity", F.explode("words").alias("word")).select("doc_id", "text_code", "entity", "word.*")
    kind = F.when(F.max("reveals") >= REMOVE, "removed").otherwise("term")
    spans = terms.join(revealing, ["entity", "term"]).groupBy("doc_id", "text_code", "start", "end").agg(kind.alias("kind"))
    spans = spans.groupBy("doc_id", "text_code").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    joined = join_small(found.select("doc_id", "text_code", "base"), cut(spans), ["doc_id", "text_code"], "left", 512)
    ordered = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return joined.select("doc_id", "text_code", "base", F.coalesce(ordered, F.array().cast(struct)).alias("revealing"))


def personal_summary(found: DataFrame) -> DataFrame:
    """Numbers of entities by kind, and all spans as text, from :func:`find_personal`."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rank = {k: i for i, k in enumerate((*KINDS, "term", "removed"))}
    place = F.create_map(*(F.lit(x) for item in rank.items() for x in item))
    keyed = F.transform(F.concat("base", "revealing"), lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(keyed)).alias("spans"), F.size("revealing").cast("long").alias("n_revealing"),
    )


def blank(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span as its kind in brackets; removed terms leave nothing."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            said = text[start:end]
            general = "NUMBER" if said.isdigit() else "NAME" if said[:1].isupper() else "WORD"
            out += [text[at:start], {"removed": "", "term": f"[{general}]"}.get(kind, f"[{kind.upper()}]")]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and revealing terms blanked in ``text``; the other
    columns stay, and ``n_chars`` follows the text where there is one."""

    @F.pandas_udf("string")
    def blanked(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if not len(s) else blank(t, [(x["kind"], x["start"], x["end"]) for x in s]) for t, s in zip(text, spans)])

    found = find_personal(documents).select("doc_id", "text_code", F.concat("base", "revealing").alias("__spans"))
    found = found.where(F.size("__spans") > 0).dropDuplicates(["doc_id", "text_code"])
    found = cut(found.withColumnRenamed("text_code", "__code"))
    rows = join_small(documents.withColumn("__code", text_code()), found, ["doc_id", "__code"], "left", 256)
    held = F.col("__spans").isNotNull()
    empty = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    rows = rows.withColumn("text", F.when(held, blanked("text", F.coalesce("__spans", empty))).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.when(held, F.length("text")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
    return rows.select(documents.columns)
