"""Secrets in texts, with false alarms removed by a random forest.

Every long run of letters, digits and ``+/=_-`` is a candidate, and so is whatever is
assigned to a name like password or token, however short and of whatever characters.  A
forest trained on findings that people have labelled decides which are secrets, from the
length, the changes between kinds of characters, the part that common words cover, and the
source and words around it; which words tell secrets from others is learned as well.  All
steps are DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooc_embed.workspace import cut

#: The value of an assignment to a telling name, up to white space or a quotation mark.  The
#: first condition is only there to fail fast.
ASSIGNED = r"""(?<=[=:][ "']{0,2})(?<=(?i:passw(?:or)?d|pwd|token|secret|key)["']? ?[=:] ?["']?)[^\s"'=:]{4,}+={0,2}"""
#: Other candidates have 16 characters or more.
CANDIDATE = ASSIGNED + r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
#: Characters before a candidate that are looked at.
BEFORE = 24
TREES, DEPTH = 20, 6
#: Labelled findings that the forest is trained on, about.
MOST_FINDINGS = 100_000
#: Words before candidates that point to a secret, and findings that each needs.
TELLING, LEAST_SEEN = 20, 3
#: Common words that may cover a candidate.
DICTIONARY = 300
FEATURES = (
    "length", "digits", "upper", "lower", "marks", "changes", "letter_runs", "covered", "hex",
    "assigned", "quoted", "named", "in_path",
)


def candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, before, candidate)``, one row for each place in a text."""
    rows = documents.select(
        "doc_id", "source", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidate"), F.split("text", CANDIDATE).alias("between")
    )
    rows = rows.where(F.size("candidate") > 0).select("doc_id", "source", F.explode(F.arrays_zip("candidate", "between")).alias("found"))
    before = F.substring("found.between", -BEFORE, BEFORE)
    return rows.where("found.candidate IS NOT NULL").select("doc_id", "source", before.alias("before"), "found.candidate")


def common_words(documents: DataFrame, n: int = DICTIONARY) -> list[str]:
    """The ``n`` most frequent words of 3 to 8 lower-case letters."""
    words = documents.select(F.explode(F.split("text", r"[^a-z]+")).alias("word")).where(F.length("word").between(3, 8))
    counted = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n)
    return [r[0] for r in counted.collect()]


def telling_words(findings: DataFrame, n: int = TELLING) -> list[str]:
    """The words that stand before secrets most often, compared with other findings."""
    words = findings.select("is_secret", F.explode(F.array_distinct(F.split(F.lower("before"), "[^a-z]+"))).alias("word")).where(F.length("word") > 2)
    seen = words.groupBy("word").agg(F.count("*").alias("n"), F.avg(F.col("is_secret").cast("double")).alias("share"))
    seen = seen.where((F.col("n") >= LEAST_SEEN) & (F.col("share") > 0.5)).orderBy(F.desc("share"), F.desc("n"), "word").limit(n)
    return [r.word for r in seen.collect()]


def _share(pattern: str) -> Column:
    return F.length(F.regexp_replace("candidate", f"[^{pattern}]", "")) / F.length("candidate")


def describe(found: DataFrame, words: list[str], telling: list[str]) -> DataFrame:
    """Add the forest's inputs, numbers from 0 on."""
    kinds = F.col("candidate")
    for pattern, letter in (("[a-z]", "a"), ("[A-Z]", "B"), ("[0-9]", "0")):
        kinds = F.regexp_replace(kinds, pattern, letter)
    runs = F.regexp_replace(kinds, r"(.)\1+", "$1")
    longest_first = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)"
    rest = F.regexp_replace(F.lower("candidate"), longest_first, "")
    before = F.lower("before")
    return found.withColumns({
        "length": F.length("candidate").cast("double"), "digits": _share("0-9"), "upper": _share("A-Z"), "lower": _share("a-z"),
        "marks": _share("+/=_-"), "changes": (F.length(runs) - 1) / F.length("candidate"),
        "letter_runs": F.length(F.regexp_replace(runs, "[^aB]", "")).cast("double"),
        "covered": 1 - F.length(rest) / F.length("candidate"), "hex": _share("0-9a-fA-F"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"), "quoted": before.rlike(r"[\"']$").cast("double"),
        "named": before.rlike("|".join(telling) or "(?!)").cast("double"),
        "in_path": (before.rlike(r"(://|/|\\)[^ ]*$") | F.lower(F.coalesce("source", F.lit(""))).rlike("test|sample|doc")).cast("double"),
    })


def _inputs(found: DataFrame, words: list[str], telling: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(describe(found, words, telling))


def train_forest(findings: DataFrame, words: list[str], telling: list[str]) -> RandomForestClassificationModel:
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1)
    return forest.fit(_inputs(findings, words, telling).select("features", F.col("is_secret").cast("double").alias("label")))


def find_secrets(documents: DataFrame, findings: DataFrame, threshold: float = 0.5, most: int = MOST_FINDINGS) -> DataFrame:
    """``(doc_id, candidate, before, score)`` of the candidates that are secrets.

    ``findings`` are ``(source, before, candidate, is_secret)``; rows without a label or value
    are left out, and more than ``most`` are thinned by a hash of their content.  If none is
    labelled a secret, nothing is known to look like one and the result is empty.  Null and
    empty texts have no candidates; repeated rows give repeated results."""
    known = cut(findings.where("candidate <> '' AND is_secret IS NOT NULL").fillna("", ["before"]).select("source", "before", "candidate", "is_secret"))
    rows, secrets = known.agg(F.count("*"), F.count_if(F.col("is_secret").cast("boolean"))).first()
    known = known.where(F.pmod(F.xxhash64("before", "candidate"), F.lit(1_000_000)) < 1_000_000 * min(1.0, most / max(rows, 1)))
    if not secrets:
        return candidates(documents).where("false").select("doc_id", "candidate", "before", F.lit(0.0).alias("score"))
    words, telling = common_words(documents), telling_words(known)
    scored = train_forest(known, words, telling).transform(_inputs(candidates(documents), words, telling))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold).select("doc_id", "candidate", "before", "score")
