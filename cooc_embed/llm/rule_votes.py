"""Quality of texts from simple rules that vote, weighted by how reliable they prove to be.

Each rule looks at one property of a text and votes for good, for poor, or abstains.  No
rule decides alone: expectation-maximisation finds, without labels, how often good and poor
texts get each vote of each rule, and with it the probability that a text is good.  Texts
with the same votes are counted first, so the estimate works on a small table of votes
however many texts there are.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooc_embed.workspace import cut

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Texts with fewer words, or with more percent of them in repeated runs, are refused outright.
LEAST_WORDS, MOST_REPEATED, RUN = 50, 50, 3
STEPS = 100
GOOD, POOR, ABSTAIN = 1, -1, 0


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and poor from ``poor`` on; between them it abstains."""

    name: str
    value: Callable[[], Column]
    good: float
    poor: float

    def vote(self) -> Column:
        return F.when(self.value() <= self.good, GOOD).when(self.value() >= self.poor, POOR).otherwise(ABSTAIN)


def _per_word(column: str) -> Callable[[], Column]:
    return lambda: F.col(column) / F.greatest("n_words", F.lit(1))


def _per_letter(column: str) -> Callable[[], Column]:
    return lambda: F.col(column) / F.greatest("word_chars", F.lit(1))


RULES = (
    Rule("long_words", _per_word("word_chars"), 9, 13),
    Rule("short_words", lambda: -_per_word("word_chars")(), -3.5, -2.5),
    Rule("symbols", _per_word("n_symbols"), 0.01, 0.05),
    Rule("loose_marks", _per_word("n_loose_marks"), 0.02, 0.1),
    Rule("few_small_words", lambda: -_per_word("n_small_words")(), -0.2, -0.1),
    Rule("repeated_lines", lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.3),
    Rule("repeated_words", _per_word("n_repeat_words"), 0.2, 0.5),
    Rule("capitals", _per_letter("n_capitals"), 0.1, 0.3),
    Rule("digits", _per_letter("n_digits"), 0.05, 0.15),
    Rule("shouting", _per_word("n_shouts"), 0.02, 0.1),
    Rule("no_sentences", lambda: -_per_word("n_stops")(), -0.02, -0.005),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, run: int = RUN) -> Column:
    """How many of ``words`` lie in a run of ``run`` words that the array holds twice or more.

    The codes of the runs are sorted, so equal ones are neighbours, and the places of those
    are sorted again to count overlaps once: n log n steps, also for very long texts."""

    def covered(codes: Column) -> Column:
        places = F.sort_array(F.transform(codes, lambda code, k: F.struct(code.alias("code"), k.alias("at"))))

        def of_equal(found: Column) -> Column:
            beside = lambda k: F.get(found, k)["code"]
            equal = F.filter(found, lambda one, k: one["code"].eqNullSafe(beside(k - 1)) | one["code"].eqNullSafe(beside(k + 1)))
            return F.sort_array(F.transform(equal, lambda one: one["at"]))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda k, i: F.least(F.lit(run), F.coalesce(F.get(at, i + 1) - k, F.lit(run))))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return _once(_once(places, of_equal), total)

    def runs(codes: Column) -> Column:
        every = F.transform(codes, lambda code, k: F.xxhash64(code, *(F.get(codes, k + j) for j in range(1, run))))
        return F.slice(every, 1, F.greatest(F.size(codes) - (run - 1), F.lit(0)))

    codes = _once(F.transform(words, lambda word: F.xxhash64(word)), runs)
    return _once(codes, lambda c: F.when(F.size(F.array_distinct(c)) == F.size(c), 0).otherwise(covered(c)))


def measure(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...)``: what the
    rules look at, counted over the whole text.  Null texts count as empty."""
    without = lambda marks: F.length("text") - F.length(F.translate("text", marks, ""))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def of_words(words: Column) -> Column:
        small = F.filter(words, lambda word: (F.length(word) <= 3) & word.rlike(r"^\p{L}+$"))
        loose = F.filter(words, lambda word: (F.length(word) <= 3) & ~word.rlike(r"[\p{L}\p{N}]"))
        return F.struct(
            F.size(words).alias("n_words"), F.size(small).alias("n_small_words"), F.size(loose).alias("n_loose_marks"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = texts.select(
        "doc_id",
        (F.length("text") - without(WHITE_SPACE)).alias("word_chars"), without(SYMBOLS).alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), without("0123456789").alias("n_digits"),
        without("!").alias("n_shouts"), without(".?").alias("n_stops"),
        F.inline(F.array(F.struct(
            _once(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), of_words).alias("words"), _once(lines, of_lines).alias("lines")
        ))),
    ).select("*", "words.*", "lines.*").drop("words", "lines")
    return counted.select("doc_id", *(F.col(c).cast("long") for c in counted.columns[1:]))


@dataclass(frozen=True)
class VoteModel:
    """``weights[rule][vote]`` is the log-odds for good that a vote adds to ``start``."""

    start: float
    weights: tuple[dict[int, float], ...]

    def probability(self, votes: str = "votes") -> Column:
        odds = F.lit(self.start)
        for k, weight in enumerate(self.weights):
            vote = F.col(votes)[k]
            odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == POOR, weight[POOR]).otherwise(weight[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, steps: int = STEPS) -> VoteModel:
    """Learn from the column ``votes``, an array with a vote of each rule.

    Texts are first taken as good if no rule votes poor, then shares and probabilities are
    worked out in turn.  At most one row for each different set of votes (3 to the power of
    the number of rules) reaches the driver.  Without any texts all are as likely good as poor."""
    groups = [(tuple(v), n) for v, n in votes.groupBy("votes").count().orderBy("votes").collect()]
    kinds = (GOOD, POOR, ABSTAIN)
    rules = range(len(groups[0][0])) if groups else ()
    good = [0.05 if POOR in v else 0.95 for v, _ in groups]
    model = VoteModel(0.0, tuple({k: 0.0 for k in kinds} for _ in RULES))
    for _ in range(steps if groups else 0):
        seen = [[{k: 1.0 for k in kinds} for _ in rules] for _ in range(2)]
        size = [1.0, 1.0]
        for (vote, n), p in zip(groups, good):
            for side, part in enumerate((p * n, (1 - p) * n)):
                size[side] += part
                for rule in rules:
                    seen[side][rule][vote[rule]] += part
        gap = log(size[0]) - log(size[1])
        weights = tuple({k: log(seen[0][r][k]) - log(seen[1][r][k]) - log(size[0] + 2) + log(size[1] + 2) for k in kinds} for r in rules)
        model = VoteModel(gap, weights)
        odds = [gap + sum(weights[r][vote[r]] for r in rules) for vote, _ in groups]
        new = [1 / (1 + exp(-max(-700.0, min(700.0, x)))) for x in odds]
        moved = max(abs(a - b) for a, b in zip(good, new))
        good = new
        if moved < 1e-6:
            break
    return model


def judge(documents: DataFrame, threshold: float = 0.5, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What :func:`measure` counts for each row of ``documents``, with the column ``votes``, the
    probability ``good``, and ``base_failed`` and ``kept``.

    Texts of under 50 words, null and empty ones among them, and texts of which more than
    half the words repeat are refused whatever the rules say.  Repeated rows are judged
    alike, each for itself."""
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    votes = F.array(*(rule.vote() for rule in rules))
    measured = cut(measure(documents).withColumns({"votes": votes, "base_failed": base_failed}))
    scored = measured.withColumn("good", fit_votes(measured.where("NOT base_failed")).probability())
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= threshold))
