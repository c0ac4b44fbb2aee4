"""How filters on text interact: what each removes in every order they could run in.

Filters: A, too few words; B, too few different words; C, too many capitals; D, marks that
prose does not need; E, a copy of an earlier text.  Words are counted by a sparse
document-term matrix.  Each document is then no more than the set of filters it fails, so
all orders follow from one small table of how many documents fail which set.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooc_embed.llm.term_matrix import term_matrix
from cooc_embed.workspace import cut

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, MARKS = 50, 65, 5, r"[#$%&*|]"


def failed_filters(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)``: for each row of ``documents`` its source, empty if null,
    and one bit for each filter it fails, A the lowest.

    Null texts are empty, fail A, and are copies of each other.  A text is a copy if a row
    with a smaller id has the same; rows that share an id are not copies of each other, and
    rows without an id are never copies."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.unhex(F.md5(text)).alias("text_code"),
        (F.when(100 * capitals > MOST_CAPITALS * F.length(text), 4).otherwise(0) + F.when(text.rlike(MARKS), 8).otherwise(0)).alias("marks"),
    )
    rows = cut(term_matrix(rows).row_totals())
    # joined by id and text, so that a text with very many copies is not one key
    first = rows.groupBy("text_code").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    few = F.when(F.col("n_words") < LEAST_WORDS, 1).otherwise(0)
    same = F.when(100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words"), 2).otherwise(0)
    copy = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 16).otherwise(0)
    return rows.join(first, ["doc_id", "text_code"], "left").select("doc_id", "part", (few + same + F.col("marks") + copy).alias("failed"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the five filters and step: how many documents the step
    removes and leaves, and what the other filters have to do with it.

    ``redundant`` documents fail the filter but went earlier, ``unique_fails`` fail no other;
    ``good_lost`` and ``toxic_lost`` are removed ones that ``labels`` call so (by any of the
    labels of an id); ``shapley`` is what the filter removes, summed over all orders."""
    is_one = lambda name: F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(name)
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    groups = (
        failed_filters(documents).join(known, "doc_id", "left").groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    spark, count = documents.sparkSession, len(FILTERS)
    turns = [  # a filter after a set of others, and in how many orders that happens
        (sum(1 << k for k in before), 1 << k, factorial(len(before)) * factorial(count - 1 - len(before)))
        for k in range(count) for n in range(count) for before in combinations([j for j in range(count) if j != k], n)
    ]
    turns = F.inline(F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(("before", "own", "orders"), turn))) for turn in turns)))
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda what, when: F.sum(F.when(when, F.col(what)).otherwise(0))
    steps = groups.select("*", turns).groupBy("part", "before", "own", "orders").agg(
        total("n", ~fails & ~earlier).alias("kept"), total("n", fails & ~earlier).alias("removed"), total("n", fails & earlier).alias("redundant"),
        total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"), total("toxic", fails & ~earlier).alias("toxic_lost"),
    )
    steps = cut(steps)
    worth = steps.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    orders = [
        ("".join(FILTERS[k] for k in order), at + 1, sum(1 << k for k in order[:at]), 1 << order[at])
        for order in permutations(range(count)) for at in range(count)
    ]
    orders = F.broadcast(spark.createDataFrame(orders, "filter_order string, step int, before int, own int"))
    return steps.join(worth, ["part", "own"]).join(orders, ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
