"""Quality scores for texts from a kernel classifier on simple statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.  Each
partition of the labelled texts sums its part of the normal equations, the sums give
ridge weights, and isotonic regression on labelled texts that the weights have not seen
turns the ridge score into a share of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooc_embed.workspace import cut

FEATURES, WIDTH, RIDGE = 256, 3.0, 1e-3
#: Labelled texts that a model is fitted to, about; more are thinned by a hash of the id.
MOST_ROWS = 200_000
PARTS = 16
BINS = 1000
STATISTICS = 18


def statistics(text: str | None) -> np.ndarray:
    """Length, words, lines, repetition and kinds of characters of a whole text."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    n, n_words = max(len(data), 1), max(len(words), 1)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    marks = kinds[33:127].sum() - upper - lower - digits
    stops = kinds[46] + kinds[44]
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)),
        len(set(words)) / np.sqrt(n_words), len(set(words)) / n_words, len(set(lines)) / len(lines),
        np.log(n / n_words), np.log1p(max(map(len, words), default=0)),
        upper / n, digits / n, marks / n, (marks - stops) / n, stops / n_words,
        kinds[33] / n_words, kinds[124] / n_words, kinds[128:].sum() / n, kinds[32] / n,
        sum(word[:1].isupper() for word in words) / n_words,
    ])


def _table(text: pd.Series) -> np.ndarray:
    return np.stack([statistics(t) for t in text]) if len(text) else np.empty((0, STATISTICS))


@dataclass
class QualityModel:
    """A fitted classifier; some thousand numbers, whatever it was fitted to."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, table: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(0)
        directions = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
        turns = draw.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((table - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + turns)
        return np.hstack([waves, np.ones((len(table), 1))])

    def raw(self, table: np.ndarray) -> np.ndarray:
        return self.features(table) @ self.weights

    def score(self, text: str | Column) -> Column:
        """The share of good texts among labelled ones like ``text``, from 0 to 1."""
        model = self

        @F.pandas_udf("double")
        def scored(text: pd.Series) -> pd.Series:
            return pd.Series(np.interp(model.raw(_table(text)), model.steps, model.shares))

        return scored(text)


def isotonic(score: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean score and share of good texts of each step of the best rising function."""
    steps: list[list[float]] = []
    for at, g, k in zip(score, good, n):
        steps.append([at * k, g, k])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    at, good, n = np.array(steps).T
    return at / n, good / n


def _tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "statistics": list(_table(batch["text"]))})


def fit_quality(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> QualityModel:
    """Learn from ``labels`` ``(doc_id, quality)``, 1 for good texts and 0 for others.

    Ids with several labels get their mean; null labels are left out.  Every fourth
    labelled text, by a hash of its id, serves the isotonic step only.  Without labels
    every text scores 0.5."""
    wanted = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    wanted = cut(wanted)
    share = min(1.0, most_rows / max(wanted.count(), 1))
    wanted = wanted.where(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    tables = documents.select("doc_id", "text").mapInPandas(_tables, "doc_id long, statistics array<double>")
    rows = tables.join(wanted, "doc_id").withColumn("later", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    rows = cut(rows.repartition(PARTS))
    spread = rows.agg(*(f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(STATISTICS))).first()
    if spread[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(spread, float).reshape(2, STATISTICS)
    model = QualityModel(mean, np.maximum(scale, 1e-9), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(np.stack(batch["statistics"])) if len(batch) else np.empty((0, FEATURES + 1))
            total += x.T @ np.column_stack([x, batch["quality"].to_numpy(float)])
        yield pd.DataFrame({"total": [total.ravel()]})

    parts = rows.where("NOT later").mapInPandas(sums, "total array<double>").toPandas()["total"]
    total = sum(np.asarray(p, float) for p in parts).reshape(FEATURES + 1, FEATURES + 2)
    strength = RIDGE * max(total[-1, -2], 1.0) / FEATURES * np.eye(FEATURES + 1)
    strength[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + strength, total[:, -1])

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = model.raw(np.stack(batch["statistics"]))
                yield pd.DataFrame({"bin": np.clip(np.round(raw * BINS), -BINS, 2 * BINS).astype(int), "quality": batch["quality"]})

    counted = (
        rows.where("later").mapInPandas(bins, "bin long, quality double").groupBy("bin")
        .agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    )
    if len(counted):
        model.steps, model.shares = isotonic(counted["bin"].to_numpy() / BINS, counted["good"].to_numpy(), counted["n"].to_numpy())
    else:  # too few labels to set some apart
        model.steps, model.shares = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model
