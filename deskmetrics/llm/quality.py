"""Text quality by regularised quadratic discriminant analysis.

Each class of labelled texts is a normal distribution of document statistics.
Its covariance is shrunk towards the one both classes share and towards the
diagonal, so that it always has a Cholesky factor; the factors are kept with
the model.  A text's score is the probability of class 1 by the difference of
the log densities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of the common covariance and of the diagonal in each class's covariance.
SHARED, DIAGONAL = 0.2, 0.1
_PUNCTUATION = b".,;:!?"
_KINDS = np.full(256, 4, np.uint8)
for _kind, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", _PUNCTUATION, b" \t\r\n")):
    _KINDS[list(_members)] = _kind
_KINDS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 5


def statistics(text: str | None) -> list[float]:
    """Roots and logarithms of what a text's characters, words and lines are like."""
    data = (text or "").encode("utf-8", "replace")
    upper, digits, stops, blanks, symbols, _ = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=6) / max(len(data), 1)
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
    counts, n = Counter(words), max(len(words), 1)
    return [
        np.log1p(len(words)), *np.sqrt([upper, digits, stops, blanks, symbols]),
        np.log1p(sum(map(len, words)) / n),
        len(counts) / n ** 0.8,
        np.sqrt(max(counts.values(), default=0) / n),
        np.sqrt(sum(a == b for a, b in zip(words, words[1:])) / n),
        np.sqrt(1 - len(set(lines)) / max(len(lines), 1)),
        np.log1p(len(words) / max(len(lines), 1)),
        np.sqrt(data.count(b"!") / n), np.sqrt(data.count(b" | ") / n),
    ]


class Gaussian(NamedTuple):
    """A class: mean, inverse of the covariance's Cholesky factor, log of prior and density at the mean."""

    mean: np.ndarray
    whitener: np.ndarray
    peak: float


class QualityModel(NamedTuple):
    low: Gaussian
    high: Gaussian

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        low, high = (c.peak - ((rows - c.mean) @ c.whitener.T).__pow__(2).sum(axis=1) / 2 for c in self)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts, sums and sums of products per class, with a leading 1 among the statistics."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for quality, part in batch.groupby("quality"):
            rows = np.array([[1.0, *x] for x in part["statistics"]])
            sums[quality] = sums.get(quality, 0) + rows.T @ rows
    for quality, total in sums.items():
        yield pd.DataFrame({"quality": quality, "place": np.arange(total.size), "value": total.ravel()})


def text_statistics(text: Column) -> Column:
    """The statistics of each text as an array. Null counts as empty."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([list(map(float, statistics(x))) for x in texts], index=texts.index, dtype=object)

    return described(text)


def fit_quality(rows: DataFrame) -> QualityModel | None:
    """Learn from all rows of statistics and quality (0 or 1; others are ignored). None if a class has no row."""
    size = 1 + len(statistics(""))
    sums = (rows.select("statistics", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
            .mapInPandas(_moments, "quality int, place int, value double")
            .groupBy("quality", "place").agg(F.sum("value").alias("value")).toPandas())
    if sums["quality"].nunique() < 2:
        return None
    sums = {k: p.sort_values("place")["value"].to_numpy().reshape(size, size) for k, p in sums.groupby("quality")}
    n = {k: s[0, 0] for k, s in sums.items()}
    mean = {k: s[0, 1:] / n[k] for k, s in sums.items()}
    scatter = {k: s[1:, 1:] - n[k] * np.outer(mean[k], mean[k]) for k, s in sums.items()}
    shared = (scatter[0] + scatter[1]) / (n[0] + n[1])
    classes = []
    for k in (0, 1):
        own = (1 - SHARED) * scatter[k] / n[k] + SHARED * shared
        own = (1 - DIAGONAL) * own + np.diag(DIAGONAL * own.diagonal() + 1e-4)
        factor = np.linalg.cholesky(own)
        classes.append(Gaussian(mean[k], np.linalg.inv(factor), float(np.log(n[k] / (n[0] + n[1])) - np.log(factor.diagonal()).sum())))
    return QualityModel(*classes)


def quality_score(described: Column, model: QualityModel | None) -> Column:
    """The probability (0 to 1) that a text of these statistics is of class 1; 0.5 for all texts without a model."""

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        if model is None or rows.empty:
            return pd.Series(0.5, index=rows.index)
        return pd.Series(model.scores(np.stack(rows.to_list())), index=rows.index)

    return scored(described)
