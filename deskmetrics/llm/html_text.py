"""The main text of web pages, by gradient-boosted trees over the page's blocks.

The trees rate every block: is there article text in it?  The choice for the
whole page is the best one in which no block is kept whose surrounding block
is dropped.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.common import bounded_sample
from deskmetrics.llm.html_blocks import read_page
from deskmetrics.llm.page_layouts import MARK, labelled_page

#: Trees are learned from about so many pages, each laid out anew so many times.
TRAINING_PAGES, LAYOUTS, MOST_TEXTS = 300, 6, 30
TREES, DEPTH = 16, 5
#: The sample is small, so the trees are grown in few tasks.
TRAINING_TASKS = 8
_SPLIT = re.compile(r"If \(feature (\d+) <= ([-\d.eE]+)\)")


class Trees:
    """Decision trees as arrays; ``margins`` gives the log-odds for rows of features."""

    def __init__(self, texts: list[str], weights: list[float]) -> None:
        self.feature, self.limit, self.low, self.high, self.value = [], [], [], [], []
        self.roots = [self._read(iter(text.splitlines()[1:]), weight) for text, weight in zip(texts, weights)]
        self.feature, self.low, self.high = (np.array(x) for x in (self.feature, self.low, self.high))
        self.limit, self.value = np.array(self.limit, np.float32), np.array(self.value)

    def _read(self, lines: Iterator[str], weight: float) -> int:
        line, k = next(lines).strip(), len(self.feature)
        split = _SPLIT.match(line)
        for column, value in ((self.feature, int(split[1]) if split else 0), (self.limit, float(split[2]) if split else np.inf), (self.low, k),
                              (self.high, k), (self.value, 0.0 if split else 2 * weight * float(line.rpartition(" ")[2]))):
            column.append(value)
        if split:
            self.low[k] = self._read(lines, weight)
            next(lines)
            self.high[k] = self._read(lines, weight)
        return k

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = np.where(rows[each, self.feature[at]] <= self.limit[at], self.low[at], self.high[at])
            total += self.value[at]
        return total


def fit_trees(pages: DataFrame, size: int = TRAINING_PAGES) -> Trees | None:
    """Learn from the texts of about ``size`` rows of page_id and html. None if they hold no text."""

    def laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, labels = [], []
            for page_id, source in zip(batch["page_id"], batch["html"]):
                texts = [html.escape(x.replace(MARK, "")) for x in read_page(source).texts if x]
                texts = [x for x in texts if x.strip()][-MOST_TEXTS:]
                for k in range(LAYOUTS if texts else 0):
                    page = read_page(labelled_page(texts, int(page_id) * LAYOUTS + k))
                    holds = [MARK in (x or "") for x in page.texts]
                    for n in range(len(holds) - 1, 0, -1):
                        holds[page.parents[n]] |= holds[n]
                    features += page.features.astype(float).tolist()
                    labels += map(float, holds)
            yield pd.DataFrame({"row": features, "label": labels})

    usable = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(0)).alias("page_id"), F.col("html").cast("string").alias("html")).where("html is not null")
    rows = bounded_sample(usable, "page_id", size).mapInPandas(laid_out, "row array<double>, label double")
    rows = rows.select(array_to_vector("row").alias("features"), "label").repartition(TRAINING_TASKS).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.4, seed=5).fit(rows)
        return Trees([tree.toDebugString for tree in model.trees], model.treeWeights)
    finally:
        rows.unpersist()


def kept_blocks(parents: list[int], margins: np.ndarray) -> list[bool]:
    """The best choice of blocks by the sum of their log-odds, in which every kept block's parent is kept too."""
    worth = margins.tolist()
    for k in range(len(parents) - 1, 0, -1):
        if worth[k] > 0:
            worth[parents[k]] += worth[k]
    kept = [True] * len(parents)
    for k in range(1, len(parents)):
        kept[k] = kept[parents[k]] and worth[k] > 0
    return kept


def main_text(source: Column, trees: Trees | None) -> Column:
    """The article's text of each page's html: its blocks in page order, joined by one space.

    Null, empty and text-free pages give an empty text, and so do all pages
    if there was nothing to learn from.
    """

    @F.pandas_udf("string")
    def extracted(sources: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(sources), 64):
            pages = [read_page(x) for x in sources.iloc[start : start + 64]]
            if trees is None:
                out += [""] * len(pages)
                continue
            margins = trees.margins(np.concatenate([page.features for page in pages]))
            at = 0
            for page in pages:
                kept = kept_blocks(page.parents, margins[at : at + len(page.parents)])
                at += len(page.parents)
                out.append(" ".join(text for text, keep in zip(page.texts, kept) if keep and text))
        return pd.Series(out, index=sources.index, dtype=object)

    return extracted(source)
