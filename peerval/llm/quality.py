"""Score document quality with histogram gradient-boosted trees.

Trees split on binned statistics of the whole text and are stored as flat
arrays, so a batch of documents walks each tree level in one numpy step.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerval.llm.sampling import bounded_sample

BINS = 64


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; all 0 for null and empty texts."""
    text = text or ""
    words = text.split()
    n, chars = len(words), max(len(text), 1)
    if not n:
        return [0.0] * 20
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()] or [""]
    letters = text.translate(_TO_CLASS)
    upper, lower, digits, blanks, marks, stops = (letters.count(x) for x in "Aa0 !.")
    lengths = np.fromiter(map(len, words), np.int64, n)
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(n),
        np.log1p(chars),
        float(lengths.mean()),
        float(lengths.std()),
        float(lengths.max()),
        len(counts) / n,
        pairs / max(n - 1, 1),
        max(counts.values()) / n,
        sum(c for _, c in counts.most_common(10)) / n,
        upper / chars,
        lower / chars,
        digits / chars,
        blanks / chars,
        marks / chars,
        stops / n,
        float(np.mean(lengths <= 2)),
        len(lines) / n,
        len(set(lines)) / len(lines),
        sum(x.rstrip().endswith((".", "!", "?", '"')) for x in lines) / len(lines),
        sum(w[:1].isupper() for w in counts) / len(counts),
    ]


class _Classes(dict):
    """Character classes for str.translate: capital, small or other letter, digit, blank, full stop or comma, other mark."""

    def __missing__(self, code: int) -> str:
        x = chr(code)
        kind = "A" if x.isupper() else "a" if x.isalpha() else "0" if x.isdigit() else " " if x.isspace() else "." if x in ".," else "!"
        self[code] = kind
        return kind


_TO_CLASS = _Classes()


@dataclass
class BoostedTrees:
    """Complete trees of equal depth; node i has the children 2i+1 and 2i+2."""

    edges: np.ndarray  # bin edges, one row per statistic
    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # go right if the bin is above
    value: np.ndarray  # tree x leaf
    start: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        binned, rows, total = self.bins(x), np.arange(len(x)), np.full(len(x), self.start)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (binned[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, penalty: float = 5.0) -> BoostedTrees:
    """Fit by Newton steps on the log loss, choosing splits from histograms of gradients."""
    n, inner = len(x), 2**depth - 1
    if not n:
        return BoostedTrees(np.zeros((x.shape[1], 0)), np.zeros((0, inner), int), np.zeros((0, inner), int), np.zeros((0, inner + 1)), 0.0)
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    rate_of_1 = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(edges, np.zeros((trees, inner), int), np.full((trees, inner), BINS), np.zeros((trees, inner + 1)), float(np.log(rate_of_1 / (1 - rate_of_1))))
    binned, total = model.bins(x), np.full(n, model.start)
    columns = x.shape[1]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * columns + np.arange(columns)) * BINS + binned
            shape = (width, columns, BINS)
            g, h = (np.bincount(slot.ravel(), np.repeat(v, columns), width * columns * BINS).reshape(shape).cumsum(axis=2) for v in (slope, bend))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
            best = gain.reshape(width, -1).argmax(axis=1)
            useful = gain.reshape(width, -1).max(axis=1) > 1e-9
            model.feature[t, first : first + width] = best // BINS
            model.threshold[t, first : first + width] = np.where(useful, best % BINS, BINS)
            node = 2 * node + 1 + (binned[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        total += model.value[t, leaf]
    return model


def _statistics(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"x": [text_statistics(t) for t in frame["text"]], "y": frame["quality"]})


def train_quality(docs: DataFrame, labels: DataFrame, at_most: int = 20_000) -> BoostedTrees:
    """Fit on at most ``at_most`` labelled documents (doc_id, quality 0 or 1).

    Labels without id or value are left out; of several for one document the
    lowest counts.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    sample = bounded_sample(known, "doc_id", at_most)
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "quality").mapInPandas(_statistics, "x array<double>, y double").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(text_statistics("")))
    order = np.lexsort((*x.T, rows["y"].to_numpy(float)))
    return fit_trees(x[order], rows["y"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with ``score``: how likely quality 1 is, from the whole text alone.

    Null and empty texts are scored too.  A column named score is replaced.
    """
    columns = [c for c in docs.columns if c != "score"]

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_statistics(t) for t in text], float).reshape(len(text), -1)))

    return docs.select(*(F.col(f"`{c}`") for c in columns), score(F.col("text")).alias("score"))


def training_rows(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether a row is for training: its id's checksum is not in the held-out ``fold``.  A null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds != fold, F.lit(False))
