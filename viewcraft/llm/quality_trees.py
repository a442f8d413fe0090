"""Quality scores from gradient-boosted trees over document statistics.

The trees are grown on histograms: every statistic is cut into at most
``BINS`` ranges of equal frequency, and a split is chosen from sums of
gradients per range.  A fitted model is three arrays, so that a task scores a
whole batch of documents by moving all of them down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import read_corpus
from viewcraft.llm.samples import held_out, labelled_sample
from viewcraft.llm.statistics import FEATURES, feature_matrix
from viewcraft.llm.words import Words, text_pieces

BINS = 64
#: At most this many labelled documents are used to fit a model.
SAMPLE_ROWS = 20_000
#: Documents that score below this are rejected.
KEEP_SCORE = 0.3


@dataclass(frozen=True)
class TreeModel:
    """Full binary trees: node ``i`` of a tree has children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # tree x inner node
    leaf: np.ndarray  # tree x leaf
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2) -> TreeModel:
    """Fit boosted trees to rows ``x`` with 0/1 labels ``y``.

    Without rows, or with one label only, the model gives every document the
    smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    if len(np.unique(y)) < 2:
        trees = 0
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if trees else []
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], axis=1) if trees else x
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            for f, edges in enumerate(cuts):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain[:, len(edges) :] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                feature[t, first : first + width][better] = f
                threshold[t, first : first + width][better] = edges[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t][node]] > threshold[t][node])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf[t] = rate * g / (h + 1)
        total += leaf[t][node - inner]
    return TreeModel(feature, threshold, leaf, base)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> TreeModel:
    """Learn the ``quality`` label from statistics of at most ``rows`` texts."""

    def features(batches):
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column("text")):
                x = feature_matrix(Words(data, offsets))
                label = batch.column("label").slice(first, end - first)
                yield pa.RecordBatch.from_arrays([pa.array(list(x)), label], ["x", "label"])

    sample = labelled_sample(documents, labels, "quality", rows).select("text", "label")
    got = sample.mapInArrow(features, "x array<double>, label int").toPandas()
    x = np.array(got["x"].tolist(), dtype=float).reshape(len(got), len(FEATURES))
    order = np.lexsort((got["label"].to_numpy(dtype=float), *x.T)) if len(got) else []
    return fit_trees(x[order], got["label"].to_numpy(dtype=float)[order])


def quality_score(text: Column, model: TreeModel) -> Column:
    """Quality of each text from 0 to 1; null and empty texts are scored as
    texts without words."""

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(feature_matrix(Words(d, o))) for _, _, d, o in text_pieces(texts)]
        return pa.array(np.concatenate([*parts, np.empty(0)]))

    return F.arrow_udf(score, "double")(text)


def keep_good(documents: DataFrame, model: TreeModel, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``documents`` whose text scores ``least`` or more.

    All columns stay as they are; only ``text`` is looked at, so nulls, repeated
    rows and repeated ids in other columns make no difference.
    """
    return documents.where(quality_score(F.col("text"), model) >= least)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths.

    ``held_out`` marks the documents whose labels the model never sees.
    """
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_quality(documents, read_corpus(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
