"""Quality rules: fixed limits on repetition and length, then a learnt verdict.

The verdict comes from a logistic regression over hashed n-grams of words and
characters.  Its weights are learnt on a bounded sample of labelled documents
and its output is calibrated on a part of the sample that the weights never
saw, so that a fixed threshold means the same share of good documents in every
corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import read_corpus
from viewcraft.llm.samples import labelled_sample
from viewcraft.llm.statistics import rule_counts
from viewcraft.llm.words import Words, text_pieces

#: Hash buckets for word n-grams, and as many again for character n-grams.
BUCKETS = 1 << 11
#: At most this many labelled documents are used to fit a model.
SAMPLE_ROWS = 4_000
#: A document is kept if label 1 is at least this likely.
KEEP_PROBABILITY = 0.3
#: Texts with fewer words fail, as do texts with a larger share (in percent)
#: of their words inside repeated passages.
LEAST_WORDS, MOST_REPEATED = 20, 30

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _grams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and buckets of word 1- and 2-grams, and of 3- and 4-byte grams."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    out = [(words.row, (words.hash >> shift).astype(np.int64))]
    at, pairs = words.windows(2)
    out.append((words.row[at], (pairs >> shift).astype(np.int64)))
    data, row = words.data.astype(np.uint32), np.repeat(np.arange(words.rows), np.diff(words.offsets))
    gram = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else data[:0]
    shift32 = np.uint32(32 - BUCKETS.bit_length() + 1)
    for size, grams in ((3, gram), (4, gram[:-1] | data[3:] << 24 if len(data) > 3 else data[:0])):
        same = row[: len(grams)] == row[size - 1 : size - 1 + len(grams)]
        out.append((row[: len(grams)][same], (grams[same] * np.uint32(2654435761) >> shift32).astype(np.int64) + BUCKETS))
    return out


def _gram_totals(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """How many word and how many character n-grams each text has, at least 1."""
    count, size = np.diff(words.first), np.diff(words.offsets)
    grams = np.maximum(2 * count - 1, 0), np.maximum(size - 2, 0) + np.maximum(size - 3, 0)
    return tuple(np.maximum(g, 1) for g in grams)


def _shares(words: Words) -> np.ndarray:
    """Each text's n-gram shares by bucket, words and characters apart."""
    counts = np.zeros((words.rows, 2 * BUCKETS))
    for rows, bucket in _grams(words):
        counts += np.bincount(rows * 2 * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
    of_words, of_characters = _gram_totals(words)
    counts[:, :BUCKETS] /= of_words[:, None]
    counts[:, BUCKETS:] /= of_characters[:, None]
    return counts


@dataclass(frozen=True)
class TextModel:
    """Weights per bucket, and the line that calibrates their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, words: Words) -> np.ndarray:
        """Probability of label 1 for each text."""
        parts = [np.bincount(rows, self.weights[bucket], words.rows) for rows, bucket in _grams(words)]
        of_words, of_characters = _gram_totals(words)
        total = (parts[0] + parts[1]) / of_words + (parts[2] + parts[3]) / of_characters
        return 1 / (1 + np.exp(-(self.slope * total + self.offset)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int, rate: float, decay: float) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant term,
    by gradient descent with momentum."""
    weights = speed = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) - y
        slope = np.append(x.T @ error / len(y) + decay * weights[:-1], error.mean())
        speed = 0.9 * speed - rate * slope
        weights = weights + speed
    return weights


def fit_text_model(x: np.ndarray, y: np.ndarray) -> TextModel:
    """Fit weights on four fifths of the rows and calibrate on the others.

    With too few rows, or one label only, every text gets the smoothed share
    of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    last = np.arange(len(y)) % 5 == 4
    if min(len(np.unique(y[last])), len(np.unique(y[~last]))) < 2:
        return TextModel(np.zeros(2 * BUCKETS), 1.0, float(np.log(share / (1 - share))))
    # Frequent and rare buckets count alike once divided by their spread.
    scale = 1 / (np.sqrt(len(x.T)) * (x[~last].std(axis=0) + 1e-4))
    weights = scale * _fit_logistic(x[~last] * scale, y[~last], steps=300, rate=1.0, decay=1e-4)[:-1]
    total = x[last] @ weights
    middle, spread = total.mean(), total.std() or 1.0
    slope, offset = _fit_logistic((total[:, None] - middle) / spread, y[last], steps=300, rate=0.5, decay=1e-3)
    return TextModel(weights, slope / spread, offset - slope * middle / spread)


def fit_quality_text(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> TextModel:
    """Learn the ``quality`` label from n-grams of at most ``rows`` texts."""

    def features(batches):
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column("text"), 1 << 18):
                x = _shares(Words(data, offsets)).astype("<f4")
                ids, label = (batch.column(c).slice(first, end - first) for c in ("doc_id", "label"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([r.tobytes() for r in x]), label], ["doc_id", "x", "label"])

    sample = labelled_sample(documents, labels, "quality", rows).select("doc_id", "text", "label")
    got = sample.mapInArrow(features, "doc_id long, x binary, label int").toPandas()
    got = got.sort_values(["doc_id", "label", "x"])
    x = np.frombuffer(b"".join(got["x"]), dtype="<f4").reshape(len(got), 2 * BUCKETS)
    return fit_text_model(x, got["label"].to_numpy(dtype=float))


def rule_report(text: Column, model: TextModel) -> Column:
    """Counts behind the fixed rules and the learnt probability, as a struct.

    A null text counts as empty.
    """

    def report(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in text_pieces(texts):
            words = Words(data, offsets)
            parts.append({**rule_counts(words), "probability": model.probabilities(words)})
        names = [field.split()[0] for field in _COUNTS.split(", ")]
        columns = [np.concatenate([*(p[n] for p in parts), np.empty(0, dtype=np.int64)]) for n in names]
        likely = np.concatenate([*(p["probability"] for p in parts), np.empty(0)])
        return pa.StructArray.from_arrays([pa.array(c) for c in (*columns, likely)], [*names, "probability"])

    return F.arrow_udf(report, f"{_COUNTS}, probability double")(text)


def apply_rules(documents: DataFrame, model: TextModel, least: float = KEEP_PROBABILITY) -> DataFrame:
    """One row of counts and verdicts for each row of ``documents``.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words and texts
    that mostly repeat themselves; of the others, ``kept`` marks those that the
    model finds good.  Empty and null texts fail.
    """
    report = documents.select("doc_id", rule_report(F.col("text"), model).alias("report")).select("doc_id", "report.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return report.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= least))


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    documents = read_corpus(spark, data_dir, "documents")
    return apply_rules(documents, fit_quality_text(documents, read_corpus(spark, data_dir, "labels")))
