"""Scoring texts for toxicity with a linear classifier over character n-grams.

Each text is the set of its character n-grams, hashed into a fixed number of
features. A feature's value is its naive Bayes log-count ratio: how much more
often it occurs in toxic training texts than in others. A logistic regression is
fitted on the scaled features. N-grams that tell nothing have ratios near zero and
hardly count, however many of them a long text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import per_text

SIZES = (3, 4, 5)
FEATURES = 1 << 18
#: Labelled texts used for fitting; of more, a fixed sample by hash of their id.
MAX_EXAMPLES = 12_000
#: Texts, at the overall rate, added to each n-gram's count in either class.
SMOOTHING = 2.0
#: An n-gram counts if its log-count ratio is so many standard errors from zero.
SIGNIFICANCE = 3.0
PENALTY, STEPS, RATE = 1e-2, 100, 0.02


def ngram_features(text: bytes) -> np.ndarray:
    """Sorted numbers of the features that a text has. A-Z count as a-z."""
    points = np.frombuffer(f" {text.lower().decode('utf-8', 'replace')} ".encode("utf-32-le"), "<u4")
    seen = np.zeros(FEATURES, bool)
    mix = np.uint32(0x9E3779B1)
    run = points * mix
    for size in range(2, max(SIZES) + 1):
        if len(points) < size:
            break
        run = (run[:-1] ^ (run[:-1] >> np.uint32(15))) * mix + points[size - 1 :]
        if size in SIZES:
            mixed = run * np.uint32(0x85EBCA6B)
            seen[(mixed ^ (mixed >> np.uint32(13))) & np.uint32(FEATURES - 1)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit_weights(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """One weight per feature and, last, the bias, from labelled texts.

    Without texts of both classes, all texts get the rate of the one class seen.
    """
    weights = np.zeros(FEATURES + 1)
    count = np.array([(~toxic).sum(), toxic.sum()])
    weights[-1] = np.log((count[1] + 0.5) / (count[0] + 0.5))
    if not count.all():
        return weights
    features = [ngram_features(text) for text in texts]
    having = np.zeros((2, FEATURES))
    for found, label in zip(features, toxic):
        having[int(label), found] += 1
    usual = (having.sum(0) + 1) / len(texts)
    less, more = (having + SMOOTHING * usual) / (count[:, None] + SMOOTHING)
    ratio = np.log(more / less)
    ratio[np.abs(ratio) < SIGNIFICANCE * np.sqrt((1 / (having + 0.5)).sum(0))] = 0
    features = [found[ratio[found] != 0] for found in features]
    text = np.repeat(np.arange(len(texts)), [len(found) for found in features])
    feature = np.concatenate(features)
    value = ratio[feature]
    slope, speed, spread = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    for step in range(1, STEPS + 1):
        margin = np.bincount(text, slope[feature] * value, len(texts)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic
        change = np.bincount(feature, error[text] * value, FEATURES) / len(texts) + PENALTY * slope
        speed = 0.9 * speed + 0.1 * change
        spread = 0.999 * spread + 0.001 * change**2
        slope -= RATE * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights[-1] -= 5 * RATE * error.mean()
    weights[:-1] = slope * ratio
    return weights


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist())]
    weights = fit_weights([text or b"" for text, _ in rows], np.array([label for _, label in rows], bool))
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], ["weights"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> bytes:
    """Fit the classifier on the texts that ``labels`` (doc_id, label) marks.

    At most ``max_examples`` labelled ids are used, the first by hash, so the table
    of ids can be broadcast and one task can hold the examples. Null labels are
    left out; an id with several labels is toxic if any of them says so.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("_id")).agg(F.max(F.col(label).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_examples)
    )
    examples = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    fitted = examples.select("_text", "_label").repartition(1).mapInArrow(_fit, "weights binary")
    row = fitted.first()
    return bytes(row["weights"]) if row else fit_weights([], np.zeros(0, bool)).astype("<f4").tobytes()


def _score(weights: np.ndarray, text: bytes) -> float:
    margin = float(weights[ngram_features(text)].sum(dtype=np.float64) + weights[-1])
    return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def score(text: str | Column, weights: bytes) -> Column:
    """How likely each text is toxic, from 0 to 1. Null and empty texts get the overall rate."""
    return per_text(lambda: partial(_score, np.frombuffer(weights, "<f4")), "double")(F.col(text) if isinstance(text, str) else text)
