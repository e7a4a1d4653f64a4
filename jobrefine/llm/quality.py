"""Quality classifier: a factorisation machine over hashed words and text structure.

Features of a text are its hashed words, each weighted by one over the square root
of their number, and one indicator per structure statistic and length measure,
for the band its value falls into.  The machine adds a weight per feature and a
low-rank weight per pair of features.  The pairs take linear time, since their
sum is half the difference between the square of the sum and the sum of squares.

Defined results: a null text is the empty text and gets a score like any other;
rows are scored one by one; without labelled rows every score is one half.
Labels only teach; they, the language, the source and the id are no features.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.llm.sampling import fold, labelled_sample, read_documents, small_batches
from jobrefine.sources.tables import read_table

#: Labelled documents the model is fitted on, at most; word buckets; rank of the pair weights.
SAMPLE_ROWS = 4000
WORD_BUCKETS = 1 << 14
RANK = 8
BANDS = 24
ACCEPT = 0.3

#: Kinds of bytes: control and space, digit, upper case, lower case, punctuation, non-ASCII.
KIND = np.array([
    0 if b <= 32 or b == 127 else 1 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 3 if 97 <= b <= 122
    else 4 if b < 128 else 5 for b in range(256)
])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct feature numbers of a text, how often each occurs, and its weight."""
    raw = text.encode()
    words = raw.translate(LOWER).split()
    buckets = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_BUCKETS
    bucket, count = np.unique(buckets, return_counts=True)
    kinds = np.bincount(KIND[np.frombuffer(raw, np.uint8)], minlength=6) / max(1, len(raw))
    lines = raw.split(b"\n")
    total = max(1, len(words))
    ends = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words)
    repeats = sum(map(eq, words, words[1:]))
    ratios = [*kinds, len(set(words)) / total, len(set(lines)) / len(lines), ends / total, repeats / total]
    sizes = [len(raw), len(words), len(lines), len(raw) // total, max(map(len, words), default=0)]
    bands = [int(r * (BANDS - 1)) for r in ratios] + [min(BANDS - 1, s.bit_length()) for s in sizes]
    extra = WORD_BUCKETS + BANDS * np.arange(len(bands)) + np.array(bands)
    weight = np.concatenate([np.full(len(bucket), total**-0.5), np.ones(len(bands))])
    return np.concatenate([bucket, extra]), np.concatenate([count, np.ones(len(bands))]), weight


@dataclass
class FactorisationMachine:
    """Weights of a fitted machine."""

    bias: float
    linear: np.ndarray
    pairs: np.ndarray

    def logit(self, feature: np.ndarray, count: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """The score before squashing, and the weighted sum of the pair vectors."""
        vectors, mass = self.pairs[feature], count * weight
        total = mass @ vectors
        squares = (mass * weight) @ (vectors * vectors)
        return self.bias + mass @ self.linear[feature] + 0.5 * float(total @ total - squares.sum()), total

    def score(self, text: str) -> float:
        """Probability that the text is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.logit(*features(text))[0], -30, 30))))


def fit(labels: list[int], texts: list[str], epochs: int = 6, rate: float = 0.1) -> FactorisationMachine:
    """Fit by stochastic gradient descent with per-feature step sizes."""
    rng = np.random.default_rng(0)
    size = WORD_BUCKETS + BANDS * 16
    share = (sum(labels) + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.02, (size, RANK)))
    rows = [features(t) for t in texts]
    seen_linear, seen_pairs = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    for _ in range(epochs):
        for n in rng.permutation(len(rows)):
            feature, count, weight = rows[n]
            logit, total = model.logit(feature, count, weight)
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[n]
            mass = count * weight
            step = error * mass + 1e-5 * model.linear[feature]
            seen_linear[feature] += step * step
            model.linear[feature] -= rate * step / np.sqrt(seen_linear[feature])
            vectors = model.pairs[feature]
            step = error * (mass[:, None] * total - (mass * weight)[:, None] * vectors) + 1e-5 * vectors
            seen_pairs[feature] += step * step
            model.pairs[feature] -= rate * step / np.sqrt(seen_pairs[feature])
            model.bias -= 0.01 * error
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` of the labelled documents; ``labels`` has ``doc_id`` and ``label`` 0 or 1."""
    rows = labelled_sample(docs, labels, sample_rows).toArrow()
    return fit(rows.column("label").to_pylist(), rows.column("text").to_pylist())


def quality_score(model: FactorisationMachine, text: Column, spark: SparkSession) -> Column:
    """The model's score of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def _teaching_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")


def drop_poor_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents that score at least ``accept``, with all their columns."""
    model = train(docs, labels)
    return docs.where(quality_score(model, docs["text"], docs.sparkSession) >= accept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids never teaches the model."""
    docs = read_documents(spark, data_dir)
    model = train(docs, _teaching_labels(spark, data_dir))
    scored = docs.select("doc_id", quality_score(model, docs["text"], spark).alias("score"))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= ACCEPT, 1).otherwise(0).alias("predicted"),
    )


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that the classifier rejects."""
    small_batches(spark)
    return drop_poor_documents(docs, _teaching_labels(spark, data_dir))
