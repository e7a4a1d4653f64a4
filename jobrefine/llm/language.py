"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its lower-cased byte n-grams, and a linear
softmax over that mean names the language.  Embeddings and softmax are trained
together by stochastic gradient descent on a bounded sample.  Part of the sample
is kept back to set the softmax temperature and the score below which an answer
isn't trusted.

Defined results: a null text and a text without letters are ``und`` with score 0
and aren't accepted; rows are judged one by one.  Only the text is looked at.
Without labelled rows every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.llm.sampling import fold, labelled_sample, read_documents

#: Labelled documents the model is fitted on, at most; subword buckets; embedding width.
SAMPLE_ROWS = 2000
BUCKETS = 1 << 15
WIDTH = 16
UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    """Buckets of all byte n-grams of two to four bytes, with a space at either end."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    grams, code = [], raw
    for n in range(1, 4):
        code = code[:-1] * np.uint32(0x01000193) ^ raw[n:]
        grams.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15))
    return np.concatenate(grams)


@dataclass
class LanguageModel:
    """Softmax input per subword bucket (embedding times weights), and how to read it."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    trusted_from: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        z = (self.logits[subwords(text)].mean(axis=0) + self.bias) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated score, and whether the score is high enough to trust."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        p = self.probabilities(text)
        best = int(p.argmax())
        return self.languages[best], float(min(1.0, p[best])), bool(p[best] >= self.trusted_from)


def fit(labels: list[str], texts: list[str], epochs: int = 5, rate: float = 0.5) -> LanguageModel:
    """Train on four fifths of the rows and calibrate on the rest."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(0)
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    weights, bias = rng.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    kept_back = len(texts) // 5
    rows = []
    for label, text in zip(labels[kept_back:], texts[kept_back:], strict=True):
        bucket, count = np.unique(subwords(text), return_counts=True)
        rows.append((languages.index(label), bucket, count / count.sum()))
    for epoch in range(epochs):
        for n in rng.permutation(len(rows)):
            target, bucket, share = rows[n]
            mean = share @ embedding[bucket]
            z = mean @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[target] -= 1
            step = rate / (1 + epoch)
            # A bucket's share of a text is small, so embeddings take longer steps.
            embedding[bucket] -= 20 * step * share[:, None] * (weights @ error)
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
    model = LanguageModel(languages, (embedding @ weights).astype(np.float32), bias)
    _calibrate(model, labels[:kept_back], texts[:kept_back])
    return model


def _calibrate(model: LanguageModel, labels: list[str], texts: list[str]) -> None:
    """Choose the temperature of least loss, then the score that 99.5 % of right answers reach."""
    if not texts:
        return
    z = np.array([model.logits[subwords(t)].mean(axis=0) + model.bias for t in texts])
    target = np.array([model.languages.index(x) for x in labels])

    def log_probabilities(temperature: float) -> np.ndarray:
        scaled = z / temperature
        top = scaled.max(axis=1, keepdims=True)
        return scaled - top - np.log(np.exp(scaled - top).sum(axis=1, keepdims=True))

    def loss(temperature: float) -> float:
        return -log_probabilities(temperature)[np.arange(len(target)), target].mean()

    model.temperature = float(min(np.geomspace(0.05, 5, 40), key=loss))
    p = np.exp(log_probabilities(model.temperature))
    right = p.argmax(axis=1) == target
    if right.any():
        model.trusted_from = float(np.quantile(p.max(axis=1)[right], 0.005))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``sample_rows`` documents; ``labels`` has ``doc_id`` and ``label``, a language."""
    rows = labelled_sample(docs, labels, sample_rows).toArrow()
    return fit(rows.column("label").to_pylist(), rows.column("text").to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([x[n] for x in found], kind)
                       for n, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return source.mapInArrow(scan, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids never teaches the model."""
    docs = read_documents(spark, data_dir)
    labels = docs.where(fold("doc_id", 5) != 0).select("doc_id", F.col("lang").alias("label"))
    found = identify(docs, train(docs, labels))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")
