"""Scores texts with a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times its
share of the class.  Frequent words are classes of their own; the others fall into
classes by how they begin.  The class softmax sums weights of hashed features:
n-grams of the last words and their classes, and skips over the last ones.  Tasks
follow the gradient over their own documents, and their updates are averaged,
weighted by how often each feature occurred.

Word counts cover every training document.  Each block of documents gets the
counts of just its own words, so no task holds the whole vocabulary.

Defined results: a null text is the empty text, which consists of the end token
alone; words never seen in training share one small probability per class; rows
are scored one by one; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.llm.sampling import fold, read_documents
from jobrefine.sources.tables import materialize

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: No word holds white space, so this can stand for the end of a text.
END = b"\n"
SMOOTHING = 0.1
#: Classes; the most frequent tokens have one each.
CLASSES = 64
FREQUENT = 40
#: Weight rows: three tables of class pairs, then hashed words.
PAIRS = CLASSES * CLASSES
WORD_ROWS = 4096
ROWS = 3 * PAIRS + WORD_ROWS
#: Passes over the training texts; each learns from every token of all of them.
PASSES = 2
#: Tokens per gradient step.
STEP_TOKENS = 1024
#: Up to so many tokens of a step, those of one feature are summed together with those of all others.
FEW = 16
BLOCK_BYTES = 6_000_000
#: Tokens per batch of scoring; their class scores fit a processor's cache.
SCORED_AT_ONCE = 2048
PACKED = "block long, words binary, counts binary, docs array<long>, teaches binary, sizes binary, ids binary"


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words and the end token."""
    return [*(text or "").encode().translate(LOWER).split(), END]


@dataclass
class MaxEntModel:
    """Classes of frequent tokens, softmax weights, and size of each class in training."""

    frequent: dict[bytes, int]
    class_tokens: np.ndarray
    class_words: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((ROWS, CLASSES), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES, np.float32))

    def word_class(self, word: bytes) -> int:
        known = self.frequent.get(word)
        return FREQUENT + crc32(word[:2]) % (CLASSES - FREQUENT) if known is None else known

    def describe(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Class and hash of each word."""
        return (np.fromiter(map(self.word_class, words), np.int64, len(words)),
                np.fromiter(map(crc32, words), np.int64, len(words)))

    def features(self, classes: np.ndarray, hashes: np.ndarray, place: np.ndarray, use: np.ndarray) -> np.ndarray:
        """Weight rows for the tokens at ``use``, from the tokens before them; ``place`` counts from 0 in each text."""
        end_class, end_hash = self.word_class(END), crc32(END)

        def back(values: np.ndarray, steps: int, start: int) -> np.ndarray:
            return np.where(place[use] >= steps, values[np.maximum(use - steps, 0)], start)

        c1, c2, c3, c4, c5 = (back(classes, n, end_class) for n in range(1, 6))
        w1, w2 = back(hashes, 1, end_hash), back(hashes, 2, end_hash) * 31 + 7
        words = 3 * PAIRS
        return np.stack([c1 * CLASSES + c2, PAIRS + c2 * CLASSES + c3, 2 * PAIRS + c4 * CLASSES + c5,
                         words + w1 % WORD_ROWS, words + w2 % WORD_ROWS], axis=1)

    def _scores(self, rows: np.ndarray) -> np.ndarray:
        """Summed weights of every class, for each row of features; the highest is 0."""
        z = self.weights.take(rows[:, 0], axis=0)
        for n in range(1, rows.shape[1]):
            z += self.weights.take(rows[:, n], axis=0)
        z += self.bias
        z -= z.max(axis=1, keepdims=True)
        return z

    def class_shares(self, rows: np.ndarray) -> np.ndarray:
        """Probability of every class, for each row of features."""
        z = self._scores(rows)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z

    def log_class(self, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log probability of one class for each row of features."""
        z = self._scores(rows)
        own = z[np.arange(len(z)), classes]
        return own - np.log(np.exp(z, out=z).sum(axis=1))

    def log_words(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural log share of words in their classes."""
        room = self.class_tokens + SMOOTHING * (self.class_words + 1)
        return np.log((counts + SMOOTHING) / room[classes])


def _places(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pack(docs: DataFrame) -> DataFrame:
    """Blocks of about ``BLOCK_BYTES`` of text, each with its distinct words and its texts as word numbers.

    ``docs`` has ``doc_id``, ``text`` and ``teaches``.  ``counts`` says how often each word
    occurs in the block's training texts.  Word 0 is the end token.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        number: dict[bytes, int] = {}
        ids: list[np.ndarray] = []
        docs: list[tuple[int, bool]] = []
        size = 0

        def block(n: int) -> pa.RecordBatch:
            sizes = np.array([len(x) for x in ids], np.int32)
            all_ids = np.concatenate(ids)
            teaches = np.array([d[1] for d in docs], bool)
            counts = np.bincount(all_ids[np.repeat(teaches, sizes)], minlength=len(number)).astype(np.int32)
            words = zstandard.compress(b" ".join(list(number)[1:]), 1)
            packed_ids = zstandard.compress(all_ids.tobytes(), 1)
            values = [part + n, words, counts, [d[0] for d in docs], teaches, sizes, packed_ids]
            return pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], kind)
                 for v, kind in zip(values, (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()),
                                             pa.binary(), pa.binary(), pa.binary()), strict=True)],
                [f.split()[0] for f in PACKED.split(", ")])

        n = 0
        for batch in batches:
            for doc, text, teaches in zip(batch.column(0).to_pylist(), batch.column(1),
                                          batch.column(2).to_pylist(), strict=True):
                words = tokens(text.as_py())
                if not docs:
                    number = {END: 0}
                for w in set(words).difference(number):
                    number[w] = len(number)
                ids.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                docs.append((doc, teaches))
                size += sum(map(len, words)) + len(words)
                if size >= BLOCK_BYTES:
                    yield block(n)
                    ids, docs, size, n = [], [], 0, n + 1
        if docs:
            yield block(n)

    return docs.select("doc_id", "text", "teaches").mapInArrow(build, PACKED)


def _words(packed: bytes) -> list[bytes]:
    return [END, *zstandard.decompress(packed).split()]


def _ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int32)


def block_counts(packed: DataFrame) -> DataFrame:
    """``block``, ``at``, ``word`` and ``n`` for every distinct word of every block."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, joined, counts in zip(*batch.columns, strict=True):
                words = _words(joined.as_py())
                for first in range(0, len(words), 50_000):
                    part = words[first:first + 50_000]
                    n = np.frombuffer(counts.as_py(), np.int32)[first:first + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), block.as_py())), pa.array(np.arange(first, first + len(part), dtype=np.int32)),
                         pa.array(part, pa.binary()), pa.array(n.astype(np.int64))], ["block", "at", "word", "n"])

    return packed.select("block", "words", "counts").mapInArrow(spread, "block long, at int, word binary, n long")


def _pass(packed: DataFrame, model: MaxEntModel) -> MaxEntModel:
    """One round of gradient steps in every task, and the weighted average of what they learned."""
    shared = packed.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = MaxEntModel(start.frequent, start.class_tokens, start.class_words, start.weights.copy(), start.bias)
        seen, squares = np.zeros(ROWS, np.float32), np.full(ROWS, 25, np.float32)
        for batch in batches:
            for joined, teaches, sizes, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                classes, hashes = own.describe(_words(joined))
                sizes, ids = np.frombuffer(sizes, np.int32), _ids(ids)
                place, classes, hashes = _places(sizes), classes[ids], hashes[ids]
                taught = np.flatnonzero(np.repeat(np.frombuffer(teaches, bool), sizes))
                for first in range(0, len(taught), STEP_TOKENS):
                    use = taught[first:first + STEP_TOKENS]
                    _step(own, own.features(classes, hashes, place, use), classes[use], seen, squares)
        change = (own.weights - start.weights).astype(np.float16)  # Half precision is plenty for a step.
        yield pa.RecordBatch.from_arrays([pa.array([change.tobytes()]), pa.array([seen.tobytes()])], ["change", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change, seen = np.zeros(ROWS * CLASSES, np.float32), np.zeros(ROWS, np.float32)
        for batch in batches:
            for one, often in zip(*batch.columns, strict=True):
                weight = np.frombuffer(often.as_py(), np.float32)
                change += (np.frombuffer(one.as_py(), np.float16).reshape(ROWS, CLASSES) * weight[:, None]).ravel()
                seen += weight
        yield pa.RecordBatch.from_arrays([pa.array([change.tobytes()]), pa.array([seen.tobytes()])], ["change", "seen"])

    kinds = "change binary, seen binary"
    texts = packed.select("words", "teaches", "sizes", "ids")
    sums = texts.mapInArrow(learn, kinds).repartition(8).mapInArrow(add, kinds).collect()
    change = sum(np.frombuffer(r["change"], np.float32) for r in sums).reshape(ROWS, CLASSES)
    seen = sum(np.frombuffer(r["seen"], np.float32) for r in sums)
    weights = model.weights + change / np.maximum(seen, 1)[:, None]
    return MaxEntModel(model.frequent, model.class_tokens, model.class_words, weights, model.bias)


def _sums(error: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every feature of some tokens, how often it occurs, and the summed errors of its tokens.

    The n-th tokens of all features are added at once, since most features have one or two.
    """
    flat = rows.T.ravel().astype(np.uint16)  # Short keys sort fastest.
    order = np.argsort(flat, kind="stable")
    flat, token = flat[order], order % len(error)
    begins = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    often = np.diff(begins, append=len(flat))
    by_count = np.argsort(-often, kind="stable")
    begins, often = begins[by_count], often[by_count]
    total = error.take(token[begins], axis=0)
    for n in range(1, FEW):
        more = np.searchsorted(-often, -n)
        total[:more] += error.take(token[begins[:more] + n], axis=0)
    for n in range(np.searchsorted(-often, -FEW)):
        total[n] += error.take(token[begins[n] + FEW:begins[n] + often[n]], axis=0).sum(axis=0)
    return flat[begins].astype(np.int64), often, total


def _step(model: MaxEntModel, rows: np.ndarray, target: np.ndarray, seen: np.ndarray, squares: np.ndarray) -> None:
    """One gradient step, shorter for features that have moved much."""
    error = model.class_shares(rows)
    error[np.arange(len(rows)), target] -= 1
    feature, often, gradient = _sums(error, rows)
    squares[feature] += np.einsum("ij,ij->i", gradient, gradient)
    gradient *= (0.5 / np.sqrt(squares[feature]))[:, None]
    model.weights[feature] -= gradient
    seen[feature] += often


def _prepare(words: DataFrame) -> MaxEntModel:
    """Choose the frequent tokens and measure the classes; ``words`` has one row per word."""
    top = words.where(F.col("word") != F.lit(END)).orderBy(F.desc("total"), "word").limit(FREQUENT - 1).collect()
    frequent = {END: 0} | {bytes(r["word"]): n + 1 for n, r in enumerate(top)}
    named = words.sparkSession.createDataFrame(list(frequent.items()), "word binary, own int")
    by_start = F.lit(FREQUENT) + F.crc32(F.substring("word", 1, 2)) % (CLASSES - FREQUENT)
    sizes = words.join(F.broadcast(named), "word", "left").groupBy(F.coalesce("own", by_start).alias("class")).agg(
        F.sum("total").alias("tokens"), F.count(F.lit(1)).alias("words")).collect()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in sizes:
        class_tokens[r["class"]], class_words[r["class"]] = r["tokens"], r["words"]
    share = (class_tokens + 1) / (class_tokens.sum() + CLASSES)
    return MaxEntModel(frequent, class_tokens, class_words, bias=np.log(share).astype(np.float32))


def _score_block(block: pa.Table, totals: pa.Table, model: MaxEntModel, all_tokens: int, all_words: int) -> pa.Table:
    """Scores of one block of documents, from the counts of its words."""
    row = block.to_pylist()[0]
    counts = np.empty(totals.num_rows, np.int64)
    counts[totals["at"].to_numpy()] = totals["total"].to_numpy()
    classes, hashes = model.describe(_words(row["words"]))
    within = model.log_words(classes, counts)
    base = np.log10((counts + SMOOTHING) / (all_tokens + SMOOTHING * (all_words + 1)))
    sizes, ids = np.frombuffer(row["sizes"], np.int32), _ids(row["ids"])
    place, log = _places(sizes), within[ids]
    classes, hashes = classes[ids], hashes[ids]
    for first in range(0, len(ids), SCORED_AT_ONCE):
        use = np.arange(first, min(first + SCORED_AT_ONCE, len(ids)))
        log[use] += model.log_class(model.features(classes, hashes, place, use), classes[use])
    begins = np.cumsum(sizes) - sizes
    known, base_score, score = (np.add.reduceat(x, begins) for x in ((counts > 0)[ids].astype(np.int64), base[ids], log / np.log(10)))
    return pa.table({
        "doc_id": pa.array(row["docs"], pa.int64()), "held_out": ~np.frombuffer(row["teaches"], bool),
        "n_tokens": sizes.astype(np.int64), "n_known": known, "base_score": base_score, "score": score})


def score_texts(docs: DataFrame, teaches: Column) -> DataFrame:
    """Scores of every text under a model learned from those where ``teaches`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and ``score``, both
    log10 probabilities.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.coalesce(teaches, F.lit(False)).alias("teaches"))
    packed = materialize(pack(source))
    words = block_counts(packed)
    totals = materialize(words.groupBy("word").agg(F.sum("n").alias("total")))
    seen = totals.where("total > 0")
    all_tokens, all_words = seen.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    model = _prepare(seen)
    for _ in range(PASSES):
        model = _pass(packed, model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, shared.value, all_tokens, all_words)

    counts = words.select("block", "at", "word").join(totals, "word").select("block", "at", "total")
    scored = packed.drop("counts").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of the ids never teaches the model."""
    return score_texts(read_documents(spark, data_dir), fold("doc_id", 10) != 0)
