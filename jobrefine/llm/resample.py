"""Draws the documents that best match the word use of a target text collection.

Importance resampling: a document's weight says how much more likely its words and
word pairs are in the target than in the whole corpus.  Both are counted in hashed
buckets, so the weights of all features form one short array.  Gumbel noise, derived
from the document's id, turns the highest scores into a draw without replacement in
which a document's chance follows its weight.

The draw needs the rank of every candidate.  Ranks come from a distributed radix sort:
the sort key, the score and then the id, is taken apart into digits, and one stable
counting sort per digit, the least significant first, moves every row to its place.
Rows of one block are counted per digit; running totals over digits and blocks give
each block the places its rows go to.  No task sees more than a block of rows or
the counts of one digit.

Defined results: a null text has no words; rows are treated one by one, so repeated
rows are drawn separately, in any order; a row without an id gets a weight but is
never drawn; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobrefine.llm.sampling import read_documents
from jobrefine.sources.tables import materialize, read_table

BUCKETS = 10_000
#: Bits of a digit of the sort key; rows that one task sorts at once.
DIGIT_BITS = 11
BLOCK_ROWS = 1_000_000
#: Bytes of words after lower-casing A to Z: digits, letters, and whatever isn't ASCII.  All else becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: What one more byte, a space, does to a CRC-32 value, by the value's last byte.
_SPACED = np.array([crc32(b" ", b) ^ (b >> 8) for b in range(256)], np.uint32)


def word_buckets(text: str | None) -> np.ndarray:
    """Buckets of all words of a text, then of all pairs of neighbouring words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    if not words:
        return np.empty(0, np.uint16)
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    # The checksum of "a b" goes on from that of "a ".
    before = _SPACED[single[:-1] & 0xFF] ^ (single[:-1] >> np.uint32(8))
    double = np.fromiter(map(crc32, words[1:], before.tolist()), np.uint32, len(words) - 1)
    return (np.concatenate([single, double]) % BUCKETS).astype(np.uint16)


def hashed_features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets`` (unsigned 16-bit integers) of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_buckets(t.as_py()) for t in batch.column(1)]
            counts = pa.array([(len(f) + 1) // 2 for f in found], pa.int64())
            buckets = pa.array([f.tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, buckets], ["doc_id", "n_words", "buckets"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(scan, "doc_id long, n_words long, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), np.uint16), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # At most one row for each bucket.
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket, rounded down."""
    every, wanted = int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (every + BUCKETS) / ((s + 1) * (wanted + BUCKETS))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Thousandths of standard Gumbel noise, fixed by the document's id."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weighted(features: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    shared = features.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, weights, scores = batch.column(0).to_pylist(), [], [], []
            for doc_id, row in zip(ids, batch.column(2), strict=True):
                found = np.frombuffer(row.as_py(), np.uint16)
                weight = int(shared.value[found].sum()) // max(1, len(found))
                sizes.append(len(found))
                weights.append(weight)
                scores.append(None if doc_id is None else weight + noise(doc_id, seed))
            columns = [pa.array(c, pa.int64()) for c in (sizes, weights, scores)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    return features.select("doc_id", "n_words", "buckets").mapInArrow(weigh, ", ".join(f"{n} long" for n in names))


def _places(block: pa.Table) -> pa.Table:
    """Counting sort of one block: adds each row's ``place`` among the block's rows with the same digit."""
    # Ties keep the order that earlier passes gave them.
    order = np.argsort(block["at"].to_numpy())
    digit = block["digit"].to_numpy()[order]
    sizes = np.bincount(digit, minlength=1 << DIGIT_BITS)
    place = np.empty(len(digit), np.int64)
    place[order[np.argsort(digit, kind="stable")]] = np.arange(len(digit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return block.append_column("place", pa.array(place))


def radix_ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Adds ``rank``, from 1, in ascending order of the columns ``by``: whole numbers without nulls.

    Columns are sorted as distances from their least values, so only digits in use
    cost a pass.  ``rows`` should be a stored table, as it is read twice.
    """
    bounds = rows.agg(*(f(c) for c in by for f in (F.min, F.max))).first()
    digits = [(name, bounds[2 * n], shift) for n, name in reversed(list(enumerate(by)))
              for shift in range(0, ((bounds[2 * n + 1] or 0) - (bounds[2 * n] or 0)).bit_length(), DIGIT_BITS)]
    names = rows.columns
    state = rows.withColumn("at", F.monotonically_increasing_id())
    # Without any digit all rows are equal, and still need places without gaps.
    for name, least, shift in digits or [(by[0], bounds[0] or 0, 0)]:
        digit = F.shiftright(F.col(name) - F.lit(least), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        state = state.withColumn("block", F.floor(F.col("at") / BLOCK_ROWS)).withColumn("digit", digit.cast("long"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
        placed = materialize(state.groupBy("block").applyInArrow(_places, schema + ", place long"))
        counts = placed.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        # Lower digits: one row for each value of a digit.
        lower = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        totals = placed.groupBy("digit").agg(F.count(F.lit(1)).alias("all"))
        totals = totals.select("digit", F.coalesce(F.sum("all").over(lower), F.lit(0)).alias("lower"))
        starts = counts.join(totals, "digit").select("digit", "block", (F.col("earlier") + F.col("lower")).alias("start"))
        state = placed.join(starts, ["digit", "block"]).select(*names, (F.col("start") + F.col("place")).alias("at"))
    return state.select(*names, (F.col("at") + 1).alias("rank"))


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; undrawn ones have no rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    rounded down.  ``target`` has a ``text`` column.
    """
    features = materialize(hashed_features(docs))
    wanted = hashed_features(target.select(F.lit(None).alias("doc_id"), "text"))
    scored = materialize(weighted(features, bucket_gains(bucket_counts(features), bucket_counts(wanted)), seed))
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    size = scored.where(eligible).count() * percent // 100
    ranked = radix_ranked(scored.where(eligible).withColumn("_from_top", -F.col("score")), ["_from_top", "doc_id"])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    out = ranked.unionByName(scored.where(~eligible), allowMissingColumns=True)
    return out.select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's word use, and the rank of the quarter that is drawn."""
    return draw(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
