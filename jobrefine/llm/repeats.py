"""Removes long byte strings that occur more than once in a corpus, exactly.

A byte goes when some string of ``length`` bytes covers it that also starts
anywhere else, in the same text or another.  Work is dealt out by content:

1. Of the short byte runs inside each such string, the one with the least hash is
   its anchor.  Equal strings have equal anchors.  Strings that follow one another
   and share their anchor form a *stretch*.
2. Stretches that are equal as a whole are repeated as a whole.
3. Of stretches that share an anchor but differ, one copy each is sent to a shard.
   Its suffix array, built by induced sorting, puts equal strings side by side, and
   the permuted common prefixes tell which neighbours agree for ``length`` bytes.

An anchor with many different stretches is cut into parts, and every two parts
meet in a shard of their own.

Defined results: a null text is the empty text; texts shorter than ``length`` stay
whole; rows with the same ``doc_id`` and text count as copies of each other;
overlapping occurrences count; a row without an id stays whole; other columns of
the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.llm.sampling import read_documents, small_batches
from jobrefine.llm.suffix_array import common_prefixes, suffix_array
from jobrefine.sources.tables import materialize

#: Bytes of the runs that anchors are chosen from.
ANCHOR = 32
#: Different stretches of one anchor that go to a shard together; bytes sorted at once.
PART_ROWS = 2000
SHARD_BYTES = 2_000_000
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """The first powers of an odd number, modulo 2 to the 64."""
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, 1 << 17), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def stretches(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor position, first start and last start of every stretch of a text."""
    data = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _power(FACTOR, len(data)))])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * _power(INVERSE, len(data) - ANCHOR + 1)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # Upper half hash, lower half position: the minimum is the leftmost of the least.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.diff(at, prepend=-1))
    ends = np.append(begins[1:], len(at)) - 1
    return hashes[at[begins]].view(np.int64), at[begins], begins, ends


def _scan(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per stretch; ``content`` digests its bytes and where the anchor lies in them."""
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            part = batch.slice(first, 512)
            found, contents = [], []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                raw = (text.as_py() or "").encode()
                if len(raw) < length:
                    continue
                anchor, at, begin, end = stretches(raw, length)
                where = zip(begin.tolist(), (end + length).tolist(), (at - begin).tolist(), strict=True)
                contents += [xxhash.xxh3_128_digest(raw[a:b], seed=s) for a, b, s in where]
                found.append(np.stack([np.full(len(at), doc), anchor, begin, end - begin + length]))
            if found:
                doc, anchor, start, size = (pa.array(x) for x in np.concatenate(found, axis=1))
                columns = [doc, anchor, start.cast(pa.int32()), size.cast(pa.int32()), pa.array(contents, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "start", "size", "content"])


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intervals sorted by start, with those that overlap or touch put together."""
    reach = np.maximum.accumulate(ends)
    opens = np.append(True, starts[1:] > reach[:-1])
    return starts[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(reach) - 1)]


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Per piece, the starts of strings of ``length`` bytes that also start anywhere else in the pieces."""
    raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    offset = np.cumsum(sizes + 1) - sizes - 1
    room = np.repeat(offset + sizes + 1, sizes + 1) - 1 - np.arange(len(raw))
    order = suffix_array(raw)
    order = order[room[order] >= length]
    shared = common_prefixes(raw, order, length)
    repeats = np.zeros(len(raw), bool)
    agrees = shared[order] >= length
    repeats[order[agrees]] = True
    repeats[order[np.flatnonzero(agrees) - 1]] = True
    return [np.flatnonzero(repeats[a:a + n]) for a, n in zip(offset, sizes, strict=True)]


def _sort_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Intervals of repeated bytes among rows sorted by task; short tasks share a suffix array."""
    held: dict[tuple[int, int], bytes] = {}  # A piece that meets several parts must not meet itself.
    size, last = 0, None

    def found() -> pa.RecordBatch:
        docs, starts, ends = [], [], []
        for (doc, start), hit in zip(held, repeated_starts(list(held.values()), length), strict=True):
            if hit.size:
                a, b = _merged(hit + start, hit + start + length)
                docs.append(np.full(len(a), doc))
                starts.append(a)
                ends.append(b)
        columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in (docs, starts, ends)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] != last and size >= SHARD_BYTES:
                yield found()
                held, size = {}, 0
            last = row[0]
            held[row[1:3]] = row[3]
            size += len(row[3])
    if held:
        yield found()


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (exclusive) of bytes in repeated strings; spans may overlap."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).where("doc_id is not null")
    kinds = "doc_id long, anchor long, start int, size int, content binary"
    marks = materialize(source.mapInArrow(lambda batches: _scan(batches, length), kinds))
    first = F.min(F.struct("doc_id", "start", "size")).alias("first")
    contents = materialize(marks.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), first)
                           .select("anchor", "content", "copies", "first.*"))
    whole = marks.drop("anchor").join(contents.where("copies > 1").select("content"), "content", "left_semi")
    whole = whole.select("doc_id", F.col("start").cast("long"), (F.col("start") + F.col("size")).cast("long").alias("end"))

    kinds_of = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    differing = contents.join(kinds_of, "anchor").withColumn("parts", F.ceil(F.col("kinds") / PART_ROWS))
    differing = differing.withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")))
    per_doc = differing.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size", "part", "parts")).alias("all"))
    texts = source.where(F.octet_length("text") >= length).withColumn("raw", F.col("text").cast("binary"))
    texts = texts.join(per_doc, "doc_id")
    pieces = texts.select("doc_id", "raw", F.explode("all").alias("one")).select(
        "doc_id", F.col("one.start").cast("long").alias("start"), "one.anchor", "one.part", "one.parts",
        F.substring("raw", F.col("one.start") + 1, F.col("one.size")).alias("piece"))
    pieces = pieces.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    task = F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other"))
    dealt = pieces.select(task.alias("task"), "doc_id", "start", "piece").repartition("task")
    partial = dealt.sortWithinPartitions("task").mapInArrow(
        lambda batches: _sort_shards(batches, length), "doc_id long, start long, end long")
    return whole.unionByName(partial)


def _cut(raw: bytes, starts: list[int] | None, ends: list[int] | None) -> tuple[bytes, int]:
    """What is left of a text, and in how many runs bytes were removed."""
    if starts is None or not len(starts):
        return raw, 0
    order = np.argsort(starts, kind="stable")
    a, b = _merged(np.asarray(starts)[order], np.asarray(ends)[order])
    keep = [raw[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(raw)], strict=True)]
    return b"".join(keep), len(a)


def _spans_by_document(docs: DataFrame, length: int) -> DataFrame:
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return spans.select(F.col("doc_id").alias("_cut_id"), F.col("spans.start").alias("_starts"),
                        F.col("spans.end").alias("_ends"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes) and ``n_spans`` (removed runs) of every text."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    joined = source.join(_spans_by_document(docs, length), F.col("doc_id") == F.col("_cut_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).to_pylist()
            left = [_cut(*row) for row in zip(raw, *(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            columns = [pa.array(map(len, raw), pa.int64()), pa.array([x[0] for x in left], pa.binary()),
                       pa.array([x[1] for x in left], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "kept", "n_spans"])

    rows = joined.select("doc_id", F.col("text").cast("binary"), "_starts", "_ends")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, n_spans long")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """All documents with repeated strings cut out of ``text``; documents of which nothing is left go.

    A character cut in half is dropped.  ``n_chars``, where there is one, is
    counted again.  Every other column stays as it is.
    """

    @F.pandas_udf("string")
    def rest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends, strict=True)
        return pd.Series([_cut(t.encode(), a, b)[0].decode("utf-8", "ignore") for t, a, b in rows], dtype=object)

    joined = docs.join(_spans_by_document(docs, length), F.col("doc_id") == F.col("_cut_id"), "left")
    text = F.when(F.col("_starts").isNull(), docs["text"]).otherwise(
        rest(F.coalesce(docs["text"], F.lit("")), "_starts", "_ends"))
    joined = joined.withColumn("_text", text).where("_starts is null or _text <> ''")
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_starts").isNull(), docs["n_chars"]).otherwise(F.length("_text"))
    return joined.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    cut = remove_repeats(read_documents(spark, data_dir))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def repeats_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without strings of 400 bytes that occur elsewhere too."""
    small_batches(spark)
    return without_repeats(docs)
