"""SimHash fingerprints of texts and groups of texts whose fingerprints nearly agree.

Two fingerprints link when they differ in at most ``radius`` bits.  The bits are
cut into ``radius + 2`` bands; linked fingerprints agree in at least two of them,
so only fingerprints that share a pair of bands are compared.  The comparison is
bit-sliced: bit planes lie side by side, one machine word holds one bit of 64
fingerprints, and carry-save counters add up 64 distances at once.

Defined results: a null text is the empty text; a text without words has
fingerprint zero and links like any other; texts with fewer words than a shingle
are one shingle; repeated rows and copies share a fingerprint and a component;
a text without an id links with nothing, has no component and is always kept;
other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.llm.sampling import read_documents
from jobrefine.operators.components import connected_components
from jobrefine.sources.tables import materialize

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
#: Fingerprints of one bucket compared at once; larger buckets are cut into parts
#: of this size, and every two parts meet.
PART_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the same bits) of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"]
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return source.mapInArrow(scan, "doc_id long, fingerprint long")


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """Row p holds bit p of all fingerprints, 64 to a word."""
    bits = np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(codes) // 64) * 64), np.uint8)
    padded[:, : len(codes)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``left``, in ``right``) of fingerprints at most ``radius`` bits apart.

    Each plane adds one bit to 64 distances per word.  The counters hold
    distances up to ``radius`` or a little more; what overflows them is out for
    good.  Words in which all 64 are out are dropped on the way.
    """
    planes = bit_planes(right)
    row, word = (x.ravel() for x in np.indices((len(left), planes.shape[1])))
    counters = [np.zeros(row.size, np.uint64) for _ in range(radius.bit_length())]
    out = np.zeros(row.size, np.uint64)
    for p in range(64):
        asked = np.where((left >> np.uint64(p)) & np.uint64(1), ~np.uint64(0), np.uint64(0))
        carry = planes[p][word] ^ asked[row]
        for n, counter in enumerate(counters):
            counters[n], carry = counter ^ carry, counter & carry
        out |= carry
        if p % 8 == 7:
            alive = np.flatnonzero(out != ~np.uint64(0))
            if alive.size < 0.7 * out.size:
                row, word, out = row[alive], word[alive], out[alive]
                counters = [c[alive] for c in counters]
            if not out.size:
                break
    near = np.unpackbits((~out).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(near)
    i, j = row[at], word[at] * 64 + lane
    i, j = i[j < len(right)], j[j < len(right)]
    close = np.bitwise_count(left[i] ^ right[j]) <= radius
    return i[close], j[close]


def _spanning(codes: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge per fingerprint, which link the same groups as all near pairs."""
    i, j = near_pairs(codes, codes, radius)
    least = np.arange(len(codes))
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        least = least[least]
        if (least == before).all():
            break
    moved = np.flatnonzero(least != np.arange(len(codes)))
    return ids[moved], ids[least[moved]]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Edges within the runs of rows that share a task key; several short runs are compared together."""
    held: list[np.ndarray] = [np.empty((3, 0), np.int64)]

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        codes, first = np.unique(rows[1].view(np.uint64), return_index=True)
        src, dst = _spanning(codes, rows[2][first], radius)
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]))
        rows = np.concatenate(held, axis=1)
        begins = np.flatnonzero(np.diff(rows[0], prepend=~rows[0, :1])) if rows.size else np.empty(0, int)
        done = 0
        for begin, end in zip(begins, begins[1:], strict=False):
            if end - done >= PART_ROWS:
                yield edges(rows[:, done:end])
                done = end
        held = [rows[:, done:]]
    rows = np.concatenate(held, axis=1)
    if rows.size:
        yield edges(rows)


def near_links(codes: DataFrame, radius: int = 3) -> DataFrame:
    """Edges ``src``, ``dst`` that connect fingerprints at most ``radius`` bits apart.

    ``codes`` has distinct ``fingerprint`` values with an ``id`` each.  Buckets
    that hold a single fingerprint are dropped before any comparison.
    """
    borders = np.linspace(0, 64, radius + 3).astype(int).tolist()
    bands = list(zip(borders, borders[1:], strict=False))

    def band(a: int, b: int):
        return F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))

    keys = [F.xxhash64(F.lit(n), band(*x), band(*y)) for n, (x, y) in enumerate(combinations(bands, 2))]
    rows = codes.select("id", "fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    sizes = rows.groupBy("bucket").count().where("count > 1")
    rows = rows.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("count") / PART_ROWS))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    rows = rows.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    task = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    dealt = rows.select(task.alias("task"), "fingerprint", "id").repartition("task").sortWithinPartitions("task")
    return dealt.mapInArrow(lambda batches: _links(batches, radius), "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id`` of every text.

    ``component_id`` is the least ``doc_id`` that can be reached over links.
    Copies count once in the comparison.
    """
    found = materialize(fingerprints(docs, shingle_words))
    codes = materialize(found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(near_links(codes, radius))
    named = codes.join(groups, F.col("id") == F.col("v"), "left").select(
        "fingerprint", F.coalesce("label", "id").alias("component_id")
    )
    grouped = found.where("doc_id is not null").join(materialize(named), "fingerprint")
    alone = found.where("doc_id is null").withColumn("component_id", F.lit(None).cast("long"))
    return grouped.unionByName(alone).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The document with the least ``doc_id`` of every group, with all its columns.

    Of several rows with that same ``doc_id``, all stay, and so do all rows without one.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    named = docs.where(docs["doc_id"].isNotNull())
    return named.join(kept, named["doc_id"] == kept["_kept_id"], "left_semi").union(docs.where(docs["doc_id"].isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits apart."""
    return near_duplicate_groups(read_documents(spark, data_dir))
