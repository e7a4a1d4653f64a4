"""Byte-level BPE by tree reduction, with the ids of a public rank file.

Encodings of neighbouring stretches of bytes can be joined without starting over, so
a word is encoded as a tree: its halves are encoded, and the halves of these, and the
results are joined upwards.  A join re-encodes a window around the border, from the
last token on the left and the first on the right, and widens it to the left until the
token before it may stand next to the window's first one.

That test is enough: tokens are the encoding of their bytes exactly if every two
neighbours, encoded on their own, come out as these two tokens.  No merge across one
of the borders can then ever come first.  Decoding needs no such care and puts
the tokens' bytes together.

Defined results: a null text is the empty text, which has no token; special tokens are
ordinary text; rows are treated one by one, so repeated rows give repeated results;
other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.llm.bpe import WORD_PATTERN
from jobrefine.llm.sampling import read_documents

#: Entries that each table of a Python worker may hold before it starts afresh.
KEPT = 400_000
#: Longest stretches that are remembered on their own, in bytes.
SHORT = 8
#: Documents that a worker handles at once.
BATCH_ROWS = 500


class Table(dict):
    """Results of a function, computed when they are first asked for."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= KEPT:
            self.clear()
        found = self[key] = self.make(key)
        return found


class TreeCodec:
    """Encoder and decoder for one rank file.

    Sequences of tokens are bytes, four for each id (little-endian), so that
    joining two of them is joining bytes.
    """

    def __init__(self, rank_file: bytes, pattern: str = WORD_PATTERN):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {raw: rank.to_bytes(4, "little") for raw, rank in self.ranks.items()}
        self.raw = {token: raw for raw, token in self.token.items()}
        self.raw_by_id = {rank: raw for raw, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        #: Whether a text has white space next to white space, whose pieces depend on both neighbours.
        self.spaced = re.compile(r"\s\s").search
        self.stands = Table(lambda pair: self.merged(self.raw[pair[:4]] + self.raw[pair[4:]]) == pair)
        self.short = Table(self.halves)
        self.pieces = Table(self.piece)
        self.chunks = Table(self.chunk)
        self.windows = Table(lambda tokens: self.merged(self.decode(tokens)))

    def merged(self, raw: bytes) -> bytes:
        """Tokens of a short window: its bytes, with the neighbours of least rank merged first."""
        parts, ranks = [raw[i : i + 1] for i in range(len(raw))], self.ranks
        while len(parts) > 1:
            found = [ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(found)
            if least == 1 << 40:
                break
            at = found.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return b"".join(map(self.token.__getitem__, parts))

    def halves(self, raw: bytes) -> bytes:
        """Tokens of a stretch of bytes, from those of its halves."""
        if len(raw) < 2:
            return self.token[raw] if raw else b""
        middle = len(raw) // 2
        left, right = raw[:middle], raw[middle:]
        known = self.short
        return self.join(known[left] if middle <= SHORT else self.halves(left),
                         known[right] if len(right) <= SHORT else self.halves(right))

    def join(self, left: bytes, right: bytes) -> bytes:
        """Tokens of two neighbouring stretches together."""
        stands = self.stands
        if not left or not right or stands[left[-4:] + right[:4]]:
            return left + right
        window = self.windows[left[-4:] + right[:4]]
        if (len(left) == 4 or stands[left[-8:-4] + window[:4]]) and (len(right) == 4 or stands[window[-4:] + right[4:8]]):
            return left[:-4] + window + right[4:]
        # Tokens before the window stay as they are; `done` is always the encoding of its own bytes.
        done, at = bytearray(left), 0
        while at < len(right):
            following = right[at : at + 4]
            if stands[bytes(done[-4:]) + following]:
                break  # All further tokens already stand next to each other.
            width = 4
            while True:
                window = self.windows[bytes(done[-width:]) + following]
                if width >= len(done) or stands[bytes(done[-width - 4 : -width]) + window[:4]]:
                    break
                width *= 2
            done[-width:] = window
            at += 4
        return bytes(done) + right[at:]

    def piece(self, piece: str) -> bytes:
        """Tokens of one match of the split pattern."""
        raw = piece.encode()
        return self.token.get(raw) or self.halves(raw)

    def chunk(self, chunk: str) -> bytes:
        """Tokens of what stands between two spaces, with the first of these."""
        if chunk.isalpha():
            return self.piece(" " + chunk)
        return b"".join(map(self.pieces.__getitem__, self.split(" " + chunk)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        Where no white space meets white space, a word and the space before it don't
        depend on what surrounds them, and are remembered together.
        """
        if self.spaced(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text)))
        first, *others = text.split(" ")
        start = b"".join(map(self.pieces.__getitem__, self.split(first)))
        return start + b"".join(map(self.chunks.__getitem__, others))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of ids stands for."""
        return b"".join(map(self.raw_by_id.__getitem__, memoryview(ids).cast("I")))


_codecs: dict[bytes, TreeCodec] = {}


def _codec(rank_file: bytes) -> TreeCodec:
    """The worker's codec of this file; Python workers outlive their tasks."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = TreeCodec(rank_file)
    return _codecs[key]


def _rank_file(spark: SparkSession, path: str):
    """The file's content for all tasks; its size doesn't depend on the data."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` of every text."""
    shared = _rank_file(docs.sparkSession, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            ids = [codec.encode(t.as_py() or "") for t in batch.column(1)]
            columns = [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(encode, "doc_id long, ids binary, n_tokens long")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``text`` (bytes) of every row of ids; null ids are no ids."""
    shared = _rank_file(encoded.sparkSession, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = pa.array([codec.decode(x.as_py() or b"") for x in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the bytes decoded from them, in one pass over the texts."""
    shared = _rank_file(docs.sparkSession, rank_file)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            kinds = (pa.int64(), pa.string(), pa.string())
            columns = [pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(scan, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tree_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and decoded bytes, with the byte-level ranks in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(read_documents(spark, data_dir, BATCH_ROWS), path)
