"""Byte-level BPE encoding and decoding of whole texts.

The encoder reads a public tokenizer file (``tokenizer.json`` layout) and gives
the same ids as the tokenizers library.  It doesn't replay merges word by word.
The distinct words of a slice of documents go into a byte trie.  A depth-first
walk gives every node the last token of its prefix's encoding: among the tokens
that end at the node, the one that may follow the last token of the prefix
before it.  Words that share a prefix share its encoding.  The tokens that end at a
node are found as in a search for many words at once: each place in the vocabulary's
own trie knows the longest token that ends there, and each token the next shorter one.

Defined results: a null text is the empty text, which has no token; rows are
treated one by one, so repeated rows give repeated results; other columns of
the input are ignored.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.llm.sampling import read_documents

#: Splits text into the words that merges never cross.  ``\s`` is spelled out as
#: Unicode white space, which the regex module widens by four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Documents handled at once; text pieces and token pairs remembered per Python worker.
SLICE_ROWS = 1024
PIECES_KEPT = 600_000
PAIRS_KEPT = 500_000
#: Pieces that outlast a task or a full table.  The first ones met are the most frequent.
PIECES_CARRIED = 100_000
NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, mapped to the byte.

    Printable Latin-1 characters stand for themselves, the rest for the
    characters from U+0100 on, in byte order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one tokenizer file, with a table of the text pieces seen so far."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, letters = spec["model"], byte_letters()
        raw = {name: bytes(letters[c] for c in name) for name in model["vocab"]}
        self.ids = {raw[name]: i for name, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: b for b, i in self.ids.items()}
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for n, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            left, right = model["vocab"][a], model["vocab"][b]
            self.rank[left, right] = n
            made.setdefault(self.ids[raw[a] + raw[b]], (n, left, right))
        self.made = made
        self.right_edge: dict[int, list[tuple[int, int]]] = {}
        self.left_edge: dict[int, list[tuple[int, int]]] = {}
        self.whole: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        #: The vocabulary as a trie: (place << 8 | byte) to the next place.
        self.steps: dict[int, int] = {}
        self._index_suffixes()
        self.split = regex.compile(WORD_PATTERN).findall
        self.special_split = (
            regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        )

    def _index_suffixes(self) -> None:
        """For each place in the vocabulary's trie, the place of its longest proper suffix and the longest token there."""
        steps, depth, ends = self.steps, [0], {}
        for token, number in self.ids.items():
            place = 0
            for byte in token:
                if (key := place << 8 | byte) not in steps:
                    steps[key] = len(depth)
                    depth.append(depth[place] + 1)
                place = steps[key]
            ends[place] = number
        self.suffix, self.longest = [0] * len(depth), [-1] * len(depth)
        #: Length of each token, and the next shorter token that ends as it does.
        self.size = {number: len(token) for token, number in self.ids.items()}
        self.shorter: dict[int, int] = {}
        for key in sorted(steps, key=lambda key: depth[steps[key]]):
            place, parent = steps[key], key >> 8
            if parent:
                self.suffix[place] = self.step(self.suffix[parent], key & 0xFF)
            below = self.longest[self.suffix[place]]
            self.longest[place] = ends.get(place, below)
            if place in ends:
                self.shorter[ends[place]] = below

    def step(self, place: int, byte: int) -> int:
        """The place of the longest suffix of the text so far that goes on in the vocabulary's trie."""
        steps, suffix = self.steps, self.suffix
        while (key := place << 8 | byte) not in steps:
            if not place:
                return 0
            place = suffix[place]
        return steps[key]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one edge of ``token`` while it is merged, each with the rank that consumes it."""
        edge, until = [], NEVER
        while True:
            edge.append((token, until))
            if token not in self.made:
                return edge[::-1]
            until = self.made[token][0]
            token = self.made[token][side]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` together leaves exactly these two tokens."""
        left = self.right_edge.get(a) or self.right_edge.setdefault(a, self._edge(a, 2))
        right = self.left_edge.get(b) or self.left_edge.setdefault(b, self._edge(b, 1))
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            joined = self.rank.get((x, y), NEVER)
            # Of equal merges the left one comes first.
            if joined < x_until and joined <= y_until and joined < NEVER:
                return False
            if x_until == NEVER and y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def stands_alone(self, token: int) -> bool:
        """Whether the token's own bytes encode to the token."""
        if token not in self.whole:
            made = self.made.get(token)
            self.whole[token] = made is None or (
                self.stands_alone(made[1]) and self.stands_alone(made[2]) and self._joins(made[1], made[2])
            )
        return self.whole[token]

    def _joins(self, a: int, b: int) -> bool:
        """Whether no other merge crosses the border before ``a`` and ``b`` are complete."""
        left, right = self._edge(a, 2), self._edge(b, 1)
        i = j = 0
        while (left[i][0], right[j][0]) != (a, b):
            (x, x_until), (y, y_until) = left[i], right[j]
            joined = self.rank.get((x, y), NEVER)
            if joined < x_until and joined <= y_until:
                return False
            if x_until <= y_until:
                i += 1
            else:
                j += 1
        return True

    def _follows(self, a: int, b: int) -> bool:
        """:meth:`may_follow`, remembered, as few of all pairs occur in a corpus."""
        pair = a << 20 | b
        if pair not in self.pairs:
            if len(self.pairs) > PAIRS_KEPT:
                self.pairs.clear()
            self.pairs[pair] = self.may_follow(a, b)
        return self.pairs[pair]

    def learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """Encode distinct words through one trie."""
        gc.disable()  # The many nodes hold no cycles, so looking for some only takes time.
        try:
            return self._walk(words)
        finally:
            gc.enable()

    def _walk(self, words: Iterable[str]) -> dict[str, bytes]:
        root: dict = {}
        for word in words:
            node = root
            for byte in word.encode():
                node = node.get(byte) or node.setdefault(byte, {})
            node[-1] = word
        learned: dict[str, bytes] = {}
        steps, step, longest, shorter, size = self.steps, self.step, self.longest, self.shorter, self.size
        pairs, follows = self.pairs, self._follows
        # Per depth of the current path: the last token and the whole encoding.
        last, encoded = [-1], [b""]
        stack: list[tuple[dict, int, int]] = [(root, 0, 0)]
        while stack:
            node, depth, place = stack.pop()
            if depth:
                del last[depth:], encoded[depth:]
                token = longest[place]
                while start := depth - size[token]:
                    before = last[start]
                    fits = pairs.get(before << 20 | token)
                    if fits or (fits is None and follows(before, token)):
                        break
                    token = shorter[token]
                else:
                    # The whole prefix is a token, but merges may not lead to it.
                    while (start := depth - size[token]) == 0 and not self.stands_alone(token) or start and not follows(last[start], token):
                        token = shorter[token]
                last.append(token)
                encoded.append(encoded[start] + token.to_bytes(4, "little"))
            for byte, child in node.items():
                if byte < 0:
                    learned[child] = encoded[depth]
                else:
                    stack.append((child, depth + 1, steps.get(place << 8 | byte) or step(place, byte)))
        return learned

    def forget(self, kept: int = PIECES_CARRIED) -> None:
        """Keep only the pieces met first."""
        self.pieces = dict(islice(self.pieces.items(), kept))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        A piece between two single spaces is encoded with the space before it,
        and remembered.  A text in which white space meets white space is split
        as a whole, since its words depend on what surrounds them.
        """
        if len(self.pieces) > PIECES_KEPT:
            self.forget()
        parts = [self.special_split(t) if self.special_split else [t] for t in texts]
        plain = [p for text in parts for p in text[::2]]
        pieces, split = self.pieces, self.split
        cut = [p.split(" ") for p in plain]
        unknown = {x for c in cut for x in c[1:] if x not in pieces}
        new = {x: [" " + x] if x.isalpha() else split(" " + x)
               for x in unknown if x and not x[0].isspace() and not x[-1].isspace()}
        dependent = unknown - new.keys()
        whole: dict[int, list[str]] = {}
        for n, c in enumerate(cut):
            in_pieces = (not dependent or dependent.isdisjoint(c[1:])) and not c[0][-1:].isspace()
            whole[n] = split(c[0] if in_pieces else plain[n])
        words = {w for found in (*new.values(), *whole.values()) for w in found}
        # A word after a space may have been met as a piece.
        met = {w: pieces[w[1:]] for w in words if w[0] == " " and w[1:] in pieces}
        words = self.learn(words - met.keys()) | met
        pieces.update({x: b"".join(map(words.__getitem__, found)) for x, found in new.items()})
        ids = []
        for n, c in enumerate(cut):
            start = b"".join(map(words.__getitem__, whole[n]))
            covers = sum(map(len, whole[n])) == len(plain[n])
            ids.append(start if covers else start + b"".join(map(pieces.__getitem__, c[1:])))
        at = iter(ids)
        return [b"".join(self.special[p].to_bytes(4, "little") if n % 2 else next(at) for n, p in enumerate(text))
                for text in parts]

    def decode(self, ids: bytes) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


_codecs: dict[int, BytePairCodec] = {}


def _codec(tokenizer_json: str) -> BytePairCodec:
    """The worker's codec of this file; Python workers outlive their tasks."""
    key = hash(tokenizer_json)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(tokenizer_json)
    return _codecs[key]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, SLICE_ROWS):
        yield batch.slice(start, SLICE_ROWS)


def _broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text for all tasks; its size doesn't depend on the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _scan(docs: DataFrame, spec: Broadcast, row: Callable[[BytePairCodec, bytes], tuple], schema: dict[str, pa.DataType]) -> DataFrame:
    """``doc_id`` and what ``row`` makes of the ids of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for part in _slices(batch):
                rows = [row(codec, ids) for ids in codec.encode([t or "" for t in part.column(1).to_pylist()])]
                columns = [pa.array([r[n] for r in rows], kind) for n, kind in enumerate(schema.values())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *schema])
        # The worker waits for further tasks, perhaps of other stages that need the memory.
        codec.forget()
        pa.default_memory_pool().release_unused()

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return source.mapInArrow(scan, ", ".join(["doc_id long", *(f"{n} {names[kind]}" for n, kind in schema.items())]))


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` of every text."""
    spec = _broadcast_file(docs.sparkSession, tokenizer_file)
    return _scan(docs, spec, lambda codec, ids: (ids, len(ids) // 4), {"ids": pa.binary(), "n_tokens": pa.int64()})


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to the result of :func:`encode_texts`."""
    spec = _broadcast_file(encoded.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for part in _slices(batch):
                texts = pa.array([codec.decode(x or b"") for x in part.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "n_tokens", "text"])

    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(
        decode, "doc_id long, ids binary, n_tokens long, text string"
    )


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, in one pass over the texts."""

    def digests(codec: BytePairCodec, ids: bytes) -> tuple[int, str, str]:
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()

    schema = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return _scan(docs, _broadcast_file(docs.sparkSession, tokenizer_file), digests, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every document, with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_documents(spark, data_dir, SLICE_ROWS), path)
