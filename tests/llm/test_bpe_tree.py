"""Tree-reduced encodings against the tiktoken library."""

import base64
import hashlib
import os
import random
import struct

import pytest

from jobrefine.llm import bpe_tree

tiktoken = pytest.importorskip("tiktoken")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")
#: How the rank file's texts are split before they are encoded.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def rank_file():
    with open(RANKS, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("made for the test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def made_up_texts():
    """Texts made up for the test: odd white space, long runs, other scripts, names of special tokens."""
    rng = random.Random(11)
    odd = ["", " ", "  a", "a  b\n\n c ", "a \n", " \n a", "<|endoftext|> x", "don't I'll", "\x1c\x1d a\x85b\xa0c",
           "日本語 漢字", "🙂🙂 a", "a" * 3000, "ab" * 999, "0" * 999, "=" * 500 + "-" * 70, "word " * 5000]
    parts = ["the", "in", "ing", "=", "-", "tion", "é", "er", "e", "a", "aa", "  ", " ", "\n", "9", "'s", "日本"]
    return odd + ["".join(rng.choice(parts) * rng.randint(1, 5) for _ in range(30)) for _ in range(500)]


def test_joins_equal_the_library_wherever_a_word_is_cut(rank_file, library):
    codec = bpe_tree.TreeCodec(rank_file)
    rng = random.Random(3)
    for _ in range(3000):
        word = "".join(rng.choice("aehintrs-=é") * rng.randint(1, 3) for _ in range(rng.randint(2, 12))).encode()
        at = rng.randint(0, len(word))
        whole = codec.join(codec.halves(word[:at]), codec.halves(word[at:]))
        assert whole == codec.halves(word) == codec.merged(word)


def test_digests_equal_the_library(spark, library):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(len(texts), None, None), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = bpe_tree.round_trip_digests(docs, RANKS).collect()
    assert len(got) == len(rows)
    for row in got:
        text = rows[row["doc_id"]][1] or ""
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(packed(ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_ids_decode_to_the_text(spark, library):
    docs = spark.createDataFrame([(1, "A made-up text.", "x"), (2, None, None)], "doc_id long, text string, ids string")
    encoded = bpe_tree.encode_texts(docs, RANKS)
    ids = {r["doc_id"]: bytes(r["ids"]) for r in encoded.collect()}
    assert ids == {1: packed(library.encode_ordinary("A made-up text.")), 2: b""}
    decoded = {r["doc_id"]: bytes(r["text"]) for r in bpe_tree.decode_ids(encoded, RANKS).collect()}
    assert decoded == {1: b"A made-up text.", 2: b""}


def test_full_tables_start_afresh(rank_file, library, monkeypatch):
    monkeypatch.setattr(bpe_tree, "KEPT", 3)
    codec = bpe_tree.TreeCodec(rank_file)
    for text in made_up_texts()[:60]:
        assert codec.encode(text) == packed(library.encode_ordinary(text))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_tree.round_trip_digests(docs, RANKS).collect() == []
