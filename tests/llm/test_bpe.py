"""Encoded texts against the tokenizers library."""

import hashlib
import os
import random
import struct

import pytest

from jobrefine.llm import bpe

tokenizers = pytest.importorskip("tokenizers")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no tokenizer")


def made_up_texts():
    """Texts made up for the test: odd white space, repeats, other scripts, special tokens."""
    rng = random.Random(4)
    odd = ["", " ", "  a", "a  b\n\n c ", "<|endoftext|>", "x<|endoftext|>  y", "a" * 300, "don't I'll",
           "\x1c\x1d a\x85b\xa0c", "日本語 漢字", "🙂🙂 a", "word " * 5000, "0" * 999, "\t\t x\r\n"]
    parts = ["the", "in", "ing", "=", "-", "tion", "é", "er", "e", "  ", " ", "\n", "9"]
    return odd + ["".join(rng.choice(parts) * rng.randint(1, 4) for _ in range(25)) for _ in range(300)]


def test_ids_and_decoded_text_equal_the_library(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(len(texts), None, None), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = bpe.token_digests(docs, TOKENIZER).collect()
    assert len(got) == len(rows)
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    for row in got:
        text = rows[row["doc_id"]][1] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(docs, TOKENIZER).collect() == []


def test_decoding_gives_the_text_back(spark):
    texts = [t for t in made_up_texts()[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, TOKENIZER), TOKENIZER)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == dict(enumerate(texts))


def test_forgetting_pieces_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "PIECES_KEPT", 5)
    with open(TOKENIZER, encoding="utf-8") as file:
        codec = bpe.BytePairCodec(file.read())
    texts = made_up_texts()
    first = codec.encode(texts)
    codec.forget(3)
    assert len(codec.pieces) == 3
    assert [codec.encode([t])[0] for t in texts] == first
