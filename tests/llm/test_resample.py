"""Weights, scores and ranks against a plain computation over all rows."""

import hashlib
import math
import random
import re
from zlib import crc32

import pytest

from jobrefine.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    runs = words + [" ".join(p) for p in zip(words, words[1:], strict=False)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def plain_draw(docs, target):
    found = [(i, *plain_features(t)) for i, t in docs]
    corpus, wanted = [0] * 10000, [0] * 10000
    for _, _, buckets in found:
        for b in buckets:
            corpus[b] += 1
    for text in target:
        for b in plain_features(text)[1]:
            wanted[b] += 1
    s, t = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((b + 1) * (s + 10000) / ((a + 1) * (t + 10000)))) for a, b in zip(corpus, wanted, strict=True)]
    rows = []
    for i, words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(buckets), weight, score, None, words])
    able = sorted((r for r in rows if r[5] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("block", [1_000_000, 50])
def test_equals_a_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(resample, "BLOCK_ROWS", block)
    monkeypatch.setattr(resample, "DIGIT_BITS", 11 if block > 50 else 4)
    rng = random.Random(2)
    words = ["Data", "the", "é9", "Ärger", "x_y", "42", "spark-job", "日本", "of", "Tea"]
    docs = [(i * 37 - 500, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(90_000, None), (90_001, ""), (90_002, "word " * 20_000), (None, "a made-up text " * 20), docs[3]]
    target = ["The tea of data", "tea 42", None, ""]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5)
    got = resample.draw(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_draw(docs, target)


def test_ranks_equal_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.randint(-9, 9) * 10**9, rng.randint(-(2**62), 2**62)) for _ in range(500)] + [(0, 1), (0, 1)]
    got = resample.radix_ranked(spark.createDataFrame(rows, "a long, b long"), ["a", "b"]).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(*r, n) for n, r in enumerate(sorted(rows), 1)]
    alike = resample.radix_ranked(spark.createDataFrame([(3, 4)] * 5, "a long, b long"), ["a", "b"])
    assert sorted(r["rank"] for r in alike.collect()) == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample.draw(docs, docs).collect() == []
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resample.draw(one, docs).collect()] == [None]
