"""Best documents of every query against scoring all documents."""

import math
import random
import re

import numpy as np
import pytest

from jobrefine.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_best(docs, items, limit):
    found = [(i, plain_terms(t)) for i, t in docs if i is not None and plain_terms(t)]
    total, length = len(found), sum(len(t) for _, t in found)
    rows = set()
    for item in {i for i, _ in items if i is not None}:
        asked = {t for i, text in items if i == item for t in plain_terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in d for _, d in found) + 1))) for t in asked}
        scored = []
        for doc_id, held in found:
            m = 100 - 50 + (50 * len(held) * total) // length
            score = sum(w * ((10**9 * held.count(t)) // (1000 * held.count(t) + 20 * m)) for t, w in weight.items() if t in held)
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:limit], 1)}
    return rows


def made_up_rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["The", "ärger", "日本", "42"]
    odds = [1 / (1 + n) for n in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, odds, k=rng.randint(1, 40)))) for i in range(600)]
    docs += [(i + 1000, docs[i][1]) for i in range(50)]  # ties
    docs += [(5000, None), (5001, ""), (5002, "?!"), (None, "w1 w2"), (5003, "w7 the " * 20_000)]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(25)]
    return docs, items + [("none", None), ("odd", "nowhere"), (None, "w3"), ("q1", "w5 w5")]


@pytest.mark.parametrize(("share", "part"), [(8192, 20_000), (70, 30)])
def test_equals_scoring_every_document(spark, monkeypatch, share, part):
    monkeypatch.setattr(lexical, "SHARE_ROWS", share)
    monkeypatch.setattr(lexical, "BLOCK_ROWS", 8)
    monkeypatch.setattr(lexical, "PART_TERMS", part)
    docs, items = made_up_rows()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, doc_id int")
    got = lexical.best_documents(table, asked, 10).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_best(docs, items, 10)


def test_blocks_below_the_bar_are_skipped():
    rng = np.random.default_rng(1)
    kinds = rng.integers(1, 100, (8, 6)) * (rng.random((8, 6)) < 0.7)
    values = (kinds[rng.integers(0, 8, 2000)] * rng.uniform(0.9, 1, (2000, 1))).round().astype(np.float32)
    queries = lexical.Queries(["q"], [np.arange(6)], dict.fromkeys(b"abcdef", 0), np.ones(6))
    postings = lexical.BlockedPostings(values, queries)
    scores = values.sum(axis=1)
    bar = np.sort(scores)[-5]
    opened = [postings.open_rows(t, queries.columns[0][t], np.ones(6 - t), bar) for t in range(6)]
    assert set(np.flatnonzero(scores >= bar)) <= set(np.concatenate(opened))
    assert sum(map(len, opened)) < np.count_nonzero(values) / 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert lexical.best_documents(docs.limit(0), items).collect() == []
    assert lexical.best_documents(docs, items.limit(0)).collect() == []
