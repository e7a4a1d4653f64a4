"""Hits against a plain scan of all windows."""

import random
import re

from jobrefine.llm import decontaminate as D


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        w = plain_words(body)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up_rows():
    """Items and documents made up for the test, with copies in other case and spacing."""
    rng = random.Random(7)
    vocabulary = ["alpha", "Beta", "gäma", "Ünd", "d4", "e"]
    items = [(n, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(10, 14)))) for n in range(12)]
    items += [(20, "Only three words"), (3, items[4][1]), (21, ""), (22, None), (23, "..."), (100, "zwei É")]
    docs = [None, "", "...", "only THREE, words", "x only three words only three words y"]
    for _ in range(60):
        parts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 30)))]
        parts += [(rng.choice(items)[1] or "").upper().replace(" ", "--\n") for _ in range(rng.randint(0, 2))]
        parts += [rng.choice(items)[1] or ""]
        docs.append(" ".join(parts))
    return items, docs


def test_hits_equal_a_plain_scan(spark):
    items, texts = made_up_rows()
    benchmark = spark.createDataFrame([(a, b, 1) for a, b in items], "item_id long, text string, doc_id int")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in D.benchmark_hits(docs, benchmark).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}
    clean = D.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, v in got.items() if not v[1]}
    cut = {r["doc_id"]: r["text"] for r in D.cut_contaminated(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        assert len(plain_words(cut[i])) == got[i][0] - got[i][1]
        assert got[i][1] or cut[i] == text


def test_large_benchmark_takes_a_shuffled_join(spark, monkeypatch):
    items, texts = made_up_rows()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    broadcast = sorted(D.benchmark_hits(docs, benchmark).collect())
    monkeypatch.setattr(D, "BROADCAST_GRAMS", 0)
    assert sorted(D.benchmark_hits(docs, benchmark).collect()) == broadcast


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in D.benchmark_hits(docs, items).collect()] == [(1, 2, [], 0, [])]
    assert D.benchmark_hits(docs.limit(0), items).collect() == []


def test_documents_without_an_id_are_judged_by_their_text(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, f"so {item} then"), (None, "a clean text"), (None, None), (1, item), (2, "clean")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    kept = D.drop_contaminated(docs, items).collect()
    assert sorted(map(tuple, kept), key=str) == [(2, "clean"), (None, "a clean text"), (None, None)]
