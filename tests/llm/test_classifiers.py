"""The language and quality classifiers: scores recomputed plainly, and held-out texts against a simple guess."""

import math
import random

import numpy as np

from jobrefine.llm import language, quality

# Two made-up languages and two made-up kinds of text.
PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "der"]}


def sentence(rng, parts, size=40):
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(size))


def labelled_texts(seed, rows=240):
    rng = random.Random(seed)
    texts = []
    for n in range(rows):
        name = "aa" if n % 3 else "bb"
        good = n % 4 > 0
        text = sentence(rng, PARTS[name]) if good else sentence(rng, PARTS[name], 5) + " !!! $$$ 000 " * 20
        texts.append((name, int(good), text))
    return texts


def test_language_of_held_out_texts(spark):
    taught, held_out = labelled_texts(1), labelled_texts(2)
    model = language.fit([name for name, _, _ in taught], [text for _, _, text in taught])
    right = sum(model.predict(text)[0] == name for name, _, text in held_out)
    assert right > 0.95 * len(held_out)  # Always guessing the commoner language gives two thirds.
    odd = [(1, None, "x"), (2, "", "x"), (3, "12 ?!", "x"), (4, "ka lo " * 50_000, "x"), (4, "ka lo " * 50_000, "x"), (None, "der ein", "x")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score string")
    got = [tuple(r) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert [(r[0], r[1]) for r in got] == [(None, "bb"), (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]
    assert all(r[2] == 0 and not r[3] for r in got if r[1] == "und") and all(0 <= r[2] <= 1 for r in got)


def test_language_scores_equal_a_plain_softmax():
    taught = labelled_texts(1)
    model = language.fit([name for name, _, _ in taught], [text for _, _, text in taught])
    for _, _, text in labelled_texts(3, 10):
        rows = [model.logits[b] for b in language.subwords(text)]
        z = [(sum(float(r[k]) for r in rows) / len(rows) + model.bias[k]) / model.temperature for k in range(2)]
        assert math.isclose(model.predict(text)[1], max(np.exp(z) / np.exp(z).sum()), rel_tol=1e-4)


def test_language_without_labels_is_unknown():
    assert language.fit([], []).predict("some text") == ("und", 0.0, False)


def test_quality_of_held_out_texts(spark):
    taught, held_out = labelled_texts(1), labelled_texts(2)
    model = quality.fit([good for _, good, _ in taught], [text for _, _, text in taught])
    right = sum((model.score(text) >= 0.5) == bool(good) for _, good, text in held_out)
    assert right > 0.95 * len(held_out)  # Always guessing "good" gives three quarters.
    docs = spark.createDataFrame([(None,), ("",), ("ka lo " * 50_000,), ("ka",), ("ka",)], "text string")
    scores = [r[0] for r in docs.select(quality.quality_score(model, docs["text"], spark)).collect()]
    assert scores[0] == scores[1] and scores[3] == scores[4] and all(0 <= s <= 1 for s in scores)


def test_quality_scores_equal_the_sum_over_all_pairs():
    taught = labelled_texts(1, 60)
    model = quality.fit([good for _, good, _ in taught], [text for _, _, text in taught], epochs=2)
    for _, _, text in labelled_texts(3, 5):
        feature, count, weight = quality.features(text)
        # Every occurrence of a feature is a term of its own.
        single = [(f, w) for f, c, w in zip(feature, count, weight, strict=True) for _ in range(int(c))]
        z = model.bias + sum(w * model.linear[f] for f, w in single)
        z += sum(single[i][1] * single[j][1] * float(model.pairs[single[i][0]] @ model.pairs[single[j][0]])
                 for i in range(len(single)) for j in range(i))
        assert math.isclose(model.score(text), 1 / (1 + math.exp(-z)), rel_tol=1e-6)


def test_poor_documents_go_and_columns_stay(spark):
    rows = [(n, text, good) for n, (_, good, text) in enumerate(labelled_texts(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "label")
    kept = quality.drop_poor_documents(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("label = 1").count() == sum(r[2] for r in rows) and kept.where("label = 0").count() < 5
