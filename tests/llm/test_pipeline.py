"""All stages in a row, over small tables with every kind of document that a stage removes."""

import os
import random

import pytest

import corpus_pipeline
from jobrefine.llm import bpe

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR is not set")


def prose(rng, words=60):
    """A made-up text whose words are drawn from 3,000 different ones."""
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}"
                    f"{rng.choice(['', 'n', 's', 'l'])}" for _ in range(words)).capitalize() + "."


def test_each_stage_removes_its_kind_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(5)
    clean = {n: prose(rng) for n in range(400)}
    poor = {n: "$$$ CLICK !!! 000 " * 20 + str(n) for n in range(1000, 1200)}
    copied, passage, question = prose(rng), prose(rng, 100), prose(rng, 12)
    passages = {n: f"{prose(rng, 80)} {passage} {prose(rng, 80)}" for n in (2000, 2001)}
    rows = [*clean.items(), *poor.items(), *((n, copied) for n in range(2100, 2120)), *passages.items(),
            (2200, f"{prose(rng)} {question.upper()} {prose(rng)}"), (2300, None), (2301, ""), (2302, ""),
            (None, prose(rng)), (2400, prose(rng, 20_000))]
    spark.createDataFrame([(n, text, "en", "web", len(text or ""), "other") for n, text in rows],
                          "doc_id long, text string, lang string, source string, n_chars long, score string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, int(n < 1000 or n >= 2000), 0) for n, _ in rows if n is not None],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r["doc_id"]: r["text"] for r in
             bpe.decode_ids(encoded, os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json")).collect()}
    assert {n: texts.get(n) for n in clean} == clean
    assert not set(texts) & set(poor) and 2200 not in texts
    assert [texts[n] for n in range(2100, 2120) if n in texts] == [copied]
    assert texts[None] == rows[-2][1] and texts[2400] == rows[-1][1]
    for n, text in passages.items():
        assert passage[5:-5] not in texts[n] and texts[n][:400] == text[:400] and texts[n][-400:] == text[-400:]
    assert sum(n in texts for n in (2300, 2301, 2302)) <= 1


def test_empty_tables(spark, tmp_path):
    for name, columns in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                          ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
