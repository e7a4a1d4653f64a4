"""Best matches against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobrefine.llm import topk


def plain_best(rows, k):
    usable = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = set()
    for q, a in {r for r in usable if r[0] % 5 == 0}:
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in usable if i != q)[:k]
        result |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    return result


@pytest.mark.parametrize("block", [4096, 37])
def test_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(topk, "QUERY_BLOCK", block)
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 12)]) for i in range(300)]
    rows += [(i + 300, rows[i][1]) for i in range(20)]  # ties
    rows += [(400, None), (405, [1.0, None]), (410, [math.nan]), (415, [math.inf, 1.0]), (420, []), (425, [0.5])]
    rows += [rows[7], rows[10]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    got = {tuple(r) for r in topk.best_matches(vectors, F.col("vec_id") % 5 == 0, 4).collect()}
    assert got == plain_best(rows, 4)


def test_few_candidates_and_empty_table(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.best_matches(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert topk.best_matches(vectors.limit(0), F.col("vec_id") == 0).collect() == []
