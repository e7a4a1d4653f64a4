"""Exact best inner products between query vectors and all vectors, without random access.

Vectors are turned into integers, so that scores are exact.  Within a block of
candidates, every dimension is a list sorted by value.  All lists are read in
order, in steps.  What has been read, together with the place each list has come
to, bounds every score from below and above.  Reading stops when nothing outside a
short list can still be among the best; only the short list's scores are computed.

Blocks of queries meet blocks of candidates, both of fixed size, and the best of
each block compete for the result.

Defined results: vectors that are null or hold a null, a NaN or an infinity take
no part; shorter vectors count as padded with zeros; repeated rows of one id and
vector count once, and an id never matches itself; equal scores go to the smaller
id; other columns of the input are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobrefine.sources.tables import read_table

CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
#: Share of every sorted list that has been read after each step.
STEPS = (0.15, 0.4, 0.7, 1.0)


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: ``floor(scale * x)`` for every component, of usable vectors only."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("v"))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows as ids and a matrix of ``width`` columns."""
    rows = dict.fromkeys(zip(table["vec_id"].to_pylist(), map(tuple, table["v"].to_pylist()), strict=True))
    matrix = np.zeros((len(rows), width), np.int64)
    for at, (_, v) in enumerate(rows):
        matrix[at, : len(v)] = v
    return np.array([r[0] for r in rows], np.int64), matrix


def _short_lists(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which candidates may be among the ``k`` best of each query, by reading the sorted lists in steps."""
    rows = len(candidates)
    order = np.argsort(candidates, axis=0)
    values = np.take_along_axis(candidates, order, axis=0).astype(np.float64)
    # A positive weight reads its list from the top, a negative one from the bottom.
    weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).astype(np.float64)
    lists = np.concatenate([values[::-1], values], axis=1)
    ids = np.concatenate([order[::-1], order], axis=1)
    column = np.arange(lists.shape[1])
    low = np.broadcast_to(lists[-1], lists.shape).copy()
    high = np.empty_like(lists)
    unread = np.ones(lists.shape, bool)
    slack = 1e-9 * (np.abs(weights) @ np.abs(lists).max(axis=0))[:, None]
    done = 0
    for share in STEPS:
        until = max(done + 1, int(rows * share))
        read = ids[done:until], column
        low[read] = high[read] = lists[done:until]
        unread[read] = False
        high = np.where(unread, lists[min(until, rows) - 1], high)
        done = until
        least, most = weights @ low.T, weights @ high.T
        least[own] = most[own] = -np.inf
        bar = np.partition(least, rows - k, axis=1)[:, rows - k][:, None] if rows > k else -np.inf
        open_rows = (most >= bar - slack) & ~own
        if done >= rows or open_rows.sum() <= len(queries) * max(4 * k, rows // 50):
            break
    return open_rows


def best_in_block(asked: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of the offered vectors for each of the asked ones."""
    found: list[np.ndarray] = []
    if asked.num_rows and offered.num_rows:
        width = max(max(map(len, t["v"].to_pylist())) for t in (asked, offered))
        query_ids, queries = _matrix(asked, width)
        ids, candidates = _matrix(offered, width)
        open_rows = _short_lists(queries, candidates, query_ids[:, None] == ids[None], k)
        for query_id, query, row in zip(query_ids, queries, open_rows, strict=True):
            at = np.flatnonzero(row)
            scores = candidates[at] @ query
            best = np.lexsort((ids[at], -scores))[:k]
            found.append(np.stack([np.full(len(best), query_id), ids[at][best], scores[best]]))
    columns = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
    return pa.table({n: pa.array(c) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best matches."""
    numbers = whole_numbers(vectors, scale)
    queries = numbers.where(is_query)
    blocks = max(1, -(-numbers.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    place = F.xxhash64("vec_id")
    offered = numbers.withColumn("block", F.pmod(place, F.lit(blocks)))
    offered = offered.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = queries.withColumn("query_block", F.pmod(place, F.lit(query_blocks)))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def best(asked: pa.Table, offered: pa.Table) -> pa.Table:
        return best_in_block(asked, offered, k)

    keys = [F.col("block").cast("long"), F.col("query_block").cast("long")]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        best, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return best_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
