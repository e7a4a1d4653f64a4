"""Ranked search for texts that share words with a query, exact for every query.

A document's score is a sum over the query's terms of the term's weight, which falls
with the number of documents that hold it, times a value that grows with its
occurrences and falls with the document's length.  All of it is whole numbers.

Documents are searched in shares of a few thousand.  Within a share, the documents that
hold a term, its postings, are put into blocks of similar ones: each joins the nearest of a few
documents picked from the list.  Every block keeps the largest value of each term that is ever
asked for together with its own.  These maxima bound the score of all documents in the
block.  A block is skipped only if its bound for a query is below the worst
of the best documents found so far.  What a task has found bounds its next share.

Defined results: a null text has no terms, and documents without terms don't count;
documents and queries without an id take no part; rows with the same ``item_id`` are one
query; repeated documents are ranked one by one; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from jobrefine.llm.resample import WORD_BYTES
from jobrefine.llm.sampling import read_documents
from jobrefine.sources.tables import materialize, read_table

#: Terms of all queries that are searched for at once, repeats included; more queries are searched in parts.
PART_TERMS = 20_000
#: Cells of the table of documents by terms that a task searches at once.
SHARE_CELLS = 32_000_000
SHARE_ROWS = 8192
#: Postings of a block, on average; numbers that stand for a document when similar ones are looked for.
BLOCK_ROWS = 64
SKETCH = 16


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A to Z lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Queries:
    """Queries as term numbers, with the terms in the order in which their postings are read.

    A document that holds an earlier term is settled by the time a later term's
    postings are read, so blocks need maxima of their own and of later terms only.
    """

    ids: list
    wanted: list[np.ndarray]
    vocabulary: dict[bytes, int]
    weights: np.ndarray
    later: list[np.ndarray] = field(init=False)
    columns: list[list[np.ndarray]] = field(init=False)

    def __post_init__(self):
        # The rarest terms come first, as they lead to the best documents.
        self.wanted = [found[np.argsort(-self.weights[found], kind="stable")] for found in self.wanted]
        together: list[list[np.ndarray]] = [[] for _ in self.vocabulary]
        for found in self.wanted:
            for at, term in enumerate(found):
                together[term].append(found[at:])
        self.later = [np.unique(np.concatenate(t)) for t in together]
        #: For each query and term, where this and the later terms stand among the term's maxima.
        self.columns = [[np.searchsorted(self.later[t], found[at:]) for at, t in enumerate(found)] for found in self.wanted]


def forward_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms, with repeats), and the ``terms`` of the vocabulary with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(map(number, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.append(np.fromiter(held.keys(), np.int32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "terms", "counts"])

    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(scan, "doc_id long, n long, terms binary, counts binary").where("n > 0")


def term_weights(index: DataFrame, documents: int, size: int) -> np.ndarray:
    """Weight of every term, by the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    holding = np.zeros(size, np.int64)
    found = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in found.collect():  # At most one row for each term of the queries.
        holding[row["term"]] = row["n"]
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.float64)


class BlockedPostings:
    """The postings of one share of documents, in blocks with their maxima, made when first read.

    ``values`` has a row for each document and a column for each term.  Whole numbers
    of this size are exact as floating-point numbers, sums included.
    """

    def __init__(self, values: np.ndarray, queries: Queries):
        self.values, self.later = values, queries.later
        rows, held = np.nonzero(values)
        by_term = np.argsort(held, kind="stable")
        self.rows = np.split(rows[by_term], np.cumsum(np.bincount(held, minlength=values.shape[1]))[:-1])
        self.highest = values.max(axis=0)
        random = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (values.shape[1], SKETCH))
        self.sketch = values @ (random * queries.weights[:, None].astype(np.float32))
        self.size = (self.sketch**2).sum(axis=1) / 2
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _blocked(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents by block, the blocks' sizes, and their maxima."""
        rows, later = self.rows[term], self.later[term]
        if len(rows) <= BLOCK_ROWS:
            return rows, np.array([len(rows)]), self.values[rows[:, None], later].max(axis=0, keepdims=True)
        picked = rows[::BLOCK_ROWS]
        nearest = (self.sketch[rows] @ self.sketch[picked].T - self.size[picked]).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        rows = rows[order]
        maxima = np.maximum.reduceat(self.values[rows[:, None], later], starts)
        return rows, np.diff(starts, append=len(rows)), maxima

    def open_rows(self, term: int, columns: np.ndarray, weights: np.ndarray, bar: float) -> np.ndarray:
        """Documents in the term's blocks whose bound reaches the bar."""
        if term not in self.blocks:
            self.blocks[term] = self._blocked(term)
        rows, sizes, maxima = self.blocks[term]
        return rows[np.repeat(maxima[:, columns] @ weights >= bar, sizes)]


@dataclass
class Best:
    """The best documents found for one query."""

    limit: int
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def bar(self) -> float:
        """The least score that still counts."""
        return self.scores[-1] if len(self.scores) == self.limit else 1.0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bar
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[: self.limit]
            self.ids, self.scores = ids[order], scores[order]


def search_share(ids: np.ndarray, values: np.ndarray, queries: Queries, best: list[Best]) -> None:
    """Let the documents of one share compete for the best of every query."""
    postings = BlockedPostings(values, queries)
    for found, columns, leading in zip(queries.wanted, queries.columns, best, strict=True):
        own = queries.weights[found]
        #: What a document can score at most with this and all later terms.
        reach = np.cumsum((own * postings.highest[found])[::-1])[::-1]
        fresh = np.ones(len(ids), bool)
        for at, term in enumerate(found):
            if reach[at] < leading.bar:
                break
            if postings.highest[term]:
                rows = postings.open_rows(term, columns[at], own[at:], leading.bar)
                rows = rows[fresh[rows]]
                fresh[rows] = False
                leading.add(ids[rows], values[rows[:, None], found] @ own)


def _shares(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of a task, so many at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        while sum(b.num_rows for b in waiting) >= rows:
            table = pa.Table.from_batches(waiting)
            yield table.slice(0, rows)
            waiting = table.slice(rows).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _values(share: pa.Table, size: int, documents: int, length: int) -> np.ndarray:
    """What each term adds to a document's score, before its weight."""
    tf, term = (np.frombuffer(b"".join(share[c].to_pylist()), np.int32).astype(np.int64) for c in ("counts", "terms"))
    row = np.repeat(np.arange(share.num_rows), [len(t.as_py()) // 4 for t in share["terms"]])
    # Python's whole numbers have no upper limit.
    stretch = np.array([50 + 50 * n * documents // length for n in share["n"].to_pylist()], np.int64)
    values = np.zeros((share.num_rows, size), np.float32)
    values[row, term] = 1_000_000_000 * tf // (1000 * tf + 20 * stretch[row])
    return values


def _search_part(docs: DataFrame, items: dict[object, set[bytes]], id_type, limit: int) -> DataFrame:
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*items.values())))}
    size = len(vocabulary)
    index = materialize(forward_index(docs, vocabulary))
    documents, length = index.agg(F.count("n"), F.sum("n")).first()
    wanted = [np.array(sorted(map(vocabulary.get, found)), np.int64) for found in items.values()]
    queries = Queries(list(items), wanted, vocabulary, term_weights(index, documents, size))
    shared = docs.sparkSession.sparkContext.broadcast(queries)
    id_kind = to_arrow_type(id_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in shared.value.ids]
        for share in _shares(batches, max(1, min(SHARE_ROWS, SHARE_CELLS // size))):
            search_share(share["doc_id"].to_numpy(), _values(share, size, documents, length), shared.value, best)
        for item, found in zip(shared.value.ids, best, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(found.ids), id_kind), pa.array(found.ids), pa.array(found.scores.astype(np.int64))],
                ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, f"item_id {id_type.simpleString()}, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the best documents for each item's text."""
    named = items.where("item_id is not null").select("item_id", "text")
    id_type = named.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, doc_id long, score long")
    part: dict[object, set[bytes]] = {}
    size = 0
    # Queries come to the driver one after the other; only one part of them is kept.
    for row in named.orderBy("item_id").toLocalIterator():
        if size > PART_TERMS and row["item_id"] not in part:
            found = found.unionByName(_search_part(docs, part, id_type, limit))
            part, size = {}, 0
        held = part.setdefault(row["item_id"], set())
        size -= len(held)
        held.update(terms(row["text"]))
        size += len(held)
    if size:
        found = found.unionByName(_search_part(docs, part, id_type, limit))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= limit)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return best_documents(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
