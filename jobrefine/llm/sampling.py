"""Reading documents for Python tasks; held-out folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.sources.tables import read_table

#: Rows that Spark hands to a Python task at once.  Texts are long, and by default it hands over 10,000.
BATCH_ROWS = 500


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Bound the memory of Python tasks over texts, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def read_documents(spark: SparkSession, data_dir: str, rows: int = BATCH_ROWS) -> DataFrame:
    """The document table, for work in Python tasks that get ``rows`` documents at once."""
    small_batches(spark, rows)
    return read_table(spark, data_dir, "documents")


def fold(key: str, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for a document id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``label`` and ``text`` of at most ``rows`` documents, the same ones on every run.

    ``labels`` has ``doc_id`` and ``label``.  Ids are chosen by hash before any text
    is read, so that the choice is spread over the corpus and small enough to be
    broadcast.
    """
    named = labels.select(F.col("doc_id").alias("_id"), "label").where("_id is not null and label is not null")
    chosen = named.distinct().orderBy(F.xxhash64("_id"), "_id", "label").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("label", "text")
