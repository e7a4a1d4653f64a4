"""Prepares a document table for training: from raw documents to token ids.

Each stage gets what the one before it kept, as a stored table.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobrefine.llm import bpe, decontaminate, quality, repeats, simhash
from jobrefine.llm.sampling import read_documents, small_batches
from jobrefine.sources.tables import materialize


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    small_batches(spark, bpe.SLICE_ROWS)
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", quality.quality_stage),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", repeats.repeats_stage),
    ("benchmark_text", decontaminate.decontamination_stage),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table of a data folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
