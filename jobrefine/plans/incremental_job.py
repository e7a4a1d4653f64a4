"""Incremental refine: merge each day's raw batch into a stored trusted table.

Batches are the UTC days of the normalised ingestion time, in date order; rows
without an ingestion time form the last batch.  The progress log keeps a digest of the
rows that each batch had when it was merged.  A later run merges the batches whose
rows have changed since, so late rows of a past day and further rows without a time
arrive too.  A stopped run resumes at the first batch not done, and merging a
batch again changes nothing.

Days are merged up to ``batches_per_commit`` at a time.  A posting's newest row wins
whatever the grouping, so this gives the same table as one merge per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobrefine.functions.parse import utc_date
from jobrefine.operators import refine as R
from jobrefine.plans.trusted_store import BUCKETS, merge_postings, write_by
from jobrefine.rules import DEFAULT_RULES, RefineRules
from jobrefine.sources.partitioned import read_or_empty
from jobrefine.sources.tables import run_dir

NO_TIME = "none"
PROGRESS = T.StructType([T.StructField("batch", T.StringType()), T.StructField("digest", T.StringType()),
                         T.StructField("merged_at", T.TimestampType())])


def batch_name(ingested_at: Column) -> Column:
    return F.coalesce(F.date_format(utc_date(ingested_at), "yyyy-MM-dd"), F.lit(NO_TIME))


def batch_digests(validated: DataFrame) -> DataFrame:
    """One row per batch with a digest of its rows, the same in any order of rows."""
    row = F.xxhash64(*(F.to_json(F.col(c)) if isinstance(validated.schema[c].dataType, T.ArrayType) else F.col(c)
                       for c in validated.columns), F.concat_ws("", *(F.col(c).isNull().cast("int") for c in validated.columns)))
    digest = F.concat_ws(":", F.count(F.lit(1)), F.bit_xor("_row"), F.sum(F.pmod("_row", F.lit(1 << 31))))
    rows = validated.select(batch_name(F.col("ingested_at")).alias("batch"), row.alias("_row"))
    return rows.groupBy("batch").agg(digest.alias("digest"))


def changed_batches(validated: DataFrame, progress_dir: str) -> list[tuple[str, str]]:
    """Names and digests of the batches that aren't merged as they are now, in merge order."""
    done = read_or_empty(validated.sparkSession, progress_dir, PROGRESS)
    done = done.groupBy("batch").agg(F.max_by("digest", "merged_at").alias("_digest"))
    now = batch_digests(validated).join(done, "batch", "left").where("_digest is null or _digest <> digest")
    # One row per day at most.
    return sorted(((r["batch"], r["digest"]) for r in now.collect()), key=lambda b: (b[0] == NO_TIME, b[0]))


def incremental_refine(raw: DataFrame, store_dir: str, quarantine_dir: str, as_of: dt.datetime,
                       rules: RefineRules = DEFAULT_RULES, batches_per_commit: int = 128,
                       buckets: int = BUCKETS) -> Iterator[list[str]]:
    """Merge every new or changed daily batch of ``raw`` into the table under ``store_dir``.

    Yields the batches of each commit once it is done; a caller that stops early leaves
    the rest to the next run.
    """
    spark = raw.sparkSession
    validated = R.validate_records(R.normalize_records(raw, as_of), rules)
    progress = f"{store_dir}/_progress"
    todo = changed_batches(validated, progress)
    if not todo:
        return
    # The rows of changed batches are laid out by day once, so that no commit reads those of another.
    staged = run_dir(spark, "batches")
    named = validated.withColumn("_batch", batch_name(F.col("ingested_at")))
    named = named.where(F.col("_batch").isin([name for name, _ in todo]))
    named.hint("rebalance", "_batch").write.partitionBy("_batch").parquet(staged)
    rows = spark.read.schema(named.schema).parquet(staged)
    for start in range(0, len(todo), batches_per_commit):
        group = todo[start : start + batches_per_commit]
        part = rows.where(F.col("_batch").isin([name for name, _ in group]))
        merge_postings(R.enrich_postings(R.valid_rows(part), rules), store_dir, buckets)
        # A batch's quarantine is replaced as a whole.
        write_by(R.quarantine_records(part, as_of), quarantine_dir, "_batch")
        done = spark.createDataFrame(group, "batch string, digest string").withColumn("merged_at", F.current_timestamp())
        done.coalesce(1).write.mode("append").parquet(progress)
        yield [name for name, _ in group]
