"""The version history of all postings as a stored table that deliveries are merged into.

The table is laid out like the trusted one, by country and a hash of the id.  A merge
closes the current version of a posting whose values have changed and adds the new
ones.  A posting that was also seen before its newest known sighting, because rows
arrive late or twice, gets its history anew from all its sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobrefine import schemas
from jobrefine.operators import history as H
from jobrefine.plans.trusted_store import BUCKETS, PLACE, TRUSTED, in_places, placed, same_key
from jobrefine.sources.partitioned import finish_replacement, read_partitions, replace_partitions
from jobrefine.sources.tables import materialize

VERSIONS = T.StructType([
    TRUSTED["id"], TRUSTED["country"], T.StructField("version_no", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    *(TRUSTED[c] for c in schemas.TRACKED_COLUMNS)])
#: ``last_seen`` is the posting's newest sighting at the time the row was written.
STORED = T.StructType([*VERSIONS.fields, T.StructField("last_seen", T.TimestampType()),
                       T.StructField("feed", T.StringType()), T.StructField("bucket", T.IntegerType())])


def read_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored versions, one row per (id, country, version_no)."""
    return read_partitions(spark, store_dir, STORED).select(*VERSIONS.names)


def _of(rows: DataFrame, postings: DataFrame) -> DataFrame:
    return rows.join(postings, same_key(rows, postings, H.KEY), "left_semi")


def merge_history(delivery: DataFrame, earlier: DataFrame, store_dir: str, buckets: int = BUCKETS) -> None:
    """Merge the sightings of validated rows into the stored history.

    ``earlier`` holds the validated rows of all earlier deliveries; it is only read when
    rows are late.  The stored history equals :func:`jobrefine.operators.history.posting_versions`
    over everything delivered, in whatever order it came.  Merging rows again changes nothing.
    """
    spark = delivery.sparkSession
    finish_replacement(spark, store_dir)
    new = materialize(H.sightings_of(delivery))
    seen = materialize(placed(new.groupBy(*H.KEY).agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")), buckets))
    if seen.isEmpty():
        return
    stored = in_places(read_partitions(spark, store_dir, STORED), seen)
    current = stored.where("valid_to is null").select(
        *(F.col(k).alias(f"_{k}") for k in H.KEY), F.col("last_seen").alias("_seen"),
        F.struct("version_no", F.col("valid_from").alias("ingested_at"), *schemas.TRACKED_COLUMNS).alias("current"))
    # One row per delivered posting, with its current version.
    postings = materialize(seen.join(current, same_key(seen, current, H.KEY), "left").select(
        *(F.col(k).alias(f"_{k}") for k in H.KEY), *PLACE, F.greatest("_last", "_seen").alias("last_seen"),
        F.coalesce(F.col("_first") <= F.col("_seen"), F.lit(False)).alias("late"), "current"))
    late = postings.where("late")
    # For a posting in order, its current version stands for all that was seen before.
    before = postings.where("not late and current is not null").select(
        *(F.col(f"_{k}").alias(k) for k in H.KEY), *(f"current.{c}" for c in ("ingested_at", *schemas.TRACKED_COLUMNS)))
    sightings = new.unionByName(before)
    if not late.isEmpty():
        sightings = sightings.unionByName(_of(H.sightings_of(earlier), late)).distinct()
    versions = H.versions_of(materialize(sightings))
    closed = F.when(F.col("late") | F.col("current").isNull(), 0).otherwise(F.col("current.version_no") - 1)
    fresh = versions.join(postings, same_key(versions, postings, H.KEY)).withColumn("version_no", F.col("version_no") + closed)
    marks = postings.select(*(f"_{k}" for k in H.KEY), "late")
    kept = stored.join(marks, same_key(stored, marks, H.KEY), "left").where(
        "late is null or (not late and valid_to is not null)")
    replace_partitions(kept.select(*STORED.names).unionByName(fresh.select(*STORED.names)), store_dir, PLACE)
