"""Order-dependent values within a key, computed without one task per key.

A window over a whole key puts all of that key's rows in one task; a hot key
(all null ids of a country are one key) would then hold a large share of the
data.  These helpers split each key's ordered rows into buckets (for example
the hour of the ingestion time, which must be monotone in the order), work
inside each (key, bucket) with a window, and carry values across bucket edges
through one summary row per (key, bucket).  Only the summaries, a few per key
and day, are ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                  bucket: Column, name: str = "_prev") -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key, null for the first.

    ``value`` should be a non-null struct so that "no previous row" is the
    only null.
    """
    d = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    inner = d.withColumn(name, F.lag("_v").over(w)).withColumn("_pos", F.row_number().over(w))
    last = d.groupBy(*keys, BUCKET).agg(F.max_by("_v", _order_struct(order)).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)))
    carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col(BUCKET).alias("_c_b"), "_carry")
    cond = [inner[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys] + [inner[BUCKET] == carry["_c_b"]]
    out = inner.join(carry, cond, "left")
    out = out.withColumn(name, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col(name)))
    return out.drop("_v", "_pos", "_carry", "_c_b", *[f"_c_{k}" for k in keys], BUCKET)


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                     bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``col`` over the key's rows up to and including this one."""
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = d.withColumn("_in", F.sum(col).over(w))
    totals = d.groupBy(*keys, BUCKET).agg(F.sum(col).alias("_t"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offset = totals.withColumn("_before", F.coalesce(F.sum("_t").over(wb), F.lit(0)))
    offset = offset.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col(BUCKET).alias("_c_b"), "_before")
    cond = [inner[k].eqNullSafe(offset[f"_c_{k}"]) for k in keys] + [inner[BUCKET] == offset["_c_b"]]
    out = inner.join(offset, cond, "left").withColumn(name, F.col("_in") + F.col("_before"))
    return out.drop("_in", "_before", "_c_b", *[f"_c_{k}" for k in keys], BUCKET)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
              bucket: Column, name: str = "_next") -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same key, null for the last."""
    d = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    wr = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    inner = d.withColumn(name, F.lead("_v").over(w)).withColumn("_pos_back", F.row_number().over(wr))
    first = d.groupBy(*keys, BUCKET).agg(F.min_by("_v", _order_struct(order)).alias("_first"))
    carry = first.withColumn("_carry", F.lead("_first").over(Window.partitionBy(*keys).orderBy(BUCKET)))
    carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col(BUCKET).alias("_c_b"), "_carry")
    cond = [inner[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys] + [inner[BUCKET] == carry["_c_b"]]
    out = inner.join(carry, cond, "left")
    out = out.withColumn(name, F.when(F.col("_pos_back") == 1, F.col("_carry")).otherwise(F.col(name)))
    return out.drop("_v", "_pos_back", "_carry", "_c_b", *[f"_c_{k}" for k in keys], BUCKET)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Number all rows 1, 2, 3... in ``order`` without moving them to one task.

    Rows are range-partitioned by the order, each partition is numbered on its
    own, and a partition's offset is the row count of the partitions before
    it (one number per partition, so the table of offsets is bounded by the
    partition count, not by the data).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A reliable checkpoint fixes the partitioning for both passes below.
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in sorted(counts):
        offsets += [F.lit(pid), F.lit(running).cast("long")]
        running += counts[pid]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast(kind))
    w = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    out = numbered.withColumn(name, (F.create_map(*offsets)[F.col("_pid")] + F.col("_rn")).cast(kind))
    return out.drop("_pid", "_rn")


def next_event(queries: DataFrame, events: DataFrame, keys: Sequence[str], bucket, strict: bool,
               name: str = "_found") -> DataFrame:
    """For each query row, the first event of the same key at or after its time.

    ``queries`` has ``keys``, ``_t`` and a struct ``_q``; ``events`` has
    ``keys``, ``_t``, a tie-break column ``_tb`` and a struct ``_e``.  Events
    are ordered by (``_t``, ``_tb``); with ``strict`` an event must come
    strictly after the query time.  ``bucket`` maps ``_t`` to a bucket that is
    monotone in time (such as its month).  Inside a (key, bucket) a running
    window finds the answer; a query with none in its bucket takes the first
    event of the next bucket that has one, from one summary row per bucket.
    """
    q = queries.select(*keys, "_t", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_tb"),
                       "_q", F.lit(None).cast(events.schema["_e"].dataType).alias("_e"))
    e = events.select(*keys, "_t", F.lit(1).alias("_kind"), F.col("_tb").cast("string").alias("_tb"),
                      F.lit(None).cast(queries.schema["_q"].dataType).alias("_q"), "_e")
    both = q.unionByName(e).withColumn(BUCKET, bucket(F.col("_t")))
    # Descending scan: at equal times events come before queries unless strict.
    kind_order = F.col("_kind").asc() if strict else F.col("_kind").desc()
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col("_t").desc(), kind_order, F.col("_tb").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    ev = F.when(F.col("_kind") == 1, F.struct(F.col("_t").alias("t"), F.col("_e").alias("e")))
    scanned = both.withColumn("_in", F.last(ev, ignorenulls=True).over(w))
    firsts = (both.where(F.col("_kind") == 1).groupBy(*keys, BUCKET)
              .agg(F.min_by(F.struct(F.col("_t").alias("t"), F.col("_e").alias("e")),
                            F.struct("_t", "_tb")).alias("_first")))
    buckets = both.select(*keys, BUCKET).distinct().join(firsts, [*keys, BUCKET], "left")
    wb = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.last("_first", ignorenulls=True).over(wb)).select(
        *[F.col(k).alias(f"_c_{k}") for k in keys], F.col(BUCKET).alias("_c_b"), "_carry")
    asked = scanned.where(F.col("_kind") == 0)
    cond = [asked[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys] + [asked[BUCKET] == carry["_c_b"]]
    out = asked.join(carry, cond, "left")
    return out.select(*keys, "_t", "_q", F.coalesce("_in", "_carry").alias(name))


# Rows of one key beyond which its ordered work is split into time buckets.
HOT_KEY_ROWS = 200_000


def split_hot(df: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_ROWS) -> tuple[DataFrame, DataFrame]:
    """Rows of keys with more than ``threshold`` rows, and the rest.

    The key counts are a combined aggregation; the hot key list has at most
    rows / threshold entries.  Keys compare nulls as equal.
    """
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
           .select(*[F.col(k).alias(f"_h_{k}") for k in keys]))
    cond = [df[k].eqNullSafe(hot[f"_h_{k}"]) for k in keys]
    return df.join(hot, cond, "left_semi"), df.join(hot, cond, "left_anti")
