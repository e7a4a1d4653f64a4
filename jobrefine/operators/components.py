"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobrefine.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected edge list with its component's least vertex.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; the result has
    ``v`` and ``label``.  Each pass links the neighbours of a vertex to the least
    of them, first the larger neighbours, then the smaller ones.  The passes end
    once every component is a star around its least vertex, after about as many
    rounds as the logarithm of the longest path.  The least neighbours are
    stored before the join, which leaves Spark free to split a busy vertex.  No join sends
    its rows through the driver, since there are several in each pass.
    Edges with a null end and loops don't link anything.
    """
    ends = [F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")]
    stars = materialize(edges.where("src <> dst").select(*ends).distinct())
    state = None
    while (found := _state(stars)) != state:
        state = found
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        larger = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    members = stars.select(F.col("u").alias("v"), F.col("v").alias("label"))
    return members.unionByName(stars.select("v", F.col("v").alias("label")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A value that stays the same only while the set of edges does."""
    code = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(code), F.bit_xor(F.xxhash64(code))).first())
