"""Finds and removes benchmark text in training documents.

Texts are compared as lower-cased words, so punctuation and spacing don't hide a
copy.  Every window of ten consecutive benchmark words is a test n-gram; an item
of fewer words is one n-gram as a whole.  The n-grams form a hash table that is
broadcast to the scan of the documents, where the joined words themselves are
compared.  Everything runs as DataFrame expressions.

Defined results: null texts, and texts without words, have no words and no hits,
as documents and as items; rows with the same ``doc_id`` count as one document;
an item without an id marks words but isn't listed; other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobrefine.sources.tables import materialize, read_table

#: What separates words: ASCII other than digits and letters (after lower-casing A to Z).
NO_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: Test n-grams that are sent to every executor; a larger set is joined by a shuffle.
BROADCAST_GRAMS = 1_000_000


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, f"[{NO_WORD}]+"), ""), F.array().cast("array<string>"))


def _windows(found: Column, size: Column) -> Column:
    """Every run of ``size`` words, joined by spaces."""
    last = F.size(found) - size + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(found, i, size), " "))


def benchmark_grams(items: DataFrame, window: int = 10) -> DataFrame:
    """Distinct test n-grams: ``gram``, its number of words ``size``, and the ``items`` that hold it."""
    found = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("found"))
    found = found.where(F.size("found") > 0).withColumn("size", F.least(F.size("found"), F.lit(window)))
    grams = found.select("item", "size", F.explode(_windows(F.col("found"), F.col("size"))).alias("gram"))
    return grams.groupBy("gram", "size").agg(F.collect_set("item").alias("items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``spans`` of hit words, ``n_hit`` of them, and sorted ``items``.

    A span is a ``start`` (from 0) and an ``end`` (exclusive) in words; spans don't
    touch.  One more, null window stands for the document itself, so that the
    texts are read once and documents without hits are kept.
    """
    grams = materialize(benchmark_grams(items, window))
    sizes = [r["size"] for r in grams.select("size").distinct().orderBy("size").collect()] or [window]
    if grams.count() <= BROADCAST_GRAMS:
        grams = F.broadcast(grams)
    found = docs.select("doc_id", words(F.col("text")).alias("found"))
    runs = F.array(*(F.struct(F.lit(n).alias("size"), _windows(F.col("found"), F.lit(n)).alias("grams")) for n in sizes))
    runs = found.select("doc_id", F.size("found").alias("n_words"), F.explode(runs).alias("run"))
    nothing = F.array(F.lit(None).cast("string"))
    scanned = runs.select(
        "doc_id", "n_words", F.col("run.size").alias("size"),
        F.posexplode(F.concat("run.grams", nothing)).alias("start", "gram"),
    )
    met = scanned.join(grams, ["gram", "size"], "left").where("items is not null or gram is null")
    span = F.when(F.col("gram").isNotNull(), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    hits = met.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        _merged(F.array_sort(F.collect_set(span))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select("doc_id", "n_words", "spans", length.alias("n_hit"), "items")


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch put together."""
    reach = F.transform(spans, lambda s, i: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), i.alias("at")))
    # Windows are sorted by start and nearly equal in length; the furthest end so far decides.
    start = F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("done"),
                     F.lit(None).cast("struct<start:int,end:int>").alias("open"))

    def step(state: Column, s: Column) -> Column:
        opened = state["open"]
        joins = opened.isNotNull() & (s["start"] <= opened["end"])
        grown = F.struct(opened["start"].alias("start"), F.greatest(opened["end"], s["end"]).alias("end"))
        fresh = F.struct(s["start"].alias("start"), s["end"].alias("end"))
        done = F.when(joins | opened.isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(opened)))
        return F.struct(done.alias("done"), F.when(joins, grown).otherwise(fresh).alias("open"))

    return F.aggregate(reach, start, step, lambda state: F.when(
        state["open"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["open"]))))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no test n-gram, with all their columns.

    Documents without an id are told apart by their text.
    """
    own = F.concat(F.lit("id "), F.col("doc_id").cast("string"))
    keyed = docs.withColumn("_key", F.coalesce(own, F.sha2(F.col("text").cast("binary"), 256)))
    hits = benchmark_hits(keyed.select(F.col("_key").alias("doc_id"), "text"), items, window).where("n_hit > 0")
    return keyed.join(hits.select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def cut_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """All documents, without the words of test n-grams and what separates these from the next word."""
    hits = benchmark_hits(docs, items, window).where("n_hit > 0")
    hits = hits.select(F.col("doc_id").alias("_hit_id"), F.col("spans").alias("_spans"))
    joined = docs.join(hits, docs["doc_id"] == hits["_hit_id"], "left")
    separator = f"[{NO_WORD}&&[^A-Z]]"
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"(?s)[^{separator}]+{separator}*"), F.lit(0))
    kept = F.filter(pieces, lambda p, i: ~F.exists(
        joined["_spans"], lambda s: (s["start"] <= i) & (i < s["end"])))
    head = F.regexp_extract(docs["text"], f"^{separator}*", 0)
    text = F.when(joined["_spans"].isNull(), docs["text"]).otherwise(F.concat(head, F.array_join(kept, "")))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that hold benchmark text."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))
