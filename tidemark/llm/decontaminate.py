"""Find benchmark items inside documents by MinHash containment search.

A long document's own minima say nothing about a short item in it, so the two
sides are asymmetric. Items are partitioned by size: small ones keep all
their shingles, larger ones the shingles that are minimal under each of
sixteen hash functions. Such a minimum is a random shingle of the item, so a
document that holds three quarters of an item holds none of its minima once in
four billion times. Documents look up their shingles among these minima, and
every hit is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import let, read
from tidemark.session import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.75
MINIMA = 16
# Minima of a benchmark are broadcast up to this many rows (16 bytes each), and joined by a shuffle beyond.
MAX_BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so punctuation and case don't hide a passage."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, shorter: Sequence[int] = ()) -> Column:
    """64-bit hashes of the text's word shingles, in order.

    A text of fewer words is one shingle; one without words, or NULL, has none.
    Passages of as many words as ``shorter`` lists follow.
    """
    none = F.array().cast("array<bigint>")
    starts = lambda w, n: F.sequence(F.lit(1), F.greatest(F.size(w) - n + 1, F.lit(1)))
    hashes = lambda w, n: F.transform(starts(w, n), lambda i: F.xxhash64(F.slice(w, i, n)))
    every = lambda w: F.concat(*(hashes(w, n) for n in (SHINGLE_WORDS, *shorter))) if shorter else hashes(w, SHINGLE_WORDS)
    return let(_words(text), lambda w: F.when(F.size(w) > 0, every(w)).otherwise(none))


def _item_minima(items: DataFrame) -> DataFrame:
    """``(item_id, shingle)``: what stands for each item in the search."""
    least = lambda k: F.array_min(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(k)), s.alias("s"))))["s"]
    minima = F.when(F.size("shingles") <= MINIMA, F.col("shingles")).otherwise(F.array(*[least(k) for k in range(MINIMA)]))
    return items.select("item_id", F.explode(F.array_distinct(minima)).alias("shingle"))


def find_contained(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, item_id, shared, containment)`` for items mostly held by a document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    ``containment`` is the share of an item's distinct five-word shingles that
    the whole document has; ``threshold`` or more counts. An item of fewer than
    five words is one shingle, looked up among the passages of as many words.
    Items and documents without words, or with a NULL id, match nothing.
    Repeated ids give one row per pair, with the best containment.
    """
    items = items.where("item_id IS NOT NULL")
    n_words = F.size(_words(F.col("text"))).alias("n")
    shorter = sorted(r["n"] for r in items.select(n_words).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().collect())
    items = items.select("item_id", F.array_distinct(shingle_hashes(F.col("text"))).alias("shingles"))
    items = cut_lineage(items.where(F.size("shingles") > 0))
    minima = cut_lineage(_item_minima(items))
    if minima.count() <= MAX_BROADCAST_ROWS:
        minima = F.broadcast(minima)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = docs.select("doc_id", F.explode(shingle_hashes(F.col("text"), shorter)).alias("shingle")).join(minima, "shingle")
    candidates = cut_lineage(found.select("doc_id", "item_id").distinct())
    per_doc = candidates.join(items, "item_id").join(docs, "doc_id")
    shared = F.size(F.array_intersect("shingles", shingle_hashes(F.col("text"), shorter)))
    return (
        per_doc.select("doc_id", "item_id", shared.alias("shared"), (shared / F.size("shingles")).alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("shared").alias("shared"), F.max("containment").alias("containment"))
    )


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, to drop those documents from training."""
    return find_contained(read(spark, root, "documents"), read(spark, root, "benchmark"))
