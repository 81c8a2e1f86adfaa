"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. A sketch of each text holds its number of shingles, a digest of the set,
   band keys made of whole minima, and the lowest two bits of every minimum,
   packed. Texts with one digest are copies; the smallest id stands for them.
2. Texts that share a band key are candidates. First each is held only against
   a leader of its band, so a band of thousands of copies gives as many pairs
   and not their square.
3. What those links leave apart is looked at again: texts that share two bands
   with texts of other components get a finer sketch, with more and longer
   bands. A pair at the threshold shares nine of the 38 bands on average, and
   fewer than two once in 2,500 such pairs.
4. Packed signatures estimate a candidate's similarity by counting bits,
   corrected for minima whose low bits agree by chance. Candidates five
   standard deviations below the threshold go; the rest is confirmed on the
   full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import SHINGLE_WORDS, WordHashes, mix, shingle_set
from tidemark.llm.text import read, stored
from tidemark.operators.graph import connected_components
from tidemark.session import cut_lineage

THRESHOLD = 0.75
MINIMA = 192
BAND_ROWS = 5
BITS = 2
# Texts that are compared with many others get a finer signature: one bit of each of so many minima.
FINE_MINIMA = 2048
# They meet in bands of more minima, which fewer dissimilar texts share; a pair at the threshold meets in nine of 120.
FINE_BAND_ROWS = 9
FINE_BANDS = 120

SKETCH = "n_shingles long, digest binary, bands array<long>, signature array<long>"


def _minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each of ``n`` hash functions over the set, in blocks that bound memory."""
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64))
    factors, shifts = (seeds | np.uint64(1)).astype(np.uint32), (seeds >> np.uint64(32)).astype(np.uint32)
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(n, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(shingles), 256):
        h = (low[i : i + 256, None] ^ shifts) * factors
        h ^= high[i : i + 256, None]
        h *= np.uint32(0x85EBCA6B)
        np.minimum(best, h.min(axis=0), out=best)
    return mix(best.astype(np.uint64) + (np.arange(n, dtype=np.uint64) << np.uint64(32)))


def _low_bits(minima: np.ndarray, bits: int) -> np.ndarray:
    """The lowest bits of all minima, packed plane by plane into 64-bit integers."""
    planes = [np.packbits(((minima >> np.uint64(b)) & np.uint64(1)).astype(bool)) for b in range(bits)]
    return np.concatenate(planes).view(np.int64)


def _band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One key for every ``rows`` minima in a row; its place is part of the key."""
    table = minima.reshape(-1, rows)
    keys = np.arange(len(table), dtype=np.uint64)
    for column in table.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketch(text: str | None, hashes: WordHashes) -> tuple:
    shingles = shingle_set(text, hashes)
    if not len(shingles):
        return 0, None, None, None
    minima = _minima(shingles, MINIMA)
    bands = _band_keys(minima[: MINIMA // BAND_ROWS * BAND_ROWS], BAND_ROWS)
    return len(shingles), hashlib.sha256(shingles.tobytes()).digest(), bands, _low_bits(minima, BITS)


def sketch(text: Column) -> Column:
    """Struct of ``n_shingles``, ``digest``, ``bands`` and ``signature``; the last three NULL without words."""

    @F.pandas_udf(SKETCH)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            rows = [_sketch(t, hashes) for t in texts]
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "signature"])

    return run(text)


def fine_sketch(text: Column) -> Column:
    """Struct of the packed lowest bits of ``FINE_MINIMA`` minima of a text that has words, and keys of long bands."""

    @F.pandas_udf("signature array<long>, bands array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            minima = [_minima(shingle_set(t, hashes), FINE_MINIMA) for t in texts]
            keys = [_band_keys(m[: FINE_BANDS * FINE_BAND_ROWS], FINE_BAND_ROWS) for m in minima]
            yield pd.DataFrame({"signature": [_low_bits(m, 1) for m in minima], "bands": keys})

    return run(text)


def may_be_similar(a: Column, b: Column, threshold: float, minima: int = MINIMA, bits: int = BITS) -> Column:
    """Whether two texts' ``n_shingles`` and ``signature`` leave it open that they are similar enough.

    The share of minima with equal low bits estimates the similarity once the
    agreement that chance gives is taken out. Estimates up to five standard
    deviations below the threshold pass.
    """
    words = minima // 64
    differ = lambda i: F.get(a["signature"], i).bitwiseXOR(F.get(b["signature"], i))
    plane = lambda i: differ(i) if bits == 1 else differ(i).bitwiseOR(differ(i + words))
    unequal = F.aggregate(F.sequence(F.lit(0), F.lit(words - 1)), F.lit(0), lambda n, i: n + F.bit_count(plane(i)))
    chance = 0.5**bits
    equal = threshold + (1 - threshold) * chance
    least = equal - 5 * math.sqrt(equal * (1 - equal) / minima)
    smaller, larger = F.least(a["n_shingles"], b["n_shingles"]), F.greatest(a["n_shingles"], b["n_shingles"])
    return (smaller >= larger * F.lit(threshold - 1e-9)) & (unequal <= math.ceil(minima * (1 - least)))


def _with_leader(shared: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) of each text with the leader of each of its bands.

    The leader is the text that meets most others over all its bands: near the
    middle of its group, where most members are similar enough.
    """
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    rank = F.struct(F.col("met"), (-F.col("doc_id")).alias("id"))
    leaders = shared.join(met, "doc_id").groupBy("band").agg((-F.max(rank)["id"]).alias("leader"))
    pairs = shared.join(leaders, "band").where("doc_id != leader")
    return pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def _apart(shared: DataFrame, components: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Likely pairs (a, b) from different components, from a finer sketch of texts that share two bands with such.

    Texts of a key's first component are only held against those of others,
    never against each other. A pair is made for its first common key alone.
    """
    labelled = shared.select("band", "doc_id").join(components, "doc_id")
    span = [F.min("component").alias("low"), F.max("component").alias("high")]
    mixed = labelled.groupBy("band").agg(*span).where("low < high").select("band")
    open_texts = labelled.join(mixed, "band").groupBy("doc_id", "component").count().where("count > 1").drop("count")
    sketched = open_texts.join(texts, "doc_id").withColumn("fine", fine_sketch(F.col("text")))
    sketched = cut_lineage(sketched.select("doc_id", "component", "n_shingles", "fine.*"))
    keyed = sketched.select("doc_id", "component", F.explode("bands").alias("key"))
    keys = keyed.groupBy("key").agg(*span).where("low < high").select("key", "low")
    keyed = cut_lineage(keyed.join(keys, "key").select("key", "low", "doc_id"))
    short = F.transform("bands", lambda k: F.hash(k)).alias("bands")
    keyed = keyed.join(sketched.select("doc_id", "component", "n_shingles", "signature", short), "doc_id")
    x, y = keyed.where("component != low").alias("x"), keyed.drop("low").alias("y")
    sides = [F.struct(f"{t}.n_shingles", f"{t}.signature") for t in "xy"]
    likely = may_be_similar(*sides, threshold, FINE_MINIMA, 1)
    first = F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0)) == F.hash("x.key")
    once = F.col("x.component") > F.col("y.component")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & once & likely & first)
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose signatures may belong to similar texts."""
    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.struct("n_shingles", "signature").alias(f"s_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(may_be_similar(F.col("s_a"), F.col("s_b"), threshold)).select("a", "b")


def _confirm(likely: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Those of the ``likely`` pairs (a, b) whose full shingle sets are similar enough."""
    text = lambda x: docs.select(F.col("doc_id").alias(x), F.col("text").alias(f"t_{x}"))
    both = likely.join(text("a"), "a").join(text("b"), "b")
    per_cent = round(100 * threshold)

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for left, right in batches:
            known: dict[str, np.ndarray] = {}  # a text that stands for many comes back in a batch
            found = []
            for pair in zip(left, right):
                x, y = (known[t] if t in known else known.setdefault(t, shingle_set(t, hashes)) for t in pair)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * shared >= per_cent * (len(x) + len(y) - shared))
            yield pd.Series(found, dtype=bool)

    return cut_lineage(both.where(similar("t_a", "t_b")).select("a", "b"))


def _components(links: DataFrame, members: DataFrame) -> DataFrame:
    """``(doc_id, component)`` of ``members``, linked by pairs (a, b)."""
    edge = F.explode(F.array("a", "b")).alias("doc_id")
    linked = connected_components(links.select(F.struct("a", "b").alias("link"), edge), "doc_id", "link")
    return members.join(linked, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))


def near_duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs`` (doc_id, text).

    Texts are linked when their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more; ``component_id`` is the smallest id
    reachable over links, ``kept`` marks the row with that id. Texts that are
    NULL, empty or blank have no shingles and are linked with nothing. Rows
    that repeat an id count as one document with several texts. Rows with a
    NULL id are kept and linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(docs.withColumn("s", sketch(F.col("text"))).select("doc_id", "s.*"))
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    copies = known.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = known.select("doc_id", "digest", "n_shingles").join(copies, ["digest", "n_shingles"])
    copies = cut_lineage(copies.select("doc_id", "first").distinct())
    alone = copies.select(F.col("first").alias("doc_id")).distinct()
    distinct = cut_lineage(known.join(alone, "doc_id", "left_semi"))

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut_lineage(banded.join(sizes, "band"))
    texts = shared.select("doc_id").distinct().join(distinct.select("doc_id", "n_shingles"), "doc_id").join(docs, "doc_id")
    texts = stored(texts, "candidate_texts")
    links = _confirm(_likely(_with_leader(shared), distinct, threshold), texts, threshold)
    components = cut_lineage(_components(links, alone))
    more = _confirm(_apart(shared, components, texts, threshold), texts, threshold)
    everything = links.union(more).union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a < b"))
    groups = _components(everything, sketches.select("doc_id").where("doc_id IS NOT NULL").distinct())
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.col("component").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
        )
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one of each group to keep."""
    return near_duplicate_groups(read(spark, root, "documents"))
