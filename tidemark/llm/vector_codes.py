"""Compress vectors to a byte for each of their parts.

Every part position has a codebook of up to 64 entries, trained by a few rounds
of assigning all parts to their nearest entry and moving the entries to the
means. The entries of a codebook are held in a geometric near-neighbour access
tree: a few split points that lie far apart divide the others among them, and
each split point keeps the range of its distances to every child. A query's
distance to a split point then rules out children as a whole. All arithmetic on
components is exact; square roots only rule out, with room for their rounding.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read, stored

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
SPLITS = 6
ROUNDING = 1e-9


def _squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((rows[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


class NeighbourTree:
    """Nearest entry of a codebook for many parts at once; of equal distances the lower index wins."""

    def __init__(self, entries: np.ndarray, indexes: np.ndarray | None = None):
        indexes = np.arange(len(entries)) if indexes is None else indexes
        chosen, nearest = [0], _squares(entries[indexes], entries[indexes[:1]])[:, 0]
        while len(chosen) < min(SPLITS, len(indexes)):
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squares(entries[indexes], entries[indexes[chosen[-1:]]])[:, 0])
        self.indexes = np.sort(indexes[chosen])
        self.points = entries[self.indexes]
        rest = np.setdiff1d(indexes, self.indexes)
        self.children = []
        if len(rest):
            squares = _squares(entries[rest], self.points)
            for k in range(len(self.points)):
                mine = squares.argmin(axis=1) == k
                if mine.any():
                    far = np.sqrt(squares[mine])
                    self.children.append((NeighbourTree(entries, rest[mine]), far.min(axis=0), far.max(axis=0)))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, and the squared distance to it."""
        best = np.full(len(parts), np.iinfo(np.int64).max)
        index = np.full(len(parts), np.iinfo(np.int64).max)
        self._search(parts, np.arange(len(parts)), best, index)
        return index, best

    def _search(self, parts: np.ndarray, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        squares = _squares(parts[rows], self.points)
        first = squares.argmin(axis=1)
        least, found = squares[np.arange(len(rows)), first], self.indexes[first]
        better = (least < best[rows]) | ((least == best[rows]) & (found < index[rows]))
        best[rows[better]], index[rows[better]] = least[better], found[better]
        if not self.children:
            return
        reach = np.sqrt(squares)
        for child, low, high in self.children:
            bound = np.sqrt(best[rows])[:, None]
            slack = ROUNDING * (1 + reach + bound)
            near = ((reach - high <= bound + slack) & (low - reach <= bound + slack)).all(axis=1)
            if near.any():
                child._search(parts, rows[near], best, index)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of ``PARTS * width`` integers; what a shorter vector lacks is 0."""
    table = np.zeros((len(vectors), PARTS * width), np.int64)
    for row, v in zip(table, vectors):
        row[: len(v)] = v
    return table


def whole_components(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Keep usable rows, add their integer ``components``, and return the width of a part.

    A component x becomes floor(256 x). Rows without a vector, or with a NULL
    or non-finite component, are left out. Vectors whose length is no multiple
    of 16, or less than the longest one's, count as if zeros followed. So that
    errors fit 64 bits, components beyond a bound count as that bound; for 64
    components it is 2^27, an x of about half a million.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = vectors.where(finite)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // PARTS)
    bound = F.lit(float(math.isqrt(2**60 // (PARTS * width))))
    whole = lambda x: F.floor(F.greatest(-bound, F.least(bound, x.cast("double") * SCALE))).cast("long")
    return usable.withColumn("components", F.transform("embedding", whole)), width


def first_codebooks(whole: DataFrame, width: int) -> list[np.ndarray]:
    """The parts of the vectors with the smallest ids; of rows with one id the smaller vector comes first."""
    first = whole.select("vec_id", "components").orderBy(F.asc_nulls_last("vec_id"), "components").limit(ENTRIES)
    table = _matrix(pd.Series([r["components"] for r in first.collect()], dtype=object), width)
    return np.split(table, PARTS, axis=1)


def improved(whole: DataFrame, width: int, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: assign every part, then move each entry to its parts' mean, rounded down.

    Tasks send one sum for each component of the codebooks, not their rows.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = [NeighbourTree(b) for b in codebooks]
        totals = [np.zeros((len(b), width + 1), np.int64) for b in codebooks]
        for batch in batches:
            for tree, total, part in zip(trees, totals, np.split(_matrix(batch["components"], width), PARTS, axis=1)):
                np.add.at(total, tree.nearest(part)[0], np.column_stack([part, np.ones(len(part), np.int64)]))
        table = np.stack(totals)
        part, entry, place = np.nonzero(table)
        yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": table[part, entry, place]})

    rows = whole.select("components").mapInPandas(sums, "part int, entry int, place int, total long")
    table = np.zeros((PARTS, len(codebooks[0]), width + 1), np.int64)
    for r in rows.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
        table[r["part"], r["entry"], r["place"]] = r["total"]
    count = table[:, :, -1:]
    return list(np.where(count > 0, table[:, :, :-1] // np.maximum(count, 1), np.stack(codebooks)))


def train_codebooks(whole: DataFrame, width: int, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part position, from all rows of ``whole``."""
    codebooks = first_codebooks(whole, width)
    for _ in range(rounds if len(codebooks[0]) else 0):
        codebooks = improved(whole, width, codebooks)
    return codebooks


def encoded(components: Column, width: int, codebooks: list[np.ndarray]) -> Column:
    """``(code, error)``: two hex digits for each part, and the squared distance to the entries they name."""

    @F.pandas_udf("code string, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = [NeighbourTree(b) for b in codebooks]
        for batch in batches:
            parts = np.split(_matrix(batch, width), PARTS, axis=1)
            found = [tree.nearest(part) for tree, part in zip(trees, parts)]
            codes = np.column_stack([i for i, _ in found]).astype(np.uint8)
            yield pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(e for _, e in found)})

    return encode(components)


def decoded(code: str, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for, in the scale of the embeddings."""
    return np.concatenate([b[i] for b, i in zip(codebooks, bytes.fromhex(code))]) / SCALE


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(str(x) for b in codebooks for x in b.ravel()).encode()).hexdigest()


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``code`` and ``error`` of every usable row, the errors summed by ``label``, and the codebooks' digest.

    Rows that repeat an id are encoded each on its own. Sums beyond 64 bits are
    cut to the largest value.
    """
    whole, width = whole_components(vectors.select("vec_id", "embedding", "label"))
    codebooks = train_codebooks(whole, width)
    codes = whole.select("vec_id", "label", encoded(F.col("components"), width, codebooks).alias("c")).select("vec_id", "label", "c.*")
    codes = stored(codes, "vector_codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(2**63 - 1)).cast("long")
    sums = codes.groupBy(F.col("label").alias("of")).agg(total.alias("label_error"))
    joined = codes.join(sums, codes["label"].eqNullSafe(sums["of"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All ``embeddings``, compressed."""
    return compressed_vectors(read(spark, root, "embeddings"))
