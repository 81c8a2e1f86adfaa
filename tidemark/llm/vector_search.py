"""Exact top-k search by inner product over norm buckets.

Vectors are sorted by length and cut into buckets, each packed into one row,
and so are the queries. The longest vectors give every query a first lower
bound for its k-th best product. For a bucket this bound becomes a cosine
threshold: above 1 the bucket holds no result; a high threshold lets one
strong coordinate rule out most vectors; under a low one, length alone is
tested. Products are computed for what remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import read
from tidemark.session import cut_lineage

BUCKET_ROWS = 2048
QUERY_ROWS = 1024
# The longest vectors, as many as these, are compared with every query first.
LEADERS = 256
# Above this cosine threshold a single coordinate prunes more than length does.
COORDINATE_FROM = 0.5
SCALE = 256

PACKED = "longest double, ids binary, vectors binary, width int"
PAIR = "query_id long, vec_id long, score long"


def _integers(vector: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * np.asarray(vector, float))


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, float).reshape(-1, row.width)


def _pack(ids: list[int], vectors: list[np.ndarray]) -> tuple:
    width = max(map(len, vectors))
    table = np.zeros((len(ids), width))
    for row, v in zip(table, vectors):
        row[: len(v)] = v
    return float(np.sqrt((table**2).sum(axis=1)).max()), np.array(ids, np.int64).tobytes(), table.tobytes(), width


def _packer(rows: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = [], []
        for b in batches:
            out = []
            for i, v in zip(b["vec_id"], b["embedding"]):
                ids.append(i)
                vectors.append(_integers(v))
                if len(ids) == rows:
                    out.append(_pack(ids, vectors))
                    ids, vectors = [], []
            yield pd.DataFrame(out, columns=["longest", "ids", "vectors", "width"])
        if ids:
            yield pd.DataFrame([_pack(ids, vectors)], columns=["longest", "ids", "vectors", "width"])

    return pack


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = min(a.shape[1], b.shape[1])  # a missing component is 0
    return a[:, :n], b[:, :n]


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, clipped to 64 bits."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * len(q) < 2**53:
        return (x @ q).astype(np.int64)
    limit = 2**63 - 1
    exact = [int(i) for i in q]
    return np.array([max(-limit - 1, min(limit, sum(a * int(b) for a, b in zip(exact, row)))) for row in x], np.int64)


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, smaller ids first among equals."""
    if len(scores) > 4 * k:
        least = np.partition(scores, -k)[-k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _candidates(q: np.ndarray, x: np.ndarray, lengths: np.ndarray, bound: float) -> np.ndarray:
    """Vectors of a bucket whose product with ``q`` can reach ``bound``."""
    norm = np.sqrt(q @ q)
    reach = norm * lengths
    slack = 1 + 1e-9 * abs(bound)  # for rounding
    if bound <= 0 or not reach.max(initial=0):
        return np.arange(len(x))
    if bound - slack > reach.max():
        return np.empty(0, int)
    if bound / reach.max() < COORDINATE_FROM:
        return np.flatnonzero(reach >= bound - slack)
    f = np.abs(q).argmax()
    others = np.sqrt(max(norm**2 - q[f] ** 2, 0) * np.maximum(lengths**2 - x[:, f] ** 2, 0))
    return np.flatnonzero(q[f] * x[:, f] + others >= bound - slack)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows for each query.

    Both tables have ``vec_id`` and ``embedding``. Components x become floor(256 x);
    the score is the inner product, and ties go to the smaller id. Rows whose
    id or vector is NULL, or that hold a NULL or non-finite component, take no
    part. Missing components of shorter vectors count as 0. A query never finds
    rows with its own id. Rows that repeat an id are compared each on its own.
    """
    finite = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = lambda df: df.where(finite).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    length = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + F.floor(x * SCALE).cast("double") ** 2)
    vectors, queries = usable(vectors).withColumn("length", length), usable(queries)
    leaders = [(r["vec_id"], _integers(r["embedding"])) for r in vectors.orderBy(F.desc("length"), "vec_id").limit(LEADERS).collect()]
    if not leaders:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    lead = _pack(*map(list, zip(*leaders)))

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lead_ids, lead_vectors = np.frombuffer(lead[1], np.int64), np.frombuffer(lead[2], float).reshape(-1, lead[3])
        for b in batches:
            out = []
            for row in b.itertuples():
                ids, q = _unpack(row)
                a, x = _same_width(q, lead_vectors)
                least = np.full(len(ids), -np.inf)
                for n, (i, v) in enumerate(zip(ids, a)):
                    scores = _products(v, x)[lead_ids != i]
                    if len(scores) >= k:
                        least[n] = np.partition(scores, -k)[-k]
                out.append(least.tobytes())
            yield b.assign(bounds=out)

    buckets = vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    buckets = cut_lineage(buckets.select("vec_id", "embedding").mapInPandas(_packer(BUCKET_ROWS), PACKED))
    blocks = queries.repartition("vec_id").mapInPandas(_packer(QUERY_ROWS), PACKED)
    blocks = cut_lineage(blocks.mapInPandas(bounds, PACKED + ", bounds binary").withColumn("block", F.monotonically_increasing_id()))
    numbers = [r["block"] for r in blocks.select("block").collect()]
    if not numbers:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    renamed = blocks.select("block", *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "width", "bounds")])
    pairs = buckets.withColumn("block", F.explode(F.array(*map(F.lit, numbers)))).join(renamed, "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples():
                ids, x = _unpack(row)
                query_ids = np.frombuffer(row.q_ids, np.int64)
                lengths = np.sqrt((x**2).sum(axis=1))
                a, x = _same_width(np.frombuffer(row.q_vectors, float).reshape(-1, row.q_width), x)
                found = []
                for i, q, bound in zip(query_ids, a, np.frombuffer(row.q_bounds, float)):
                    some = _candidates(q, x, lengths, bound)
                    some = some[ids[some] != i]
                    scores = _products(q, x[some])
                    best = _top(ids[some], scores, k)
                    found.append(np.stack([np.full(len(best), i), ids[some][best], scores[best]], axis=1))
                yield pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])

    found = pairs.repartition("block", "ids").mapInPandas(search, PAIR)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, root, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
