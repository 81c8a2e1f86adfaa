"""Quality classifier that reads documents as bags of passages.

Labels mark whole documents, though often only part of one is bad. So every
passage is encoded on its own: shares of characters, letter case, word lengths
and repetition. Gated attention, learned from the document labels alone,
weighs the passages; the weighted mean is what gets scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read, split_words

PASSAGE_WORDS = 64
# Labelled documents that train the model; more change the fit little.
MAX_TRAINING_DOCS = 4_000
HIDDEN, ATTENTION = 16, 8
N_FEATURES = 128 + 8


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of 64 words; one row of zeros for a text without words."""
    words = split_words(text) if text else []
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), N_FEATURES), np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        part = words[start : start + PASSAGE_WORDS]
        letters = np.frombuffer("".join(part).encode("utf-8", "replace"), np.uint8)
        n = len(part)
        row[:128] = np.sqrt(np.bincount(letters, minlength=256)[:128] / len(letters))
        upper, lower = row[65:91] ** 2, row[97:123] ** 2
        row[128:] = (
            1,
            len(set(part)) / n,
            len(set(zip(part, part[1:]))) / max(1, n - 1),
            min(len(letters) / n, 40) / 10,
            upper.sum(),
            lower.sum(),
            n / PASSAGE_WORDS,
            1 - upper.sum() - lower.sum(),
        )
    return rows


@dataclass
class AttentionModel:
    """Weights of the encoder, the two halves of the attention gate, and the score."""

    encode: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.encode, self.content, self.gate, self.attend, self.score]

    def forward(self, x: np.ndarray, doc: np.ndarray, n_docs: int) -> tuple:
        """Probabilities by document for passages ``x``; ``doc`` says whose passage each is."""
        h = np.tanh(x @ self.encode)
        v, u = np.tanh(h @ self.content), 1 / (1 + np.exp(-(h @ self.gate)))
        e = np.exp(np.clip((v * u) @ self.attend, -30, 30))
        a = e / np.bincount(doc, e, n_docs)[doc]
        z = np.stack([np.bincount(doc, a * column, n_docs) for column in h.T], axis=1)
        p = 1 / (1 + np.exp(-np.clip(z @ self.score[:-1] + self.score[-1], -30, 30)))
        return p, h, v, u, a, z

    def gradients(self, x: np.ndarray, doc: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        p, h, v, u, a, z = self.forward(x, doc, len(y))
        d = (p - y) / len(y)
        dz = d[:, None] * self.score[:-1]
        da = (dz[doc] * (h - z[doc])).sum(axis=1) * a
        dvu = da[:, None] * self.attend
        dv, du = dvu * u * (1 - v * v), dvu * v * u * (1 - u)
        dh = a[:, None] * dz[doc] + dv @ self.content.T + du @ self.gate.T
        return [x.T @ (dh * (1 - h * h)), h.T @ dv, h.T @ du, (v * u).T @ da, np.append(z.T @ d, d.sum())]


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 64) -> AttentionModel:
    """Train on one array of passages per document with Adam; equal input gives an equal model."""
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = AttentionModel(draw(N_FEATURES, HIDDEN), draw(HIDDEN, ATTENTION), draw(HIDDEN, ATTENTION), draw(ATTENTION), np.zeros(HIDDEN + 1))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.parts()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            doc = np.repeat(np.arange(len(chosen)), [len(bags[i]) for i in chosen])
            grads = model.gradients(np.concatenate([bags[i] for i in chosen]).astype(float), doc, labels[chosen])
            step += 1
            for w, g, (m, s) in zip(model.parts(), grads, moments):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.005 * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8) + 0.01 * w)
    return model


def train(labelled: DataFrame) -> AttentionModel:
    """Fit on ``labelled`` (doc_id, text, label 0 or 1).

    At most ``MAX_TRAINING_DOCS`` rows are used, chosen by a hash of the id, and
    all their passages. Rows with a NULL label are left out. Without labels
    every score is 0.5.
    """
    chosen = labelled.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bags = [encode_passages(text).tobytes() for text in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "bag": bags})

    rows = chosen.mapInPandas(encode, "doc_id long, label double, bag binary").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in rows["bag"]]
    return fit(bags, rows["label"].to_numpy(float))


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Probability from 0 to 1 that the whole text is good; NULL is scored like an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for t in texts:
                x = encode_passages(t)
                found.append(float(model.forward(x, np.zeros(len(x), int), 1)[0][0]))
            yield pd.Series(found, dtype=float)

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: one in five by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on the documents that ``labels`` (doc_id, quality) marks, held-out ones aside.

    The sample is drawn from the labels first, so that only its texts travel.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    usable = usable.groupBy("doc_id").agg(F.max("quality").alias("label"))
    usable = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS)
    return train(docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id"))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; those below ``threshold`` are not worth training on."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
