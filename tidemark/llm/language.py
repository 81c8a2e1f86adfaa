"""Language identification by cross-parsing.

A suffix automaton of each language's sample texts recognises every string that
occurs in them. A text is cut greedily into the longest such strings; a
symbol that the sample lacks goes with the string after it. The language that
needs the fewest phrases for its length wins. Automata are stored as tables, so
numpy walks many pieces of text through all languages at once. Their symbols
are bytes of UTF-8, which keeps the tables small for scripts of many letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.quality import held_out
from tidemark.llm.text import read

UNKNOWN = "und"
# Sample texts: whole documents of at most so many bytes for each language, and for all languages together.
SAMPLE_BYTES = 40_000
ALL_SAMPLE_BYTES = 400_000
# About so many different texts of each language are looked at for its sample.
SAMPLE_DOCS = 100
# Texts are walked in pieces of this length at once.
PIECE = 256
BATCH_BYTES = 4_000_000


def _letters(text: str) -> np.ndarray:
    """UTF-8 of the letters in lower case, with every run of other characters as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 32)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    return np.frombuffer(codes[keep].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)


@lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 is the start."""
    follow, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in follow[p]:
            follow[p][s] = new
            p = link[p]
        if p >= 0:
            q = follow[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and follow[p].get(s) == q:
                    follow[p][s] = copy
                    p = link[p]
        last = new
    return follow


class CrossParser:
    """All languages' automata in one table: next state, and whether a phrase ended."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        texts = [_letters(text) for _, text in samples]
        known = np.unique(np.concatenate([*texts, np.array([32], np.uint8)]))
        self.width = len(known) + 2  # and a byte that no sample has, and the end of a piece
        self.symbol = np.full(256, len(known), np.int64)
        self.symbol[known] = np.arange(len(known))
        tables, self.starts, offset = [], [], 0
        for text in texts:
            follow = suffix_automaton(self.symbol[text].tolist())
            table = np.full((len(follow), self.width), -1, np.int64)
            for state, out in enumerate(follow):
                for s, to in out.items():
                    table[state, s] = to
            first = np.where(table[0] >= 0, table[0], 0)
            ended = table < 0
            table = np.where(ended, first, table) + offset
            table[:, -1], ended[:, -1] = np.arange(len(follow)) + offset, False
            tables.append((table * self.width * 2 + ended).astype(np.int32))
            self.starts.append(offset * self.width)
            offset += len(follow)
        self.table = np.concatenate(tables).ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases for each text (rows) and language (columns)."""
        lengths = np.array([len(t) for t in texts])
        pieces = -(-lengths // PIECE)
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        if not pieces.sum():
            return total
        flat = np.full((pieces.sum(), PIECE), self.width - 1, np.int64)
        begin = np.concatenate([[0], np.cumsum(pieces)]) * PIECE
        for t, b in zip(texts, begin):
            flat.reshape(-1)[b : b + len(t)] = self.symbol[t]
        columns = np.ascontiguousarray(flat.T)
        owner = np.repeat(np.arange(len(texts)), pieces)
        follows = np.append(False, owner[1:] == owner[:-1])
        for k, start in enumerate(self.starts):
            # A piece goes on in the state that the one before it ends in. That is known only once it has been walked, so
            # pieces that began in another state are walked again; from most states the phrases soon fall into step.
            begun = np.full(len(flat), start, np.int64)
            ended, last = self._walk(columns, begun)
            while (again := np.flatnonzero(follows & (np.append(start, last[:-1]) != begun))).size:
                begun[again] = last[again - 1]
                ended[again], last[again] = self._walk(columns[:, again], begun[again])
            total[:, k] = np.bincount(owner, ended, len(texts)) + (lengths > 0)
        return total

    def _walk(self, columns: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that end in each piece, and the state after it."""
        ended = np.zeros(len(state), np.int64)
        for column in columns:
            found = self.table[state + column]
            ended += found & 1
            state = found >> 1
        return ended, state.astype(np.int64)


_parser = lru_cache(2)(CrossParser)


def predict_language(text: Column, samples: dict[str, str]) -> Column:
    """Struct of ``language`` and ``score`` for whole texts.

    ``samples`` holds some text of each language. The score compares the
    phrases of the best two languages: 0 if equal, near 1 if far apart; it is 1
    if only one is known. NULL and texts without a letter are ``und`` with
    score 0, as is everything if there are no samples. Ties go to the first
    language by name.
    """
    known = tuple(sorted((k, v) for k, v in samples.items() if v))

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out, part, size = [], [], 0
            for t in texts:
                part.append(_letters(t) if t else np.empty(0, np.uint8))
                size += len(part[-1])
                if size > BATCH_BYTES:
                    out += _best(part, known)
                    part, size = [], 0
            yield pd.DataFrame(out + _best(part, known), columns=["language", "score"])

    return predict(text)


def _best(texts: list[np.ndarray], known: tuple) -> list[tuple[str, float]]:
    if not known:
        return [(UNKNOWN, 0.0)] * len(texts)
    parser = _parser(known)
    found = []
    for text, counts in zip(texts, parser.phrases(texts)):
        if not (text != 32).any():
            found.append((UNKNOWN, 0.0))
            continue
        first, *rest = np.argsort(counts, kind="stable")
        found.append((parser.languages[first], 1 - counts[first] / counts[rest[0]] if rest else 1.0))
    return found


def language_samples(docs: DataFrame) -> dict[str, str]:
    """Whole texts of each language in ``docs`` (text, lang), joined, for bounded automata.

    Different texts are drawn by a hash, so copies count once, and taken in its
    order as long as they fit into ``SAMPLE_BYTES`` (less if there are more than
    ten languages). A language of longer texts only is learned from its shortest.
    """
    docs = docs.where("lang IS NOT NULL AND text != ''").select("lang", "text", F.octet_length("text").alias("bytes"))
    languages = docs.agg(F.count_distinct("lang")).first()[0]
    room = min(SAMPLE_BYTES, ALL_SAMPLE_BYTES // max(languages, 1))
    place = F.xxhash64("text")
    fitting = F.approx_count_distinct(F.when(F.col("bytes") <= room, place))
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(fitting.alias("n")).collect()}
    shares = [F.lit(x) for lang, n in sizes.items() if n for x in (lang, min(1.0, SAMPLE_DOCS / n))]
    samples: dict[str, list[str]] = {}
    if shares:
        drawn = F.pmod(place, F.lit(1 << 30)) / (1 << 30) < F.element_at(F.create_map(*shares), F.col("lang"))
        texts = docs.where((F.col("bytes") <= room) & drawn).select("lang", "text", "bytes").distinct()
        left = dict.fromkeys(sizes, room)
        for r in texts.orderBy(place, "lang").collect():
            if r["bytes"] <= left[r["lang"]]:
                samples.setdefault(r["lang"], []).append(r["text"])
                left[r["lang"]] -= r["bytes"]
    if missing := sizes.keys() - samples.keys():
        shortest = docs.where(F.col("lang").isin(*missing)).groupBy("lang").agg(F.min(F.struct("bytes", "text")).alias("t"))
        samples |= {r["lang"]: [r["t"]["text"]] for r in shortest.collect()}
    return {lang: " ".join(texts) for lang, texts in samples.items()}


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), samples).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), F.col("p.score").alias("score"))
