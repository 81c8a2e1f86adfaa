"""Token counts of texts under a unigram vocabulary.

A text's words are looked up among the words met before. A new word goes into
a trie of characters: each node holds the score and the number of tokens of
the best segmentation of its prefix, so prefixes that words share are scored
once, and the word's count is read at its last node. A node also holds the state
of an automaton over the pieces, which lists those that end there. Everything
happens in the task that reads the text; nothing is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read, split_words

WORD_START = "▁"
# Characters outside the vocabulary cost this much more than its rarest piece and count as their UTF-8 bytes.
UNKNOWN_PENALTY = 10.0
# The trie starts anew beyond this many nodes, and the counts of words beyond this many. That bounds a task's memory
# and changes no count. Words that are longer than LONG_WORD are scored by themselves and not kept.
MAX_NODES = 500_000
MAX_WORDS = 500_000
LONG_WORD = 200


def piece_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log probabilities.

    Such files rank their pieces but don't always hold probabilities, so these
    follow Zipf's law: the piece of rank r has a share of 1 / r. Control
    symbols and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ids, 1)}


class _PieceFinder:
    """Finds all pieces that end at a character, from the state after the character before it.

    A state stands for the longest beginning of a piece that the text so far
    ends with. ``found[state]`` lists the pieces ending there, short ones first.
    """

    def __init__(self, pieces: dict[str, float]):
        self.next: list[dict[str, int]] = [{}]
        self.found: list[tuple] = [()]
        for piece, score in pieces.items():
            state = 0
            for char in piece:
                after = self.next[state].get(char)
                if after is None:
                    after = self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.found.append(())
                state = after
            self.found[state] = ((len(piece), score),)
        self.shorter = [0] * len(self.next)
        states = list(self.next[0].values())
        for state in states:  # grows while it is read: shorter beginnings come first
            for char, after in self.next[state].items():
                self.shorter[after] = self._step(self.shorter[state], char)
                states.append(after)
            self.found[state] = self.found[self.shorter[state]] + self.found[state]

    def _step(self, state: int, char: str) -> int:
        while (after := self.next[state].get(char)) is None:
            if not state:
                return 0
            state = self.shorter[state]
        return after

    def after(self, state: int, char: str) -> int:
        """The next state; kept, so that it is looked up only once."""
        known = self.next[state].get(char)
        if known is None:
            known = self.next[state][char] = self._step(state, char)
        return known


class PrefixTrie(dict):
    """Token counts by word; a missing word is segmented on first use."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.finder = _PieceFinder(pieces)
        self.reach = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.start_anew()

    def start_anew(self) -> None:
        """Forget the prefixes. The counts of words stay, up to their own bound."""
        if len(self) > MAX_WORDS:
            self.clear()
        self.children: dict[int, int] = {}  # by node and character
        self.scores, self.tokens, self.states = [0.0], [0], [0]

    @property
    def nodes(self) -> int:
        return len(self.scores)

    def _long_word(self, word: str) -> int:
        """Tokens of a word by itself, from the last scores that a piece can reach back to."""
        scores, tokens, state = [0.0], [0], 0
        for char in WORD_START + word:
            state = self.finder.after(state, char)
            best, count = scores[-1] + self.unknown, tokens[-1] + len(char.encode("utf-8", "replace"))
            for length, score in self.finder.found[state]:
                if score + scores[-length] > best:
                    best, count = score + scores[-length], tokens[-length] + 1
            scores.append(best)
            tokens.append(count)
            if len(scores) > 2 * self.reach:
                del scores[: -self.reach], tokens[: -self.reach]
        return tokens[-1]

    def __missing__(self, word: str) -> int:
        if len(word) > LONG_WORD:
            return self._long_word(word)
        children, scores, tokens, states = self.children, self.scores, self.tokens, self.states
        node, path = 0, [0]
        for char in WORD_START + word:
            edge = node << 21 | ord(char)
            child = children.get(edge)
            if child is None:
                state = self.finder.after(states[node], char)
                best, count = scores[node] + self.unknown, 0
                for length, score in self.finder.found[state]:
                    start = path[-length]
                    score += scores[start]
                    if score > best:
                        best, count = score, tokens[start] + 1
                child = children[edge] = len(scores)
                scores.append(best)
                tokens.append(count or tokens[node] + len(char.encode("utf-8", "replace")))
                states.append(state)
            node = child
            path.append(node)
        self[word] = tokens[node]
        return tokens[node]


def token_count(text: Column, pieces: dict[str, float]) -> Column:
    """Number of tokens in ``text``; 0 for NULL, empty and blank texts.

    Each word starts with the vocabulary's word mark; white space itself has no
    tokens. Of all ways to cut a word into pieces, the likeliest counts.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = PrefixTrie(pieces)
        for texts in batches:
            totals = []
            for t in texts:
                totals.append(sum(map(trie.__getitem__, split_words(t))) if t else 0)
                if trie.nodes > MAX_NODES:
                    trie.start_anew()
            yield pd.Series(totals, dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, for budgets and mixing plans.

    ``vocabulary`` is a SentencePiece file; by default ``piece_bpe_32k.model``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    pieces = piece_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read(spark, root, "documents")
    return docs.select("doc_id", token_count(F.col("text"), pieces).alias("n_tokens"))
