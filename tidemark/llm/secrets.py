"""Find secrets in texts: known forms by pattern, unknown ones by how random they look.

Patterns find assigned passwords and keys, access ids and long hex strings.
Other long strings are scored by two character Markov models, one of random
strings and one of ordinary names, paths and addresses; where the first makes a
string likelier, it is a secret as well. Each model is the mean of two: one of
character pairs counted in the documents, and one that holds for any text. For
ordinary strings the latter comes from ``ordinary_strings.txt``, a sample of
identifiers, paths and URL parts from software and its documentation, so that
documents without such strings don't make them look random; for random strings
all pairs are equally likely.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import let, read

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds of secrets in the order in which spans with one start are listed: pattern, group whose length counts, least length.
KINDS = {"assign": (ASSIGN, 2, 12), "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
# A quick test for each kind that no text with such a span fails.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
# Strings that the models judge.
LONG_STRING = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
# Mean log-likelihood ratio for each character pair above which a string counts as random: at 0 both models are as likely.
# Of long ordinary strings kept out of the sample, fewer than one in a hundred is above. Of random ones with letters and
# digits, at most two in a hundred are below, and of those with small letters alone one in ten.
MIN_RATIO = 0.1


def _none() -> Column:
    return F.array().cast(SPANS)


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the pattern's matches, left to right without overlap, whose ``group`` is long enough.

    The texts between matches and the matches themselves add up to positions.
    """
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"),
        F.split(text, pattern, -1).alias("between"),
    )

    def walk(m: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(m["between"], i))
            end = start + F.length(F.get(m["found"], i))
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
            long = F.length(F.get(m["counted"], i)) >= least
            return F.struct(end.alias("at"), F.when(long, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

        zero = F.struct(F.lit(0).alias("at"), _none().alias("spans"))
        steps = F.filter(F.sequence(F.lit(0), F.size(m["found"])), lambda i: i < F.size(m["found"]))
        return F.aggregate(steps, zero, step, lambda acc: acc["spans"])

    return let(parts, walk)


def pattern_spans(text: Column) -> Column:
    """Sorted spans of all known forms; positions count code points, ends are exclusive."""
    each = [
        F.when(text.rlike(HINTS[kind]), _spans(text, kind, rank, *rule)).otherwise(_none())
        for rank, (kind, rule) in enumerate(KINDS.items())
    ]
    return F.sort_array(F.concat(*each))


def _pair_codes(s: Column) -> Column:
    """Codes of neighbouring characters; a character outside the alphabet counts as its last one."""
    code = lambda i: F.pmod(F.instr(F.lit(ALPHABET), F.substr(s, i, F.lit(1))) - 1, F.lit(len(ALPHABET)))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - 1, F.lit(1))), lambda i: code(i) * len(ALPHABET) + code(i + 1))


def _ordinary_pairs() -> Counter:
    """Counts of neighbouring characters' codes in the sample of ordinary strings."""
    lines = resources.files(__package__).joinpath("ordinary_strings.txt").read_text().split()
    codes = ([ALPHABET.index(c) for c in line] for line in lines)
    return Counter(a * len(ALPHABET) + b for line in codes for a, b in zip(line, line[1:]))


def _likelihoods(counts: dict[int, int]) -> list[float]:
    """Smoothed likelihood of each pair's second character after its first."""
    n = len(ALPHABET)
    rows = [n + sum(counts.get(i + k, 0) for k in range(n)) for i in range(0, n * n, n)]
    return [(counts.get(i, 0) + 1) / rows[i // n] for i in range(n * n)]


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of each character pair.

    ``samples`` has ``string`` and ``is_random``. Only counts of pairs leave the
    executors, at most two for each of 4,489 pairs.
    """
    pairs = samples.where("length(string) > 1 AND is_random IS NOT NULL").select("is_random", F.explode(_pair_codes(F.col("string"))).alias("pair"))
    counts = {True: {}, False: {}}
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][row["pair"]] = row["count"]
    mean = lambda a, b: [(x + y) / 2 for x, y in zip(_likelihoods(a), _likelihoods(b))]
    likelier = zip(mean(counts[True], {}), mean(counts[False], _ordinary_pairs()))
    return [round(math.log(a / b), 4) for a, b in likelier]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of kind ``random``: long strings that the model of random strings explains better."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def mean_ratio(s: Column) -> Column:
        pairs = _pair_codes(s)
        return F.aggregate(pairs, F.lit(0.0), lambda a, i: a + F.get(table, i)) / (F.length(s) - 1)

    located = _spans(text, "random", len(KINDS), LONG_STRING, 0, 20)
    likely = lambda s: mean_ratio(F.substr(text, s["start"] + 1, s["end"] - s["start"])) > MIN_RATIO
    return F.when(text.rlike(LONG_STRING), F.filter(located, likely)).otherwise(_none())


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``base_spans`` (known forms) and ``secret_spans`` (those and random strings that reach beyond them).

    Both are arrays of (start, rank, kind, end), sorted by start. NULL and empty
    texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    beyond = lambda s, b: ~F.exists(b, lambda x: (x["start"] <= s["start"]) & (s["end"] <= x["end"]))
    every = lambda b: F.struct(
        b.alias("base"), F.sort_array(F.concat(b, F.filter(random_spans(text, ratios), lambda s: beyond(s, b)))).alias("every")
    )
    found = let(pattern_spans(text), every)
    return docs.drop("base_spans", "secret_spans").select(
        "*", found["base"].alias("base_spans"), found["every"].alias("secret_spans")
    )


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every span of ``secret_spans`` in ``text`` by ``mark``; overlapping spans become one."""

    def step(acc: Column, s: Column) -> Column:
        gap = F.substr("text", acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        added = F.when(s["start"] >= acc["at"], F.concat(acc["text"], gap, F.lit(mark))).otherwise(acc["text"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), added.alias("text"))

    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda acc: F.concat(acc["text"], F.substr("text", acc["at"] + 1, F.length("text")))
    clean = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", zero, step, rest)).otherwise(F.col("text"))
    return docs.withColumn("text", clean)


def labelled_strings(docs: DataFrame, sample_docs: int = 20_000) -> DataFrame:
    """``(string, is_random)`` from about ``sample_docs`` documents.

    Values that the patterns find are random strings; other strings of eight or
    more of the characters that are judged are ordinary: words, names, paths
    and parts of URLs. Documents are chosen by a hash of their text.
    """
    parts = max(1, docs.count() // sample_docs)
    text = F.col("text")
    some = docs.where(text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(parts)) == 0)).select("text")
    cut = lambda s: F.substr(text, s["start"] + 1, s["end"] - s["start"])
    value = lambda s: F.regexp_extract(cut(s), r"[A-Za-z0-9+/_.=-]+$", 0)
    secrets = some.select(F.explode(F.transform(pattern_spans(text), value)).alias("string"))
    others = redact(some.withColumn("secret_spans", pattern_spans(text)), mark=" ")
    words = others.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z0-9+/_-]{8,}"), F.lit(0))).alias("string"))
    return secrets.withColumn("is_random", F.lit(True)).union(words.withColumn("is_random", F.lit(False)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of their places, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratios(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"),
    )
