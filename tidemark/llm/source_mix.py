"""Mix document sources to target weights that change over the training run.

Each source has a weight schedule over training time 0 to 1. The area under it
is the source's share of all words; a share above a few repeats of the source
is cut there and the rest goes to the others by weight. A source's documents
follow each other in a fixed random order until the share is used up, starting
again at the end. Where a word lies in that sequence says how much of the
source's demand comes before it; inverting the demand curve gives its training
position. Sorting by position yields the curriculum.

Running totals within a source are computed in slots, about as many as the
square root of the number of documents, so no source lands in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD, let, read, word_count
from tidemark.session import cut_lineage

MAX_REPEATS = 3


def _source_key(source: Column) -> Column:
    """``source`` as text that is never NULL, so that it joins and groups like any other."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def rotating_schedules(sources: DataFrame) -> DataFrame:
    """Schedules of weight 1, 2, 3, 1, ... for the sources by code point, NULL last.

    Sources take turns in fading out (from 1.5 times their weight to half of
    it) and fading in; the mean stays the weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = (rank % 3 + 1).cast("double")
    fading = F.when(rank % 2 == 0, F.array(weight * 1.5, weight, weight * 0.5))
    return sources.select("source", F.coalesce(fading, F.array(weight * 0.5, weight, weight * 1.5)).alias("weights"))


def _segments(weights: Column) -> Column:
    """The schedule's straight pieces: begin, weight there, slope, and area before."""
    n = F.size(weights) - 1
    area = lambda upto: F.aggregate(
        F.sequence(F.lit(0), upto),
        F.lit(0.0),
        lambda a, i: a + F.when(i > 0, (F.get(weights, i - 1) + F.get(weights, i)) / 2 / n).otherwise(0.0),
    )
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            (i / n).alias("begin"),
            F.get(weights, i).alias("weight"),
            ((F.get(weights, i + 1) - F.get(weights, i)) * n).alias("slope"),
            area(i).alias("before"),
        ),
    )


def _targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: words of each source in the mix.

    Sources are ordered by how soon their limit binds. ``level``, words for
    each unit of weight once all before a source are at their limit, is
    largest just where limits stop binding.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    w = Window.orderBy(F.col("_ratio").asc_nulls_last(), "_key")
    before, rest = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    share = F.sum("_area").over(rest)
    return (
        sources.withColumn("_limit", limit)
        .withColumn("_ratio", F.when(F.col("_area") > 0, F.col("_limit") / F.col("_area")))
        .withColumn("_level", F.when(share > 0, left / share))
        .withColumn("target", F.coalesce(F.least("_limit", F.max("_level").over(everything) * F.col("_area")), F.lit(0.0)))
        .drop("_limit", "_ratio", "_level")
    )


def _position(demand: Column, segments: Column, area: Column, target: Column) -> Column:
    """Time at which the source's cumulative demand reaches ``demand`` words."""
    used = demand / target * area

    def solve(s: Column) -> Column:
        rest = F.greatest(used - s["before"], F.lit(0.0))
        root = s["weight"] + F.sqrt(F.greatest(s["weight"] * s["weight"] + 2 * s["slope"] * rest, F.lit(0.0)))
        return s["begin"] + F.when(root > 0, 2 * rest / root).otherwise(0.0)

    return F.least(let(F.element_at(F.filter(segments, lambda s: s["before"] <= used), -1), solve), F.lit(1.0))


def mix_sources(
    docs: DataFrame,
    schedules=rotating_schedules,
    max_repeats: int = MAX_REPEATS,
    size: Column | None = None,
    whole: bool = False,
) -> DataFrame:
    """Plan which words of which document come when.

    ``docs`` has ``doc_id``, ``source`` and, unless ``size`` gives the number of
    words, ``text``. ``schedules`` turns a table of sources into ``(source,
    weights)``: two or more weights at equal distances in time, linear between.
    Other columns stay. Added are ``size``, ``source_size``, ``target`` (words
    of the source in the mix), ``taken`` (words of this document in it, repeats
    counted) and ``placements``, an array of (position from 0 to 1, repeat,
    words). The last document that a source needs is taken up to the word that
    fills its target; if ``whole`` is set, it is taken whole or not at all,
    whichever comes nearer to the target. Documents without words, and those not needed, have no
    placements. A NULL source is a source; rows that agree in id and size can
    stand for each other. An empty table gives an empty plan.
    """
    names = ("size", "source_size", "target", "taken", "placements")
    docs = docs.drop(*(n for n in names if n in docs.columns and size is None))
    slots = max(1, math.isqrt(docs.count()))
    sized = (
        docs.withColumn("size", word_count(F.col("text")) if size is None else size)
        .withColumn("_order", F.xxhash64("doc_id", "size"))
        .withColumn("_key", _source_key(F.col("source")))
        .withColumn("_slot", F.pmod(F.col("_order"), F.lit(slots)).cast("int"))
    )
    totals = cut_lineage(sized.groupBy("_key", "_slot").agg(F.min("source").alias("source"), F.sum("size").alias("_words")))
    sources = totals.groupBy("_key").agg(F.min("source").alias("source"), F.sum("_words").alias("source_size"))
    plan = schedules(sources.select("source")).select(_source_key(F.col("source")).alias("_key"), "weights")
    weighted = sources.drop("source").join(plan, "_key", "left").withColumn(
        "weights", F.coalesce("weights", F.array(F.lit(0.0), F.lit(0.0)))
    )
    n = F.size("weights") - 1
    ends = (F.get("weights", F.lit(0)) + F.element_at("weights", -1)) / 2
    weighted = weighted.withColumn("_area", (F.aggregate("weights", F.lit(0.0), lambda a, x: a + x) - ends) / n)
    targets = _targets(weighted, max_repeats).withColumn("_segments", _segments(F.col("weights"))).drop("weights")
    earlier = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_key", "_slot", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    starts = starts.join(targets, "_key")

    within = Window.partitionBy("_key", "_slot").orderBy("_order", "doc_id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = sized.withColumn("_before", running).join(starts, ["_key", "_slot"])
    goal = F.round("target").cast("long")
    offset = lambda r: r * F.col("source_size") + F.col("_start") + F.col("_before")
    place = lambda r: F.struct(
        _position(offset(r), F.col("_segments"), F.col("_area"), F.col("target")).alias("position"),
        r.alias("repeat"),
        (F.col("size") if whole else F.least(F.col("size"), goal - offset(r))).alias("words"),
    )
    needed = lambda r: (goal - offset(r)) * 2 >= F.col("size") if whole else offset(r) < goal
    repeats = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: (F.col("size") > 0) & needed(r))
    return (
        placed.withColumn("placements", F.transform(repeats, place))
        .withColumn("taken", F.aggregate("placements", F.lit(0).cast("long"), lambda a, p: a + p["words"]))
        .select(*[c for c in docs.columns if c not in names], *names)
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per placement, sorted by ``position``; ``text``, if there, is cut to the words taken."""
    rows = mixed.select("*", F.explode("placements").alias("_p")).select("*", "_p.*").drop("_p", "placements")
    if "text" in rows.columns:
        first = F.concat_ws("", F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, F.col("words")))
        rows = rows.withColumn("text", F.when(F.col("words") < F.col("size"), first).otherwise(F.col("text")))
    return rows.orderBy("position", "doc_id", "repeat")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 1:2:3 mix of the sources takes from each document, sorted by first training position."""
    docs = read(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, size=F.col("size"))
    first = F.get("placements", F.lit(0))["position"]
    return mixed.drop("source").orderBy(first.asc_nulls_last(), "doc_id")
