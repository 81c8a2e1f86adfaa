"""Matching events to the spans of time that other events open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unmatched_within(
    starts: DataFrame, events: DataFrame, start: str, at: str, seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Distinct ``starts`` that no event follows within ``seconds``, and distinct ``events`` that follow no start.

    An event follows a start if its ``at`` is not before ``start`` and less than
    ``seconds`` after it. Time is cut into spans of that length, so a start
    meets only the events of its own span and the next: an equality join,
    whichever side is large.
    """
    span = lambda time: F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)).cast("long")
    starts, events = starts.distinct(), events.distinct()
    opened = starts.withColumn("_span", F.explode(F.array(span(start), span(start) + 1)))
    spans = events.withColumn("_span", span(at))
    later = F.unix_micros(spans[at]) - F.unix_micros(opened[start])
    follows: Column = (opened["_span"] == spans["_span"]) & (later >= 0) & (later < seconds * 1_000_000)
    followed = opened.join(spans, follows, "left_semi").drop("_span").distinct()
    same = [starts[c].eqNullSafe(followed[c]) for c in starts.columns]
    return starts.join(followed, same, "left_anti"), spans.join(opened, follows, "left_anti").drop("_span")
