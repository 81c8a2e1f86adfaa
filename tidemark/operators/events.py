"""Event-rule matching over nested status events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_pattern(pattern: Mapping[str, Sequence[str]]) -> Column:
    """True for events matching ``pattern``: AND across fields, OR within a list.

    Keys are column paths (``detail.state``); values are the accepted exact,
    case-sensitive values. A NULL field never matches.
    """
    cond = F.lit(True)
    for path, values in pattern.items():
        cond = cond & F.coalesce(F.col(path).isin(list(values)), F.lit(False))
    return cond
