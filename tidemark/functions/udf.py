"""Lifting plain Python functions to column functions, for user code.

Every job in this library uses native expressions. When a rule cannot be
written with them, wrap a one-argument Python function here: rows travel to
Python in Arrow batches rather than one at a time, and NULL arrives as
``None``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F
from pyspark.sql import types as T


def string_udf(func: Callable[[str | None], str | None]):
    """A string-to-string column function running ``func`` on Arrow batches."""
    return F.udf(func, T.StringType(), useArrow=True)
