"""Column functions shared by the cleaning, profiling and change jobs.

All are built from native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def recode(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by their mapped value; other values and NULL pass."""
    c = _c(col)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


# The retired account type and the type it is recoded to.
LEGACY_RECODE = {"legacy": "checking"}


def recode_legacy(col: Column | str) -> Column:
    """``legacy`` becomes ``checking``; case- and space-sensitive."""
    return recode(col, LEGACY_RECODE)


def year_text(ts: Column | str) -> Column:
    """Four-character UTC year of a timestamp (session zone pinned to UTC)."""
    return F.date_format(_c(ts), "yyyy")


def iso_millis_text(ts: Column | str) -> Column:
    """ISO-8601 UTC text with milliseconds and ``Z``: ``2018-09-13T02:32:26.149Z``."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def join_text(sep: str, *cols: Column | str) -> Column:
    """Join the non-NULL values with ``sep``; all NULL gives ``''``."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def derived_key(existing: Column | str, *parts: Column | str) -> Column:
    """Keep ``existing``; when NULL, concatenate ``parts`` (NULL if any part is)."""
    return F.coalesce(_c(existing), F.concat(*[_c(p).cast("string") for p in parts]))


def table_name_from_source(source: Column | str, default: str = "unknown") -> Column:
    """Table name in a stream identifier such as ``store:z:a:table/NAME/stream/t``.

    It is the first run of characters other than ``/`` lying between two ``/``;
    an identifier without one gives ``default``.
    """
    found = F.regexp_extract(_c(source), r"/([^/]+)/", 1)
    return F.when(found == "", F.lit(default)).otherwise(found)


def iso_date(text: Column | str) -> Column:
    """Date of a ``yyyy-MM-dd`` text; NULL for anything else."""
    t = _c(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))


def hash_bucket_choice(key: Column | str, values: Sequence[str], salt: str) -> Column:
    """Pick one of ``values`` repeatably from a key.

    ``h`` is the first 8 hex digits of ``md5(salt + key)`` read as an unsigned
    number; the choice is element ``h mod len(values)``, counting from 0. NULL
    keys give NULL.
    """
    k = _c(key)
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt), k.cast("string"))), 1, 8), 16, 10).cast("long")
    choices = F.array(*[F.lit(v) for v in values])
    return F.when(k.isNotNull(), F.element_at(choices, (h % F.lit(len(values))).cast("int") + 1))


def pretty_bytes(nbytes: Column | str) -> Column:
    """Readable size: below 10,240 as ``N bytes``; else divide by 1024, rounding
    half-up, through kB, MB, GB and TB, stopping at the first unit whose value is
    below 10,240."""
    b = _c(nbytes).cast("decimal(38,0)")
    units = ["kB", "MB", "GB", "TB"]
    expr = None
    value = b
    branches = []
    for unit in units:
        value = F.round(value / F.lit(1024), 0)
        branches.append((value, unit))
    expr = F.concat(branches[-1][0].cast("long").cast("string"), F.lit(" " + units[-1]))
    for value, unit in reversed(branches[:-1]):
        expr = F.when(value < 10240, F.concat(value.cast("long").cast("string"), F.lit(" " + unit))).otherwise(expr)
    return F.when(b < 10240, F.concat(b.cast("long").cast("string"), F.lit(" bytes"))).otherwise(expr)
