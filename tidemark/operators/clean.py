"""Cleaning operators: NULL policies, recoding rules, name joins and type checks.

Each operator is a ``DataFrame -> DataFrame`` function; chain them with
``df.transform``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import derived_key, join_text, recode_legacy, year_text
from tidemark.functions.states import canonical_state


def drop_all_null(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows whose every column (or every column of ``subset``) is NULL."""
    return df.na.drop(how="all", subset=list(subset) if subset else None)


def drop_any_null(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (or any column of ``subset``)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_constant(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Fill NULLs of the listed columns with ``value``.

    Columns whose type does not match the value (a numeric id for a text value)
    are left as they are.
    """
    return df.na.fill(value, subset=list(columns))


def fill_derived_key(df: DataFrame, column: str, *parts: str) -> DataFrame:
    """Fill a NULL ``column`` with ``parts`` concatenated without separator.

    The result stays NULL when any part is NULL.
    """
    return df.withColumn(column, derived_key(column, *parts))


# Rules applied by column name: the column they read and the expression they build.
COLUMN_RULES: Mapping[str, Callable[[Column], Column]] = {
    "state": canonical_state,
    "type_of_account": recode_legacy,
    "created_at": year_text,
}


def apply_column_rule(df: DataFrame, base_col: str, new_col: str | None = None) -> DataFrame:
    """Apply the rule named by ``base_col``.

    ``state`` becomes its canonical name, ``type_of_account`` recodes ``legacy``
    and ``created_at`` gives its year as text. The result replaces the column,
    or goes to ``new_col`` when given. A column without a rule is unchanged.
    """
    rule = COLUMN_RULES.get(base_col)
    if rule is None:
        return df
    return df.withColumn(new_col or base_col, rule(F.col(base_col)))


def merge_into_name(df: DataFrame, parts: Sequence[str], name: str = "name") -> DataFrame:
    """Put one text column in the place of its ``parts``: the non-NULL ones with a space between."""
    others = [F.col(c) for c in df.columns if c not in {*parts, name}]
    return df.select(*others, join_text(" ", *parts).alias(name))


def conform_lengths(df: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Cast columns to text and fail on values longer than their declared length.

    A plain cast to ``VARCHAR(n)`` checks nothing in Spark, so the check is an
    explicit ``raise_error``; lengths count Unicode characters.
    """
    out = df
    for column, n in lengths.items():
        text = F.col(column).cast("string")
        out = out.withColumn(
            column,
            F.when(
                F.length(text) > n,
                F.raise_error(F.concat(F.lit(f"value too long for {column} (max {n}): "), text)),
            ).otherwise(text),
        )
    return out


def map_columns(df: DataFrame, mapping: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """Project rows onto ``schema``: each target field reads its mapped source
    column cast to the field type; a field with no source is NULL."""
    source_for = {target: source for source, target in mapping.items()}
    cols = []
    for field in schema.fields:
        src = source_for.get(field.name)
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
