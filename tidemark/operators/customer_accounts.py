"""The customer-account cleaning job and the staging projection onto the store.

Cleaning joins each snapshot's customers and accounts and applies, in order:
fill missing text with ``unknown``, derive missing account numbers from the
customer id and type, recode ``legacy`` to ``checking``, canonicalise state
names, join first and last name, and derive the creation year as text. The order
is visible in the output: a legacy account without a number becomes
``<id>legacy`` and is then recoded to type ``checking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import iso_millis_text
from tidemark.operators.clean import (
    apply_column_rule,
    drop_all_null,
    fill_constant,
    fill_derived_key,
    merge_into_name,
)

SNAPSHOT_KEY = ["snapshot_id", "customer_id"]

CLEANED_COLUMNS = [
    "snapshot_id",
    "customer_id",
    "gender",
    "state",
    "account_number",
    "type_of_account",
    "created_at",
    "name",
    "created_at_year",
]


def clean_customer_accounts(
    customers: DataFrame,
    accounts: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEY,
    first_name: str = "first_name",
    last_name: str = "last_name",
) -> DataFrame:
    """Join and clean customers and accounts into the customer-account table.

    Output columns: the join keys, gender, state, account_number,
    type_of_account, created_at, name, created_at_year (text). One row per
    joined row.
    """
    joined = customers.join(accounts, list(keys))
    known = fill_constant(drop_all_null(joined), [first_name, last_name, "gender", "state", "type_of_account"], "unknown")
    filled = fill_derived_key(known, "account_number", "customer_id", "type_of_account")
    out = (
        filled.transform(apply_column_rule, "type_of_account")
        .transform(apply_column_rule, "state")
        .transform(merge_into_name, [first_name, last_name])
        .transform(apply_column_rule, "created_at", "created_at_year")
    )
    lead = [k for k in keys]
    rest = [c for c in CLEANED_COLUMNS if c not in lead]
    return out.select(*lead, *rest)


def stage_rows(cleaned: DataFrame, keep_rejects: bool = False):
    """Project cleaned rows onto the store's nine typed columns.

    ``created_at`` becomes ISO-8601 UTC text with milliseconds and ``Z``,
    ``created_at_year`` a BIGINT and ``deleted_at`` NULL. Rows with a NULL
    ``created_at`` cannot form a key; they are returned separately as rejects.
    Values keep commas, quotes and spaces as they are; there is no text hand-off
    that could shift columns. Returns ``(staged, rejected)``, or with
    ``keep_rejects`` one DataFrame of all rows in store columns where rejects
    have a NULL ``created_at`` and ``created_at_year``.
    """
    lead = [c for c in cleaned.columns if c not in CLEANED_COLUMNS[1:]]
    projected = cleaned.select(
        *lead,
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "gender",
        "state",
        "account_number",
        "type_of_account",
        iso_millis_text("created_at").alias("created_at"),
        "name",
        F.col("created_at_year").cast("bigint").alias("created_at_year"),
        F.lit(None).cast("string").alias("deleted_at"),
    )
    if keep_rejects:
        return projected
    staged = projected.where(F.col("created_at").isNotNull())
    rejected = cleaned.where(F.col("created_at").isNull())
    return staged, rejected
