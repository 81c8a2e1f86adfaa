"""Cleaning jobs over a landing folder of raw snapshot tables.

Each job takes ``(spark, root)``, where ``root`` holds the raw Parquet tables,
and returns a DataFrame. Jobs that write (CSV folders, catalog tables) write
into a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import join_text, recode_legacy, year_text
from tidemark.functions.states import canonical_state
from tidemark.operators import clean
from tidemark.operators import customer_accounts as ca
from tidemark.session import use_utc, work_dir
from tidemark.sinks.files import create_table_as, ensure_database, save_table, write_csv
from tidemark.sources import tables
from tidemark.sources.files import STAGED_NULL

ACCOUNT_FIELDS = ["customer_id", "account_number", "type_of_account", "created_at"]
CUSTOMER_TEXT = ["first_name", "last_name", "gender", "state"]


def cleaned_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned customer-account rows of every snapshot (no side effects)."""
    use_utc(spark)
    return ca.clean_customer_accounts(tables.customer_snapshots(spark, root), tables.account_snapshots(spark, root))


def clean_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Clean every snapshot and publish the result three ways.

    The cleaned table is computed once and saved as a columnar (ORC) catalog
    table, replaced on each run; the CSV folder (headerless) and a second
    catalog table created by ``CREATE TABLE AS SELECT`` are derived from it.
    The database is created first when missing. Returns the saved table.
    """
    cleaned = cleaned_rows(spark, root)
    out = work_dir(spark, "clean_customer_accounts")
    database = "tidemark_" + out.rstrip("/").rsplit("/", 1)[-1]
    ensure_database(spark, database, location=f"{out}/warehouse")
    save_table(cleaned, f"{database}.customer_accounts", fmt="orc")
    result = spark.table(f"{database}.customer_accounts")
    write_csv(result, f"{out}/processed", header=False, null_value=STAGED_NULL)
    create_table_as(result, f"{database}.customer_accounts_copy")
    return result


def recode_legacy_type(spark: SparkSession, root: str) -> DataFrame:
    """Account rows with the retired type ``legacy`` renamed to ``checking``."""
    accounts = tables.account_snapshots(spark, root)
    return accounts.withColumn("type_of_account", recode_legacy("type_of_account"))


def normalize_state(spark: SparkSession, root: str) -> DataFrame:
    """Every raw state value with its canonical name and the rows carrying it."""
    customers = tables.customer_snapshots(spark, root)
    counts = customers.groupBy(F.col("state").alias("raw_state")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_state", canonical_state("raw_state").alias("state_name"), "n_rows")


def derive_created_year(spark: SparkSession, root: str) -> DataFrame:
    """Account rows with their UTC creation year as four-character text."""
    use_utc(spark)
    accounts = tables.account_snapshots(spark, root)
    return accounts.withColumn("created_at_year", year_text("created_at"))


def full_name_keep(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows plus ``name``: first and last name joined by a space."""
    customers = tables.customer_snapshots(spark, root)
    return customers.withColumn("name", join_text(" ", "first_name", "last_name"))


def fill_unknown_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with missing text attributes set to ``unknown``."""
    customers = tables.customer_snapshots(spark, root)
    return clean.fill_constant(customers, CUSTOMER_TEXT, "unknown")


def derive_account_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Account rows whose missing number is derived from id and type.

    A NULL type first becomes ``unknown``; then a NULL number becomes the
    customer id digits followed by the type.
    """
    accounts = tables.account_snapshots(spark, root)
    typed = clean.fill_constant(accounts, ["type_of_account"], "unknown")
    return clean.fill_derived_key(typed, "account_number", "customer_id", "type_of_account")


def drop_blank_account_rows(spark: SparkSession, root: str) -> DataFrame:
    """Account rows except those whose every file field is NULL."""
    return clean.drop_all_null(tables.account_snapshots(spark, root), ACCOUNT_FIELDS)


def drop_incomplete_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account rows whose every file field is present."""
    return clean.drop_any_null(tables.account_snapshots(spark, root), ACCOUNT_FIELDS)


def customer_account_join(spark: SparkSession, root: str) -> DataFrame:
    """Raw account rows paired with the raw customer rows of the same snapshot and id."""
    customers = tables.customer_snapshots(spark, root)
    accounts = tables.account_snapshots(spark, root)
    return customers.join(accounts, ca.SNAPSHOT_KEY)


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account rows whose owner is missing from the same snapshot's customers."""
    customers = tables.customer_snapshots(spark, root).select(*ca.SNAPSHOT_KEY).where(F.col("customer_id").isNotNull())
    accounts = tables.account_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    return accounts.join(customers, ca.SNAPSHOT_KEY, "left_anti")


def account_rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Account rows missing an account number or a type."""
    accounts = tables.account_snapshots(spark, root)
    return accounts.where(F.col("account_number").isNull() | F.col("type_of_account").isNull())


def customer_rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows missing a name part, the gender or the state."""
    customers = tables.customer_snapshots(spark, root)
    cond = None
    for c in CUSTOMER_TEXT:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return customers.where(cond)

