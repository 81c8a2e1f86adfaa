"""Jobs over the account store's past: row versions in time, taking a snapshot back, purging old deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import table_name_from_source
from tidemark.operators.merge import STORE_ROW_TYPE, diff_by_key, row_struct
from tidemark.plans.sync import (
    apply_snapshot,
    corrected_dir,
    current_store,
    purge_expired,
    replay,
    retractions,
    snapshot_dates,
)
from tidemark.schemas import STORE_COLUMNS, STORE_KEY
from tidemark.session import work_dir
from tidemark.sources import tables

FAULTY_SNAPSHOT = 2


def row_versions(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Every version of each store row with the sync dates between which it held.

    A replay's change records hold exactly the rows that a sync changed, so the
    history is the first store and those records; unchanged rows of later store
    versions are never read. ``valid_from`` is NULL for rows that the first
    store already had, ``valid_to`` for rows that still hold.
    """
    first = tables.account_store(spark, root).select(F.lit(0).alias("snapshot_id"), *STORE_COLUMNS)
    changed = spark.read.parquet(f"{state_dir}/changes").select("snapshot_id", "new_image.*")
    dates = spark.read.parquet(f"{state_dir}/applied").select("snapshot_id", F.to_date("as_of").alias("valid_from"))
    rows = first.unionByName(changed).join(F.broadcast(dates.distinct()), "snapshot_id", "left")
    by_time = Window.partitionBy(*STORE_KEY).orderBy("snapshot_id")
    return rows.select(
        *STORE_COLUMNS,
        F.row_number().over(by_time).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
    )


def account_store_history(spark: SparkSession, root: str) -> DataFrame:
    """Replay every snapshot and return the store's rows with their validity dates."""
    state = work_dir(spark, "account_store_history")
    replay(spark, root, state)
    return row_versions(spark, root, state)


def with_known_account(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to each change the account's row as the store had it at the time of the change.

    ``versions`` are the rows of ``row_versions``; a version holds from the start
    of ``valid_from`` (UTC) to the start of ``valid_to``. Versions of a key don't
    overlap, so every change gives one row, with NULLs where no version held.
    The keys are compared for equality, which lets Spark split a hot account.
    """
    at, v = F.col("approx_created_at"), versions.alias("v")
    rows = changes.select("event_id", "event_name", "approx_created_at", "keys.account_number", "keys.created_at_year").alias("c")
    held = (
        (F.col("c.account_number") == F.col("v.account_number"))
        & (F.col("c.created_at_year") == F.col("v.created_at_year"))
        & (F.col("valid_from").isNull() | (at >= F.col("valid_from").cast("timestamp")))
        & (F.col("valid_to").isNull() | (at < F.col("valid_to").cast("timestamp")))
    )
    known = ["version_no", "customer_id", "name", "gender", "state", "type_of_account", "deleted_at"]
    return rows.join(v, held, "left").select("c.*", *known)


def changes_with_known_account(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the account table with the owner, state and account type of its time."""
    versions = account_store_history(spark, root)
    changes = tables.change_records(spark, root)
    return with_known_account(changes.where(table_name_from_source("event_source") == "customer_account"), versions)


def retract_snapshot(spark: SparkSession, root: str, state_dir: str, snapshot_id: int, make_current: bool = False) -> DataFrame:
    """Change records that turn the replayed store into one that never saw ``snapshot_id``.

    The syncs after it are repeated from the version before it, without what was
    retracted earlier. Their versions go to a folder of their own; those in
    ``state_dir`` stay. With ``make_current`` the corrected store is logged as
    the current one, from which later snapshots go on.
    """
    current, last = current_store(spark, root, state_dir)
    away = {snapshot_id} | {n for n, _ in retractions(spark, state_dir)}
    corrected, _ = current_store(spark, root, state_dir, before=min(away))
    for later, as_of in snapshot_dates(spark, root):
        if last is not None and min(away) < later <= last and later not in away:
            corrected = apply_snapshot(spark, root, corrected_dir(state_dir, away), corrected, later, as_of)
    if make_current and last is not None:
        log = spark.createDataFrame([(snapshot_id, last)], "snapshot_id int, last int")
        log.write.mode("append").parquet(f"{state_dir}/retracted")
    return diff_by_key(current, corrected)


def retract_snapshot_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Replay every snapshot, then take the faulty one back out of the store."""
    state = work_dir(spark, "retract_snapshot_from_store")
    replay(spark, root, state)
    return retract_snapshot(spark, root, state, FAULTY_SNAPSHOT, make_current=True)


def purge_expired_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Replay every snapshot, purge expired rows as of the last snapshot's date, and announce each as a REMOVE record."""
    state = work_dir(spark, "purge_expired_accounts")
    replay(spark, root, state)
    today = tables.snapshot_manifests(spark, root).agg(F.max("as_of").cast("string")).first()[0]
    removed = purge_expired(spark, root, state, today)
    return removed.select(
        F.lit("REMOVE").alias("event_name"),
        *STORE_KEY,
        row_struct().alias("old_image"),
        F.lit(None).cast(STORE_ROW_TYPE).alias("new_image"),
    )
