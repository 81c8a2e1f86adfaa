"""Snapshot synchronisation jobs: staging, soft deletes, upserts, change feeds
and the ordered replay of every snapshot into the account store.

The replay keeps its state in a folder: one store version per applied
snapshot (``store/snapshot_id=<n>``: the store rows with each key's outcome
and, where it changed, previous row, bucketed by account number and registered in a catalog
database under ``catalog``), the change records of each sync
(``changes/snapshot_id=<n>``) and a log of applied snapshots with their
bucket counts (``applied``). A version is written before its log entry, so a
run stopped at any point and restarted resumes after the last logged
snapshot; re-applying a snapshot whose log entry was lost overwrites the same
version folder with the same rows. A new session re-registers the newest
version from the log.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import iso_date
from tidemark.operators import merge as M
from tidemark.operators.customer_accounts import stage_rows
from tidemark.plans.cleaning import cleaned_rows
from tidemark.schemas import STAGED, STORE, STORE_COLUMNS, STORE_KEY
from tidemark.session import use_utc, work_dir
from tidemark.sources import tables

FIRST_SNAPSHOT = 1
# Days that a soft-deleted row stays in the store before it may be purged.
KEEP_DELETED_DAYS = 90


def staged_and_rejected(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows (store columns plus ``snapshot_id``) and rejects of every snapshot."""
    return stage_rows(cleaned_rows(spark, root))


def snapshot_dates(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(snapshot_id, as_of)`` per snapshot, in snapshot order.

    A re-sent manifest repeats its snapshot; the first written one counts. The
    manifest table holds one row per delivered snapshot, so the list is small.
    """
    manifests = tables.snapshot_manifests(spark, root)
    firsts = manifests.groupBy("snapshot_id").agg(F.min_by("as_of", "written_at").alias("as_of"))
    rows = firsts.orderBy("snapshot_id").collect()
    return [(r["snapshot_id"], r["as_of"].isoformat()) for r in rows]


def _as_of(spark: SparkSession, root: str, snapshot_id: int) -> str:
    for sid, as_of in snapshot_dates(spark, root):
        if sid == snapshot_id:
            return as_of
    raise ValueError(f"no manifest for snapshot {snapshot_id}")


def snapshot_rows(spark: SparkSession, root: str, snapshot_id: int) -> DataFrame:
    """One snapshot's cleaned rows in store columns, rejects included (NULL year)."""
    cleaned = cleaned_rows(spark, root).where(F.col("snapshot_id") == snapshot_id)
    return stage_rows(cleaned, keep_rejects=True).drop("snapshot_id")


def stage_clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows mapped onto the store's nine typed columns, per snapshot.

    The staging table (Parquet) is replaced on each run; rows with a NULL
    ``created_at``, which cannot form a key, are written to a reject folder.
    Returns the staging table.
    """
    staged, rejected = staged_and_rejected(spark, root)
    out = work_dir(spark, "stage_clean_rows")
    staged.write.mode("overwrite").parquet(f"{out}/staging")
    rejected.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.schema(STAGED).parquet(f"{out}/staging")


def missing_live_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Live store rows whose account number is absent from snapshot 1."""
    cleaned = cleaned_rows(spark, root).where(F.col("snapshot_id") == FIRST_SNAPSHOT)
    store = tables.account_store(spark, root)
    live = store.where(F.col("deleted_at").isNull())
    return live.join(M.account_numbers(cleaned), "account_number", "left_anti").select(*STORE_COLUMNS)


def soft_delete_missing(spark: SparkSession, root: str) -> DataFrame:
    """The store with live rows missing from snapshot 1 stamped with its date."""
    rows = snapshot_rows(spark, root, FIRST_SNAPSHOT)
    merged = M.merge_snapshot(tables.account_store(spark, root), rows, _as_of(spark, root, FIRST_SNAPSHOT), upsert=False)
    return M.store_rows(merged)


def upsert_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """The store with snapshot 1's staged rows inserted or replacing rows by key."""
    rows = snapshot_rows(spark, root, FIRST_SNAPSHOT)
    merged = M.merge_snapshot(tables.account_store(spark, root), rows, "", soft_delete=False)
    return M.store_rows(merged)


def _sync_first(spark: SparkSession, root: str) -> DataFrame:
    rows = snapshot_rows(spark, root, FIRST_SNAPSHOT)
    return M.merge_snapshot(tables.account_store(spark, root), rows, _as_of(spark, root, FIRST_SNAPSHOT))


def sync_snapshot_into_store(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 1 merged into the store: soft deletes, then upserts by key.

    The result is written as the store's new version and returned from there.
    """
    merged = _sync_first(spark, root)
    out = work_dir(spark, "sync_snapshot_into_store")
    version = store_version_path(out, FIRST_SNAPSHOT)
    M.store_rows(merged).write.mode("overwrite").parquet(version)
    return spark.read.schema(STORE).parquet(version)


def store_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Change records of syncing snapshot 1: one per key whose row changed."""
    return M.merge_changes(_sync_first(spark, root))


def snapshot_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Change records between consecutive snapshots' staged rows.

    Each snapshot is reduced to one row per key; snapshot ``n`` is compared
    with ``n - 1`` for every ``n`` whose predecessor exists, in one plan: the
    earlier side is re-labelled with ``to_snapshot = n`` and both sides are
    joined on ``(to_snapshot, key)``. A snapshot counts as delivered when the
    raw tables hold it, also if none of its rows can be staged.
    """
    staged, _ = staged_and_rejected(spark, root)
    per_key = M.one_per_key(staged, ["snapshot_id", *STORE_KEY])
    ids = tables.delivered_snapshots(spark, root)
    targets = [n for n in ids if n - 1 in ids]
    image = F.struct(*[F.col(c) for c in STORE_COLUMNS])
    before = per_key.select((F.col("snapshot_id") + 1).alias("to_snapshot"), *STORE_KEY, image.alias("old_image"))
    after = per_key.select(F.col("snapshot_id").alias("to_snapshot"), *STORE_KEY, image.alias("new_image"))
    keys = ["to_snapshot", *STORE_KEY]
    wanted = F.col("to_snapshot").isin(targets)
    joined = before.where(wanted).join(after.where(wanted), keys, "full_outer")
    event = (
        F.when(F.col("old_image").isNull(), F.lit("INSERT"))
        .when(F.col("new_image").isNull(), F.lit("REMOVE"))
        .otherwise(F.lit("MODIFY"))
    )
    return joined.where(~F.col("old_image").eqNullSafe(F.col("new_image"))).select(
        F.col("to_snapshot").cast("int").alias("to_snapshot"), event.alias("event_name"), *STORE_KEY, "old_image", "new_image"
    )


def derived_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Store keys that one snapshot's staged rows would write more than once."""
    staged, _ = staged_and_rejected(spark, root)
    row = F.struct(*[F.col(c) for c in STORE_COLUMNS])
    groups = staged.groupBy("snapshot_id", *STORE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(row).alias("n_distinct"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return groups.where(F.col("n_rows") >= 2)


# ----------------------------------------------------------------------------
# Ordered replay of every snapshot


def _applied_log(spark: SparkSession, state_dir: str) -> list[int]:
    """Snapshot ids recorded as applied; empty when nothing has been applied."""
    try:
        log = spark.read.schema("snapshot_id int, as_of string").parquet(f"{state_dir}/applied")
        return [r["snapshot_id"] for r in log.select("snapshot_id").distinct().collect()]
    except AnalysisException:
        return []


def apply_snapshot(
    spark: SparkSession,
    root: str,
    state_dir: str,
    current: DataFrame,
    snapshot_id: int,
    as_of: str,
    before_logging: Callable[[int], None] | None = None,
) -> DataFrame:
    """Sync one snapshot into ``current`` and record it under ``state_dir``.

    Writes the new store version (store rows with each key's outcome and
    previous row) bucketed by account number, then the change
    records, then logs the snapshot as applied. The next sync joins that
    version without shuffling it. Every write replaces its own folder, so
    repeating a step after a failure is harmless. ``before_logging`` is called
    with the snapshot id for whatever else belongs to an applied snapshot: one
    that is logged is never looked at again. Returns the new store
    version's rows.
    """
    rows = snapshot_rows(spark, root, snapshot_id)
    version = store_version_path(state_dir, snapshot_id)
    name = _version_table(spark, state_dir, snapshot_id)
    # The merge is already hash-partitioned by account number, so each write
    # task holds whole buckets and the version gets at most one file per
    # bucket, without a shuffle.
    M.merge_snapshot(current, rows, as_of).write.mode("overwrite").format("parquet").bucketBy(
        store_buckets(spark), "account_number"
    ).option("path", version).saveAsTable(name)
    merged = spark.table(name)
    M.merge_changes(merged).write.mode("overwrite").parquet(f"{state_dir}/changes/snapshot_id={snapshot_id}")
    if before_logging is not None:
        before_logging(snapshot_id)
    spark.createDataFrame(
        [(snapshot_id, as_of, store_buckets(spark))], "snapshot_id int, as_of string, buckets int"
    ).write.mode("append").parquet(f"{state_dir}/applied")
    return M.store_rows(merged)


def store_version_path(state_dir: str, snapshot_id: int) -> str:
    return f"{state_dir}/store/snapshot_id={snapshot_id}"


def store_buckets(spark: SparkSession) -> int:
    """Buckets of a store version: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _version_table(spark: SparkSession, state_dir: str, snapshot_id: int) -> str:
    database = "tidemark_state_" + hashlib.md5(state_dir.encode()).hexdigest()[:16]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{state_dir}/catalog'")
    return f"{database}.store_v{snapshot_id}"


def _register_version(spark: SparkSession, state_dir: str, snapshot_id: int) -> str:
    """Catalog entry of an applied snapshot's store version, with the bucket count that the applied log names."""
    log = spark.read.parquet(f"{state_dir}/applied").where(F.col("snapshot_id") == snapshot_id)
    name, path = _version_table(spark, state_dir, snapshot_id), store_version_path(state_dir, snapshot_id)
    return _register(spark, name, path, lambda: int(log.agg(F.max("buckets")).first()[0]))


def _register(spark: SparkSession, name: str, path: str, bucket_count: Callable[[], int]) -> str:
    """Catalog entry, bucketed by account number, over an existing version folder; a new session has none yet."""
    if not spark.catalog.tableExists(name):
        buckets = bucket_count()
        schema = spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (account_number) "
            f"INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return name


def corrected_dir(state_dir: str, retracted: set[int]) -> str:
    """State folder of the syncs repeated without the ``retracted`` snapshots."""
    return f"{state_dir}/without_snapshot_{'_'.join(map(str, sorted(retracted)))}"


def retractions(spark: SparkSession, state_dir: str) -> list[tuple[int, int]]:
    """Retracted snapshots, each with the newest snapshot applied by then."""
    try:
        log = spark.read.schema("snapshot_id int, last int").parquet(f"{state_dir}/retracted")
        return [tuple(r) for r in log.distinct().collect()]
    except AnalysisException:
        return []


def current_store(
    spark: SparkSession, root: str, state_dir: str, before: int | None = None
) -> tuple[DataFrame, int | None]:
    """The newest applied store version and its snapshot id (the initial store if none).

    If snapshots were retracted since that version was written, it is the
    corrected one; if rows were purged from it since, it is what remained. With
    ``before``, corrected versions don't count, nor do those of later snapshots.
    """
    applied = [n for n in _applied_log(spark, state_dir) if before is None or n < before]
    last = max(applied) if applied else None
    if last is None:
        return tables.account_store(spark, root), None
    retracted = [] if before is not None else retractions(spark, state_dir)
    purged = _purges(spark, state_dir).get((last, len(retracted)))
    if purged is not None:
        number, buckets = purged
        name = _purged_table(spark, state_dir, number)
        return spark.table(_register(spark, name, f"{state_dir}/purged/{number}", lambda: buckets)).select(*STORE_COLUMNS), last
    if any(after == last for _, after in retracted):
        away = {n for n, _ in retracted}
        corrected, later = current_store(spark, root, corrected_dir(state_dir, away))
        return (current_store(spark, root, state_dir, before=min(away))[0] if later is None else corrected), last
    return spark.table(_register_version(spark, state_dir, last)).select(*STORE_COLUMNS), last


def _purges(spark: SparkSession, state_dir: str) -> dict[tuple[int, int], tuple[int, int]]:
    """Number and bucket count of the newest purge, by the newest snapshot and the retractions it came after."""
    try:
        log = spark.read.schema("last int, retractions int, number int, buckets int").parquet(f"{state_dir}/purges").collect()
        return {(r["last"], r["retractions"]): (r["number"], r["buckets"]) for r in sorted(log, key=lambda r: r["number"])}
    except AnalysisException:
        return {}


def _purged_table(spark: SparkSession, state_dir: str, number: int) -> str:
    return _version_table(spark, state_dir, number).replace(".store_v", ".purged_v")


def purge_expired(
    spark: SparkSession, root: str, state_dir: str, today: str, keep_days: int = KEEP_DELETED_DAYS
) -> DataFrame:
    """Move rows soft-deleted ``keep_days`` or more before ``today`` out of the current store; return them.

    What remains becomes the current version, from which later syncs go on; the
    versions before it stay. Live rows remain, as do rows whose ``deleted_at``
    isn't a ``yyyy-MM-dd`` date. The archive table is ``archive`` in the state
    folder, with a part for each purge. A purge counts once it is logged, which
    comes last, so one that was stopped is repeated into the same folders.
    Retracting a snapshot later repeats syncs from an earlier version, which may
    bring purged rows back until the next purge.
    """
    current, last = current_store(spark, root, state_dir)
    if last is None:
        raise ValueError("no snapshot was applied yet")
    number = 1 + max((n for n, _ in _purges(spark, state_dir).values()), default=0)
    expired = F.coalesce(F.date_diff(F.lit(today).cast("date"), iso_date("deleted_at")) >= keep_days, F.lit(False))
    archive = f"{state_dir}/archive/purge={number}"
    current.where(expired).write.mode("overwrite").parquet(archive)
    removed = spark.read.schema(STORE).parquet(archive)
    if removed.isEmpty():
        return removed
    name, buckets = _purged_table(spark, state_dir, number), store_buckets(spark)
    current.where(~expired).write.mode("overwrite").format("parquet").bucketBy(buckets, "account_number").option(
        "path", f"{state_dir}/purged/{number}"
    ).saveAsTable(name)
    entry = [(last, len(retractions(spark, state_dir)), number, buckets)]
    spark.createDataFrame(entry, "last int, retractions int, number int, buckets int").write.mode("append").parquet(
        f"{state_dir}/purges"
    )
    return removed


def replay(
    spark: SparkSession,
    root: str,
    state_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Sync every snapshot in order, resuming after the last applied one.

    ``state_dir`` holds the store versions, change records and applied log.
    ``stop_after`` ends the run after applying that snapshot (to exercise a
    restart). Returns the current store: the newest applied version.
    """
    use_utc(spark)
    current, last = current_store(spark, root, state_dir)
    for snapshot_id, as_of in snapshot_dates(spark, root):
        if last is not None and snapshot_id <= last:
            continue
        current = apply_snapshot(spark, root, state_dir, current, snapshot_id, as_of)
        last = snapshot_id
        if stop_after is not None and snapshot_id >= stop_after:
            break
    return current


def final_store(spark: SparkSession, root: str) -> DataFrame:
    """The store after every snapshot, computed in one plan without versions.

    Equal to :func:`replay`'s result; used by reports that need only the end
    state, so they read each raw table once instead of once per snapshot.
    """
    use_utc(spark)
    rows = stage_rows(cleaned_rows(spark, root), keep_rejects=True)
    return M.merge_history(tables.account_store(spark, root), rows, dict(snapshot_dates(spark, root)))


def replay_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """The store after syncing snapshots 1, 2 and 3 in order (fresh state folder)."""
    return replay(spark, root, work_dir(spark, "replay_snapshot_history"))


def sync_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot synced in order: staged, rejected, collisions and merge outcomes."""
    use_utc(spark)
    state = work_dir(spark, "sync_outcome_counts")
    replay(spark, root, state)
    merges = spark.read.parquet(f"{state}/store")
    outcomes = merges.groupBy("snapshot_id").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in (M.INSERTED, M.UPDATED, M.UNCHANGED, M.REVIVED, M.SOFT_DELETED)],
        F.count(F.lit(1)).alias("store_rows"),
    )
    staged, rejected = staged_and_rejected(spark, root)
    s = staged.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_distinct(*[F.col(c) for c in STORE_KEY]).alias("_keys"),
    )
    r = rejected.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rejected"))
    out = outcomes.join(s, "snapshot_id", "left").join(r, "snapshot_id", "left").na.fill(0, ["staged", "_keys", "rejected"])
    return out.select(
        F.col("snapshot_id").cast("int").alias("snapshot_id"),
        F.col("staged").cast("long").alias("staged"),
        F.col("rejected").cast("long").alias("rejected"),
        (F.col("staged") - F.col("_keys")).cast("long").alias("collisions_dropped"),
        *[F.col(o).cast("long").alias(o) for o in (M.INSERTED, M.UPDATED, M.UNCHANGED, M.REVIVED, M.SOFT_DELETED)],
        F.col("store_rows").cast("long").alias("store_rows"),
    )


def year_change_ghosts(spark: SparkSession, root: str) -> DataFrame:
    """Live store rows whose account number is also live under another year."""
    store = final_store(spark, root)
    live = store.where(F.col("deleted_at").isNull())
    w = Window.partitionBy("account_number")
    years = live.withColumn("_lo", F.min("created_at_year").over(w)).withColumn("_hi", F.max("created_at_year").over(w))
    return years.where(F.col("_lo") != F.col("_hi")).select(*STORE_COLUMNS)


def customer_account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer in the synced store: live and deleted counts, live types, years."""
    store = final_store(spark, root)
    live = F.col("deleted_at").isNull()
    return store.groupBy("customer_id").agg(
        F.count_if(live).alias("live_accounts"),
        F.count_if(~live).alias("deleted_accounts"),
        F.array_sort(F.collect_set(F.when(live, F.col("type_of_account")))).alias("live_types"),
        F.min("created_at_year").alias("first_year"),
        F.max("created_at_year").alias("last_year"),
    )


def live_accounts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts by state and type, with state subtotals and a grand total."""
    store = final_store(spark, root)
    live = store.where(F.col("deleted_at").isNull())
    r = live.rollup("state", "type_of_account").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, F.lit("detail")).when(F.col("_g") == 1, F.lit("state")).otherwise(F.lit("total"))
    return r.select(level.alias("level"), "state", "type_of_account", "n_accounts", "n_customers")
