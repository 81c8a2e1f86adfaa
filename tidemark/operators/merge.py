"""Keyed merges of full snapshots into the account store.

The store is keyed by ``(account_number, created_at_year)``. A sync applies one
full snapshot:

- **soft delete**: a live store row whose account number appears nowhere in the
  snapshot's cleaned rows gets ``deleted_at = as_of``; earlier stamps are kept;
- **upsert**: each staged row replaces the store row with its key entirely
  (``deleted_at`` NULL, which revives a deleted row) or is added.

No row is physically removed. A store row whose account number reappears under
another year is left as it is.

Plan shape. The snapshot's rows are reduced to one per key with a ``max``
over a struct, which Spark combines map-side, so a key shared by many rows
(two same-year legacy accounts of a large customer) collapses before the
shuffle; then to one row per account holding a map from creation year to row
(rows without a year leave an empty map, which still marks the account
present). The store is joined to that on the account number, so only the
snapshot side moves when the store is bucketed by account number, as the
versions written by the replay are. Each store row is resolved against its
account's map, and the first row of each account also emits the years the
store lacks; accounts the store has never seen come from the same join. Every
per-account group is bounded by the number of creation years of one account.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import STORE, STORE_COLUMNS, STORE_KEY

# Tie-break among staged rows sharing a key: latest created_at, then the
# greatest of these columns, NULLs last.
KEEP_ORDER = ["created_at", "customer_id", "gender", "state", "type_of_account", "name"]

STORE_ROW_TYPE = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in STORE.fields) + ">"

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
REVIVED = "revived"
SOFT_DELETED = "soft_deleted"
UNTOUCHED = "untouched"


def row_struct(prefix: str | None = None, columns: Sequence[str] = STORE_COLUMNS) -> Column:
    """The store row as a struct, fields in store column order."""
    return F.struct(*[F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in columns])


def one_per_key(rows: DataFrame, key: Sequence[str] = STORE_KEY, order: Sequence[str] = KEEP_ORDER) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, NULLs last.

    A struct compares field by field with NULL lowest, so ``max`` over
    ``struct(order..., rest...)`` is exactly that row. ``max`` is combined
    map-side, which makes this safe for keys shared by very many rows.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_best")
    best = rows.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(*rows.columns)


def account_numbers(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL account numbers of a snapshot's cleaned rows."""
    return rows.select("account_number").where(F.col("account_number").isNotNull()).distinct()


def snapshot_by_account(snapshot: DataFrame) -> DataFrame:
    """One row per account number of a snapshot with its best row per year.

    Rows are first reduced per key with a map-side ``max`` over a struct (the
    tie-break of :func:`one_per_key`), then gathered per account into a map
    from year to row; the map holds at most one entry per creation year. An
    account whose rows all lack a year gets an empty map: it is present but
    has nothing to store.
    """
    rest = [c for c in STORE_COLUMNS if c not in STORE_KEY and c not in KEEP_ORDER and c != "deleted_at"]
    packed = F.struct(*[F.col(c) for c in KEEP_ORDER], *[F.col(c) for c in rest])
    full_key = F.col("created_at_year").isNotNull()
    groups = snapshot.where(F.col("account_number").isNotNull()).groupBy(*STORE_KEY).agg(
        F.max(F.when(full_key, packed)).alias("_best")
    )
    row = F.struct(
        *[
            F.lit(None).cast("string").alias(c) if c == "deleted_at"
            else F.col(c) if c in STORE_KEY
            else F.col(f"_best.{c}").alias(c)
            for c in STORE_COLUMNS
        ]
    )
    entry = F.when(F.col("_best").isNotNull(), F.struct(F.col("created_at_year").alias("k"), row.alias("v")))
    return groups.groupBy("account_number").agg(F.map_from_entries(F.collect_list(entry)).alias("_new"))


def _outcome_rows(old: Column, new: Column, present: Column, as_of: str, soft_delete: bool, upsert: bool) -> list[Column]:
    """The resulting row, the row it replaces if the two differ, and the outcome for one key."""
    if not upsert:
        new = F.lit(None).cast(STORE_ROW_TYPE)
    old_live = old.isNotNull() & old.getField("deleted_at").isNull()
    missing = old_live & ~present if soft_delete else F.lit(False)
    stamped = old.withField("deleted_at", F.lit(as_of))
    result = F.when(new.isNotNull(), new).when(missing, stamped).otherwise(old)
    outcome = (
        F.when(new.isNotNull() & old.isNull(), F.lit(INSERTED))
        .when(new.isNotNull() & old.getField("deleted_at").isNotNull(), F.lit(REVIVED))
        .when(new.isNotNull() & old.eqNullSafe(new), F.lit(UNCHANGED))
        .when(new.isNotNull(), F.lit(UPDATED))
        .when(missing, F.lit(SOFT_DELETED))
        .otherwise(F.lit(UNTOUCHED))
    )
    replaced = F.when(outcome.isin(UPDATED, REVIVED, SOFT_DELETED), old)
    return [result.alias("_row"), replaced.alias("old_image"), outcome.alias("outcome")]


def merge_snapshot(
    target: DataFrame,
    snapshot: DataFrame,
    as_of: str,
    soft_delete: bool = True,
    upsert: bool = True,
) -> DataFrame:
    """Merge one snapshot's staged rows into ``target`` and report each key.

    ``snapshot`` holds the snapshot's rows in store columns, rejects included:
    a row whose ``created_at_year`` is NULL cannot be stored but its account
    number still counts as present. With ``soft_delete``, live target rows
    whose account number the snapshot lacks are stamped with ``as_of``; with
    ``upsert``, the best row per key (see :func:`one_per_key`) replaces or
    adds the store row. Rows of the result carry the nine store columns,
    ``old_image`` (the target row if the merge changed it) and ``outcome`` (inserted, updated,
    unchanged, revived, soft_deleted or untouched), one per key.

    Plan: the snapshot is reduced to one row per account (a map from year to
    row) and joined to the target on the account number; a full join also gives
    the accounts that are new to the target, so each side is read once. The
    first row of each account emits the snapshot's new years for it. It is found
    by a window over the target before the join, which needs the same
    partitioning: a target stored bucketed by account number is not shuffled,
    and every partition of the result holds whole buckets.
    """
    old = target.select("account_number", "created_at_year", row_struct().alias("_old"))
    if upsert:
        account = Window.partitionBy("account_number").orderBy("created_at_year")
        whole = account.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        old = old.withColumn("_years", F.collect_set("created_at_year").over(whole)).withColumn(
            "_first", F.row_number().over(account) == 1
        )
    joined = old.join(snapshot_by_account(snapshot), "account_number", "full_outer" if upsert else "left")
    result, old_image, outcome = _outcome_rows(
        F.col("_old"),
        F.try_element_at(F.col("_new"), F.col("created_at_year")),
        F.col("_new").isNotNull(),
        as_of,
        soft_delete,
        upsert,
    )
    rows = F.array(F.struct(result, old_image, outcome))
    if upsert:
        added = lambda new: F.transform(
            F.map_values(new),
            lambda r: F.struct(
                r.alias("_row"), F.lit(None).cast(STORE_ROW_TYPE).alias("old_image"), F.lit(INSERTED).alias("outcome")
            ),
        )
        fresh = F.map_filter("_new", lambda k, v: ~F.array_contains(F.col("_years"), k))
        rows = (
            F.when(F.col("_old").isNull(), added(F.col("_new")))
            .when(F.col("_first") & F.col("_new").isNotNull(), F.concat(rows, added(fresh)))
            .otherwise(rows)
        )
    merged = joined.select(F.explode(rows).alias("_r")).select("_r.*")
    return merged.select(*[F.col(f"_row.{c}").alias(c) for c in STORE_COLUMNS], "old_image", "outcome")


def store_rows(merged: DataFrame) -> DataFrame:
    """The store after a merge: the nine store columns."""
    return merged.select(*STORE_COLUMNS)


def merge_changes(merged: DataFrame) -> DataFrame:
    """Change records of a merge: INSERT for new keys, MODIFY for changed rows.

    A soft delete is a MODIFY (it is a write). A sync never removes a row, so
    it emits no REMOVE.
    """
    changed = merged.where(F.col("outcome").isin(INSERTED, UPDATED, REVIVED, SOFT_DELETED))
    return changed.select(
        F.when(F.col("outcome") == INSERTED, F.lit("INSERT")).otherwise(F.lit("MODIFY")).alias("event_name"),
        "account_number",
        "created_at_year",
        "old_image",
        row_struct().alias("new_image"),
    )


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str] = STORE_KEY) -> DataFrame:
    """One change record per key whose row differs between two keyed tables.

    INSERT when the key is only in ``after``, REMOVE when only in ``before``,
    MODIFY when the rows differ (compared NULL-safely). Both inputs must be
    unique per key; the full outer join then pairs at most one row per side.
    """
    cols = [c for c in before.columns]
    b = before.select(*key, F.struct(*[F.col(c) for c in cols]).alias("old_image"))
    a = after.select(*key, F.struct(*[F.col(c) for c in cols]).alias("new_image"))
    j = b.join(a, list(key), "full_outer")
    event = (
        F.when(F.col("old_image").isNull(), F.lit("INSERT"))
        .when(F.col("new_image").isNull(), F.lit("REMOVE"))
        .otherwise(F.lit("MODIFY"))
    )
    return j.where(~F.col("old_image").eqNullSafe(F.col("new_image"))).select(
        event.alias("event_name"), *key, "old_image", "new_image"
    )


def apply_changes(before: DataFrame, changes: DataFrame, key: Sequence[str] = STORE_KEY) -> DataFrame:
    """Apply change records to a keyed table: the inverse of :func:`diff_by_key`."""
    untouched = before.join(changes.select(*key), list(key), "left_anti").select(*before.columns)
    upserts = changes.where(F.col("event_name") != "REMOVE").select("new_image.*")
    return untouched.unionByName(upserts.select(*before.columns))


def merge_history(target: DataFrame, snapshots: DataFrame, as_of: Mapping[int, str]) -> DataFrame:
    """The store after merging every snapshot in ``as_of`` in id order, in one plan.

    ``snapshots`` holds the rows of all snapshots in store columns plus
    ``snapshot_id`` (rejects with a NULL year). The result equals applying
    :func:`merge_snapshot` once per snapshot, without materialising the
    versions in between: for each key the newest snapshot holding it gives
    the row (or, if none, the target row); that row stays live unless a later
    snapshot lacks its account number, in which case the first such snapshot's
    date stamps it. A key's history needs only the snapshot ids holding its
    account, a set no larger than the number of snapshots, gathered with one
    shuffle of the store and the reduced snapshots by account number.
    """
    ids = sorted(as_of)
    rest = [c for c in STORE_COLUMNS if c not in STORE_KEY and c not in KEEP_ORDER and c != "deleted_at"]
    packed = F.struct(*[F.col(c) for c in KEEP_ORDER], *[F.col(c) for c in rest])
    full_key = F.col("created_at_year").isNotNull()
    groups = (
        snapshots.where(F.col("account_number").isNotNull() & F.col("snapshot_id").isin(ids))
        .groupBy("snapshot_id", *STORE_KEY)
        .agg(F.max(F.when(full_key, packed)).alias("_best"))
    )
    best = F.struct(
        *[
            F.lit(None).cast("string").alias(c) if c == "deleted_at"
            else F.col(c) if c in STORE_KEY
            else F.col(f"_best.{c}").alias(c)
            for c in STORE_COLUMNS
        ]
    )
    new_rows = groups.select(
        *STORE_KEY,
        F.lit("S").alias("_src"),
        F.col("snapshot_id").cast("int").alias("_n"),
        F.when(F.col("_best").isNotNull(), best).alias("_row"),
    )
    old_rows = target.select(*STORE_KEY, F.lit("T").alias("_src"), F.lit(None).cast("int").alias("_n"), row_struct().alias("_row"))
    by_account = (
        Window.partitionBy("account_number")
        .orderBy("created_at_year")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = old_rows.unionByName(new_rows).withColumn("_present", F.collect_set("_n").over(by_account))
    is_new = (F.col("_src") == "S") & F.col("_row").isNotNull()
    paired = flagged.where(full_key).groupBy(*STORE_KEY).agg(
        F.max(F.when(F.col("_src") == "T", F.col("_row"))).alias("old"),
        F.max(F.when(is_new, F.struct(F.col("_n").alias("n"), F.col("_row").alias("row")))).alias("latest"),
        F.max("_present").alias("present"),
    )
    base = F.coalesce(F.col("latest.row"), F.col("old"))
    after = F.coalesce(F.col("latest.n"), F.lit(0))
    snapshot_ids = F.array(*[F.lit(int(n)) for n in ids])
    missing_later = F.filter(snapshot_ids, lambda n: (n > after) & ~F.array_contains(F.col("present"), n))
    first_missing = F.array_min(missing_later)
    dates = F.create_map(*[x for n in ids for x in (F.lit(int(n)), F.lit(as_of[n]))])
    deleted = F.when(base.getField("deleted_at").isNull() & first_missing.isNotNull(), F.element_at(dates, first_missing)).otherwise(
        base.getField("deleted_at")
    )
    final = paired.where(base.isNotNull()).select(base.withField("deleted_at", deleted).alias("_row"))
    return final.select(*[F.col(f"_row.{c}").alias(c) for c in STORE_COLUMNS])
