"""Audits of the synchronised store: digests per sync, version integrity and
reconciliation with the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.plans.changes import change_table_materialize
from tidemark.plans.sync import replay
from tidemark.schemas import STORE_COLUMNS, STORE_KEY
from tidemark.session import work_dir
from tidemark.sources import tables

STORE_TABLE = "customer_account"


def sync_digests(spark: SparkSession, state_dir: str) -> DataFrame:
    """One digest per applied snapshot from the change records its sync wrote."""
    changes = spark.read.parquet(f"{state_dir}/changes")
    counts = changes.groupBy("snapshot_id").agg(*C.event_counts()).withColumn("table_name", F.lit(STORE_TABLE))
    return counts.select(
        F.col("snapshot_id").cast("int").alias("snapshot_id"), "inserts", "removes", "modifies", C.digest_message().alias("message")
    )


def snapshot_sync_digest(spark: SparkSession, root: str) -> DataFrame:
    """Replay every snapshot and report one digest sentence per applied sync."""
    state = work_dir(spark, "snapshot_sync_digest")
    replay(spark, root, state)
    return sync_digests(spark, state)


def version_integrity(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Check every store version against the one before it.

    Per version: rows, live rows, keys held by more than one row, rows with a
    NULL key part, keys of the previous version missing now (a sync never
    removes rows) and rows whose deletion date changed from one date to
    another (a first stamp is kept). Version 0 is the store before the first
    sync. Each comparison is one join of consecutive versions on the key.
    """
    initial = tables.account_store(spark, root).select(*STORE_COLUMNS).withColumn("snapshot_id", F.lit(0))
    versions = spark.read.parquet(f"{state_dir}/store").select(*STORE_COLUMNS, "snapshot_id")
    allv = initial.unionByName(versions)
    per_key = allv.groupBy("snapshot_id", *STORE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_key.groupBy("snapshot_id").agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    basic = allv.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("deleted_at").isNull()).alias("live_rows"),
        F.count_if(F.col("account_number").isNull() | F.col("created_at_year").isNull()).alias("null_key_rows"),
    )
    prev = allv.select((F.col("snapshot_id") + 1).alias("snapshot_id"), *STORE_KEY, F.col("deleted_at").alias("_was"))
    cur = allv.select("snapshot_id", *STORE_KEY, F.col("deleted_at").alias("_now"), F.lit(True).alias("_here"))
    pairs = prev.join(cur, ["snapshot_id", *STORE_KEY], "left")
    moves = pairs.groupBy("snapshot_id").agg(
        F.count_if(F.col("_here").isNull()).alias("lost_keys"),
        F.count_if(F.col("_was").isNotNull() & F.col("_now").isNotNull() & (F.col("_was") != F.col("_now"))).alias(
            "restamped_rows"
        ),
    )
    out = basic.join(dup, "snapshot_id", "left").join(moves, "snapshot_id", "left").na.fill(0, ["lost_keys", "restamped_rows"])
    return out.select(
        F.col("snapshot_id").cast("int").alias("snapshot_id"),
        "n_rows",
        "live_rows",
        "duplicate_keys",
        "null_key_rows",
        F.col("lost_keys").cast("long").alias("lost_keys"),
        F.col("restamped_rows").cast("long").alias("restamped_rows"),
    )


def store_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Replay every snapshot and check each resulting store version."""
    state = work_dir(spark, "store_integrity_report")
    replay(spark, root, state)
    return version_integrity(spark, root, state)


def reconcile_store_with_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the store rebuilt from change records differs from the store.

    ``status`` is ``only_in_changes``, ``only_in_store`` or ``different``;
    both rows are given as structs (NULL on the missing side). One full outer
    join on the key.
    """
    rebuilt = change_table_materialize(spark, root, STORE_TABLE)
    store = tables.account_store(spark, root)
    row = F.struct(*[F.col(c) for c in STORE_COLUMNS])
    a = rebuilt.select(*STORE_KEY, row.alias("from_changes"))
    b = store.select(*STORE_KEY, row.alias("in_store"))
    j = a.join(b, STORE_KEY, "full_outer").where(~F.col("from_changes").eqNullSafe(F.col("in_store")))
    status = (
        F.when(F.col("in_store").isNull(), F.lit("only_in_changes"))
        .when(F.col("from_changes").isNull(), F.lit("only_in_store"))
        .otherwise(F.lit("different"))
    )
    return j.select(*STORE_KEY, status.alias("status"), "from_changes", "in_store")
