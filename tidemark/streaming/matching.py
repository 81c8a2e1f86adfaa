"""Notice snapshots that changed nothing and changes that no snapshot explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import table_name_from_source
from tidemark.operators.intervals import unmatched_within
from tidemark.schemas import CHANGE_RECORDS, SNAPSHOT_MANIFESTS
from tidemark.session import use_utc, work_dir
from tidemark.streaming.common import land, table_stream


def run_matching(spark: SparkSession, root: str, state: str, within_seconds: int = 7200) -> DataFrame:
    """Stream manifests and account changes, and list those without a counterpart.

    A snapshot is expected to change the store within ``within_seconds`` of its
    manifest, and an account change to have such a manifest before it. Both
    streams land under ``state`` exactly once, so a restart reads only new
    files. The findings follow from all that has landed: a change that comes
    late still speaks for its snapshot, whatever the order of arrival.
    """
    use_utc(spark)
    manifests = table_stream(spark, root, "snapshot_manifests", SNAPSHOT_MANIFESTS).select("snapshot_id", "written_at")
    changes = table_stream(spark, root, "change_records", CHANGE_RECORDS)
    changes = changes.where(table_name_from_source("event_source") == "customer_account").select("event_id", "approx_created_at")
    for name, stream in (("manifests", manifests), ("changes", changes)):
        land(stream, f"{state}/{name}", f"{state}/checkpoints/{name}")
    silent, unannounced = unmatched_within(
        spark.read.schema(manifests.schema).parquet(f"{state}/manifests"),
        spark.read.schema(changes.schema).parquet(f"{state}/changes"),
        "written_at",
        "approx_created_at",
        within_seconds,
    )
    none = F.lit(None)
    return silent.select(
        F.lit("silent_snapshot").alias("kind"), "snapshot_id", none.cast("string").alias("event_id"), F.col("written_at").alias("happened_at")
    ).union(unannounced.select(F.lit("unannounced_change"), none.cast("int"), "event_id", "approx_created_at"))


def match_changes_to_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that no change followed within two hours, and account changes outside those hours."""
    return run_matching(spark, root, work_dir(spark, "match_changes_to_snapshots"))
