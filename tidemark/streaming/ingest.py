"""Snapshot ingestion driven by a stream of manifests.

A manifest is written after both files of a snapshot have landed; it names
the snapshot and its sync date. Each micro-batch takes the manifests that
arrived, in snapshot order, and applies every snapshot whose id is greater
than the last applied one, so re-sent and older manifests are ignored. A
snapshot without account rows is refused (recorded, not applied), because
syncing it would soft-delete every account. On request, so is one of which
cleaning leaves no row, such as one with an empty customers file.

State lives in one folder: store versions per applied snapshot (the newest
one is current), change records and a digest per applied snapshot, the
applied log, the refusals and the stream checkpoint. A restart resumes from
the checkpoint and the applied log and neither re-applies nor loses a
snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.plans.cleaning import cleaned_rows
from tidemark.plans.sync import apply_snapshot, current_store
from tidemark.schemas import SNAPSHOT_MANIFESTS
from tidemark.session import use_utc, work_dir
from tidemark.sources import tables
from tidemark.streaming.common import for_each_batch, table_stream


def _digest(spark: SparkSession, state: str, snapshot_id: int) -> None:
    changes = spark.read.parquet(f"{state}/changes/snapshot_id={snapshot_id}")
    counts = changes.agg(*C.event_counts()).withColumn("table_name", F.lit("customer_account"))
    digest = counts.withColumn("message", C.digest_message()).withColumn("snapshot_id", F.lit(snapshot_id))
    digest.write.mode("overwrite").parquet(f"{state}/digests/snapshot_id={snapshot_id}")


def _has_rows(spark: SparkSession, root: str, snapshot_id: int, cleaned: bool) -> bool:
    """Whether the snapshot delivered any account row or, with ``cleaned``, any that joining and cleaning leave."""
    rows = cleaned_rows(spark, root) if cleaned else tables.account_snapshots(spark, root)
    return rows.where(F.col("snapshot_id") == snapshot_id).limit(1).count() > 0


def run_snapshot_ingest(spark: SparkSession, root: str, state: str, refuse_uncleanable: bool = False) -> DataFrame:
    """Apply newly arrived snapshots from the manifest stream; return the current store.

    ``refuse_uncleanable`` also refuses snapshots whose accounts have no customers.
    """
    use_utc(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("snapshot_id").agg(F.min_by("as_of", "written_at").alias("as_of"))
        arrived = [(r["snapshot_id"], r["as_of"].isoformat()) for r in firsts.orderBy("snapshot_id").collect()]
        current, last = current_store(spark, root, state)
        for snapshot_id, as_of in arrived:
            if last is not None and snapshot_id <= last:
                continue
            if not _has_rows(spark, root, snapshot_id, refuse_uncleanable):
                spark.createDataFrame([(snapshot_id, as_of, batch_id)], "snapshot_id int, as_of string, batch_id long").write.mode(
                    "overwrite"
                ).parquet(f"{state}/refused/snapshot_id={snapshot_id}")
                continue
            digest = lambda applied: _digest(spark, state, applied)
            current = apply_snapshot(spark, root, state, current, snapshot_id, as_of, before_logging=digest)
            last = snapshot_id

    stream = table_stream(spark, root, "snapshot_manifests", SNAPSHOT_MANIFESTS)
    for_each_batch(stream, f"{state}/checkpoints/manifests", on_batch)
    store, _ = current_store(spark, root, state)
    return store


def snapshot_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The store after ingesting every arrived snapshot manifest exactly once."""
    return run_snapshot_ingest(spark, root, work_dir(spark, "snapshot_ingest_stream"))
