"""Alerts from the cluster status event stream.

The event rule forwards cluster state changes to WAITING or
TERMINATED_WITH_ERRORS: exact, case-sensitive matches, AND across fields and
OR within a field's list. Repeated deliveries of an event are dropped by the
stream's de-duplication state, kept in the checkpoint, so each event id is
alerted once across restarts. Matching events go to an alert outbox (a
Parquet file sink, exactly-once through its commit log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.events import matches_pattern
from tidemark.schemas import CLUSTER_STATUS_EVENTS
from tidemark.session import use_utc, work_dir
from tidemark.streaming.common import land, table_stream

# The alert rule: cluster state changes reporting a waiting or failed cluster.
ALERT_PATTERN = {
    "source": ["aws.emr"],
    "detail_type": ["EMR Cluster State Change"],
    "detail.state": ["WAITING", "TERMINATED_WITH_ERRORS"],
}

ALERT_SCHEMA = "event_id string, event_time timestamp, cluster_id string, cluster_name string, state string, message string"


def alerts(events: DataFrame, dedup_within: str | None = None) -> DataFrame:
    """Matching events as alert rows (works on batch and streaming input).

    On a stream, de-duplication keeps every alerted event id in the state
    store. ``dedup_within`` (such as ``"2 days"``) bounds that state with an
    event-time watermark: repeats arriving later than that after the event
    are no longer recognised.
    """
    matched = events.where(matches_pattern(ALERT_PATTERN))
    if dedup_within is not None:
        matched = matched.withWatermark("event_time", dedup_within).dropDuplicatesWithinWatermark(["event_id"])
    else:
        matched = matched.dropDuplicates(["event_id"])
    return matched.select(
        "event_id",
        "event_time",
        F.col("detail.cluster_id").alias("cluster_id"),
        F.col("detail.name").alias("cluster_name"),
        F.col("detail.state").alias("state"),
        F.col("detail.message").alias("message"),
    )


def run_cluster_state_alerts(spark: SparkSession, root: str, state: str, dedup_within: str | None = None) -> DataFrame:
    """Stream status events of ``root`` into the alert outbox under ``state``."""
    use_utc(spark)
    stream = table_stream(spark, root, "cluster_status_events", CLUSTER_STATUS_EVENTS)
    land(alerts(stream, dedup_within), f"{state}/outbox", f"{state}/checkpoints/alerts")
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{state}/outbox")


def cluster_state_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per event reporting a waiting or failed cluster."""
    return run_cluster_state_alerts(spark, root, work_dir(spark, "cluster_state_alerts"))
