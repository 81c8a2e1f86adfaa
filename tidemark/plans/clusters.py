"""Jobs over processing-cluster status events.

Events are delivered at least once (exact copies share an event id) and not
in time order. Every job first keeps the cluster state-change events of the
cluster service and drops repeated deliveries; per-cluster facts are then
``min``/``max`` aggregations over structs, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import ascii_lower
from tidemark.operators.events import matches_pattern
from tidemark.session import use_utc
from tidemark.sources import tables

# The cluster service's state-change events.
STATE_CHANGES = {"source": ["aws.emr"], "detail_type": ["EMR Cluster State Change"]}
TERMINAL_STATES = ["TERMINATED", "TERMINATED_WITH_ERRORS"]
DOWN_STATES = ["TERMINATING", *TERMINAL_STATES]


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cluster state-change events, one row per event id, flattened."""
    events = tables.cluster_status_events(spark, root).where(matches_pattern(STATE_CHANGES))
    return events.dropDuplicates(["event_id"]).select(
        "event_id",
        "event_time",
        F.col("detail.cluster_id").alias("cluster_id"),
        F.col("detail.name").alias("cluster_name"),
        F.col("detail.state").alias("state"),
        F.col("detail.message").alias("message"),
    )


def _first_terminal() -> F.Column:
    terminal = F.col("state").isin(TERMINAL_STATES)
    return F.min(F.when(terminal, F.struct("event_time", "state"))).alias("_end")


def cluster_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: start, end, final state, seconds up and WAITING events."""
    events = state_changes(spark, root).where(F.col("cluster_id").isNotNull())
    per = events.groupBy("cluster_id").agg(
        F.min(F.when(F.col("state") == "STARTING", F.col("event_time"))).alias("started_at"),
        _first_terminal(),
        F.count_if(F.col("state") == "WAITING").alias("n_waiting"),
    )
    ended = F.col("_end.event_time")
    seconds = (F.unix_micros(ended) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000.0)
    return per.select(
        "cluster_id",
        "started_at",
        ended.alias("ended_at"),
        F.col("_end.state").alias("final_state"),
        seconds.alias("seconds_up"),
        "n_waiting",
    )


def clusters_left_waiting(spark: SparkSession, root: str) -> DataFrame:
    """Clusters whose latest state is WAITING: idle clusters that still cost money."""
    events = state_changes(spark, root).where(F.col("cluster_id").isNotNull() & F.col("state").isNotNull())
    latest = events.groupBy("cluster_id").agg(F.max(F.struct("event_time", "event_id", "state", "cluster_name")).alias("l"))
    return latest.where(F.col("l.state") == "WAITING").select(
        "cluster_id", F.col("l.cluster_name").alias("cluster_name"), F.col("l.event_time").alias("waiting_since")
    )


def cluster_failures_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: clusters that ended normally, with errors, and the failure rate."""
    use_utc(spark)
    events = state_changes(spark, root).where(F.col("cluster_id").isNotNull())
    ends = events.groupBy("cluster_id").agg(_first_terminal()).where(F.col("_end").isNotNull())
    daily = ends.groupBy(F.to_date("_end.event_time").alias("day")).agg(
        F.count_if(F.col("_end.state") == "TERMINATED").alias("terminated"),
        F.count_if(F.col("_end.state") == "TERMINATED_WITH_ERRORS").alias("failed"),
    )
    return daily.withColumn("failure_rate", F.col("failed") / (F.col("terminated") + F.col("failed")))


def cluster_idle_time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: clusters up, seconds they were up, and seconds and share idled in WAITING.

    A cluster stays in an event's state until its next event, and in its last
    state until the latest event of all clusters. Stretches are split at
    midnight. Letter case of states is ignored; events without a time are too.
    """
    use_utc(spark)
    placed = F.col("cluster_id").isNotNull() & F.col("state").isNotNull() & F.col("event_time").isNotNull()
    events = state_changes(spark, root).where(placed)
    latest = events.select(F.max("event_time")).scalar()
    following = F.lead("event_time").over(Window.partitionBy("cluster_id").orderBy("event_time", "event_id"))
    state = ascii_lower(F.col("state"))
    stretches = events.select(
        "cluster_id",
        (state == "waiting").alias("idle"),
        state.isin([s.lower() for s in DOWN_STATES]).alias("down"),
        F.col("event_time").alias("since"),
        F.coalesce(following, latest).alias("until"),
    ).where("NOT down AND since < until")
    last_day = F.to_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    days = stretches.withColumn("day", F.explode(F.sequence(F.to_date("since"), last_day)))
    begin, end = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    micros = F.unix_micros(F.least("until", end)) - F.unix_micros(F.greatest("since", begin))
    daily = days.withColumn("micros", micros).groupBy("day").agg(
        F.count_distinct("cluster_id").alias("n_clusters"),
        (F.sum("micros") / F.lit(1_000_000.0)).alias("up_seconds"),
        (F.coalesce(F.sum(F.when(F.col("idle"), F.col("micros"))), F.lit(0)) / F.lit(1_000_000.0)).alias("idle_seconds"),
    )
    return daily.withColumn("idle_share", F.col("idle_seconds") / F.col("up_seconds"))
