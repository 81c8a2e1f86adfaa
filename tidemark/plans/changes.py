"""Batch jobs over the store's change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.schemas import STORE_COLUMNS
from tidemark.session import use_utc
from tidemark.sources import tables

LATE_AFTER_SECONDS = 600


def late_change_records(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived more than ten minutes after the change."""
    records = C.with_table_name(tables.change_records(spark, root))
    lag = C.lag_seconds()
    return records.where(lag > LATE_AFTER_SECONDS).select(
        "event_id", "table_name", "event_name", "approx_created_at", "arrived_at", lag.alias("lag_seconds")
    )


def change_table_materialize(spark: SparkSession, root: str, table: str = "customer_account") -> DataFrame:
    """Current rows of a table rebuilt from its change records.

    Per key the last record (by change time, delivery time, event id) wins; a
    REMOVE drops the key, otherwise its new image is the row. The choice is a
    map-side combinable ``max`` per key.
    """
    records = C.with_table_name(tables.change_records(spark, root))
    relevant = records.where((F.col("table_name") == table) & F.col("event_name").isin("INSERT", "MODIFY", "REMOVE"))
    keyed = relevant.select(
        F.col("keys.account_number").alias("_k1"), F.col("keys.created_at_year").alias("_k2"),
        "approx_created_at", "arrived_at", "event_id", "event_name", "new_image",
    )
    last = C.latest_per_key(
        keyed, ["_k1", "_k2"], ["approx_created_at", "arrived_at", "event_id"], ["event_name", "new_image"]
    )
    return last.where(F.col("event_name") != "REMOVE").select(*[F.col(f"new_image.{c}").alias(c) for c in STORE_COLUMNS])


def approx_change_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile delivery lag per table (approximate).

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most ``1 / accuracy`` of the group size, and each answer is an observed
    lag.
    """
    use_utc(spark)
    records = C.with_table_name(tables.change_records(spark, root))
    q = F.percentile_approx(C.lag_seconds(), [0.5, 0.95, 0.99], accuracy)
    per = records.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_records"), q.alias("_q"))
    return per.select(
        "table_name", "n_records",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def late_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Records per table and UTC day that missed the digest of their minute.

    A digest is published when its minute ends. ``allowance_99`` is the waiting
    time after which 99% of the records would have been in time.
    """
    use_utc(spark)
    end = F.date_trunc("minute", "approx_created_at") + F.expr("INTERVAL 1 MINUTE")
    late_by = F.greatest(F.unix_micros("arrived_at") - F.unix_micros(end), F.lit(0)) / F.lit(1_000_000.0)
    records = C.with_table_name(tables.change_records(spark, root)).withColumn("late_by", late_by)
    late = F.col("late_by") > 0
    return records.groupBy("table_name", F.to_date("approx_created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(late).alias("late_records"),
        F.count_distinct(F.when(late, F.date_trunc("minute", "approx_created_at"))).alias("late_minutes"),
        F.max("late_by").alias("max_lateness"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY late_by)").alias("allowance_99"),
    )


def chain_gaps(records: DataFrame) -> DataFrame:
    """Records whose old image isn't what the record before them left: between the two, others were lost.

    Deliveries of one event count once, as the earliest. The records of one row
    of one stream form a chain by change time, then event id.
    """
    first = records.groupBy("event_id").agg(
        F.min_by(F.struct("event_source", "keys", "approx_created_at", "old_image", "new_image"), "arrived_at").alias("r")
    )
    chain = Window.partitionBy("r.event_source", "r.keys.account_number", "r.keys.created_at_year").orderBy("r.approx_created_at", "event_id")
    before = F.lag(F.struct("event_id", "r.approx_created_at", "r.new_image")).over(chain)
    joined = first.withColumn("before", before).where(F.col("before").isNotNull() & ~F.col("r.old_image").eqNullSafe(F.col("before.new_image")))
    return joined.select(
        "r.event_source",
        "r.keys.account_number",
        "r.keys.created_at_year",
        F.col("before.event_id").alias("previous_event_id"),
        "event_id",
        F.col("before.approx_created_at").alias("gap_start"),
        F.col("r.approx_created_at").alias("gap_end"),
    )


def change_chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Places in the change stream where records of a row are missing."""
    return chain_gaps(tables.change_records(spark, root))
