"""Streaming jobs over the store's change records.

- ``change_batches`` / ``change_counts_per_batch``: records land from the stream
  exactly once; batches are cut from the landed records (one-minute event-time
  windows, chunks of at most 100 ordered by change time and event id).
- ``change_digest``: per micro-batch, digests of minutes that are old enough are
  appended to an outbox. Records that arrive for such a minute later on are
  published as further chunks of it. Minutes still open are computed when the
  result is read.
- ``daily_change_digest``: a stateful streaming aggregation per UTC day and
  table, complete output per micro-batch.
- ``dedup_redelivered_changes``: each event id passes once, the earliest
  delivery kept.
- ``watermarked_change_counts``: hourly counts, updated until the watermark
  closes the hour; records behind it are dropped by Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.schemas import CHANGE_RECORDS
from tidemark.session import use_utc, work_dir
from tidemark.streaming.common import (
    append_unseen,
    earlier_batches,
    for_each_batch,
    land,
    read_if_exists,
    table_stream,
    write_batch,
)

TABLE = "change_records"


def landed_change_records(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Land the change-record stream of ``root`` under ``state`` and read it back."""
    use_utc(spark)
    land(table_stream(spark, root, TABLE, CHANGE_RECORDS), f"{state}/landing", f"{state}/checkpoints/landing")
    return spark.read.schema(CHANGE_RECORDS).parquet(f"{state}/landing")


def change_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of at most 100 records per one-minute window, over the whole stream."""
    records = landed_change_records(spark, root, work_dir(spark, "change_batches"))
    return C.batch_summary(C.cut_into_batches(records.select("approx_created_at", "event_id")))


def change_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """INSERT, REMOVE and MODIFY counts per change batch, over the whole stream."""
    records = landed_change_records(spark, root, work_dir(spark, "change_counts_per_batch"))
    return C.batch_counts(C.cut_into_batches(records.select("approx_created_at", "event_id", "event_name")))


DIGEST_COLUMNS = ["window_start", "chunk", "table_name", "inserts", "removes", "modifies", "message"]


DIGEST_INPUT = ["approx_created_at", "event_id", "event_name", "event_source"]


def _digest(records: DataFrame) -> DataFrame:
    rows = C.with_table_name(records.select(*DIGEST_INPUT)).drop("event_source")
    return C.digest(C.cut_into_batches(rows)).select(*DIGEST_COLUMNS)


def _landed(spark: SparkSession, state: str) -> DataFrame:
    schema = spark.createDataFrame([], CHANGE_RECORDS).select(*DIGEST_INPUT).schema.add("batch_id", "long")
    return spark.read.schema(schema).parquet(f"{state}/landing")


def _publish(spark: SparkSession, state: str, batch_id: int, before: dt.datetime | None, mark: dt.datetime) -> None:
    """Append digests of all landed records older than ``mark`` that are not published yet.

    Up to the last batch everything older than ``before`` was published; what
    is new is this batch's records and those between the two marks. Chunks of
    a minute that was published before go on where it ended.
    """
    created = F.col("approx_created_at")
    due = _landed(spark, state).where((F.col("batch_id") <= batch_id) & (created < F.lit(mark)))
    if before is not None:
        due = due.where((F.col("batch_id") == batch_id) | (created >= F.lit(before)))
    digest = _digest(due)
    published = earlier_batches(spark, f"{state}/outbox", batch_id)
    if published is not None:
        ends = published.groupBy("window_start").agg(F.max("chunk").alias("_end"))
        chunk = F.col("chunk") + F.coalesce("_end", F.lit(0))
        digest = digest.join(ends, "window_start", "left").withColumn("chunk", chunk).select(*DIGEST_COLUMNS)
    write_batch(digest, f"{state}/outbox", batch_id)


def _mark(newest: dt.datetime | None, lateness_seconds: int) -> dt.datetime | None:
    """Start of the first minute that is still open."""
    return None if newest is None else (newest - dt.timedelta(seconds=lateness_seconds)).replace(second=0, microsecond=0)


def _newest(spark: SparkSession, state: str, before_batch: int | None = None) -> dt.datetime | None:
    """Newest change time seen in all batches, or in those before ``before_batch``."""
    marks = read_if_exists(spark, f"{state}/marks")
    if marks is None:
        return None
    if before_batch is not None:
        marks = marks.where(F.col("batch_id") < before_batch)
    return marks.agg(F.max("newest")).first()[0]


def run_change_digest(spark: SparkSession, root: str, state: str, lateness_seconds: int = 3600) -> DataFrame:
    """Stream change records, publish digests of closed batches to the outbox.

    Each micro-batch lands its records; minutes older than the newest change
    time minus ``lateness_seconds`` are published, and so are later records
    for them, as further chunks. A restart resumes from the checkpoint and
    neither repeats nor skips a record. Returns the outbox together with the
    digests of the minutes that are still open, so every landed record counts
    once.
    """
    use_utc(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/landing", batch_id)
        newest, earlier = batch.agg(F.max("approx_created_at")).first()[0], _newest(spark, state, batch_id)
        write_batch(spark.createDataFrame([(newest,)], "newest timestamp"), f"{state}/marks", batch_id)
        known = [t for t in (newest, earlier) if t is not None]
        if known:
            _publish(spark, state, batch_id, _mark(earlier, lateness_seconds), _mark(max(known), lateness_seconds))

    for_each_batch(table_stream(spark, root, TABLE, CHANGE_RECORDS), f"{state}/checkpoints/digest", on_batch)
    mark = _mark(_newest(spark, state), lateness_seconds)
    if mark is None:
        return _digest(spark.createDataFrame([], CHANGE_RECORDS))
    still_open = _digest(_landed(spark, state).where(F.col("approx_created_at") >= F.lit(mark)))
    return spark.read.parquet(f"{state}/outbox").select(*DIGEST_COLUMNS).union(still_open)


def change_digest(spark: SparkSession, root: str) -> DataFrame:
    """Digest sentence per change batch and table, published to an outbox."""
    return run_change_digest(spark, root, work_dir(spark, "change_digest"))


def run_daily_change_digest(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Stateful streaming counts per UTC day and table, with the digest sentence."""
    use_utc(spark)
    stream = C.with_table_name(table_stream(spark, root, TABLE, CHANGE_RECORDS))
    counts = stream.groupBy(F.to_date("approx_created_at").alias("day"), "table_name").agg(*C.event_counts())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/daily", batch_id)

    for_each_batch(counts, f"{state}/checkpoints/daily", on_batch, mode="complete")
    daily = spark.read.parquet(f"{state}/daily")
    last = daily.agg(F.max("batch_id")).first()[0]
    result = daily.where(F.col("batch_id") == last).drop("batch_id")
    return result.withColumn("message", C.digest_message()).select(
        "day", "table_name", "inserts", "removes", "modifies", "message"
    )


def daily_change_digest(spark: SparkSession, root: str) -> DataFrame:
    """Insert, remove and modify counts per UTC day and table, with the digest sentence."""
    return run_daily_change_digest(spark, root, work_dir(spark, "daily_change_digest"))


def run_dedup(spark: SparkSession, root: str, state: str, redelivery_within_seconds: int | None = None) -> DataFrame:
    """Pass each change record once, keeping its earliest delivery.

    By default every micro-batch is checked against all event ids passed on
    before. ``redelivery_within_seconds`` bounds that check to deliveries
    that arrived within that span before the batch, for streams whose
    redeliveries are known to come within it.
    """
    use_utc(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_unseen(
            batch, f"{state}/unique", batch_id, ["event_id"], earliest_by="arrived_at",
            within_seconds=redelivery_within_seconds,
        )

    for_each_batch(table_stream(spark, root, TABLE, CHANGE_RECORDS), f"{state}/checkpoints/dedup", on_batch)
    return spark.read.parquet(f"{state}/unique").select(*CHANGE_RECORDS.fieldNames())


def dedup_redelivered_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change records with redeliveries of the same event id dropped."""
    return run_dedup(spark, root, work_dir(spark, "dedup_redelivered_changes"))


def run_watermarked_counts(spark: SparkSession, root: str, state: str, delay_minutes: int = 10) -> DataFrame:
    """Records per event-time hour; those behind the watermark are dropped.

    An hour is open as long as the watermark, the newest change time less the
    delay, hasn't passed its end; its count can still grow.
    """
    use_utc(spark)
    stream = table_stream(spark, root, TABLE, CHANGE_RECORDS)
    hourly = (
        stream.withWatermark("approx_created_at", f"{delay_minutes} minutes")
        .groupBy(F.window("approx_created_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_records"), F.max(F.col("approx_created_at").cast("timestamp")).alias("newest"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_records", "newest")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/hourly", batch_id)

    for_each_batch(hourly, f"{state}/checkpoints/hourly", on_batch, mode="update")
    schema = "window_start timestamp, window_end timestamp, n_records bigint, newest timestamp, batch_id bigint"
    counts = spark.read.schema(schema).parquet(f"{state}/hourly")
    latest = counts.groupBy("window_start", "window_end").agg(F.max_by("n_records", "batch_id").alias("n_records"))
    newest = F.lit(counts.agg(F.max("newest")).first()[0]).cast("timestamp")
    is_open = F.col("window_end") > newest - F.make_dt_interval(mins=F.lit(delay_minutes))
    return latest.select("window_start", "window_end", "n_records", is_open.alias("is_open"))


def watermarked_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly change counts from a watermarked stream (late records dropped), open hours marked."""
    return run_watermarked_counts(spark, root, work_dir(spark, "watermarked_change_counts"))
