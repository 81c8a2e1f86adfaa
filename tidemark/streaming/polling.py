"""Hand change records on in batches closed by count or waiting time.

Each micro-batch of the stream cuts its records, together with those still
waiting, into batches of their source. A batch is published to the outbox as
soon as it is full or the newest arrival of any source shows that its time is
up. The records of batches that are still open wait for the next micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.schemas import CHANGE_RECORDS
from tidemark.session import use_utc, work_dir
from tidemark.streaming.common import for_each_batch, read_if_exists, table_stream, write_batch

RECORD = "event_source string, arrived_at timestamp, event_id string, event_name string"
COUNTED = "event_source string, published bigint"
DIGEST = ["event_source", "batch_no", "first_arrived_at", "last_arrived_at", "n_records", "message"]


def _state_before(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """State that the micro-batch before ``batch_id`` left, empty for the first one."""
    found = read_if_exists(spark, folder, f"{schema}, batch_id bigint")
    if found is None:
        return spark.createDataFrame([], schema)
    return found.where(F.col("batch_id") == batch_id - 1).drop("batch_id")


def _numbered(cut: DataFrame, published: DataFrame) -> DataFrame:
    """One row per batch with its digest; numbers go on from what the source has published."""
    batches = C.with_table_name(cut).groupBy("event_source", "run", "cut").agg(
        F.first("table_name").alias("table_name"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count("*").alias("n_records"),
        *C.event_counts(),
    )
    place = F.row_number().over(Window.partitionBy("event_source").orderBy("run", "cut"))
    numbered = batches.withColumn("place", place).join(published, "event_source", "left")
    return numbered.select(
        "*", (F.col("place") + F.coalesce("published", F.lit(0))).alias("batch_no"), C.digest_message().alias("message")
    )


def run_polled_digests(
    spark: SparkSession,
    root: str,
    state: str,
    start: dt.datetime | None = None,
    max_rows: int = 100,
    wait_seconds: int = 60,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream change records into batches per source and publish a sentence for each.

    Records that arrived before ``start`` are ignored. A source's records are
    taken in order of arrival, then event id and name; files are expected in
    order of arrival too. A restart goes on from the checkpoint: every record
    counts in one batch, and no batch is published twice. Returns the outbox
    and, after it, the batches that are still open.
    """
    use_utc(spark)
    cut = lambda rows: C.cut_by_count_or_wait(rows, "event_source", "arrived_at", ["event_id", "event_name"], max_rows, wait_seconds)
    number = ["event_source", "run", "cut"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        waiting = _state_before(spark, f"{state}/waiting", RECORD, batch_id)
        published = _state_before(spark, f"{state}/published", COUNTED, batch_id)
        arrived = batch.where(F.col("arrived_at") >= F.lit(start)) if start else batch
        rows = arrived.select(*waiting.columns).union(waiting)
        write_batch(cut(rows), f"{state}/cut", batch_id)
        rows = spark.read.parquet(f"{state}/cut/batch_id={batch_id}")
        newest = rows.agg(F.max("arrived_at")).first()[0]
        digests = _numbered(rows, published)
        last = F.col("place") == F.max("place").over(Window.partitionBy("event_source"))
        time_left = F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros("first_arrived_at") < wait_seconds * 1_000_000
        digests = digests.withColumn("open", last & (F.col("n_records") < max_rows) & time_left)
        write_batch(rows.join(digests.where("open").select(*number), number, "left_semi").drop("run", "cut"), f"{state}/waiting", batch_id)
        closed = digests.where("NOT open")
        write_batch(closed.select(*DIGEST), f"{state}/outbox", batch_id)
        counts = closed.select("event_source", F.col("batch_no").alias("published")).union(published)
        write_batch(counts.groupBy("event_source").agg(F.max("published").alias("published")), f"{state}/published", batch_id)
        write_batch(spark.createDataFrame([(batch_id,)], "done long"), f"{state}/done", batch_id)

    stream = table_stream(spark, root, "change_records", CHANGE_RECORDS, max_files_per_trigger)
    for_each_batch(stream, f"{state}/checkpoints/polling", on_batch)
    done = read_if_exists(spark, f"{state}/done")
    after = 0 if done is None else done.agg(F.max("done")).first()[0] + 1
    waiting = _state_before(spark, f"{state}/waiting", RECORD, after)
    still_open = _numbered(cut(waiting), _state_before(spark, f"{state}/published", COUNTED, after)).select(*DIGEST)
    outbox = read_if_exists(spark, f"{state}/outbox")
    return still_open if outbox is None else outbox.select(*DIGEST).union(still_open)


def polled_change_digests(spark: SparkSession, root: str) -> DataFrame:
    """A counting sentence for each batch of 100 change records or 60 seconds, per source."""
    return run_polled_digests(spark, root, work_dir(spark, "polled_change_digests"))
