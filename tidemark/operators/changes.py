"""Operators over change records of the keyed store.

A change record carries an event name (``INSERT``, ``MODIFY``, ``REMOVE``), a
stream identifier naming the table, the change time, the delivery time, the
key and the old and new row images.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import table_name_from_source
from tidemark.operators.sequence import ordinal_within

EVENT_NAMES = {"inserts": "INSERT", "removes": "REMOVE", "modifies": "MODIFY"}

# The digest sentence published per batch and table.
DIGEST_TEMPLATE = (
    "Received %d new record(s), deleted %d record(s), and modified %d record(s) from %s table."
)


def with_table_name(df: DataFrame, source: str = "event_source", name: str = "table_name") -> DataFrame:
    return df.withColumn(name, table_name_from_source(source))


def lag_seconds(arrived: str = "arrived_at", created: str = "approx_created_at") -> Column:
    """Delivery lag in (fractional) seconds, exact to the microsecond."""
    return (F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(created))) / F.lit(1_000_000.0)


def event_counts(event: str = "event_name") -> list[Column]:
    """Aggregates counting exact INSERT, REMOVE and MODIFY names; others ignored."""
    return [F.count_if(F.col(event) == F.lit(v)).alias(k) for k, v in EVENT_NAMES.items()]


def digest_message(table: str = "table_name") -> Column:
    return F.format_string(DIGEST_TEMPLATE, F.col("inserts"), F.col("removes"), F.col("modifies"), F.col(table))


def cut_into_batches(
    records: DataFrame,
    ts: str = "approx_created_at",
    tie: str = "event_id",
    window: str = "1 minute",
    max_rows: int = 100,
) -> DataFrame:
    """Assign each record to a batch: its event-time window and a chunk number.

    Rows of each window, ordered by ``ts`` then ``tie``, are cut into chunks of
    ``max_rows``: chunk 1 holds rows 1 to ``max_rows``, and so on. Adds
    ``window_start`` and ``chunk``. Every row counts, repeats included.
    """
    with_window = records.withColumn("window_start", F.window(F.col(ts), window).start)
    numbered = ordinal_within(with_window, ["window_start"], [ts, tie], "_pos")
    return numbered.withColumn("chunk", (F.floor((F.col("_pos") - 1) / max_rows) + 1).cast("int")).drop("_pos")


def cut_by_count_or_wait(
    records: DataFrame, by: str, ts: str, ties: Sequence[str], max_rows: int = 100, wait_seconds: int = 60
) -> DataFrame:
    """Assign each record to the batch that a poller would hand it over in.

    The records of each ``by``, ordered by ``ts`` then ``ties``, fill a batch until
    it holds ``max_rows`` or one comes ``wait_seconds`` or more after its first.
    Adds ``run`` and ``cut``, which together name and order the batches of a ``by``.

    A span without records that is as long as the wait ends any batch, so what
    lies between two such spans, a run, is cut by itself: a busy ``by`` is spread
    over as many tasks as it has runs. The records of a run stream through its
    task in order.
    """
    span = F.floor(F.unix_micros(ts) / F.lit(wait_seconds * 1_000_000)).cast("long")
    spans = records.select(by, span.alias("span")).distinct()
    in_order = Window.partitionBy(by).orderBy("span")
    first = F.when(F.col("span") - F.coalesce(F.lag("span").over(in_order), F.lit(-(2**62))) > 1, F.col("span"))
    runs = spans.withColumn("first", first).select(F.col(by).alias("_by"), F.col("span").alias("_span"), F.max("first").over(in_order).alias("run"))
    rows = records.join(runs, records[by].eqNullSafe(runs["_by"]) & (span == runs["_span"])).drop("_by", "_span")
    rows = rows.repartition(by, "run").sortWithinPartitions(by, "run", ts, *ties)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, number, size, start = None, 0, 0, 0
        for batch in batches:
            numbers = []
            columns = batch.column(by).to_pylist(), batch.column("run").to_pylist(), batch.column(ts).cast(pa.int64()).to_pylist()
            for key, run, at in zip(*columns):
                if (key, run) != group:
                    group, number, size = (key, run), 0, max_rows
                if size == max_rows or at - start >= wait_seconds * 1_000_000:
                    number, size, start = number + 1, 0, at
                size += 1
                numbers.append(number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "cut"])

    return rows.mapInArrow(cut, T.StructType([*rows.schema.fields, T.StructField("cut", T.LongType())]))


def batch_summary(batched: DataFrame, ts: str = "approx_created_at") -> DataFrame:
    """Per batch: record count and first and last change time."""
    return batched.groupBy("window_start", "chunk").agg(
        F.count(F.lit(1)).alias("n_records"), F.min(ts).alias("first_at"), F.max(ts).alias("last_at")
    )


def batch_counts(batched: DataFrame, by: Sequence[str] = ("window_start", "chunk")) -> DataFrame:
    """Per batch (and any further grouping): INSERT, REMOVE and MODIFY counts."""
    return batched.groupBy(*by).agg(*event_counts())


def digest(batched: DataFrame, by: Sequence[str] = ("window_start", "chunk", "table_name")) -> DataFrame:
    """Per batch and table: event counts and the digest sentence."""
    counts = batch_counts(batched, by)
    return counts.withColumn("message", digest_message())


def latest_per_key(records: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The last record per key by ``order`` (a map-side combinable ``max``)."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    best = records.groupBy(*[F.col(k) for k in key]).agg(F.max(packed).alias("_last"))
    return best.select("_last.*")
