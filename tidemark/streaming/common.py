"""Shared Structured Streaming plumbing: table streams, landing and outboxes.

Every stream keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch. Side outputs written from
``foreachBatch`` go to one folder per batch id and are written in overwrite
mode: a batch replayed after a failure replaces its own output instead of
adding to it, which makes those sinks exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_stream(
    spark: SparkSession, root: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of folder ``root`` as a stream.

    The table is ``<name>.parquet`` and later arrivals are
    ``<name>-<part>.parquet``, each of them a file or a folder of files; each
    new file is picked up once.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def run_available(writer) -> None:
    """Start a stream writer with an available-now trigger and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append every record of ``stream`` to a Parquet folder, exactly once.

    The file sink commits each batch in its metadata log; readers of ``path``
    see committed files only.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", path)
    run_available(writer.outputMode("append"))


def for_each_batch(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    run_available(writer)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, folder: str, batch_id: int, column: str = "batch_id") -> None:
    """Write one micro-batch's output to its own folder, replacing a replay's."""
    df.write.mode("overwrite").parquet(f"{folder}/{column}={batch_id}")


def earlier_batches(spark: SparkSession, folder: str, batch_id: int, column: str = "batch_id") -> DataFrame | None:
    """Output of batches before ``batch_id`` (partition-pruned), or None."""
    out = read_if_exists(spark, folder)
    if out is None:
        return None
    return out.where(F.col(column) < batch_id)


def append_unseen(
    batch: DataFrame,
    folder: str,
    batch_id: int,
    key: Sequence[str],
    earliest_by: str | None = None,
    within_seconds: int | None = None,
) -> None:
    """Append the rows of ``batch`` whose key no earlier batch emitted.

    Within the batch one row per key is kept: the one with the smallest
    ``earliest_by`` (or any, for exact copies). The earlier output is read
    with only its key columns, so the check is an anti-join on keys. With
    ``within_seconds`` (and ``earliest_by``), repeats are assumed to arrive
    within that many seconds of the first delivery: only earlier output whose
    ``earliest_by`` lies within that span before this batch's earliest value
    is read, a filter pushed into the scan that skips older files.
    """
    spark = batch.sparkSession
    if earliest_by is not None:
        packed = F.struct(F.col(earliest_by).alias("_o"), *[F.col(c) for c in batch.columns])
        first = batch.groupBy(*key).agg(F.min(packed).alias("_r")).select("_r.*").drop("_o")
    else:
        first = batch.dropDuplicates(list(key))
    seen = earlier_batches(spark, folder, batch_id)
    if seen is not None and within_seconds is not None and earliest_by is not None:
        start = batch.agg(F.min(earliest_by)).first()[0]
        if start is not None:
            seen = seen.where(F.col(earliest_by) >= F.lit(start) - F.expr(f"INTERVAL {int(within_seconds)} SECONDS"))
    if seen is not None:
        first = first.join(seen.select(*key), list(key), "left_anti")
    write_batch(first.select(*batch.columns), folder, batch_id)
