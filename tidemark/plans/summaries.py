"""Profiles of any run of snapshots from small summaries, one stored per snapshot.

A summary holds, for each column, exact counts and mergeable sketches of its
distinct values and of its times. A new delivery adds its own summary; a range
is answered by merging the summaries in it, without the snapshots' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import use_utc, work_dir
from tidemark.sources import tables

# Standard errors of about 0.8% of a distinct count and 0.2% of a rank.
DISTINCT_LOG_BUCKETS = 14
QUANTILE_K = 2000

SUMMARY = "table_name string, column_name string, n_rows bigint, n_nulls bigint, distinct_sketch binary, time_sketch binary"


def summarise(df: DataFrame, table_name: str) -> DataFrame:
    """One summary row for each column but ``snapshot_id``; all rows of ``df`` count, in one pass."""
    parts = []
    for column, kind in df.drop("snapshot_id").dtypes:
        timed = kind == "timestamp"
        # The mark keeps empty strings, which the sketch would skip.
        value = F.unix_micros(column) if timed else F.concat(F.lit("="), F.col(column)) if kind == "string" else F.col(column)
        times = F.kll_sketch_agg_bigint(F.unix_micros(column), QUANTILE_K) if timed else F.lit(None).cast("binary")
        parts.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col(column).isNull()).alias("n_nulls"),
                F.hll_sketch_agg(value, DISTINCT_LOG_BUCKETS).alias("distinct_sketch"),
                times.alias("time_sketch"),
            )
        )
    return df.agg(F.array(*parts).alias("columns")).select(F.inline("columns"))


def add_summary(spark: SparkSession, root: str, folder: str, snapshot_id: int) -> None:
    """Summarise one snapshot into ``folder``, reading only its rows; a repeated call replaces its summary."""
    of = F.col("snapshot_id") == snapshot_id
    customers = summarise(tables.customer_snapshots(spark, root).where(of), "customer_snapshots")
    accounts = summarise(tables.account_snapshots(spark, root).where(of), "account_snapshots")
    customers.union(accounts).coalesce(1).write.mode("overwrite").parquet(f"{folder}/snapshot_id={snapshot_id}")


def profile_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every range of summarised snapshots, per table and column.

    ``n_rows`` and ``n_nulls`` are exact; ``est_distinct`` and ``est_median`` (of
    timestamps) carry the sketches' errors.
    """
    summaries = spark.read.schema(f"{SUMMARY}, snapshot_id int").parquet(folder)
    ids = summaries.agg(F.collect_set("snapshot_id").alias("ids"))
    starts = ids.select("ids", F.explode("ids").alias("from_snapshot"))
    ranges = starts.select("*", F.explode(F.filter("ids", lambda i: i >= F.col("from_snapshot"))).alias("to_snapshot"))
    within = F.filter("ids", lambda i: i.between(F.col("from_snapshot"), F.col("to_snapshot")))
    members = ranges.select("from_snapshot", "to_snapshot", F.explode(within).alias("snapshot_id"))
    merged = members.join(summaries, "snapshot_id").groupBy("from_snapshot", "to_snapshot", "table_name", "column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_nulls").alias("n_nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("est_distinct"),
        F.kll_merge_agg_bigint("time_sketch").alias("times"),
    )
    median = F.when(F.kll_sketch_get_n_bigint("times") > 0, F.kll_sketch_get_quantile_bigint("times", F.lit(0.5)))
    return merged.withColumn("est_median", F.timestamp_micros(median)).drop("times")


def snapshot_range_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every delivered snapshot, then profile all ranges of them."""
    use_utc(spark)
    folder = f"{work_dir(spark, 'snapshot_range_profile')}/summaries"
    for snapshot_id in tables.delivered_snapshots(spark, root):
        add_summary(spark, root, folder, snapshot_id)
    return profile_ranges(spark, folder)
