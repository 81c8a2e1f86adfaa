"""Readers for the raw tables of a snapshot landing folder.

A landing folder holds one Parquet table per name (``customer_snapshots``,
``account_snapshots``, ``account_store``, ``change_records`` ...). Readers bind
each table to its fixed schema, so a drifting file fails loudly instead of
changing the meaning of a job, and the scan reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "customer_snapshots": schemas.CUSTOMER_SNAPSHOTS,
    "account_snapshots": schemas.ACCOUNT_SNAPSHOTS,
    "account_store": schemas.STORE,
    "change_records": schemas.CHANGE_RECORDS,
    "cluster_status_events": schemas.CLUSTER_STATUS_EVENTS,
    "snapshot_manifests": schemas.SNAPSHOT_MANIFESTS,
    "person_feed_lines": schemas.PERSON_FEED_LINES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` under its fixed schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def customer_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_snapshots")


def account_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_snapshots")


def account_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_store")


def change_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_records")


def cluster_status_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cluster_status_events")


def snapshot_manifests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_manifests")


def person_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_feed")


def person_feed_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_feed_members")


def person_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_feed_lines")


def delivered_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Ids of the snapshots in the raw tables, in order: one per delivery, so the list is short."""
    ids = customer_snapshots(spark, root).select("snapshot_id").union(account_snapshots(spark, root).select("snapshot_id"))
    return sorted(r[0] for r in ids.where("snapshot_id IS NOT NULL").distinct().collect())
