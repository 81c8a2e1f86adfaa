"""Find join keys, identifying columns and dependencies in the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import discovery
from tidemark.sources import tables


def column_inclusions(spark: SparkSession, root: str) -> DataFrame:
    """For each ordered pair of comparable columns: values of the one that are missing in the other."""
    names = ["customer_snapshots", "account_snapshots", "account_store", "snapshot_manifests"]
    return discovery.inclusions({name: tables.read_table(spark, root, name) for name in names})


def keys_and_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Minimal keys and dependencies of both raw snapshot tables, up to 1% of dirty rows."""
    found = []
    for name in ("customer_snapshots", "account_snapshots"):
        found += [(name, *row) for row in discovery.keys_and_dependencies(tables.read_table(spark, root, name))]
    schema = "table_name string, kind string, determinant string, dependent string, exceptions bigint, exception_share double"
    return spark.createDataFrame(found, schema)
