"""Row numbers within groups that stay safe when one group is huge.

``row_number`` over a window partitioned by the group would send each whole
group to one task. Here the rows are range-partitioned on the group and the
full sort key instead, so a burst minute spreads over many tasks. Each task
numbers its slice; offsets computed from a small table of slice counts make the
numbers global.

Range boundaries come from a sample and can differ between two evaluations, so
the numbered slices are written to the shared checkpoint folder once, and both
the counts and the result are read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def ordinal_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "ordinal") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (ascending) within each ``group``.

    ``order`` must make rows unique within a group for the numbering to be
    repeatable. All columns of ``df`` are checkpointed, so pass only those needed.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(slices, *group, *order).withColumn("_slice", F.spark_partition_id())
    within = Window.partitionBy("_slice", *group).orderBy(*order)
    local = cut_lineage(ranged.withColumn("_local", F.row_number().over(within)))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = local.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    l, o = local.alias("l"), offsets.alias("o")
    cond = [F.col("l._slice") == F.col("o._slice")] + [F.col(f"l.{g}").eqNullSafe(F.col(f"o.{g}")) for g in group]
    joined = l.join(o, cond, "inner").select("l.*", "o._offset")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset")
