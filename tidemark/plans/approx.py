"""Approximate statistics for dashboards over very large snapshots.

Each keeps bounded state per group: HyperLogLog++ sketches for distinct
counts, Bernoulli row samples for NULL shares, and frequent-items sketches for
heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.states import canonical_state
from tidemark.sources import tables

SAMPLED_COLUMNS = ["customer_id", "account_number", "type_of_account", "created_at"]


def approx_customers_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per snapshot and canonical state.

    ``approx_count_distinct`` keeps one HyperLogLog++ sketch per group (a few
    kilobytes at 1% relative standard deviation), merged across tasks.
    """
    customers = tables.customer_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    return customers.groupBy("snapshot_id", canonical_state("state").alias("state_name")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("est_customers")
    )


def heavy_hitter_owners(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Customers owning at least ``threshold`` of a snapshot's account rows.

    One pass keeps a frequent-items sketch of at most 10,000 owners per
    snapshot, so memory doesn't grow with the number of owners. No more than
    ``1 / threshold`` owners can qualify; a few more are asked for, since counts
    are estimates.
    """
    accounts = tables.account_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    most = int(1 / threshold) + 12
    top = F.expr(f"approx_top_k(customer_id, {most}, 10000)").alias("top")
    per = accounts.groupBy("snapshot_id").agg(top, F.count(F.lit(1)).alias("n"))
    owners = per.select("snapshot_id", "n", F.inline("top").alias("customer_id", "est_rows"))
    share = F.col("est_rows") / F.col("n")
    return owners.where(share >= threshold).select("snapshot_id", "customer_id", "est_rows", share.alias("share"))


def sampled_null_percent(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """NULL percentages of account columns estimated from a ~1% Bernoulli sample.

    A snapshot of which no row is drawn has a sample of 0 rows and no estimate.
    """
    accounts = tables.account_snapshots(spark, root)
    sample = accounts.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in SAMPLED_COLUMNS],
    )
    agg = accounts.select("snapshot_id").distinct().join(agg, "snapshot_id", "left").na.fill(0, ["sampled_rows"])
    pct = agg.select(
        "snapshot_id",
        "sampled_rows",
        *[F.try_divide(F.col(c) * F.lit(100.0), F.col("sampled_rows")).alias(c) for c in SAMPLED_COLUMNS],
    )
    return pct.unpivot(["snapshot_id", "sampled_rows"], SAMPLED_COLUMNS, "column_name", "est_null_pct").select(
        "snapshot_id", "column_name", "sampled_rows", "est_null_pct"
    )
