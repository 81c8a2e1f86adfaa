"""How long accounts stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import iso_date
from tidemark.plans.sync import final_store, snapshot_dates


def survival(accounts: DataFrame, until: str) -> DataFrame:
    """Share of accounts still open at each age in years, per ``type_of_account``.

    An account opens on the date that starts ``created_at`` and closes on
    ``deleted_at``. Open accounts are observed until the date ``until``: they
    count as at risk up to the age they have then, and never as closed, so that
    young accounts don't make the old ones look short-lived. Rows with an
    invalid date, or an end before the opening, are left out.
    """
    closed = F.col("deleted_at").isNotNull()
    end = F.when(closed, iso_date("deleted_at")).otherwise(F.lit(until).cast("date"))
    days = F.date_diff(end, iso_date(F.substring("created_at", 1, 10)))
    aged = accounts.select("type_of_account", F.floor(days / 365).cast("int").alias("age_years"), closed.alias("closed"), days.alias("days"))
    counted = aged.where("days >= 0").groupBy("type_of_account", "age_years").agg(
        F.count("*").alias("n"), F.count_if("closed").alias("closed")
    )
    # Ages without accounts have a row as well.
    spans = counted.groupBy("type_of_account").agg(F.max("age_years").alias("oldest"))
    every = spans.select("type_of_account", F.explode(F.sequence(F.lit(0), "oldest")).alias("age_years"), F.lit(0).alias("n"), F.lit(0).alias("closed"))
    counted = counted.union(every).groupBy("type_of_account", "age_years").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed"))
    by_age = Window.partitionBy("type_of_account").orderBy("age_years")
    older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counted.withColumn("at_risk", F.sum("n").over(older))
    stay = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_age)
    return at_risk.select("type_of_account", "age_years", "at_risk", "closed", stay.alias("survival"))


def account_survival(spark: SparkSession, root: str) -> DataFrame:
    """Survival of the synced store's accounts, open ones observed until the last snapshot's date."""
    return survival(final_store(spark, root), max(snapshot_dates(spark, root))[1])
