"""Analytics across raw snapshots: lifecycles, histories, diffs and data issues.

Consecutive snapshots are compared by re-labelling snapshot ``n - 1`` as
``to_snapshot = n`` and joining on ``(to_snapshot, key)``; every comparison is
one keyed join, never a pairing of all rows within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.states import UNKNOWN, ascii_lower, canonical_state
from tidemark.operators.graph import connected_components
from tidemark.operators.customer_accounts import SNAPSHOT_KEY
from tidemark.session import use_utc, work_dir
from tidemark.sources import tables

CUSTOMER_ATTRS = ["first_name", "last_name", "gender", "state"]
ACCOUNT_FIELDS = ["customer_id", "account_number", "type_of_account", "created_at"]
ACCOUNT_TYPES_KNOWN = ["saving", "checking", "trading", "forex", "retirement", "legacy"]


def _all_null(cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return cond


def first_copies(df: DataFrame, columns: Sequence[str], flag: str = "is_first") -> DataFrame:
    """Mark one row of each group of rows equal in ``columns`` (NULL-safe).

    Each row gets an id; the smallest id per group is found with a ``min``
    aggregation (combined map-side) and joined back on the id, which is
    unique, so a group of copies of any size is never gathered in one task.
    Row ids derive from the scan's partitioning, which is repeatable for the
    same input files.
    """
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    firsts = tagged.groupBy(*columns).agg(F.min("_rid").alias("_rid")).select("_rid", F.lit(True).alias(flag))
    return tagged.join(firsts, "_rid", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_rid")


def account_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per account number: first and last snapshot, presence count, gaps and owners."""
    accounts = tables.account_snapshots(spark, root).where(F.col("account_number").isNotNull())
    per = accounts.groupBy("account_number").agg(
        F.min("snapshot_id").alias("first_snapshot"),
        F.max("snapshot_id").alias("last_snapshot"),
        F.count_distinct("snapshot_id").cast("int").alias("n_snapshots"),
        F.count_distinct("customer_id").alias("n_owners"),
    )
    gap = (F.col("last_snapshot") - F.col("first_snapshot") + 1) > F.col("n_snapshots")
    return per.select("account_number", "first_snapshot", "last_snapshot", "n_snapshots", gap.alias("has_gap"), "n_owners")


def customer_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of customer attributes: one row per run of consecutive snapshots.

    Distinct ``(tuple, snapshot)`` rows are numbered per tuple in snapshot
    order; ``snapshot_id - row_number`` is constant along a run of consecutive
    ids (gaps and islands). Each window holds one tuple's snapshots only.
    """
    customers = tables.customer_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    tuple_cols = ["customer_id", *CUSTOMER_ATTRS]
    present = customers.select(*tuple_cols, "snapshot_id").distinct()
    w = Window.partitionBy(*tuple_cols).orderBy("snapshot_id")
    runs = present.withColumn("_run", F.col("snapshot_id") - F.row_number().over(w))
    return runs.groupBy(*tuple_cols, "_run").agg(
        F.min("snapshot_id").alias("from_snapshot"), F.max("snapshot_id").alias("to_snapshot")
    ).drop("_run")


def state_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose single canonical state changed between consecutive snapshots."""
    customers = tables.customer_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    per = customers.groupBy(*SNAPSHOT_KEY).agg(
        F.min(canonical_state("state")).alias("_lo"), F.max(canonical_state("state")).alias("_hi")
    )
    single = per.where(F.col("_lo") == F.col("_hi")).select(*SNAPSHOT_KEY, F.col("_lo").alias("state_name"))
    before = single.select((F.col("snapshot_id") + 1).alias("to_snapshot"), "customer_id", F.col("state_name").alias("from_state"))
    after = single.select(F.col("snapshot_id").alias("to_snapshot"), "customer_id", F.col("state_name").alias("to_state"))
    moved = before.join(after, ["to_snapshot", "customer_id"]).where(F.col("from_state") != F.col("to_state"))
    return moved.groupBy("to_snapshot", "from_state", "to_state").agg(F.count(F.lit(1)).alias("n_customers")).select(
        F.col("to_snapshot").cast("int").alias("to_snapshot"), "from_state", "to_state", "n_customers"
    )


def _content_sets(df: DataFrame, key: str, content: Sequence[str]) -> DataFrame:
    """Per (snapshot, key): the sorted set of distinct content tuples."""
    distinct = df.select("snapshot_id", key, F.struct(*[F.col(c) for c in content]).alias("_t")).distinct()
    return distinct.groupBy("snapshot_id", key).agg(F.array_sort(F.collect_list("_t")).alias("_set"))


def _diff_counts(sets: DataFrame, key: str, targets: Sequence[int], label: str) -> DataFrame:
    before = sets.select((F.col("snapshot_id") + 1).alias("to_snapshot"), key, F.col("_set").alias("_old"))
    after = sets.select(F.col("snapshot_id").alias("to_snapshot"), key, F.col("_set").alias("_new"))
    wanted = F.col("to_snapshot").isin(list(targets))
    j = before.where(wanted).join(after.where(wanted), ["to_snapshot", key], "full_outer")
    return j.groupBy("to_snapshot").agg(
        F.count_if(F.col("_old").isNull()).alias(f"new_{label}"),
        F.count_if(F.col("_new").isNull()).alias(f"gone_{label}"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias(
            f"changed_{label}"
        ),
    )


def snapshot_diff_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and accounts that arrived, left or changed between consecutive snapshots."""
    customers = tables.customer_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    accounts = tables.account_snapshots(spark, root).where(F.col("account_number").isNotNull())
    ids = tables.delivered_snapshots(spark, root)
    targets = [n for n in ids if n - 1 in ids]
    c = _diff_counts(_content_sets(customers, "customer_id", CUSTOMER_ATTRS), "customer_id", targets, "customers")
    a = _diff_counts(
        _content_sets(accounts, "account_number", ["customer_id", "type_of_account", "created_at"]),
        "account_number",
        targets,
        "accounts",
    )
    out = spark.createDataFrame([(n,) for n in targets], "to_snapshot int")
    out = out.join(c, "to_snapshot", "left").join(a, "to_snapshot", "left")
    counts = [f"{k}_{t}" for t in ("customers", "accounts") for k in ("new", "gone", "changed")]
    out = out.na.fill(0, counts)
    return out.select(F.col("to_snapshot").cast("int").alias("to_snapshot"), *[F.col(c).cast("long").alias(c) for c in counts])


def quarantine_reasons(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Account rows with ``reason``: the first issue that applies, or NULL when clean.

    Reasons, in order: ``blank``, ``duplicate`` (all but one copy of equal
    rows), ``no_customer``, ``no_created_at``, ``no_type``, ``bad_type``,
    ``legacy_without_number``.
    """
    cols = accounts.columns
    marked = first_copies(accounts, cols, "_first")
    owners = customers.where(F.col("customer_id").isNotNull()).select(*SNAPSHOT_KEY).distinct()
    owners = owners.withColumn("_owned", F.lit(True))
    j = marked.join(owners, SNAPSHOT_KEY, "left")
    t = F.col("type_of_account")
    reason = (
        F.when(_all_null(ACCOUNT_FIELDS), F.lit("blank"))
        .when(~F.col("_first"), F.lit("duplicate"))
        .when(F.col("customer_id").isNull() | F.col("_owned").isNull(), F.lit("no_customer"))
        .when(F.col("created_at").isNull(), F.lit("no_created_at"))
        .when(t.isNull(), F.lit("no_type"))
        .when(~t.isin(ACCOUNT_TYPES_KNOWN), F.lit("bad_type"))
        .when((t == "legacy") & F.col("account_number").isNull(), F.lit("legacy_without_number"))
    )
    return j.select(*cols, reason.alias("reason"))


def quarantine_bad_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined account rows with their reason; clean rows go to a valid table.

    Both outputs are written (clean rows and quarantined rows with reasons);
    together they hold every input row. Returns the quarantined rows.
    """
    judged = quarantine_reasons(tables.account_snapshots(spark, root), tables.customer_snapshots(spark, root))
    out = work_dir(spark, "quarantine_bad_accounts")
    judged.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/judged")
    stored = spark.read.parquet(f"{out}/judged")
    stored.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/valid")
    quarantined = stored.where(F.col("reason").isNotNull())
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    cols = tables.account_snapshots(spark, root).columns
    return spark.read.parquet(f"{out}/quarantine").select(*cols, "reason")


def conflicting_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customers delivered with two or more different rows in one snapshot."""
    customers = tables.customer_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    versions = customers.groupBy(*SNAPSHOT_KEY, *CUSTOMER_ATTRS).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per.where(F.col("n_versions") >= 2)


def shared_account_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Account numbers listed under more than one customer in one snapshot."""
    accounts = tables.account_snapshots(spark, root).where(
        F.col("account_number").isNotNull() & F.col("customer_id").isNotNull()
    )
    owners = accounts.select("snapshot_id", "account_number", "customer_id").distinct()
    per = owners.groupBy("snapshot_id", "account_number").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids")
    )
    return per.where(F.col("_n") >= 2).drop("_n")


def top_customers_by_accounts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most distinct account numbers in the latest snapshot.

    The latest snapshot's id is a scalar subquery, so that the scan filters by
    it; the top ``k`` is a take-ordered (partial top-k per task, then a merge).
    """
    accounts = tables.account_snapshots(spark, root)
    latest = accounts.select(F.max("snapshot_id")).scalar()
    rows = accounts.where(
        (F.col("snapshot_id") == latest) & F.col("customer_id").isNotNull() & F.col("account_number").isNotNull()
    )
    per = rows.select("customer_id", "account_number").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_accounts")
    )
    top = per.orderBy(F.desc("n_accounts"), F.asc("customer_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_accounts"), F.asc("customer_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_id", "n_accounts")


def account_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Account rows per snapshot, UTC creation year and raw type (blank rows excluded)."""
    use_utc(spark)
    accounts = tables.account_snapshots(spark, root).where(~_all_null(ACCOUNT_FIELDS))
    return accounts.groupBy("snapshot_id", F.year("created_at").alias("created_year"), "type_of_account").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _row_text(cols: Sequence[str]) -> Column:
    parts = []
    for c in cols:
        if c == "created_at":
            value = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            value = F.col(c).cast("string")
        parts.append(F.coalesce(value, F.lit("")))
    return F.concat_ws(",", *parts)


def exact_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered two or more times, identically, within one snapshot file."""
    use_utc(spark)
    out = None
    for name, df in (
        ("customers", tables.customer_snapshots(spark, root)),
        ("accounts", tables.account_snapshots(spark, root)),
    ):
        fields = [c for c in df.columns if c != "snapshot_id"]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        part = groups.select(F.lit(name).alias("table_name"), "snapshot_id", _row_text(fields).alias("row_text"), "copies")
        out = part if out is None else out.unionByName(part)
    return out


def customer_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked, directly or through others, by sharing an account number.

    One row per customer appearing with an account number: the smallest
    customer id of its connected component and the component's size.
    """
    accounts = tables.account_snapshots(spark, root).where(
        F.col("account_number").isNotNull() & F.col("customer_id").isNotNull()
    )
    comps = connected_components(accounts, member="customer_id", group="account_number")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def account_type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose single raw type changed between consecutive snapshots.

    An account counts when all its rows in snapshot ``n - 1`` carry one
    non-NULL type and all its rows in snapshot ``n`` carry one, and the two
    differ; one row per ``(to_snapshot, from_type, to_type)`` with the number
    of such accounts.
    """
    accounts = tables.account_snapshots(spark, root).where(
        F.col("account_number").isNotNull() & F.col("type_of_account").isNotNull()
    )
    per = accounts.groupBy("snapshot_id", "account_number").agg(
        F.min("type_of_account").alias("_lo"), F.max("type_of_account").alias("_hi")
    )
    single = per.where(F.col("_lo") == F.col("_hi"))
    before = single.select((F.col("snapshot_id") + 1).alias("to_snapshot"), "account_number", F.col("_lo").alias("from_type"))
    after = single.select(F.col("snapshot_id").alias("to_snapshot"), "account_number", F.col("_lo").alias("to_type"))
    moved = before.join(after, ["to_snapshot", "account_number"]).where(F.col("from_type") != F.col("to_type"))
    return moved.groupBy("to_snapshot", "from_type", "to_type").agg(F.count(F.lit(1)).alias("n_accounts")).select(
        F.col("to_snapshot").cast("int").alias("to_snapshot"), "from_type", "to_type", "n_accounts"
    )


def customer_master_records(spark: SparkSession, root: str) -> DataFrame:
    """One best-known record per customer, each attribute from the latest snapshot that has it.

    Names and genders are usable unless NULL, blank or ``unknown``; states when
    they have a canonical name. Of several usable values in that snapshot the
    smallest counts; an attribute without any becomes ``unknown``.
    ``n_recovered`` counts the values taken from before ``last_snapshot``. Each
    choice is a ``min`` that Spark combines map-side.
    """
    customers = tables.customer_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    customers = customers.withColumn("state", canonical_state("state"))

    def best(attribute: str) -> Column:
        usable = (F.trim(attribute) != "") & (ascii_lower(F.col(attribute)) != UNKNOWN)
        return F.min(F.when(usable, F.struct((-F.col("snapshot_id")).alias("age"), F.col(attribute).alias("value"))))

    per = customers.groupBy("customer_id").agg(
        F.max("snapshot_id").alias("last_snapshot"), *[best(c).alias(c) for c in CUSTOMER_ATTRS]
    )
    older = [F.coalesce((-F.col(f"{c}.age") < F.col("last_snapshot")).cast("int"), F.lit(0)) for c in CUSTOMER_ATTRS]
    return per.select(
        "customer_id",
        *[F.coalesce(F.col(f"{c}.value"), F.lit(UNKNOWN)).alias(c) for c in CUSTOMER_ATTRS],
        "last_snapshot",
        sum(older[1:], older[0]).alias("n_recovered"),
    )
