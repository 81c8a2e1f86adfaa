"""Plan properties: no job runs Python per row; filters reach the scans."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import registry
from tidemark.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(registry.JOBS))
def test_job_plans_stay_in_the_jvm(spark, sf001, name):
    plan = executed_plan(registry.JOBS[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_snapshot_filter_is_pushed_into_the_scan(spark, sf001):
    accounts = tables.account_snapshots(spark, sf001).where(F.col("snapshot_id") == 2).select("account_number")
    plan = executed_plan(accounts)
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id,2)]" in plan
    assert "ReadSchema: struct<snapshot_id:int,account_number:string>" in plan


def test_later_syncs_join_the_store_without_a_shuffle(spark, sf001, tmp_path):
    from tidemark.operators import merge as M
    from tidemark.plans import sync

    state = str(tmp_path / "state")
    sync.replay(spark, sf001, state, stop_after=1)
    current, _ = sync.current_store(spark, sf001, state)
    # plan as for large tables, where nothing is small enough to broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = M.merge_snapshot(current, sync.snapshot_rows(spark, sf001, 2), "2026-03-08")
        lines = merged._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [i for i, line in enumerate(lines) if "store_v1" in line]
    assert scans and all("Bucketed: true" in lines[i] for i in scans)
    for i in scans:
        depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
        parents = []
        for j in range(i - 1, -1, -1):
            d = len(lines[j]) - len(lines[j].lstrip(" :+-"))
            if d < depth:
                parents.append(lines[j])
                depth = d
        joins = [k for k, p in enumerate(parents) if "Join" in p]
        assert joins, "the store scan feeds a join"
        assert not any("Exchange" in p for p in parents[: joins[0]]), "the store side is shuffled"


def test_store_versions_hold_at_most_one_file_per_bucket_and_part(spark, sf001, tmp_path):
    import os

    from tidemark.plans import sync

    state = str(tmp_path / "state")
    sync.replay(spark, sf001, state)
    buckets = sync.store_buckets(spark)
    for snapshot_id in (1, 2, 3):
        folder = sync.store_version_path(state, snapshot_id)
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert 0 < len(files) <= 2 * buckets, (snapshot_id, len(files))


def test_results_do_not_depend_on_partitioning(spark, odd, tmp_path):
    from tests.helpers import spark_rows
    from tidemark.operators.changes import cut_into_batches
    from tidemark.plans import cleaning, snapshots, sync

    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        records = tables.change_records(spark, odd)
        return (
            spark_rows(cleaning.clean_customer_accounts(spark, odd)),
            spark_rows(sync.replay(spark, odd, str(tmp_path / f"state{n}"))),
            spark_rows(cut_into_batches(records).select("event_id", "window_start", "chunk")),
            spark_rows(snapshots.quarantine_bad_accounts(spark, odd)),
        )

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = [run(n) for n in (1, 3, 17)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
