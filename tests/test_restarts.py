"""Restarted replays and streams neither repeat nor lose work.

Each stream test splits a raw table into two arrival files in a fresh folder:
the first run sees the first file, the second run (same state folder) also
sees the second one.
"""

import os

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidemark.operators import changes as C
from tidemark.plans import sync
from tidemark.streaming import alerts, ingest
from tidemark.streaming import changes as change_streams

TABLES = ["customer_snapshots", "account_snapshots", "account_store", "snapshot_manifests", "change_records",
          "cluster_status_events"]


def landing_with(src, folder, name, first_mask):
    """Link the raw tables into ``folder``, except ``name``, whose first part is written now.

    Returns a function that writes the second part (the rest of the rows).
    """
    os.makedirs(folder, exist_ok=True)
    for t in TABLES:
        if t != name:
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    mask = first_mask(table)
    pq.write_table(table.filter(mask), os.path.join(folder, f"{name}.parquet"))

    def second():
        pq.write_table(table.filter(pc.invert(mask)), os.path.join(folder, f"{name}-2.parquet"))

    return second


def all_rows(spark, folder, name, schema):
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}*.parquet"))


def test_replay_resumes_after_a_stop(spark, sf001, tmp_path):
    straight = sync.replay(spark, sf001, str(tmp_path / "straight"))
    state = str(tmp_path / "stopped")
    sync.replay(spark, sf001, state, stop_after=1)
    assert sync._applied_log(spark, state) == [1]
    resumed = sync.replay(spark, sf001, state)
    assert spark_rows(resumed) == spark_rows(straight)
    again = sync.replay(spark, sf001, state)
    assert sorted(sync._applied_log(spark, state)) == [1, 2, 3]
    assert spark_rows(again) == spark_rows(straight)


def test_same_snapshot_twice_changes_nothing(spark, sf001, tmp_path):
    state = str(tmp_path / "s")
    current, _ = sync.current_store(spark, sf001, state)
    once = sync.apply_snapshot(spark, sf001, state, current, 1, "2026-03-01")
    twice = sync.apply_snapshot(spark, sf001, str(tmp_path / "t"), once, 1, "2026-03-08")
    assert spark.read.parquet(str(tmp_path / "t" / "changes" / "snapshot_id=1")).count() == 0
    assert spark_rows(twice) == spark_rows(once)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_digest_restart_emits_each_batch_once(spark, data_dir, folder, tmp_path):
    sf001 = os.path.join(data_dir, folder)
    from tidemark.schemas import CHANGE_RECORDS

    folder = str(tmp_path / "in")
    table = pq.read_table(os.path.join(sf001, "change_records.parquet"))
    times = sorted(table.column("approx_created_at").to_pylist())
    cut = times[len(times) // 2].replace(second=0, microsecond=0)
    second = landing_with(sf001, folder, "change_records", lambda t: pc.less(t["approx_created_at"], cut))
    state = str(tmp_path / "state")
    change_streams.run_change_digest(spark, folder, state)
    second()
    out = change_streams.run_change_digest(spark, folder, state)
    rows = all_rows(spark, folder, "change_records", CHANGE_RECORDS)
    want = C.digest(C.cut_into_batches(C.with_table_name(rows))).select(*change_streams.DIGEST_COLUMNS)
    assert spark_rows(out) == spark_rows(want)
    assert out.count() == out.select("window_start", "chunk", "table_name").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_digest_counts_records_that_arrive_after_their_minute(spark, data_dir, folder, tmp_path):
    root, landing, state = os.path.join(data_dir, folder), str(tmp_path / "in"), str(tmp_path / "state")
    table = pq.read_table(os.path.join(root, "change_records.parquet"))
    arrivals = sorted(table.column("arrived_at").to_pylist())
    cut = arrivals[len(arrivals) // 2]
    second = landing_with(root, landing, "change_records", lambda t: pc.less(t["arrived_at"], cut))
    change_streams.run_change_digest(spark, landing, state, lateness_seconds=0)
    second()
    out = change_streams.run_change_digest(spark, landing, state, lateness_seconds=0)
    again = change_streams.run_change_digest(spark, landing, state, lateness_seconds=0)
    counted = out.agg(F.sum(F.col("inserts") + F.col("removes") + F.col("modifies"))).first()[0]
    assert counted == sum(e in ("INSERT", "REMOVE", "MODIFY") for e in table.column("event_name").to_pylist())
    assert out.count() == out.select("window_start", "chunk", "table_name").distinct().count()
    assert spark_rows(again) == spark_rows(out)


def test_ingest_stopped_before_the_log_keeps_the_digest(spark, sf001, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    write_digest = ingest._digest

    def stop(*args):
        write_digest(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "_digest", stop)
    with pytest.raises(Exception):
        ingest.run_snapshot_ingest(spark, sf001, state)
    assert sync._applied_log(spark, state) == []
    monkeypatch.setattr(ingest, "_digest", write_digest)
    ingest.run_snapshot_ingest(spark, sf001, state)
    digests = spark.read.parquet(os.path.join(state, "digests")).collect()
    assert sorted(r["snapshot_id"] for r in digests) == [1, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dedup_restart_keeps_earliest_delivery_once(spark, data_dir, folder, tmp_path):
    sf001 = os.path.join(data_dir, folder)
    from tidemark.schemas import CHANGE_RECORDS

    folder = str(tmp_path / "in")
    table = pq.read_table(os.path.join(sf001, "change_records.parquet"))
    arrivals = sorted(table.column("arrived_at").to_pylist())
    cut = arrivals[len(arrivals) // 2]
    second = landing_with(sf001, folder, "change_records", lambda t: pc.less(t["arrived_at"], cut))
    state = str(tmp_path / "state")
    bounded = str(tmp_path / "bounded")
    change_streams.run_dedup(spark, folder, state)
    change_streams.run_dedup(spark, folder, bounded, redelivery_within_seconds=400 * 86400)
    second()
    out = change_streams.run_dedup(spark, folder, state)
    out_bounded = change_streams.run_dedup(spark, folder, bounded, redelivery_within_seconds=400 * 86400)
    rows = all_rows(spark, folder, "change_records", CHANGE_RECORDS)
    first = rows.groupBy("event_id").agg(F.min("arrived_at").alias("arrived_at"))
    want = rows.join(first, ["event_id", "arrived_at"]).dropDuplicates(["event_id"]).select(*rows.columns)
    assert spark_rows(out) == spark_rows(want)
    assert spark_rows(out_bounded) == spark_rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_restart_alert_each_event_once(spark, data_dir, folder, tmp_path):
    sf001 = os.path.join(data_dir, folder)
    from tidemark.schemas import CLUSTER_STATUS_EVENTS

    folder = str(tmp_path / "in")
    table = pq.read_table(os.path.join(sf001, "cluster_status_events.parquet"))
    times = sorted(table.column("event_time").to_pylist())
    cut = times[len(times) // 2]
    second = landing_with(sf001, folder, "cluster_status_events", lambda t: pc.less(t["event_time"], cut))
    state = str(tmp_path / "state")
    alerts.run_cluster_state_alerts(spark, folder, state)
    second()
    out = alerts.run_cluster_state_alerts(spark, folder, state)
    want = alerts.alerts(all_rows(spark, folder, "cluster_status_events", CLUSTER_STATUS_EVENTS))
    assert spark_rows(out) == spark_rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_restart_applies_each_snapshot_once(spark, data_dir, folder, tmp_path):
    sf001 = os.path.join(data_dir, folder)
    folder = str(tmp_path / "in")
    second = landing_with(sf001, folder, "snapshot_manifests", lambda t: pc.equal(t["snapshot_id"], 1))
    state = str(tmp_path / "state")
    first_store = ingest.run_snapshot_ingest(spark, folder, state)
    assert sync._applied_log(spark, state) == [1]
    second()
    store = ingest.run_snapshot_ingest(spark, folder, state)
    assert sorted(sync._applied_log(spark, state)) == [1, 2, 3]
    assert spark_rows(store) == spark_rows(sync.replay(spark, sf001, str(tmp_path / "replay")))
    assert first_store is not None
    digests = spark.read.parquet(os.path.join(state, "digests")).collect()
    assert sorted(r["snapshot_id"] for r in digests) == [1, 2, 3]


def test_ingest_refuses_a_snapshot_without_accounts(spark, sf001, tmp_path):
    import datetime as dt

    import pyarrow as pa

    folder = str(tmp_path / "in")
    second = landing_with(sf001, folder, "snapshot_manifests", lambda t: pc.less_equal(t["snapshot_id"], 3))
    state = str(tmp_path / "state")
    before = ingest.run_snapshot_ingest(spark, folder, state)
    second()
    manifests = pq.read_table(os.path.join(sf001, "snapshot_manifests.parquet"))
    # a made-up manifest for a snapshot that delivered no account rows
    extra = pa.table(
        {
            "snapshot_id": pa.array([4], pa.int32()),
            "customers_path": ["landing/4/customers.csv"],
            "accounts_path": ["landing/4/accounts.csv"],
            "as_of": pa.array([dt.date(2026, 3, 22)], pa.date32()),
            "written_at": pa.array([dt.datetime(2026, 3, 22, 2, 0, tzinfo=dt.timezone.utc)], manifests.schema.field("written_at").type),
        },
        schema=manifests.schema,
    )
    pq.write_table(extra, os.path.join(folder, "snapshot_manifests-4.parquet"))
    after = ingest.run_snapshot_ingest(spark, folder, state)
    assert spark_rows(after) == spark_rows(before)
    assert os.path.isdir(os.path.join(state, "refused", "snapshot_id=4"))


def test_one_plan_history_equals_the_step_by_step_replay(spark, data_dir, tmp_path):
    for folder in ("sf0.001", "odd", "sf0.01"):
        root = os.path.join(data_dir, folder)
        stepwise = sync.replay(spark, root, str(tmp_path / folder))
        assert spark_rows(sync.final_store(spark, root)) == spark_rows(stepwise), folder


def test_ingest_applies_accounts_without_customers_unless_told_not_to(spark, sf001, tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    for name in ("account_snapshots", "account_store", "snapshot_manifests"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    customers = pq.read_table(os.path.join(sf001, "customer_snapshots.parquet"))
    pq.write_table(customers.filter(pc.not_equal(customers["snapshot_id"], 3)), os.path.join(folder, "customer_snapshots.parquet"))
    applied = ingest.run_snapshot_ingest(spark, folder, str(tmp_path / "applied"))
    assert spark_rows(applied) == spark_rows(sync.replay(spark, folder, str(tmp_path / "replayed")))
    ingest.run_snapshot_ingest(spark, folder, str(tmp_path / "refused"), refuse_uncleanable=True)
    assert os.path.isdir(tmp_path / "refused" / "refused" / "snapshot_id=3")


def test_watermarked_counts_mark_open_hours_and_drop_late_records(spark, sf001, tmp_path):
    import datetime as dt

    folder = str(tmp_path / "in")
    table = pq.read_table(os.path.join(sf001, "change_records.parquet"))
    times = sorted(table.column("approx_created_at").to_pylist())
    cut = times[len(times) // 2]
    second = landing_with(sf001, folder, "change_records", lambda t: pc.less(t["approx_created_at"], cut))
    state = str(tmp_path / "state")

    def hours(rows, mark):
        counts = {}
        for t in rows:
            start = t.replace(minute=0, second=0, microsecond=0)
            counts[start] = counts.get(start, 0) + 1
        return {s: (n, s + dt.timedelta(hours=1) > mark) for s, n in counts.items()}

    first_rows = [t for t in times if t < cut]
    out = change_streams.run_watermarked_counts(spark, folder, state)
    got = {r["window_start"].replace(tzinfo=dt.timezone.utc): (r["n_records"], r["is_open"]) for r in out.collect()}
    assert got == hours(first_rows, max(first_rows) - dt.timedelta(minutes=10))
    second()
    out = change_streams.run_watermarked_counts(spark, folder, state)
    got = {r["window_start"].replace(tzinfo=dt.timezone.utc): (r["n_records"], r["is_open"]) for r in out.collect()}
    mark_1 = max(first_rows) - dt.timedelta(minutes=10)
    kept = first_rows + [t for t in times if t >= cut and t >= mark_1]  # records behind the watermark are dropped
    assert got == hours(kept, max(times) - dt.timedelta(minutes=10))


def test_resume_in_a_new_session_registers_versions_with_their_buckets(spark, sf001, tmp_path):
    straight = sync.replay(spark, sf001, str(tmp_path / "straight"))
    state = str(tmp_path / "stopped")
    sync.replay(spark, sf001, state, stop_after=1)
    # forget the catalog entry, as a new session would, and resume with other shuffle settings
    spark.sql(f"DROP TABLE {sync._version_table(spark, state, 1)}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        resumed = sync.replay(spark, sf001, state)
        assert spark_rows(resumed) == spark_rows(straight)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
