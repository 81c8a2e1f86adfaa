"""Row versions of the store and taking a snapshot back, against plain comparisons of store versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidemark.operators.merge import apply_changes, merge_history
from tidemark.operators.customer_accounts import stage_rows
from tidemark.plans import clusters, snapshots, store_history, sync
from tidemark.plans.cleaning import cleaned_rows
from tidemark.schemas import STORE, STORE_COLUMNS
from tidemark.session import work_dir
from tidemark.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    state = work_dir(spark, "test_store_history")
    return root, state, sync.replay(spark, root, state)


def test_row_versions_equal_a_walk_over_all_store_versions(spark, replayed):
    root, state, _ = replayed
    key = lambda r: (r["account_number"], r["created_at_year"])
    held = {key(r): [[tuple(r), None, None]] for r in tables.account_store(spark, root).select(*STORE_COLUMNS).collect()}
    for snapshot_id, as_of in sync.snapshot_dates(spark, root):
        day = dt.date.fromisoformat(as_of)
        version = spark.read.parquet(sync.store_version_path(state, snapshot_id)).select(*STORE_COLUMNS)
        for r in version.collect():
            past = held.setdefault(key(r), [])
            if not past or past[-1][0] != tuple(r):
                if past:
                    past[-1][2] = day
                past.append([tuple(r), day, None])
    want = {(*row, n, begin, end) for past in held.values() for n, (row, begin, end) in enumerate(past, 1)}
    got = [tuple(r) for r in store_history.row_versions(spark, root, state).collect()]
    assert len(got) == len(want) and set(got) == want


def test_rows_that_still_hold_are_the_current_store(spark, replayed):
    root, state, store = replayed
    open_rows = store_history.row_versions(spark, root, state).where("valid_to IS NULL").select(*STORE_COLUMNS)
    assert spark_rows(open_rows) == spark_rows(store)


@pytest.mark.parametrize("faulty", [1, 2, 3])
def test_retracting_a_snapshot_gives_the_store_without_it(spark, replayed, faulty):
    root, state, store = replayed
    changes = store_history.retract_snapshot(spark, root, state, faulty)
    dates = {n: day for n, day in sync.snapshot_dates(spark, root) if n != faulty}
    rows = stage_rows(cleaned_rows(spark, root), keep_rejects=True)
    without = merge_history(tables.account_store(spark, root), rows, dates)
    assert changes.count() > 0
    assert spark_rows(apply_changes(store, changes)) == spark_rows(without)
    for n, _ in sync.snapshot_dates(spark, root):
        assert spark.read.parquet(sync.store_version_path(state, n)).count() > 0


def test_a_corrected_store_becomes_current_and_later_snapshots_go_on_from_it(spark, sf001):
    state = work_dir(spark, "test_retraction")
    rows = stage_rows(cleaned_rows(spark, sf001), keep_rejects=True)
    dates = dict(sync.snapshot_dates(spark, sf001))
    without = lambda *away: spark_rows(
        merge_history(tables.account_store(spark, sf001), rows, {n: d for n, d in dates.items() if n not in away})
    )
    sync.replay(spark, sf001, state, stop_after=2)
    store_history.retract_snapshot(spark, sf001, state, 2, make_current=True)
    assert spark_rows(sync.current_store(spark, sf001, state)[0]) == without(2, 3)
    assert spark_rows(sync.replay(spark, sf001, state)) == without(2)
    store_history.retract_snapshot(spark, sf001, state, 1, make_current=True)
    assert spark_rows(sync.current_store(spark, sf001, state)[0]) == without(1, 2)


def test_purged_rows_move_to_the_archive_and_later_syncs_go_on_without_them(spark, sf001):
    state = work_dir(spark, "test_purge")
    before = sync.replay(spark, sf001, state, stop_after=2)
    today = "2026-03-31"
    age = lambda r: (dt.date.fromisoformat(today) - dt.date.fromisoformat(r[8])).days if r[8] else -1
    removed = spark_rows(sync.purge_expired(spark, sf001, state, today))
    remaining = spark_rows(sync.current_store(spark, sf001, state)[0])
    assert removed == [r for r in spark_rows(before) if age(r) >= 90] and removed
    assert remaining == [r for r in spark_rows(before) if age(r) < 90]
    assert sync.purge_expired(spark, sf001, state, today).isEmpty()
    assert spark_rows(sync.current_store(spark, sf001, state)[0]) == remaining
    assert spark_rows(spark.read.parquet(f"{state}/archive").select(*STORE_COLUMNS)) == removed
    rows = stage_rows(cleaned_rows(spark, sf001), keep_rejects=True)
    third = {n: day for n, day in sync.snapshot_dates(spark, sf001) if n == 3}
    want = spark_rows(merge_history(sync.current_store(spark, sf001, state)[0], rows, third))
    assert spark_rows(sync.replay(spark, sf001, state)) == want
    # Taking the third snapshot back leads to the purged version that it was synced into.
    store_history.retract_snapshot(spark, sf001, state, 3, make_current=True)
    assert spark_rows(sync.current_store(spark, sf001, state)[0]) == remaining


def test_rows_without_a_valid_deletion_date_are_never_purged(spark, tmp_path, sf001):
    root, state = str(tmp_path), work_dir(spark, "test_purge_dates")
    ends = [None, "", "soon", "2020-02-30", "2020-1-01", "2020-01-01 ", "2020-01-01", "2026-01-02", "2026-01-01"]
    rows = [(n, "male", "Ohio", f"a{n}", "saving", "2019-01-01", "Ann Lee", 2019, end) for n, end in enumerate(ends)]
    spark.createDataFrame(rows, STORE).write.parquet(f"{root}/account_store.parquet")
    for name in ("customer_snapshots", "account_snapshots"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    store, _ = sync.current_store(spark, root, state)
    with pytest.raises(ValueError):
        sync.purge_expired(spark, root, state, "2026-04-01")
    sync.apply_snapshot(spark, root, state, store, 1, "2026-04-01")
    removed = sync.purge_expired(spark, root, state, "2026-04-01")
    assert sorted(r["account_number"] for r in removed.collect()) == ["a6", "a8"]


def test_master_record_takes_missing_values_from_earlier_snapshots(spark, tmp_path):
    rows = [
        (1, 7, "Ann", "Lee", "female", "tx"),
        (2, 7, " ", "Li", "Unknown", "TX"),
        (2, 7, None, "Lee", None, "nowhere"),
        (3, 7, "", None, None, None),
        (1, 8, None, None, None, None),
        (1, None, "Bo", None, None, None),
    ]
    schema = "snapshot_id int, customer_id long, first_name string, last_name string, gender string, state string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/customer_snapshots.parquet")
    got = spark_rows(snapshots.customer_master_records(spark, str(tmp_path)))
    assert got == [
        (7, "Ann", "Lee", "female", "Texas", 3, 4),
        (8, "unknown", "unknown", "unknown", "unknown", 1, 0),
    ]


def test_idle_time_is_split_at_midnight(spark, tmp_path):
    def event(n, time, cluster, state):
        return (f"e{n}", dt.datetime.fromisoformat(time), "aws.emr", "EMR Cluster State Change", (cluster, "c", state, ""))

    rows = [
        event(1, "2026-03-01T22:00:00+00:00", "a", "RUNNING"),
        event(2, "2026-03-01T23:00:00+00:00", "a", "waiting"),
        event(2, "2026-03-01T23:00:00+00:00", "a", "waiting"),
        event(3, "2026-03-02T02:00:00+00:00", "a", "TERMINATED"),
        event(4, "2026-03-02T03:00:00+00:00", "b", "STARTING"),
        event(5, "2026-03-02T04:00:00+00:00", "c", "TERMINATING"),
    ]
    detail = "struct<cluster_id: string, name: string, state: string, message: string>"
    schema = f"event_id string, event_time timestamp, source string, detail_type string, detail {detail}"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/cluster_status_events.parquet")
    got = spark_rows(clusters.cluster_idle_time_daily(spark, str(tmp_path)).orderBy(F.col("day")))
    assert got == [
        (dt.date(2026, 3, 1), 1, 7200.0, 3600.0, 0.5),
        (dt.date(2026, 3, 2), 2, 10800.0, 7200.0, round(2 / 3, 6)),
    ]
