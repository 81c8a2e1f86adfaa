"""Findings over two streams, range profiles from summaries, and changes with the account of their time."""

import datetime as dt
import math
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import duck, duck_rows, plain, spark_rows
from tidemark.operators.intervals import unmatched_within
from tidemark.plans import sql as duck_sql
from tidemark.plans import store_history, summaries
from tidemark.streaming import matching


def test_findings_do_not_depend_on_restarts_or_order(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd")
    root, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(root)
    os.symlink(f"{source}/snapshot_manifests.parquet", f"{root}/snapshot_manifests.parquet")
    changes = pq.read_table(f"{source}/change_records.parquet")
    late = pc.greater(changes["approx_created_at"], dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc))
    pq.write_table(changes.filter(late), f"{root}/change_records.parquet")  # the later changes come first
    matching.run_matching(spark, root, state)
    pq.write_table(changes.filter(pc.invert(late)), f"{root}/change_records-2.parquet")
    found = matching.run_matching(spark, root, state)
    assert spark_rows(found) == duck_rows(duck(source), duck_sql.load("match_changes_to_snapshots"))


def test_bounds_of_the_time_span(spark):
    at = lambda seconds: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
    starts = spark.createDataFrame([(1, at(0)), (2, at(1000)), (None, at(5000)), (None, at(5000))], "id int, start timestamp")
    events = spark.createDataFrame([("a", at(99.999999)), ("b", at(100)), ("c", at(999)), (None, at(5000)), ("b", at(100))], "event string, at timestamp")
    silent, alone = unmatched_within(starts, events, "start", "at", 100)
    assert [r["id"] for r in silent.collect()] == [2]
    assert sorted(r["event"] for r in alone.collect()) == ["b", "c"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_profiles_stay_within_their_errors(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck(root)
    rows = summaries.snapshot_range_profile(spark, root).collect()
    assert len(rows) == 6 * 9
    for r in rows:
        where = f"FROM {r['table_name']} WHERE snapshot_id BETWEEN {r['from_snapshot']} AND {r['to_snapshot']}"
        c = r["column_name"]
        n, nulls, distinct = con.execute(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) {where}").fetchone()
        assert (r["n_rows"], r["n_nulls"]) == (n, nulls) and abs(r["est_distinct"] - distinct) <= 0.05 * distinct + 1
        if c == "created_at":
            values = [v for (v,) in con.execute(f"SELECT {c} {where} AND {c} IS NOT NULL ORDER BY 1").fetchall()]
            low, high = values[max(0, math.floor(0.49 * len(values)) - 1)], values[min(len(values) - 1, math.ceil(0.51 * len(values)))]
            assert plain(low) <= plain(r["est_median"]) <= plain(high)
        else:
            assert r["est_median"] is None


def test_a_new_summary_changes_only_ranges_that_reach_it(spark, data_dir, tmp_path):
    root, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "summaries")
    for snapshot_id in (3, 1):
        summaries.add_summary(spark, root, folder, snapshot_id)
    before = spark_rows(summaries.profile_ranges(spark, folder).where("from_snapshot = to_snapshot"))
    summaries.add_summary(spark, root, folder, 2)
    after = summaries.profile_ranges(spark, folder)
    assert spark_rows(after.where("from_snapshot = to_snapshot AND from_snapshot <> 2")) == before
    assert after.count() == 6 * 9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_get_the_version_of_their_time(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    versions = {}
    for v in store_history.account_store_history(spark, root).collect():
        versions.setdefault((v["account_number"], v["created_at_year"]), []).append(v)
    utc = lambda day: dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    want = []
    for r in pq.read_table(f"{root}/change_records.parquet").to_pylist():
        if "/customer_account/" not in r["event_source"]:
            continue
        key, at = (r["keys"]["account_number"], r["keys"]["created_at_year"]), r["approx_created_at"].astimezone(dt.timezone.utc)
        held = [v for v in versions.get(key, []) if (v["valid_from"] is None or at >= utc(v["valid_from"])) and (v["valid_to"] is None or at < utc(v["valid_to"]))]
        known = [held[0][c] if held else None for c in ("version_no", "customer_id", "name", "gender", "state", "type_of_account", "deleted_at")]
        assert len(held) < 2
        want.append((r["event_id"], r["event_name"], plain(at), *key, *known))
    assert any(w[5] and w[5] > 1 for w in want)
    assert spark_rows(store_history.changes_with_known_account(spark, root)) == sorted(want, key=lambda row: tuple((v is None, str(v)) for v in row))
