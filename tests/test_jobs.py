"""Jobs without exact DuckDB SQL, checked by brute force, bounds or laws."""

import csv
import glob
import hashlib
import io
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, spark_rows
from tidemark.functions.states import canonical_state
from tidemark.plans import approx, changes, snapshots, sync
from tidemark.sources import tables


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_customers_by_state_within_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r[0], r[1]): r[2] for r in approx.approx_customers_by_state(spark, root).collect()}
    customers = tables.customer_snapshots(spark, root).where(F.col("customer_id").isNotNull())
    exact = customers.groupBy("snapshot_id", canonical_state("state").alias("s")).agg(F.count_distinct("customer_id"))
    want = {(r[0], r[1]): r[2] for r in exact.collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        allowed = 0.05 * n if n >= 1000 else 50
        assert abs(got[k] - n) <= allowed, (k, got[k], n)


def test_heavy_hitters_meet_their_bounds(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in approx.heavy_hitter_owners(spark, sf01).collect()}
    accounts = tables.account_snapshots(spark, sf01).where(F.col("customer_id").isNotNull())
    n = {r[0]: r[1] for r in accounts.groupBy("snapshot_id").count().collect()}
    counts = {(r[0], r[1]): r[2] for r in accounts.groupBy("snapshot_id", "customer_id").count().collect()}
    for (s, c), k in counts.items():
        if k >= 0.01 * n[s]:
            assert (s, c) in got
        if k < 0.009 * n[s]:
            assert (s, c) not in got
    for (s, c), est in got.items():
        assert abs(est - counts[(s, c)]) <= 0.001 * n[s]


def test_sampled_null_percent_within_three_sigma(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = approx.sampled_null_percent(spark, root).collect()
    accounts = tables.account_snapshots(spark, root)
    sizes = {r[0]: r[1] for r in accounts.groupBy("snapshot_id").count().collect()}
    exact = {}
    for c in approx.SAMPLED_COLUMNS:
        for r in accounts.groupBy("snapshot_id").agg(F.avg(F.col(c).isNull().cast("double"))).collect():
            exact[(r[0], c)] = 100 * r[1]
    for r in got:
        p = exact[(r["snapshot_id"], r["column_name"])]
        sigma = 100 * math.sqrt((p / 100) * (1 - p / 100) / r["sampled_rows"])
        assert abs(r["est_null_pct"] - p) <= max(3 * sigma, 1e-9) + 1e-9
        n = sizes[r["snapshot_id"]]
        # Independent Bernoulli draws: the sample size is Binomial(n, 0.01).
        assert abs(r["sampled_rows"] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_a_snapshot_without_sampled_rows_is_listed(spark, sf001):
    got = approx.sampled_null_percent(spark, sf001, fraction=0.0).collect()
    assert len(got) == 3 * len(approx.SAMPLED_COLUMNS)
    assert {(r["sampled_rows"], r["est_null_pct"]) for r in got} == {(0, None)}


def test_lag_quantiles_rank_error(spark, sf01):
    got = changes.approx_change_lag_quantiles(spark, sf01).collect()
    con = duck(sf01)
    lags = con.execute(
        "SELECT coalesce(nullif(regexp_extract(event_source, '/([^/]+)/', 1), ''), 'unknown'), "
        "(epoch_us(arrived_at) - epoch_us(approx_created_at)) / 1000000.0 FROM change_records"
    ).fetchall()
    by_table = {}
    for t, lag in lags:
        by_table.setdefault(t, []).append(float(lag))
    for r in got:
        values = sorted(by_table[r["table_name"]])
        n = len(values)
        assert r["n_records"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - r[col]) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r["table_name"], col)


def test_quarantine_plus_clean_is_the_input(spark, odd):
    judged = snapshots.quarantine_reasons(tables.account_snapshots(spark, odd), tables.customer_snapshots(spark, odd))
    assert spark_rows(judged.drop("reason")) == spark_rows(tables.account_snapshots(spark, odd))
    quarantined = snapshots.quarantine_bad_accounts(spark, odd)
    assert quarantined.count() == judged.where(F.col("reason").isNotNull()).count()


def test_replay_reports_are_consistent(spark, sf001):
    store = sync.replay_snapshot_history(spark, sf001)
    n_store = store.count()
    counts = {r["snapshot_id"]: r for r in sync.sync_outcome_counts(spark, sf001).collect()}
    assert counts[3]["store_rows"] == n_store
    for r in counts.values():
        kept = r["staged"] - r["collisions_dropped"]
        assert r["inserted"] + r["updated"] + r["unchanged"] + r["revived"] == kept
    live = store.where(F.col("deleted_at").isNull())
    rollup = {(r["level"], r["state"], r["type_of_account"]): r for r in sync.live_accounts_rollup(spark, sf001).collect()}
    assert rollup[("total", None, None)]["n_accounts"] == live.count()
    assert rollup[("total", None, None)]["n_customers"] == live.select("customer_id").distinct().count()
    summary = sync.customer_account_summary(spark, sf001)
    assert summary.agg(F.sum("live_accounts")).first()[0] == live.count()
    ghosts = sync.year_change_ghosts(spark, sf001)
    per = live.groupBy("account_number").agg(F.count_distinct("created_at_year").alias("y")).where("y > 1")
    assert ghosts.count() == live.join(per, "account_number", "left_semi").count()


def test_audits_agree_with_outcome_counts(spark, sf001):
    from tidemark.plans import audits

    counts = {r["snapshot_id"]: r for r in sync.sync_outcome_counts(spark, sf001).collect()}
    for r in audits.snapshot_sync_digest(spark, sf001).collect():
        c = counts[r["snapshot_id"]]
        assert r["inserts"] == c["inserted"] and r["removes"] == 0
        assert r["modifies"] == c["updated"] + c["revived"] + c["soft_deleted"]
    report = {r["snapshot_id"]: r for r in audits.store_integrity_report(spark, sf001).collect()}
    assert sorted(report) == [0, 1, 2, 3]
    for sid, r in report.items():
        assert r["duplicate_keys"] == 0 and r["null_key_rows"] == 0 and r["lost_keys"] == 0 and r["restamped_rows"] == 0
        if sid:
            assert r["n_rows"] == counts[sid]["store_rows"]
