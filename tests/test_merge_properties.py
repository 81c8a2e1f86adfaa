"""Merge laws on random small stores and snapshots (property-based)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import spark_rows
from tidemark.operators import merge as M
from tidemark.schemas import STORE

accounts = st.sampled_from(["A", "B", "C", "D", "7legacy"])
years = st.sampled_from([2019, 2020, None])
values = st.sampled_from(["x", "y", None])
deleted = st.sampled_from([None, None, "2026-01-01"])


# made-up account numbers and values drawn at random
@st.composite
def stores(draw):
    keys = draw(st.sets(st.tuples(accounts, st.sampled_from([2019, 2020])), max_size=6))
    return [(1, draw(values), "Ohio", a, "saving", "2020-01-01T00:00:00.000Z", "n", y, draw(deleted)) for a, y in sorted(keys)]


@st.composite
def snapshots(draw):
    rows = draw(st.lists(st.tuples(accounts, years, values, st.integers(1, 3)), max_size=8))
    return [
        (cid, g, "Texas", a, "saving", None if y is None else f"{y}-06-01T00:00:00.000Z", "n", y, None)
        for a, y, g, cid in rows
    ]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(store=stores(), snap=snapshots())
def test_merge_laws(spark, store, snap):
    target = spark.createDataFrame(store, STORE)
    snapshot = spark.createDataFrame(snap, STORE)
    merged = spark.createDataFrame(M.merge_snapshot(target, snapshot, "2026-03-01").collect(), M.merge_snapshot(target, snapshot, "2026-03-01").schema)
    after = M.store_rows(merged)
    keys = [(r["account_number"], r["created_at_year"]) for r in after.collect()]
    assert len(keys) == len(set(keys))
    assert all(k[1] is not None for k in keys)
    assert after.count() >= target.count()
    changes = M.merge_changes(merged)
    assert spark_rows(M.apply_changes(target, changes)) == spark_rows(after)
    again = M.merge_snapshot(after, snapshot, "2026-03-08")
    assert M.merge_changes(again).count() == 0
    one_plan = M.merge_history(target, snapshot.selectExpr("1 AS snapshot_id", "*"), {1: "2026-03-01"})
    assert spark_rows(one_plan) == spark_rows(after)
