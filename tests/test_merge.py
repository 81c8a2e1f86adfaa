"""Keyed merge semantics on rows built here: every case of the sync rules."""

from tests.helpers import spark_rows
from tidemark.operators import merge as M
from tidemark.schemas import STORE

AS_OF = "2026-03-01"


def store_row(acct, year, created="2020-01-01T00:00:00.000Z", cid=1, type_="saving", deleted=None, state="Ohio"):
    return (cid, "male", state, acct, type_, created, "A B", year, deleted)


def frames(spark):
    # made-up store and snapshot rows, one per case of the sync rules
    target = spark.createDataFrame(
        [
            store_row("A1", 2020),  # same row again: unchanged
            store_row("A2", 2020),  # new values: updated
            store_row("A3", 2020),  # account absent: soft-deleted
            store_row("A4", 2020, deleted="2026-01-01"),  # absent and already deleted: kept
            store_row("A5", 2020, deleted="2026-01-01"),  # back again: revived
            store_row("A6", 2019),  # reappears under 2020: stays live
            store_row("A9", 2018),  # present only in a rejected row: stays live
        ],
        STORE,
    )
    staged = spark.createDataFrame(
        [
            store_row("A1", 2020),
            store_row("A2", 2020, state="Texas"),
            store_row("A5", 2020),
            store_row("A6", 2020),
            store_row("A7", 2021),
            store_row("A8", 2022, created="2022-01-01T00:00:00.000Z", cid=5),
            store_row("A8", 2022, created="2022-06-01T00:00:00.000Z", cid=4),
            store_row("A8", 2022, created="2022-06-01T00:00:00.000Z", cid=3),
        ],
        STORE,
    )
    rejected = spark.createDataFrame([store_row("A9", None, created=None)], STORE)
    return target, staged, staged.unionByName(rejected)


def test_sync_cases(spark):
    target, _, snapshot = frames(spark)
    merged = M.merge_snapshot(target, snapshot, AS_OF)
    got = {(r["account_number"], r["created_at_year"]): r for r in merged.collect()}
    outcome = {k: r["outcome"] for k, r in got.items()}
    assert outcome == {
        ("A1", 2020): M.UNCHANGED,
        ("A2", 2020): M.UPDATED,
        ("A3", 2020): M.SOFT_DELETED,
        ("A4", 2020): M.UNTOUCHED,
        ("A5", 2020): M.REVIVED,
        ("A6", 2019): M.UNTOUCHED,
        ("A6", 2020): M.INSERTED,
        ("A7", 2021): M.INSERTED,
        ("A8", 2022): M.INSERTED,
        ("A9", 2018): M.UNTOUCHED,
    }
    assert got[("A2", 2020)]["state"] == "Texas"
    assert got[("A3", 2020)]["deleted_at"] == AS_OF
    assert got[("A4", 2020)]["deleted_at"] == "2026-01-01"
    assert got[("A5", 2020)]["deleted_at"] is None
    assert got[("A6", 2019)]["deleted_at"] is None
    assert got[("A9", 2018)]["deleted_at"] is None
    # latest created_at wins, then the greatest customer id
    assert got[("A8", 2022)]["customer_id"] == 4


def test_upsert_only_and_soft_delete_only(spark):
    target, _, snapshot = frames(spark)
    upserted = {r["account_number"]: r for r in M.merge_snapshot(target, snapshot, AS_OF, soft_delete=False).collect()
                if r["created_at_year"] == 2020}
    assert upserted["A3"]["deleted_at"] is None and upserted["A2"]["state"] == "Texas"
    deleted = {(r["account_number"], r["created_at_year"]): r for r in
               M.merge_snapshot(target, snapshot, AS_OF, upsert=False).collect()}
    assert deleted[("A3", 2020)]["deleted_at"] == AS_OF
    assert deleted[("A2", 2020)]["state"] == "Ohio"
    assert deleted[("A5", 2020)]["deleted_at"] == "2026-01-01"
    assert ("A7", 2021) not in deleted


def test_one_per_key_orders_nulls_last(spark):
    rows = spark.createDataFrame(
        [store_row("K", 2020, cid=None), store_row("K", 2020, cid=2), store_row("K", 2020, cid=1)], STORE
    )
    assert M.one_per_key(rows).first()["customer_id"] == 2


def test_changes_match_diff_and_replay_back(spark):
    target, _, snapshot = frames(spark)
    merged = M.merge_snapshot(target, snapshot, AS_OF)
    after = M.store_rows(merged)
    changes = M.merge_changes(merged)
    assert spark_rows(changes) == spark_rows(M.diff_by_key(target, after))
    assert spark_rows(M.apply_changes(target, changes)) == spark_rows(after)
    names = {r["event_name"] for r in changes.collect()}
    assert names == {"INSERT", "MODIFY"}


def test_sync_is_idempotent(spark):
    target, _, snapshot = frames(spark)
    once = M.store_rows(M.merge_snapshot(target, snapshot, AS_OF))
    once = spark.createDataFrame(once.collect(), STORE)
    twice = M.merge_snapshot(once, snapshot, "2026-03-08")
    assert M.merge_changes(twice).count() == 0
    assert spark_rows(M.store_rows(twice)) == spark_rows(once)


def test_empty_snapshot_soft_deletes_every_live_row(spark):
    target, _, _ = frames(spark)
    empty = spark.createDataFrame([], STORE)
    merged = M.merge_snapshot(target, empty, AS_OF)
    rows = {r["account_number"]: r["deleted_at"] for r in merged.collect()}
    assert rows["A4"] == "2026-01-01" and rows["A5"] == "2026-01-01"
    assert all(v == AS_OF for k, v in rows.items() if k not in ("A4", "A5"))


def test_remove_records_from_diff(spark):
    before = spark.createDataFrame([store_row("R", 2020), store_row("M", 2020)], STORE)
    after = spark.createDataFrame([store_row("M", 2020, type_=None)], STORE)
    diff = {r["account_number"]: r["event_name"] for r in M.diff_by_key(before, after).collect()}
    assert diff == {"R": "REMOVE", "M": "MODIFY"}
    assert spark_rows(M.apply_changes(before, M.diff_by_key(before, after))) == spark_rows(after)


def test_merge_of_repeated_and_incomplete_rows(spark):
    row = lambda account, year: (1, "male", "Ohio", account, "saving", "2019-01-01", "Ann Lee", year, None)
    store = [row(None, 2019), row("a", None), row("b", 2019), row("b", 2019), row("c", 2019)]
    snapshot = [row("a", 2020), row("b", 2019), row("b", 2021), row("c", None), row(None, 2020), row("d", 2020), row("e", None)]
    merged = M.merge_snapshot(spark.createDataFrame(store, STORE), spark.createDataFrame(snapshot, STORE), "2026-01-01")
    got = merged.select("account_number", "created_at_year", "deleted_at", "outcome").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [
            (None, 2019, "2026-01-01", "soft_deleted"),
            ("a", None, None, "untouched"),
            ("a", 2020, None, "inserted"),
            ("b", 2019, None, "unchanged"),
            ("b", 2019, None, "unchanged"),
            ("b", 2021, None, "inserted"),
            ("c", 2019, None, "untouched"),
            ("d", 2020, None, "inserted"),
        ],
        key=str,
    )


def test_merge_reads_store_and_snapshot_once(spark, tmp_path):
    for name in ("store", "snapshot"):
        spark.createDataFrame([], STORE).write.parquet(f"{tmp_path}/{name}")
    read = lambda name: spark.read.schema(STORE).parquet(f"{tmp_path}/{name}")
    merged = M.merge_snapshot(read("store"), read("snapshot"), "2026-01-01")
    assert merged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
