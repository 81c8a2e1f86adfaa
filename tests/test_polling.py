"""Batches by count or waiting time against a plain loop, in one run and over restarts."""

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import plain, spark_rows
from tidemark.streaming import polling


def expected(rows, max_rows=100, wait=60):
    """Follow the records of each source one by one."""
    out, by_source = [], {}
    for r in rows:
        by_source.setdefault(r["event_source"], []).append((r["arrived_at"], r["event_id"], r["event_name"]))
    for source, records in by_source.items():
        batches = []
        for record in sorted(records):
            if not batches or len(batches[-1]) == max_rows or record[0] - batches[-1][0][0] >= dt.timedelta(seconds=wait):
                batches.append([])
            batches[-1].append(record)
        table = re.search("/([^/]+)/", source)
        for number, batch in enumerate(batches, 1):
            i, r, m = (sum(n == name for _, _, n in batch) for name in ("INSERT", "REMOVE", "MODIFY"))
            text = f"Received {i} new record(s), deleted {r} record(s), and modified {m} record(s) from {table[1] if table else 'unknown'} table."
            out.append((source, number, plain(batch[0][0]), plain(batch[-1][0]), len(batch), text))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_equal_a_plain_loop(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = pq.read_table(f"{root}/change_records.parquet").to_pylist()
    assert sorted(spark_rows(polling.polled_change_digests(spark, root)), key=str) == expected(rows)


def test_restarts_publish_every_record_once_from_the_start_position(spark, data_dir, tmp_path):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "change_records.parquet"))
    rows = sorted(table.to_pylist(), key=lambda r: r["arrived_at"])
    root, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(root)
    start = rows[len(rows) // 10]["arrived_at"]
    cuts = [0, len(rows) // 3, len(rows) // 3 + 7, 2 * len(rows) // 3, len(rows)]
    published = []
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = pa.Table.from_pylist(rows[a:b], table.schema)
        pq.write_table(part, f"{root}/change_records{f'-{n}' if n else ''}.parquet")
        found = polling.run_polled_digests(spark, root, state, start=start)
        assert sorted(spark_rows(found), key=str) == expected([r for r in rows[:b] if r["arrived_at"] >= start])
        outbox = {(r["event_source"], r["batch_no"]): tuple(r)[:6] for r in spark.read.parquet(f"{state}/outbox").collect()}
        assert all(outbox[key] == row for key, row in (published[-1] if published else {}).items())  # what is out stays as it is
        published.append(outbox)
    assert len(published[-1]) > len(published[0])
    again = polling.run_polled_digests(spark, root, state, start=start)  # nothing new
    assert again.count() == len(expected([r for r in rows if r["arrived_at"] >= start]))
