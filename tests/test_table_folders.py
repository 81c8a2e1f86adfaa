"""Streams over tables that are stored as folders of files, as Spark writes them."""

import datetime as dt

import pytest

from tests.helpers import spark_rows
from tidemark.schemas import CHANGE_RECORDS
from tidemark.streaming import changes

SOURCE = "arn:aws:dynamodb:::table/accounts/stream"
NOON = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture
def folder(spark, tmp_path):
    """Five made-up change records, one delivered twice, in several files."""
    def record(n, name, delay=1):
        at = NOON + dt.timedelta(hours=n)
        return (f"e{n}", name, SOURCE, at, at + dt.timedelta(seconds=delay), (f"a{n}", 2026), None, None)

    rows = [record(0, "INSERT"), record(1, "INSERT"), record(1, "INSERT", 5), record(2, "MODIFY"), record(3, "REMOVE")]
    spark.createDataFrame(rows, CHANGE_RECORDS).repartition(3).write.parquet(str(tmp_path / "change_records.parquet"))
    return str(tmp_path)


def test_daily_digest_counts_every_file_of_a_folder(spark, folder):
    (day,) = changes.daily_change_digest(spark, folder).collect()
    assert tuple(day)[:5] == (NOON.date(), "accounts", 3, 1, 1)


def test_redeliveries_in_other_files_of_a_folder_are_dropped(spark, folder):
    found = changes.dedup_redelivered_changes(spark, folder).select("event_id", "arrived_at")
    assert spark_rows(found) == spark_rows(
        spark.createDataFrame([(f"e{n}", NOON + dt.timedelta(hours=n, seconds=1)) for n in range(4)], found.schema)
    )


def test_hourly_counts_cover_every_file_of_a_folder(spark, folder):
    counts = changes.watermarked_change_counts(spark, folder).orderBy("window_start").collect()
    assert [r["n_records"] for r in counts] == [1, 2, 1, 1]
