"""Survival of accounts in a case computed by hand, and gaps in chains of changes."""

import datetime as dt

from tidemark.plans import changes, survival
from tidemark.schemas import CHANGE_RECORDS


def test_open_accounts_leave_the_risk_without_closing(spark):
    rows = [
        ("saving", "2020-01-01T00:00:00Z", "2020-06-01"),  # closed in its first year
        ("saving", "2020-01-01", None),  # open for three years
        ("saving", "2022-01-01T10:00:00Z", None),  # open for a year
        ("saving", "2019-01-01", "2022-06-01"),  # closed after three years
        (None, "2022-12-31", None),
        ("saving", "2022-02-30", None),
        ("saving", "2022-01-01", "soon"),
        ("saving", "2022-01-01", "2021-01-01"),
        ("saving", None, None),
    ]
    accounts = spark.createDataFrame(rows, "type_of_account string, created_at string, deleted_at string")
    found = {(r[0], r[1]): (r[2], r[3], round(r[4], 9)) for r in survival.survival(accounts, "2023-01-02").collect()}
    assert found == {
        ("saving", 0): (4, 1, 0.75),
        ("saving", 1): (3, 0, 0.75),
        ("saving", 2): (2, 0, 0.75),
        ("saving", 3): (2, 1, 0.375),
        (None, 0): (1, 0, 1.0),
    }


def test_only_lost_records_make_a_gap(spark):
    at = lambda n: dt.datetime(2026, 3, 1, 0, n, tzinfo=dt.timezone.utc)
    image = lambda name: (1, "f", None, "A", "saving", "2020-01-01", name, 2020, None)
    key = ("A", 2020)
    # made-up records of one account: the change from "c" to "d" is missing
    rows = [
        ("1", "INSERT", "s/t/x", at(1), at(9), key, None, image("a")),
        ("2", "MODIFY", "s/t/x", at(2), at(2), key, image("a"), image("c")),
        ("2", "MODIFY", "s/t/x", at(2), at(5), key, image("a"), image("c")),
        ("3", "MODIFY", "s/t/x", at(4), at(4), key, image("d"), image("e")),
        ("4", "REMOVE", "s/t/x", at(5), at(5), key, image("e"), None),
        ("5", "INSERT", "s/t/x", at(6), at(6), key, None, image("f")),
        ("6", "MODIFY", "s/u/x", at(7), at(7), key, image("z"), image("y")),
    ]
    found = changes.chain_gaps(spark.createDataFrame(rows, CHANGE_RECORDS)).collect()
    assert [(r["previous_event_id"], r["event_id"]) for r in found] == [("2", "3")]
