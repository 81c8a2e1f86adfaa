"""Edge cases of the column functions and cleaning operators, on rows built here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    derived_key,
    hash_bucket_choice,
    join_text,
    pretty_bytes,
    recode_legacy,
    table_name_from_source,
    year_text,
)
from tidemark.functions.states import canonical_state, is_valid_state_name
from tidemark.operators import clean


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_canonical_state_rules(spark):
    # made-up raw values, several deliberately misspelled or mis-cased
    cases = {
        "WA": "Washington",
        "TEXAS": "Texas",
        "washington, d.c.": "Washington, D.C.",
        "DC": "Washington, D.C.",
        "new mexico": "New Mexico",
        "TN": "Tennessee",
        "ny": "unknown",
        " Ohio": "unknown",
        "Ohio ": "unknown",
        "Oregn": "unknown",
        "": "unknown",
        "\u212aansas": "unknown",  # Kelvin sign, not an ASCII letter
        "ＴＥＸＡＳ": "unknown",
        "Hawaiʻi": "unknown",
        None: "unknown",
    }
    rows = one_col(spark, list(cases)).select("v", canonical_state("v").alias("s")).collect()
    assert {r["v"]: r["s"] for r in rows} == cases


def test_valid_state_names_exclude_codes_and_district(spark):
    rows = one_col(spark, ["Ohio", "OH", "Washington, D.C.", "ohio", None]).select(
        is_valid_state_name("v").alias("ok")
    ).collect()
    assert [r["ok"] for r in rows] == [True, False, False, False, None]


def test_recode_legacy_is_exact(spark):
    rows = one_col(spark, ["legacy", "Legacy", " legacy", None, "saving"]).select(recode_legacy("v").alias("t")).collect()
    assert [r["t"] for r in rows] == ["checking", "Legacy", " legacy", None, "saving"]


def test_year_text_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2020-01-01T00:30:00Z",)], "s string").select(F.to_timestamp("s").alias("t"))
    assert df.select(year_text("t")).first()[0] == "2020"


def test_join_text_skips_nulls_and_keeps_spaces(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("a ", "b")], "f string, l string")
    assert [r[0] for r in df.select(join_text(" ", "f", "l")).collect()] == ["a", "", "a  b"]


def test_derived_key_needs_every_part(spark):
    df = spark.createDataFrame([(None, 8, "legacy"), (None, 8, None), ("A1", 8, "legacy")], "n string, id long, t string")
    assert [r[0] for r in df.select(derived_key("n", "id", "t")).collect()] == ["8legacy", None, "A1"]


def test_null_policy_order_is_visible(spark):
    df = spark.createDataFrame([(8, None, None)], "customer_id long, account_number string, type_of_account string")
    key = ("account_number", "customer_id", "type_of_account")
    fill_first = clean.fill_derived_key(clean.fill_constant(df, ["type_of_account"], "unknown"), *key)
    derive_first = clean.fill_constant(clean.fill_derived_key(df, *key), ["type_of_account"], "unknown")
    assert fill_first.first()["account_number"] == "8unknown"
    assert derive_first.first()["account_number"] is None


def test_fill_skips_columns_of_other_types(spark):
    df = spark.createDataFrame([(None, None)], "customer_id long, state string")
    row = clean.fill_constant(df, ["customer_id", "state"], "unknown").first()
    assert row["customer_id"] is None and row["state"] == "unknown"


def test_drop_all_and_any(spark):
    df = spark.createDataFrame([(None, None), (1, None), (1, "x")], "a long, b string")
    assert clean.drop_all_null(df).count() == 2
    assert clean.drop_any_null(df).count() == 1


def test_merged_name_may_replace_one_of_its_parts(spark):
    df = spark.createDataFrame([("a", "b")], "name string, last string")
    out = clean.merge_into_name(df, ["name", "last"])
    assert out.columns == ["name"] and out.first()["name"] == "a b"


def test_conform_lengths_rejects_long_values(spark):
    df = spark.createDataFrame([("12345678901",)], "customer_id string")
    with pytest.raises(Exception):
        clean.conform_lengths(df, {"customer_id": 10}).collect()
    ok = spark.createDataFrame([("1234567890",), (None,)], "customer_id string")
    assert clean.conform_lengths(ok, {"customer_id": 10}).count() == 2


def test_apply_column_rule_without_rule_is_identity(spark):
    df = spark.createDataFrame([("x",)], "gender string")
    assert clean.apply_column_rule(df, "gender").first()["gender"] == "x"


def test_pretty_bytes_units(spark):
    values = [0, 10239, 10240, 10240 * 1024 - 513, 10240 * 1024 - 1, 5 * 1024**4 * 1024]
    got = [r[0] for r in one_col(spark, values, "long").select(pretty_bytes("v")).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "10239 kB", "10 MB", "5120 TB"]


def test_hash_bucket_choice_matches_md5_rule(spark):
    values = ["saving", "checking", "trading", "forex", "retirement"]
    ids = ["3cc835e8-fe8e-4fb0-a820-d494ba4a83de", "x", "", None]
    got = [r[0] for r in one_col(spark, ids).select(hash_bucket_choice("v", values, "feed:")).collect()]
    want = [None if i is None else values[int(hashlib.md5(("feed:" + i).encode()).hexdigest()[:8], 16) % 5] for i in ids]
    assert got == want


def test_table_name_from_source(spark):
    sources = [
        "store:zz:0:table/customer_account/stream/2026-02-01T00:00:00.000",
        "store:zz:0:table/customer-archive/stream/1",
        "store:zz:0:table/customer_profile",
        "no slashes",
    ]
    got = [r[0] for r in one_col(spark, sources).select(table_name_from_source("v")).collect()]
    assert got == ["customer_account", "customer-archive", "unknown", "unknown"]


def test_string_udf_sees_none_for_null(spark):
    from tidemark.functions.udf import string_udf

    shout = string_udf(lambda s: None if s is None else s.upper() + "!")
    got = [r[0] for r in one_col(spark, ["a", None, ""]).select(shout("v")).collect()]
    assert got == ["A!", None, "!"]
