"""Inclusions, keys and dependencies against brute force."""

import os
import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests.helpers import duck
from tidemark.operators import discovery as operators
from tidemark.plans import discovery


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inclusions_equal_comparing_each_pair(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck(root)
    found = {(r[0], r[1]): tuple(r)[2:] for r in discovery.column_inclusions(spark, root).collect()}
    columns = {}
    for table in ("customer_snapshots", "account_snapshots", "account_store", "snapshot_manifests"):
        for name, kind, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            if kind in ("INTEGER", "BIGINT", "VARCHAR"):
                values = {v for (v,) in con.execute(f"SELECT DISTINCT {name} FROM {table} WHERE {name} IS NOT NULL").fetchall()}
                columns[f"{table}.{name}"] = (kind == "VARCHAR", values)
    want = {}
    for a, (text, values) in columns.items():
        for b, (other_text, others) in columns.items():
            if a != b and text == other_text:
                missing = len(values - others)
                want[a, b] = (len(values), missing, missing / len(values) if values else None)
    assert found == want


def test_inclusions_of_columns_without_values(spark):
    empty = spark.createDataFrame([(None, None)], "a int, s string")
    full = spark.createDataFrame([(1, ""), (2, "x")], "a long, s string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in operators.inclusions({"e": empty, "f": full}).collect()}
    assert found == {("e.a", "f.a"): (0, 0, None), ("f.a", "e.a"): (2, 2, 1.0), ("e.s", "f.s"): (0, 0, None), ("f.s", "e.s"): (2, 2, 1.0)}
    nothing = operators.inclusions({"e": empty.limit(0), "f": full.limit(0)}).collect()
    assert len(nothing) == 4 and all(r["n_values"] == 0 for r in nothing)


def brute_force(rows, columns, share=100):
    rows = set(rows)
    total, found = len(rows), []
    part = lambda row, s: tuple(row[columns.index(c)] for c in s)
    for dependent in [None, *columns]:
        minimal = []
        for size in range(len(columns) + 1):
            for s in combinations(sorted(c for c in columns if c != dependent), size):
                if any(set(m) <= set(s) for m in minimal):
                    continue
                groups = {}
                for row in rows:
                    groups.setdefault(part(row, s), Counter())[part(row, [dependent]) if dependent else row] += 1
                exceptions = total - sum(max(g.values()) for g in groups.values())
                if exceptions * share <= total:
                    minimal.append(s)
                    found.append(("dependency" if dependent else "key", ",".join(s), dependent, exceptions, exceptions / total))
    return sorted(found, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_and_dependencies_equal_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found = [tuple(r) for r in discovery.keys_and_dependencies(spark, root).collect()]
    for table in ("customer_snapshots", "account_snapshots"):
        df = spark.read.parquet(f"{root}/{table}.parquet")
        want = brute_force([tuple(r) for r in df.collect()], df.columns)
        assert sorted([r[1:] for r in found if r[0] == table], key=str) == want


def test_small_tables(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", None), (3, "b", None), (None, "b", None)]
    df = spark.createDataFrame(rows, "id int, s string, n string")
    assert sorted(operators.keys_and_dependencies(df), key=str) == brute_force(rows, df.columns)
    assert operators.keys_and_dependencies(df.limit(0)) == []
    assert sorted(operators.keys_and_dependencies(df.limit(1)), key=str) == brute_force(rows[:1], df.columns)


def test_rows_move_once_for_many_sets(spark):
    """Else what is moved grows with the number of column sets, which doubles with every column."""
    rows = [(n, n // 2, n % 7, None if n % 10 else n) for n in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    sets = [frozenset(s) for s in (("a", "b"), ("a", "c"), ("a", "b", "c"), ("a", "b", "c", "d"))]
    plan = operators._stay(operators._groups(df, "a", sets, 3000), "a", sets, [["b"], ["c"], ["b", "c"], ["d"]], df.columns)
    moved = [line for line in plan._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert len(moved) == 2  # the rows, and the sums of each set
    assert sorted(operators.keys_and_dependencies(df), key=str) == brute_force(rows, df.columns)


def mixed_table(seed):
    """``a`` follows from three narrow columns together, with a frequent value, missing ones and a few exceptions; ``b`` follows from ``a``."""
    draw, rows = random.Random(seed), []
    for place in product(range(11), repeat=3):
        a = draw.choice([None, 0, 1]) if draw.random() < 0.15 else draw.randrange(2, 400)
        for s in range(draw.randrange(1, 3)):
            seen = a if draw.random() < 0.998 else 5
            rows.append((*place, s, seen, None if seen is None else str(seen % 150)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_frequent_and_missing_values_equal_brute_force(spark, seed):
    rows = mixed_table(seed)
    df = spark.createDataFrame(rows + rows[:50], "x int, y int, z int, s int, a int, b string")
    found = sorted(operators.keys_and_dependencies(df), key=str)
    assert found == brute_force(rows, df.columns)
    assert ("dependency", "x,y,z", "a") in [r[:3] for r in found]


def test_sets_that_smaller_ones_rule_out_are_not_counted(spark, monkeypatch):
    """Each counted set costs as much as the rows it is counted on, and most follow from smaller ones."""
    rows = [(n // 3, n // 3 % 50, n // 3 % 5, n % 3, n * 7919 % 1000) for n in range(3000)]
    df = spark.createDataFrame(rows, "id int, name int, kind int, part int, other int")
    passes, measured, groups, still = [], operators._measured, operators._groups, []
    monkeypatch.setattr(operators, "_measured", lambda rows, tests, *rest: passes.append(tests) or measured(rows, tests, *rest))
    monkeypatch.setattr(operators, "_groups", lambda rows, by, *rest: still.append(by) or groups(rows, by, *rest))
    assert sorted(operators.keys_and_dependencies(df), key=str) == brute_force(rows, df.columns)
    # An id has one name and one kind, so adding them to a set with the id tells nothing new.
    larger = [s for tests in passes for s in tests if len(s) > 2]
    assert not [s for s in larger if {"id", "name", "kind"} <= s]
    assert still.count(None) <= 1 + len(passes)  # one pass over rows that stay where they are
