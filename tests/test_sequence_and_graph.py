"""Row numbering within groups and connected components against brute force."""

import random

from pyspark.sql import functions as F

from tidemark.operators.graph import connected_components
from tidemark.operators import changes as C
from tidemark.operators.sequence import ordinal_within


def skewed_rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = 0 if rng.random() < 0.6 else rng.randint(1, 40)  # one hot group
        rows.append((group, rng.randint(0, 50), f"e{i:05d}"))
    rows += [(None, 1, "n1"), (None, 1, "n0")]  # NULL group
    return rows


def brute_ordinals(rows):
    out = {}
    by_group = {}
    for g, t, e in rows:
        by_group.setdefault(g, []).append((t, e))
    for g, items in by_group.items():
        for pos, (t, e) in enumerate(sorted(items), start=1):
            out[e] = pos
    return out


def test_ordinals_match_brute_force_also_with_further_columns(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g int, t int, e string").withColumn("event_name", F.lit("INSERT"))
    out = ordinal_within(df, ["g"], ["t", "e"], "pos")
    assert {r["e"]: r["pos"] for r in out.collect()} == brute_ordinals(rows)
    assert out.count() == len(rows)


def test_batches_of_one_hot_minute_hold_a_hundred_records_each(spark):
    ids = spark.range(50_000)
    records = ids.select(
        F.timestamp_micros(F.lit(1_770_000_000_000_000) + F.pmod(F.xxhash64("id"), F.lit(3_000_000))).alias("approx_created_at"),
        F.sha1(F.col("id").cast("string").cast("binary")).alias("event_id"),
        F.lit("INSERT").alias("event_name"),
    )
    counts = C.batch_counts(C.cut_into_batches(records)).collect()
    assert sorted(r["chunk"] for r in counts) == list(range(1, 501))
    assert {r["inserts"] for r in counts} == {100}


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for g, m in edges:
        find(m)
        by_group.setdefault(g, []).append(m)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    return {m: min(ms) for ms in comps.values() for m in ms}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"acct{rng.randint(0, 120)}", rng.randint(1, 300)) for _ in range(400)]
    edges += [(f"chain{i}", i) for i in range(500, 520)] + [(f"chain{i}", i + 1) for i in range(500, 519)]  # long path
    edges += [("hub", m) for m in range(1000, 1200)]  # one large group
    df = spark.createDataFrame(edges, "group string, member long")
    got = {r["member"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_entity_clusters_at_small_scale(spark, sf001):
    from tidemark.plans.snapshots import customer_entity_clusters
    from tidemark.sources import tables

    rows = (
        tables.account_snapshots(spark, sf001)
        .where(F.col("account_number").isNotNull() & F.col("customer_id").isNotNull())
        .select("account_number", "customer_id")
        .collect()
    )
    want = union_find([(r[0], r[1]) for r in rows])
    got = customer_entity_clusters(spark, sf001).collect()
    assert {r["customer_id"]: r["cluster_id"] for r in got} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster_id"]] for r in got)


def test_long_chain_settles_in_few_rounds(spark):
    n = 3000
    edges = [(f"link{i}", i) for i in range(n)] + [(f"link{i}", i + 1) for i in range(n)]  # a path of n + 1 members
    df = spark.createDataFrame(edges, "group string, member long")
    rounds = []
    got = {r["member"]: r["component"] for r in connected_components(df, rounds=rounds).collect()}
    assert got == union_find(edges)
    assert rounds[0] <= 16, rounds
