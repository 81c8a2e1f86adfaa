"""Discover how columns relate: which contain others, which identify rows, which determine others."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir

INTEGERS = {"tinyint", "smallint", "int", "bigint"}
# Groups that a task counts at a time, so that they fit its memory.
TASK_GROUPS = 1_000_000
# Column sets that one pass over the rows may count, if they are of several sizes.
PASS_SETS = 64


def _owners(tables: Mapping[str, DataFrame], kinds: set[str], kind: str) -> tuple[list[str], DataFrame | None]:
    """Columns of the given kinds, and for every value that occurs a flag for each of them."""
    names, rows = [], None
    for table, df in tables.items():
        columns = [c for c, t in df.dtypes if t in kinds]
        if columns:
            first = len(names)
            names += [f"{table}.{c}" for c in columns]
            cells = [F.struct(F.lit(first + n).alias("owner"), F.col(c).cast(kind).alias("value")) for n, c in enumerate(columns)]
            part = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
            rows = part if rows is None else rows.union(part)
    if rows is None:
        return names, None
    flags = [F.bool_or(F.col("owner") == n).alias(f"f{n}") for n in range(len(names))]
    return names, rows.where("value IS NOT NULL").groupBy("value").agg(*flags)


def inclusions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many values of each column don't occur in each other column of its kind.

    Integers of any width are compared by value and text exactly; other types
    are left out. All values pass once: each is reduced to the set of columns
    that have it, and the few different sets tell the counts of every pair.
    """
    result = None
    for kinds, kind in ((INTEGERS, "bigint"), ({"string"}, "string")):
        names, values = _owners(tables, kinds, kind)
        if values is None:
            continue
        flags = [f"f{n}" for n in range(len(names))]
        sets = values.groupBy(*flags).agg(F.count("*").alias("n"))
        have = F.array(*flags)
        columns = F.array(*map(F.lit, names))
        pairs = sets.select("n", have.alias("have"), F.posexplode(columns).alias("a", "column_name"))
        pairs = pairs.select("*", F.posexplode(columns).alias("b", "contained_in")).where("a <> b")
        has = lambda place: F.element_at("have", F.col(place) + 1)
        counts = pairs.groupBy("column_name", "contained_in").agg(
            F.sum(F.when(has("a"), F.col("n")).otherwise(0)).alias("n_values"),
            F.sum(F.when(has("a") & ~has("b"), F.col("n")).otherwise(0)).alias("n_missing"),
        )
        # Tables without any value have no sets; their pairs are listed all the same.
        spark = sets.sparkSession
        listed = [(a, b) for a in names for b in names if a != b]
        counts = spark.createDataFrame(listed, "column_name string, contained_in string").join(counts, ["column_name", "contained_in"], "left")
        result = counts if result is None else result.union(counts)
    if result is None:
        raise ValueError("no integer or text columns to compare")
    result = result.na.fill(0, ["n_values", "n_missing"])
    share = F.when(F.col("n_values") > 0, F.col("n_missing") / F.col("n_values"))
    return result.withColumn("missing_share", share)


def _groups(rows: DataFrame, by: str | None, sets: list[frozenset], total: int, counted: Column | None = None) -> DataFrame:
    """Number of rows ``_n`` in each group of each of the ``sets``; other columns are NULL.

    Rows are dealt out once by the column ``by``, which is in every set: the
    groups of all sets are then counted where the rows are. ``counted`` may list
    the places of the sets that a row counts for, if not all.
    """
    columns = rows.columns
    if by is not None:
        least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(max(least, total * len(sets) // TASK_GROUPS), by)
    rows = rows.select("*", F.explode(F.array(*map(F.lit, range(len(sets)))) if counted is None else counted).alias("_set"))
    inside = lambda c: F.when(F.col("_set").isin([n for n, s in enumerate(sets) if c in s]), F.col(c)).alias(c)
    return rows.select("_set", *[c if c == by else inside(c) for c in columns]).groupBy("_set", *columns).agg(F.count("*").alias("_n"))


def _stay(groups: DataFrame, by: str | None, sets: list[frozenset], members: list[list[str]], columns: list[str]) -> DataFrame:
    """Per set and member: the rows that stay if the others are to determine it, and the set's groups.

    Of the groups that differ only in the member the largest stays. The column
    ``by`` is no member: groups that were dealt out by it needn't move again.
    """
    own = F.array(*[F.array(*[F.lit(columns.index(m)) for m in ms]) for ms in members])[F.col("_set")]
    others = [c if c == by else F.when(F.col("_member") != n, F.col(c)).alias(c) for n, c in enumerate(columns)]
    split = groups.select("*", F.explode(own).alias("_member")).select("_set", "_member", "_n", *others)
    largest = split.groupBy("_set", "_member", *columns).agg(F.max("_n").alias("_stay"), F.count("*").alias("_groups"))
    return largest.groupBy("_set", "_member").agg(F.sum("_stay").alias("stay"), F.sum("_groups").alias("groups")).select(
        F.array(*[F.array(*map(F.lit, sorted(s))) for s in sets])[F.col("_set")].alias("chosen"),
        F.array(*map(F.lit, columns))[F.col("_member")].alias("member"), "stay", "groups")


def _measured(
    rows: DataFrame, tests: dict[frozenset, set[str]], spread: dict[str, list], total: int
) -> list[tuple[frozenset, str, int, int]]:
    """``_stay`` of all ``tests``, small sets first.

    ``spread`` has the columns by which rows can be dealt out, with their
    frequent values. Rows with such a value would all go to one task, so their
    groups are counted before they move, as are those of sets without such a
    column: all of them in one pass over the rows.
    """
    dealt = defaultdict(lambda: defaultdict(list))
    for chosen, members in tests.items():
        for member in sorted(members):
            by = next((c for c in spread if c in chosen - {member}), member if member in spread else None)
            dealt[by, by == member][chosen].append(member)
    counts, still, still_members, counted = [], [], [], []
    for (by, alone), part in dealt.items():
        sets, members = list(part), list(part.values())
        frequent = reduce(Column.__or__, [F.col(by).eqNullSafe(F.lit(v)) for v in spread[by]], F.lit(False)) if by else F.lit(True)
        groups = _groups(rows.where(~frequent), by, sets, total) if by else None
        if alone:  # without the member, rows of its frequent and other values fall into the same groups
            groups = groups.union(_groups(rows.where(frequent), None, sets, total)) if spread[by] else groups
            counts.append(_stay(groups, None, sets, members, rows.columns))
            continue
        if by:
            counts.append(_stay(groups, by, sets, members, rows.columns))
        if not by or spread[by]:
            places = F.array(*map(F.lit, range(len(still), len(still) + len(sets))))
            counted.append(F.when(frequent, places).otherwise(F.array().cast("array<int>")))
            still, still_members = still + sets, still_members + members
    if still:
        groups = _groups(rows, None, still, total, F.concat(*counted))
        counts.append(_stay(groups, None, still, still_members, rows.columns))
    sums = reduce(DataFrame.union, counts).groupBy("chosen", "member").agg(F.sum("stay"), F.sum("groups")).collect()
    return sorted(((frozenset(r[0]), *r[1:]) for r in sums), key=lambda r: (len(r[0]), sorted(r[0]), r[1]))


def _single(rows: DataFrame, total: int) -> dict[str, tuple[int, int, list]]:
    """Per column: the number of its values, the rows of the most frequent, and all values that more than 1% of the rows have."""
    sets = [frozenset({c}) for c in rows.columns]
    frequent = F.collect_list(F.when(F.col("_n") * 100 > total, F.struct("_n", *rows.columns)))
    values = _groups(rows, None, sets, total).groupBy("_set").agg(F.count("*"), F.max("_n"), frequent).collect()
    return {rows.columns[n]: (groups, largest, [(r["_n"], r[rows.columns[n]]) for r in often]) for n, groups, largest, often in values}


def _bound(chosen: frozenset, groups: dict, exceptions: dict, total: int) -> None:
    """Add the least and most ``groups`` of a set, and ``exceptions`` if its others are to determine a member.

    They follow from what is known of the sets with a column less:

    - What determines a column goes on to do so with more columns, and a set
      that is nearly a key determines every other column nearly as well.
    - If ``x`` is nearly determined by a set, adding ``x`` hardly helps the set
      to determine others: it spares no more exceptions than ``x`` has itself.
    - A column adds at most one group for each of its exceptions.
    """
    for c in chosen:
        less = [(chosen - {c, x}, x) for x in chosen - {c}]
        least = max(exceptions[s, c][0] - exceptions[s, x][1] for s, x in less)
        exceptions[chosen - {c}, c] = least, min(min(exceptions[s, c][1], total - groups[s][0]) for s, _ in less)
    rests = [(chosen - {c}, c) for c in chosen]
    groups[chosen] = (
        max(groups[s][0] for s, _ in rests),
        min(min(groups[s][1] * groups[frozenset({c})][1], groups[s][1] + exceptions[s, c][1]) for s, c in rests),
    )
    for s, c in rests:
        least, most = exceptions[s, c]
        exceptions[s, c] = max(least, groups[chosen][0] - groups[s][1]), most


def keys_and_dependencies(df: DataFrame, tolerance: str = "0.01") -> list[tuple[str, str, str | None, int, float]]:
    """Minimal column sets that identify the distinct rows of ``df`` or determine another column.

    Returns ``(kind, determinant, dependent, exceptions, exception_share)``. A set
    qualifies if removing at most ``tolerance`` of the rows makes it hold; those
    rows are its exceptions. The search goes from small sets to large ones and
    leaves out sets that contain a smaller one with the same property, or that
    can't qualify by the figures of smaller ones. Pairs have a pass over the rows
    of their own, as they rule out most larger sets. Later passes take several
    sizes if they have few sets, because moving the rows costs more than
    counting some sets in vain. The number of sets can
    double with every column, so pass the columns that matter of a wide table.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "keys_and_dependencies")
    df.distinct().write.parquet(path)
    rows = spark.read.schema(df.schema).parquet(path)
    total = rows.count()
    if not total:
        return []
    most = Fraction(tolerance) * total
    single = _single(rows, total)
    # Columns by which rows can be dealt out, those with most values first.
    varied = sorted((c for c in single if single[c][0] > 100), key=lambda c: -single[c][0])
    spread = {c: [v for _, v in single[c][2]] for c in varied if sum(n for n, _ in single[c][2]) * 5 < total}
    # What is known of each set: the least and the most that its figures can be.
    groups = {frozenset(): (1, 1)} | {frozenset({c}): (n, n) for c, (n, _, _) in single.items()}
    exceptions = {(frozenset(), c): (total - n, total - n) for c, (_, n, _) in single.items()}
    keys = {s: total - n for s, (n, _) in groups.items() if total - n <= most}
    if total - 1 <= most:
        keys = {frozenset(): total - 1}
    determined = {c: {frozenset(): n} if n <= most else {} for (_, c), (n, _) in exceptions.items()}
    size = 1
    while size < len(df.columns):
        tests: dict[frozenset, set[str]] = {}
        while size < len(df.columns) and (not tests or size > 2 and len(tests) + comb(len(df.columns), size + 1) <= PASS_SETS):
            size += 1
            for chosen in map(frozenset, combinations(df.columns, size)):
                _bound(chosen, groups, exceptions, total)
                members = {c for c in chosen if exceptions[chosen - {c}, c][0] <= most < exceptions[chosen - {c}, c][1]}
                if total - groups[chosen][1] <= most and not any(k <= chosen for k in keys):
                    members = members or {min(chosen)}  # one member tells the set's groups
                if members:
                    tests[chosen] = members
        if not tests:
            break
        for chosen, member, stay, n in _measured(rows, tests, spread, total):
            groups[chosen] = n, n
            if total - n <= most and not any(k < chosen for k in keys):
                keys[chosen] = total - n
            others = chosen - {member}
            exceptions[others, member] = total - stay, total - stay
            if total - stay <= most and not any(d <= others for d in determined[member]):
                determined[member][others] = total - stay
    name = lambda s: ",".join(sorted(s))
    found = [("key", name(k), None, n, n / total) for k, n in keys.items()]
    return found + [("dependency", name(d), c, n, n / total) for c, sets in determined.items() for d, n in sets.items()]
