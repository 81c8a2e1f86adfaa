"""Compressed vectors against a plain version of the same steps."""

import hashlib
import math
import random

import numpy as np

from tidemark.llm import vector_codes


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))


def plain(rows, parts=16, entries=64, rounds=2):
    """The steps written out with lists of whole numbers."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda n: (kept[n][0], kept[n][1]))[:entries]
    books = [[cut[n][p] for n in first] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    totals = {}
    for (_, _, label), e in zip(kept, errors):
        totals[label] = totals.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((k[0], "".join(f"{i:02x}" for _, i in f), e, totals[k[2]], digest) for k, f, e in zip(kept, found, errors))


def test_codes_equal_the_plain_version(spark):
    random.seed(4)
    rows = [(i, [random.gauss(0, 0.3) for _ in range(32)], i % 3 or None) for i in range(300)]
    rows += [(i, [random.choice([-0.25, 0.0, 0.25]) for _ in range(32)], 7) for i in range(20, 200)]  # ties, and ids that repeat
    rows += [(900, None, 1), (901, [None] * 32, 1), (902, [math.nan] * 32, 1), (903, [math.inf] * 32, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    found = vector_codes.compressed_vectors(table.repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == plain(rows)


def test_odd_vectors_do_not_fail(spark):
    rows = [(None, [0.5] * 16, None), (1, [0.5] * 5, 1), (2, [], 1), (3, [1.7e308, -1.7e308], 1), (3, [1.7e308, -1.7e308], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_codes.compressed_vectors(table).collect()
    assert len(found) == 5 and all(r["error"] == 0 for r in found)  # every vector is an entry itself
    assert vector_codes.compressed_vectors(table.limit(0)).collect() == []


def test_tree_finds_the_first_nearest_entry_with_fewer_distances(monkeypatch):
    rng = np.random.default_rng(5)
    measured = []
    squares = vector_codes._squares
    monkeypatch.setattr(vector_codes, "_squares", lambda a, b: measured.append(len(a) * len(b)) or squares(a, b))
    for spread in (3, 100, 10**6):
        book = rng.integers(-spread, spread, (64, 4))
        tree = vector_codes.NeighbourTree(book)
        parts = np.concatenate([book, rng.integers(-spread, spread, (2000, 4)), book + rng.integers(-1, 2, book.shape)])
        measured.clear()
        index, best = tree.nearest(parts)
        work = sum(measured)
        all_squares = squares(parts, book)
        assert (index == all_squares.argmin(axis=1)).all() and (best == all_squares.min(axis=1)).all()
        assert work < 0.9 * all_squares.size
    equal = vector_codes.NeighbourTree(np.ones((64, 4), np.int64))
    assert (equal.nearest(np.zeros((3, 4), np.int64))[0] == 0).all()


def test_codes_decode_to_their_entries():
    books = [np.array([[p, -p], [256, 512]]) for p in range(16)]
    assert vector_codes.decoded("00" * 15 + "01", books).tolist()[-4:] == [14 / 256, -14 / 256, 1.0, 2.0]
