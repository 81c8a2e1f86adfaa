"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

from tidemark.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
WHITE = " \t\n\x0b\x0c\r"


def brute_force(rows):
    """Cheapest edits of one conversation, and the turns they give, by trying every edit at every place."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        seen = any((role, text) == r[1:] for r in rows[:i])
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if seen else "truncated" if end not in ".!?" else None)

    @cache
    def best(i, last):
        """``last`` is the initial before row i; all it needs to know of what stands there."""
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        for inserted in range(3):  # more only add whole pairs
            state, new = last, []
            for _ in range(inserted):
                state = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
                new.append(({"u": "user", "a": "assistant"}[state], ""))
            if i == len(rows):
                if inserted and state == "a":
                    options.append((5 * inserted, "I" * inserted, tuple(new)))
                continue
            follows = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
            _, role, text = rows[i]
            edits = [("D", 2, state, ())]
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] == "truncated" else 0
                if role[:1] == follows or (role[:1] == "s" and state == ""):
                    edits.append(("K", extra, role[:1], ((role, text),)))
                edits.append(("R", 1 + extra, follows, (({"u": "user", "a": "assistant"}[follows], text),)))
            for letter, cost, after, kept in edits:
                rest = best(i + 1, after)
                options.append((5 * inserted + cost + rest[0], "I" * inserted + letter + rest[1], (*new, *kept, *rest[2])))
        return min(options)

    cost, audit, kept = best(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[1][:1] for r in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest(),
    ), [(n, r, x) for n, (r, x) in enumerate(kept)]


def made_up(seed, n):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "So.  ", " ", "Überall. 漢", "...", "a.b"]
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", None, "tool", "User"])
            row = (conv, rng.choice([turn, turn, turn, turn + 3, None]), role, rng.choice(texts) if rng.random() < 0.6 else f"Text {rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def test_repairs_equal_brute_force(spark):
    rows = made_up(3, 600) + [(None, 0, "user", "Hi."), (None, 1, "user", "Hello.")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(7)
    repairs = conversations.plan_repairs(turns)
    found = {r[0]: tuple(r)[1:] for r in repairs.collect()}
    kept = {}
    for conv, *turn in conversations.repaired_turns(turns, repairs).collect():
        kept.setdefault(conv, []).append(tuple(turn))
    by_conversation = {}
    for conv, *turn in rows:
        by_conversation.setdefault(conv, []).append(tuple(turn))
    assert found.keys() == by_conversation.keys()
    for conv, turns_of in by_conversation.items():
        want, texts = brute_force(turns_of)
        assert found[conv] == want, turns_of
        assert sorted(kept.get(conv, [])) == texts, turns_of


def test_state_passes_through_batches_and_packed_steps(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PACK_BYTES", 64)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(1, n, None, f"Turn {n}.") for n in range(301)]  # both ways of naming the turns stay equally cheap to the end
        found = conversations.plan_repairs(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (found["cost"], found["audit"]) == (302, "D" + "R" * 300)
    kept = [f"{'assistant' if n % 2 else 'user'}:Turn {n + 1}." for n in range(300)]
    assert found["repaired_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_every_conversation_is_reported(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (1, 1, "assistant", "x " * 500_000 + ".", "")], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    assert found[1][:7] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2] == found[None] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair_report(turns.limit(0), ids.limit(0)).collect() == []
