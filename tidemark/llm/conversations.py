"""Repair conversations whose turns are missing, empty, repeated, cut short or mislabelled.

A good conversation is an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that make a conversation good are found while
its turns stream past in order: what goes on from one turn to the next, also
across Arrow batches, is one best repair for each of four states. Of a turn only
four bytes stay, which say how each state was reached; those of long
conversations are packed. So a conversation may be much longer than memory
holds texts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"
PACK_BYTES = 1 << 20
BATCH_ROWS = 4096

# States: nothing kept yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
EDITS = ["K", "IK", "IIK", "R", "IR", "IIR", "D"]
MISSING_AT_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPAIR = pa.schema([("conv_id", pa.string()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _choices(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, int, str]]:
    """``(next state, cost, edits)`` of a turn. A turn is inserted only before one that stays: deleting first reads the same."""
    yield state, DELETE, "D"
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    for inserted in range(3):
        after = FOLLOWING[state]
        kept = {"u": USER, "a": ASSISTANT, "s": SYSTEM if state == START else None}.get(initial)
        if kept is not None and kept in (after, SYSTEM):
            yield kept, inserted * INSERT + KEEP + extra, "I" * inserted + "K"
        yield after, inserted * INSERT + REROLE + extra, "I" * inserted + "R"
        state = after


@lru_cache(maxsize=100_000)
def _step(best: tuple, initial: str, fault: str | None) -> tuple[tuple, int, bytes, tuple]:
    """Extend the best repair of each state by a turn.

    ``best`` has for each state None, or its cost and its place among the
    states' edits in alphabetical order. No state's edits begin another's, as
    both cover the same turns and end in one of them; so this order lasts.
    """
    found = {}
    for state, entry in enumerate(best):
        if entry:
            for after, cost, edits in _choices(state, initial, fault):
                found[after] = min(found.get(after, (10**9,)), (entry[0] + cost, entry[1], edits, state))
    least = min(f[0] for f in found.values())
    order = sorted(found, key=lambda s: found[s][1:3])
    scores = tuple((found[s][0] - least, order.index(s)) if s in found else None for s in range(4))
    steps = tuple((s, found[s][3], found[s][2]) for s in found)
    codes = bytes(found[s][3] * len(EDITS) + EDITS.index(found[s][2]) if s in found else 255 for s in range(4))
    return scores, least, codes, steps


def _add_turn(digest, state: int, role: str, text: str) -> None:
    """``state`` is the one before the turn; at the start no line end comes first."""
    digest.update(f"{'' if state == START else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))


def _insert(digest, state: int, times: int) -> int:
    for _ in range(times):
        _add_turn(digest, state, NAMES[FOLLOWING[state]], "")
        state = FOLLOWING[state]
    return state


class _Conversation:
    """What is known of a conversation after the turns so far."""

    def __init__(self):
        self.best = ((0, 0), None, None, None)
        self.digests = {START: hashlib.sha256()}
        self.cost = 0
        self.packed, self.codes = [], bytearray()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial = 0, None
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.best, least, codes, steps = _step(self.best, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += least
        self.codes += codes
        if len(self.codes) >= PACK_BYTES:
            self.packed.append(zlib.compress(self.codes, 1))
            self.codes = bytearray()
        digests = {}
        for after, state, edits in steps:
            digests[after] = digest = self.digests[state].copy()
            if edits != "D":
                state = _insert(digest, state, len(edits) - 1)
                _add_turn(digest, state, role if edits[-1] == "K" else NAMES[after], text)
        self.digests = digests

    def _edits(self, state: int) -> str:
        """Follow the stored steps back from ``state``."""
        blocks, block = [], []
        for codes in [self.codes, *map(zlib.decompress, reversed(self.packed))]:
            for place in range(len(codes) - 4, -1, -4):
                state, edits = divmod(codes[place + state], len(EDITS))
                block.append(EDITS[edits])
            blocks.append("".join(reversed(block)))
            block = []
        return "".join(reversed(blocks))

    def result(self) -> tuple:
        live = [s for s in range(4) if self.best[s]]
        state = min(live, key=lambda s: (self.best[s][0] + INSERT * MISSING_AT_END[s], self.best[s][1]))
        missing = MISSING_AT_END[state]
        _insert(self.digests[state], state, missing)
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        cost = self.cost + self.best[state][0] + INSERT * missing
        return gaps, *self.faults.values(), self.illegal, cost, self._edits(state) + "I" * missing, self.digests[state].hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, whole conversations to a task, in order: one shuffle serves all three."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that make it good.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    number, NULL first, those of one number by role and text. A turn is *blank*
    without a character other than white space, *duplicate* if an earlier one
    has its role and text, *truncated* if it doesn't end in ``.``, ``!`` or ``?``;
    the first of these counts. ``gaps`` counts missing numbers, ``illegal`` the
    neighbours whose roles can't follow each other. ``audit`` has a letter for
    each edit in order: Keep, Rerole, Delete, Insert. Blank and duplicate turns
    must go; a truncated one that stays costs as much as a new one. Of equally
    cheap repairs the alphabetically first is taken. ``repaired_sha256`` is the
    digest of the repaired conversation, ``role:text`` in lines. A NULL role or
    text counts as empty, and rows without a ``conv_id`` as one conversation.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, current, done = None, None, []
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), REPAIR)], schema=REPAIR)
        for batch in batches:
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current and conv != key:
                    done.append((key, *current.result()))
                    current = None
                    if len(done) == BATCH_ROWS:
                        yield table()
                        done = []
                key, current = conv, current or _Conversation()
                current.add(*turn)
        if current:
            done.append((key, *current.result()))
            yield table()

    rows = _in_order(turns).select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), "role", "text", "fault")
    found = rows.mapInArrow(repair, from_arrow_schema(REPAIR))
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The good conversations themselves: ``conv_id``, ``turn`` from 0, ``role`` and ``text``, by the edits of ``plan_repairs``."""
    order = Window.partitionBy("conv_id").orderBy("place")
    edits = repairs.select("conv_id", F.length(F.replace("audit", F.lit("D"))).alias("size"), F.posexplode(F.split("audit", "")).alias("place", "edit"))
    edits = edits.where("edit <> ''").select(
        F.col("conv_id").alias("of"),
        "size",
        "edit",
        F.sum(F.when(F.col("edit") != "D", 1).otherwise(0)).over(order).alias("kept"),
        F.sum(F.when(F.col("edit") != "I", 1).otherwise(0)).over(order).alias("row"),
    ).where("edit <> 'D'")
    by_number = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = _in_order(turns).select("conv_id", "role", "text", F.row_number().over(by_number).alias("number"))
    joined = edits.join(rows, edits["of"].eqNullSafe(rows["conv_id"]) & (edits["row"] == rows["number"]) & (edits["edit"] != "I"), "left")
    # A good conversation ends with the assistant, so the places from its end tell the roles.
    named = F.when((F.col("size") - F.col("kept")) % 2 == 0, "assistant").otherwise("user")
    return joined.select(
        F.col("of").alias("conv_id"),
        (F.col("kept") - 1).alias("turn"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(named).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` with a row for each ``conv_id`` of ``conversations``, also those without any turns."""
    ids = conversations.select(F.col("conv_id").alias("of")).distinct()
    repairs = plan_repairs(turns)
    empty = {**dict.fromkeys(COUNTS, F.lit(0).cast("long")), "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    joined = ids.join(repairs, ids["of"].eqNullSafe(repairs["conv_id"]), "left")
    return joined.select(F.col("of").alias("conv_id"), *[F.coalesce(c, v).alias(c) for c, v in empty.items()])
