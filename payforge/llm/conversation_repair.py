"""Repairing the structure of conversations at the least cost.

A repaired conversation has user and assistant turns in alternation, perhaps
after one system turn, or is empty.  Rows are kept, given the other role,
deleted, or filled in between with empty turns.  Of the cheapest ways to do so,
the one whose initials (D, I, K, R) come first in the alphabet is taken.

What has been built so far is in one of four states: nothing yet, or its last
turn is from the system, the user or the assistant.  Hirschberg's method cuts the
rows in half, finds for each state what the first half costs from the start and
the second half to the end, takes the best state to cross in, and repeats that for
both halves.  This takes no table of all rows and states.

A conversation may be too long for one task, so the same is done with blocks of
rows: every block tells its costs between any two states, the blocks of a
conversation agree on the states between them, and each is then repaired alone.
The last step reads the rows in order and holds one block of them at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payforge.operators.joins import materialize

SPACE = " \t\n\x0b\f\r"
#: Cost of an edit, and of a truncated row that stays.
COSTS, TRUNCATED_COST = {"K": 0, "R": 3, "I": 3, "D": 4}, 3
#: Rows of a block, as a power of two.
BLOCK_BITS = 12

ROLES = "sua"  # initials of the roles in states 1 to 3; state 0 has no turn yet
FAULTS = ("none", "blank", "duplicate", "truncated")
_NEXT = (2, 2, 3, 2)  # the state that an added or renamed turn leads to
_END = ("", "II", "I", "")  # turns to add at the end
_NAME = {2: "user", 3: "assistant"}
_NEVER = 1 << 40  # cost from a state that does not lead to the end

Vector = tuple[tuple[int, int] | None, ...]  # per state, its cost and its place among the states in the order of the edits


def row_code(role: int, fault: int) -> str:
    """A row as one character; role 3 is any other one."""
    return chr(65 + 4 * role + fault)


def _parts(code: str) -> tuple[str, str]:
    role, fault = divmod(ord(code) - 65, 4)
    return (ROLES + "-")[role], FAULTS[fault]


@cache
def moves(code: str) -> tuple[dict[int, tuple[int, str]], ...]:
    """For each state before a row, the states after it with the cheapest edits that lead there."""
    role, fault = _parts(code)
    out = []
    for start in range(4):
        found: dict[int, tuple[int, str]] = {}

        def reach(state: int, cost: int, edits: str) -> None:
            found[state] = min(found.get(state, (cost, edits)), (cost, edits))

        state = start
        for added in range(3):
            cost, edits = added * COSTS["I"], "I" * added
            reach(state, cost + COSTS["D"], edits + "D")
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST * (fault == "truncated")
                reach(_NEXT[state], cost + COSTS["R"], edits + "R")
                if role == "s" and state == 0:
                    reach(1, cost, edits + "K")
                elif role != "-" and ROLES.find(role) + 1 == _NEXT[state]:
                    reach(_NEXT[state], cost, edits + "K")
            state = _NEXT[state]
        out.append(found)
    return tuple(out)


def _ranked(best: dict[int, tuple]) -> tuple[int, Vector]:
    """States with (cost, place before, edits since) as a vector with a least cost of 0, and what was taken off."""
    least = min(b[0] for b in best.values())
    order = sorted(best, key=lambda q: best[q][1:])
    return least, tuple((best[q][0] - least, order.index(q)) if q in best else None for q in range(4))


@cache
def _step(vector: Vector, code: str) -> tuple[int, Vector]:
    """Edits of different states before a row differ within the rows so far, so later edits never change their order."""
    best: dict[int, tuple] = {}
    for p, reached in enumerate(vector):
        for q, (cost, edits) in moves(code)[p].items() if reached else ():
            new = (reached[0] + cost, reached[1], edits)
            best[q] = min(best.get(q, new), new)
    return _ranked(best)


@cache
def _step_back(costs: tuple[int, ...], code: str) -> tuple[int, ...]:
    new = [min(cost + costs[q] for q, (cost, _) in moves(code)[p].items()) for p in range(4)]
    return tuple(c - min(new) if c < _NEVER else _NEVER for c in new)


def forward(rows: str, start: int) -> tuple[int, Vector]:
    """What it costs to get from a state before `rows` to each state after them."""
    total, vector = 0, tuple((0, 0) if p == start else None for p in range(4))
    for code in rows:
        more, vector = _step(vector, code)
        total += more
    return total, vector


def backward(rows: str, end: int) -> tuple[int, ...]:
    """What it costs from each state before `rows` to a state after them, less the least of these costs."""
    costs = tuple(0 if q == end else _NEVER for q in range(4))
    for code in reversed(rows):
        costs = _step_back(costs, code)
    return costs


@lru_cache(maxsize=1 << 12)
def edits_between(rows: str, start: int, end: int) -> str:
    """The cheapest edits of `rows` from one state to another, by Hirschberg's method."""
    if len(rows) == 1:
        return moves(rows)[start][end][1]
    half = len(rows) // 2
    to, on = forward(rows[:half], start)[1], backward(rows[half:], end)
    cross = min((q for q in range(4) if to[q]), key=lambda q: (to[q][0] + on[q], to[q][1]))
    return edits_between(rows[:half], start, cross) + edits_between(rows[half:], cross, end)


@lru_cache(maxsize=1 << 12)
def _block_costs(rows: str) -> list[int]:
    """Cost and place of every way through a block, by states before and after; -1 where there is none."""
    out = []
    for start in range(4):
        total, vector = forward(rows, start)
        out += [x for reached in vector for x in ((total + reached[0], reached[1]) if reached else (-1, -1))]
    return out


def crossings(blocks: list[list[int]]) -> list[tuple[int, int]]:
    """The states before and after each block of a conversation, on the cheapest way through all of them."""
    vector: Vector = ((0, 0), None, None, None)
    came: list[dict[int, int]] = []
    for costs in blocks:
        best: dict[int, tuple] = {}
        source: dict[int, int] = {}
        for p, reached in enumerate(vector):
            for q in range(4) if reached else ():
                cost, place = costs[8 * p + 2 * q : 8 * p + 2 * q + 2]
                new = (reached[0] + cost, reached[1], place) if cost >= 0 else None
                if new and (q not in best or new < best[q]):
                    best[q], source[q] = new, p
        vector = _ranked(best)[1]
        came.append(source)
    end = min((q for q in range(4) if vector[q]), key=lambda q: (vector[q][0] + COSTS["I"] * len(_END[q]), vector[q][1]))
    out = []
    for source in reversed(came):
        out.append((source[end], end))
        end = source[end]
    return out[::-1]


class _Repaired:
    """One conversation on its way through the last step."""

    def __init__(self):
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0
        self.state, self.initial = 0, None
        self.first = self.turn = None
        self.turns = 0

    def block(self, rows: str, edits: str) -> None:
        self.rows, self.edits = iter(rows), iter(edits)
        self.audit.append(edits)

    def _write(self, role: str, text: str) -> None:
        self.digest.update((("\n" if self.lines else "") + f"{role}:{text}").encode())
        self.lines += 1
        self.state = "-sua".find(role[:1])

    def _add(self) -> None:
        self.count["cost"] += COSTS["I"]
        self._write(_NAME[_NEXT[self.state]], "")

    def row(self, turn: int | None, role: str, text: str) -> None:
        initial, fault = _parts(next(self.rows))
        if fault != "none":
            self.count[fault] += 1
        self.count["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        while (edit := next(self.edits)) == "I":
            self._add()
        self.count["cost"] += COSTS[edit]
        if edit != "D":
            self.count["cost"] += TRUNCATED_COST * (fault == "truncated")
            self._write(role if edit == "K" else _NAME[_NEXT[self.state]], text)

    def result(self) -> dict:
        self.audit.append(_END[self.state])
        for _ in _END[self.state]:
            self._add()
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.count, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RESULT = "conv_id {}, " + "".join(f"{c} long, " for c in COUNTS) + "audit string, repaired_sha256 string"
_FIELDS = [*[pa.field(c, pa.int64()) for c in COUNTS], pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole conversations in order, each block led by a row with its edits."""
    now, key, schema = None, None, None
    for batch in batches:
        schema, done = pa.schema([batch.schema.field("conv_id"), *_FIELDS]), []
        for conv, turn, role, text, rows, edits in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "rows", "edits")]):
            if now is None or conv != key:
                if now:
                    done.append({"conv_id": key, **now.result()})
                now, key = _Repaired(), conv
            if edits is None:
                now.row(turn, role, text)
            else:
                now.block(rows, edits)
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([{"conv_id": key, **now.result()}], schema)


def repair_conversations(conversations: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Faults, cheapest repair and repaired text of each conversation of (conv_id, turn, role, text) rows.

    Rows are taken by turn, null first, then role and text.  Null role and text
    read as one space.  The first fault of a row counts: blank, duplicate (an
    earlier row has its role and text) or truncated (no end mark at its end).
    Blank and duplicate rows are always deleted.  Null ids are one conversation.
    """
    filled = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = filled.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    # Ids made in sorted ranges ascend through the whole table; they are written, so a lost executor never changes them.
    placed = materialize(in_order.withColumn("at", F.monotonically_increasing_id()))

    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1))) - 1
    role = F.when((F.length("role") > 0) & (role >= 0), role).otherwise(3)
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    coded = placed.select("conv_id", "at", role.alias("role"), end.alias("end")).join(first, "at", "left")
    coded = coded.select("conv_id", "at", F.char(65 + 4 * F.col("role") + fault).alias("code"))

    @F.pandas_udf("array<long>")
    def costs(rows: pd.Series) -> pd.Series:
        return rows.map(_block_costs)

    @F.pandas_udf("array<struct<before: int, after: int>>")
    def states(blocks: pd.Series) -> pd.Series:
        return blocks.map(lambda b: [{"before": p, "after": q} for p, q in crossings([list(map(int, x)) for x in b])])

    @F.pandas_udf("string")
    def edits(rows: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([edits_between(*x) for x in zip(rows, before, after)], dtype=object)

    blocks = coded.groupBy("conv_id", F.shiftright("at", block_bits).alias("block")).agg(
        F.min("at").alias("at"), F.sort_array(F.collect_list(F.struct("at", "code"))).alias("rows")
    )
    blocks = blocks.select("conv_id", "at", F.array_join("rows.code", "").alias("rows")).withColumn("costs", costs("rows"))
    # As long as the audit that a conversation gets: a character for each of its rows.
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "rows", "costs"))).alias("blocks"))
    crossed = whole.withColumn("states", states("blocks.costs")).select("conv_id", F.inline(F.arrays_zip("blocks", "states")))
    leads = (
        crossed.select("conv_id", "blocks.at", "blocks.rows", "states.before", "states.after").repartition("conv_id", "at")
        .select("conv_id", "at", "rows", edits("rows", "before", "after").alias("edits"))
    )
    stream = placed.unionByName(leads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "at", F.asc_nulls_last("edits"))
    return stream.mapInArrow(_repair, _RESULT.format(placed.schema["conv_id"].dataType.simpleString()))
