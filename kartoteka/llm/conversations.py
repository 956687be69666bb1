"""Repair the structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then pairs of a user and an assistant turn, or nothing at all. Turns can be
kept, deleted or given the other speaker's role, and empty turns inserted, each at a cost. Among the cheapest repairs the one whose
edits, written as initials, come first in ASCII order is chosen.

The costs from each turn to the end form a vector over the states of the wanted structure. They are computed from the end backwards, but kept only at
checkpoints about a square root of the conversation apart. The walk forward recomputes one block of them at a time, and takes the
first edit that loses nothing. A conversation then needs memory for one byte a turn, besides these vectors.

Turns pass through tasks as sorted streams, so a conversation of any length is never held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, DELETE, REROLE, INSERT = b"KDRI"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

#: States of a repaired conversation: at its start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Whose turn it is in each state, and the state after that turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The state after keeping a turn whose role begins with a letter, where the structure allows it.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = ("s", "u", "a", "")
#: Pairs of neighbouring role initials that a sound conversation has.
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

NEVER = 1 << 60
#: Columns that order the turns of a conversation. The text's start and digest tell turns of one number and role apart.
ORDER = ("turn", "role", "opening", "digest")


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Allow turns to be inserted first; no structure needs more than three in a row."""
    for _ in range(3):
        costs = [min(costs[s], INSERT_COST + costs[NEXT[s]]) for s in range(4)]
    return tuple(costs)


#: Costs after the last turn.
AT_END = with_inserts([0, NEVER, NEVER, 0])


def edit_costs(code: int, after: tuple[int, ...], state: int) -> dict[int, int]:
    """What each edit of a turn costs from here to the end, given the costs after the turn."""
    initial, fault = INITIALS[code & 3], FAULTS[code >> 2]
    costs = {DELETE: DELETE_COST + after[state]}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        if (initial, state) in KEPT:
            costs[KEEP] = extra + after[KEPT[initial, state]]
        costs[REROLE] = REROLE_COST + extra + after[NEXT[state]]
    return costs


@lru_cache(maxsize=1 << 16)
def relative_step(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    return with_inserts([min(edit_costs(code, after, s).values()) for s in range(4)])


def step_back(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn from those after it. Only their differences matter, and few of these ever occur."""
    least = min(after)
    return tuple(c + least for c in relative_step(code, tuple(c - least for c in after)))


def cheapest_edits(codes: bytes) -> tuple[int, bytes]:
    """The least cost and the edits of a conversation whose turns have these codes."""
    n = len(codes)
    size = isqrt(n) + 1
    checkpoints, costs = {n: AT_END}, AT_END
    for k in range(n - 1, -1, -1):
        costs = step_back(codes[k], costs)
        if k % size == 0:
            checkpoints[k] = costs
    total, state, edits = costs[START], START, bytearray()
    for first in range(0, n, size):
        last = min(first + size, n)
        block = [checkpoints[last]]
        for k in range(last - 1, first - 1, -1):
            block.append(step_back(codes[k], block[-1]))
        for k in range(first, last):
            now, after = block.pop(), block[-1]
            while True:
                choices = edit_costs(codes[k], after, state) | {INSERT: INSERT_COST + now[NEXT[state]]}
                edit = min(e for e, cost in choices.items() if cost == now[state])
                edits.append(edit)
                state = moved(edit, codes[k], state)
                if edit != INSERT:
                    break
    while AT_END[state]:
        edits.append(INSERT)
        state = NEXT[state]
    return total, bytes(edits)


def moved(edit: int, code: int, state: int) -> int:
    if edit == DELETE:
        return state
    return KEPT[INITIALS[code & 3], state] if edit == KEEP else NEXT[state]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns in streams by conversation, with the columns that order them and a ``code`` for role and fault."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("opening"), F.md5(text).alias("digest"),
                        F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("end"))
    # Rows that are dealt by conversation need no other shuffle to find a text's first occurrence in it.
    rows = rows.repartition("conv_id")
    fault = F.expr("""CASE WHEN end = '' THEN 1
        WHEN row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn NULLS FIRST) > 1 THEN 2
        WHEN end NOT IN ('.', '!', '?') THEN 3 ELSE 0 END""")
    initial = F.expr("CASE left(role, 1) WHEN 's' THEN 0 WHEN 'u' THEN 1 WHEN 'a' THEN 2 ELSE 3 END")
    return rows.select("conv_id", *ORDER, (4 * fault + initial).alias("code"))


def streamed(rows: DataFrame, order: tuple[str, ...], scan: Callable[[object, Iterator[dict]], Iterator[dict]], schema: T.StructType) -> DataFrame:
    """Run ``scan`` on each conversation's rows in order, read one after another. ``rows`` are dealt by conversation."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for part in range(0, len(batch), 1000) for row in batch.slice(part, 1000).to_pylist())
        out = []
        for conversation, own in groupby(every, lambda row: row["conv_id"]):
            for row in scan(conversation, own):
                out.append(row)
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow)
                    out = []
        yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return rows.sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_plans(turns: DataFrame) -> DataFrame:
    """``conv_id``, counts of faults, ``cost`` and ``audit``, the initials of the edits in order, for each conversation."""
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType())])

    def plan(conversation: object, rows: Iterator[dict]) -> Iterator[dict]:
        codes, numbers, first, last, illegal = bytearray(), 0, None, None, 0
        for row in rows:
            if codes:
                illegal += (INITIALS[codes[-1] & 3], INITIALS[row["code"] & 3]) not in LEGAL
            codes.append(row["code"])
            if row["turn"] is not None and row["turn"] != last:
                last, numbers = row["turn"], numbers + 1
                first = last if first is None else first
        cost, edits = cheapest_edits(bytes(codes))
        faults = {name: sum(codes.count(4 * k + i) for i in range(4)) for k, name in enumerate(FAULTS) if k}
        yield {"conv_id": conversation, "gaps": last - first + 1 - numbers if numbers else 0, **faults, "illegal": illegal, "cost": cost, "audit": edits.decode()}

    return streamed(marked_turns(turns), ORDER, plan, schema)


def repaired_lines(rows: Iterator[dict], audit: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn of a repaired conversation, given its original turns in order."""
    state = START
    for edit in audit:
        row = {"role": "", "text": ""} if edit == "I" else next(rows)
        if edit != "D":
            initial = row["role"][:1]
            state = KEPT[initial, state] if edit == "K" else NEXT[state]
            yield edit, row["role"] if edit == "K" else ROLE[state], row["text"]


def with_plans(turns: DataFrame, scan: Callable[[dict, Iterator[tuple[str, str, str]]], Iterator[dict]], schema: T.StructType) -> DataFrame:
    """Run ``scan`` on each conversation's plan and repaired turns. The plan travels in front of the turns in one stream."""
    plans = repair_plans(turns)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("opening"), F.md5(text).alias("digest"), text.alias("text"))
    both = plans.withColumn("part", F.lit(0)).unionByName(rows, allowMissingColumns=True)

    def repair(conversation: object, own: Iterator[dict]) -> Iterator[dict]:
        plan = next(own)
        yield from scan(plan, repaired_lines(own, plan["audit"]))

    return streamed(both.repartition("conv_id"), ("part", *ORDER), repair, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0 on without gaps, ``role``, ``text`` and ``edit`` (K, R or I).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number, those without one first; turns of one
    number by role and text. A turn is blank without any character but white space, a duplicate if the conversation had its role and text
    before, and truncated if it doesn't end in a full stop, exclamation or question mark. Blank turns and duplicates always go. NULL texts and roles are
    empty. Rows without ``conv_id`` are one conversation. Conversations without a turn left have no rows.
    """
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(c, t) for c, t in (("turn", T.LongType()), ("role", T.StringType()), ("text", T.StringType()), ("edit", T.StringType())))])

    def lines(plan: dict, repaired: Iterator[tuple[str, str, str]]) -> Iterator[dict]:
        for turn, (edit, role, text) in enumerate(repaired):
            yield {"conv_id": plan["conv_id"], "turn": turn, "role": role, "text": text, "edit": edit}

    return with_plans(turns, lines, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: faults, cost and edits of its repair, and a digest of the repaired conversation.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first fault, and ``illegal`` neighbours
    whose roles don't follow each other. ``audit`` has the initials of the edits in order: Keep, Rerole, Delete, Insert.
    ``repaired_sha256`` covers the repaired turns as lines of role, colon and text. Odd rows count as in ``repaired_turns``.
    """
    schema = T.StructType([turns.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def digest(plan: dict, repaired: Iterator[tuple[str, str, str]]) -> Iterator[dict]:
        own, between = hashlib.sha256(), ""
        for _, role, text in repaired:
            own.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield {c: plan[c] for c in schema.names[:-1]} | {"repaired_sha256": own.hexdigest()}

    return with_plans(turns, digest, schema)
