"""Conversation repair against a search over all edits, on made-up turns with missing, repeated and odd ones."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from kartoteka.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, part string, code string"
SOUND = re.compile(r"(s?(ua)+)?")


def expected_repair(rows: list[tuple[str, str]]) -> tuple[dict[str, int], int, str, str]:
    """Faults, least cost, edits and repaired lines, by trying all edits in order of cost and then of their initials."""
    faults, seen = [], set()
    for role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, initials, lines = heapq.heappop(heap)
        if k == len(rows) and SOUND.fullmatch(initials):
            return {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}, cost, audit, "\n".join(lines)
        # Only the last initials matter for what may follow.
        if (k, initials[-1:]) in done or not re.fullmatch(r"(s?(ua)*u?)?", initials):
            continue
        done.add((k, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", k, initials + role[0], (*lines, f"{role}:")))
        if k < len(rows):
            own, text = rows[k]
            heapq.heappush(heap, (cost + 4, audit + "D", k + 1, initials, lines))
            if faults[k] in ("", "truncated"):
                more = 3 if faults[k] else 0
                heapq.heappush(heap, (cost + more, audit + "K", k + 1, initials + (own[:1] or "-"), (*lines, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", k + 1, initials + role[0], (*lines, f"{role}:{text}")))


def made_up_turns() -> list[tuple]:
    rnd = random.Random(11)
    rows = []
    for conversation in range(150):
        for turn in range(rnd.choice([1, 2, 3, 5, 8, 30])):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if rnd.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rnd.choice(["", " \n", None, "Yes.", "No", f"é {turn}?", f"word {turn}", f"More {rnd.random()}! \n"])
            rows += [(conversation, rnd.choice([turn, turn, turn, turn + 1, None]), role, text, "p", "c")] * rnd.choice([1, 1, 1, 1, 2])
    return [*rows, (None, 1, "user", "Hi.", "p", "c"), (None, 4, "assistant", "Hello.", "p", "c")]


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    turns = made_up_turns()
    own = defaultdict(list)
    for conversation, turn, role, text, *_ in turns:
        own[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    frame = spark.createDataFrame(turns, SCHEMA).repartition(5)
    report = {r["conv_id"]: r for r in conversations.repair_report(frame).collect()}
    lines = defaultdict(list)
    for r in conversations.repaired_turns(frame).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(lines[r["conv_id"]])
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert report.keys() == own.keys()
    for conversation, rows in own.items():
        # Turns of one number and role are in order of the text's start; these texts differ there.
        rows.sort(key=lambda r: (*r[:3], r[3].encode()))
        faults, cost, audit, repaired = expected_repair([r[2:] for r in rows])
        got, numbers = report[conversation], [r[1] for r in rows if r[0]]
        assert {f: got[f] for f in faults} == faults
        assert (got["cost"], got["audit"]) == (cost, audit)
        assert got["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest()
        assert "\n".join(lines[conversation]) == repaired
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [r[2][:1] for r in rows]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


@pytest.mark.parametrize("n", [1, 2, 3, 24, 25, 26])
def test_checkpoints_give_the_same_edits_for_any_length(n):
    rnd = random.Random(n)
    rows = [(rnd.choice(["system", "user", "assistant"]), f"{k}{rnd.choice(['.', ''])}") for k in range(n)]
    codes = bytes(4 * (0 if text.endswith(".") else 3) + "sua".index(role[0]) for role, text in rows)
    _, cost, audit, _ = expected_repair(rows)
    assert conversations.cheapest_edits(codes) == (cost, audit.encode())


def test_a_very_long_conversation_and_no_conversation(spark):
    rows = spark.range(100_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    whole = conversations.repair_report(rows).first()
    assert (whole["cost"], whole["audit"]) == (0, "K" * 100_000)
    assert conversations.repair_report(rows.limit(0)).count() == conversations.repaired_turns(rows.limit(0)).count() == 0
