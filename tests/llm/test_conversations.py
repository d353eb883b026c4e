"""Cheapest repairs against a search of all edits; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from glasswing.llm import conversations

AFTER = {"": "u", "s": "u", "a": "u", "u": "a"}
SCHEMA = "conv_id long, turn long, role string, text string, place long, edit string"


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of (initial, fault) pairs, by trying every one."""
    best = [(10**9, "")]

    def go(i: int, state: str, cost: int, letters: str, inserted: int) -> None:
        if cost > best[0][0]:
            return
        if i == len(rows) and state in ("", "a"):
            best[0] = min(best[0], (cost, letters))
        if inserted < 3:
            go(i, AFTER[state], cost + 2, letters + "I", inserted + 1)
        if i < len(rows):
            initial, fault = rows[i]
            go(i + 1, state, cost + 3, letters + "D", 0)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                go(i + 1, AFTER[state], cost + 2 + more, letters + "R", 0)
                if initial == AFTER[state] or initial == "s" and not state:
                    go(i + 1, initial, cost + more, letters + "K", 0)

    go(0, "", 0, "", 0)
    return best[0]


def test_repairs_in_segments_are_the_cheapest_and_first_in_order():
    rng = random.Random(4)
    for _ in range(400):
        rows = [(rng.choice("suax"), rng.choice(["", "", "", *conversations.FAULTS])) for _ in range(rng.randint(1, 6))]
        kinds = ["suax".index(initial) + 4 * conversations.FAULTS.index(fault) for initial, fault in rows]
        cut = rng.randint(1, len(kinds))
        parts = [p for p in (kinds[:cut], kinds[cut:]) if p]
        states = [0, *conversations.crossings([*map(conversations.described, parts), conversations.END], 0, 3)[:-1]]
        letters = "".join(e for part, a, b in zip(parts, states, states[1:]) for e, _ in conversations.edits(tuple(part), a, b))
        assert letters + conversations.ENDINGS[states[-1]] == cheapest(rows)[1]


def repaired(spark, rows) -> dict:
    done = conversations.summarise(conversations.repair(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)))
    return {r["conv_id"]: r for r in done.collect()}


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_each_fault_and_edit(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", " \n"), (2, 5, "assistant", "It depends"),
        (3, None, None, None), (3, 1, "assistant", "Hello!"),
        (4, 1, "", "Odd role."), (4, 1, "tool", "Odd role."), (None, 1, "user", "Lost."), (5, None, "user", None),
    ]
    found = repaired(spark, rows)
    assert set(found) == {1, 2, 3, 4, 5}
    assert found[1]["audit"] == "KKK" and found[1]["cost"] == 0 and found[1]["illegal"] == 0
    assert found[1]["repaired_sha256"] == digest("system:Be brief.", "user:Why?", "assistant:So.")
    assert tuple(found[2])[1:8] == (2, 1, 1, 1, 2, 7, "KDDK")
    assert found[2]["repaired_sha256"] == digest("user:Why?", "assistant:It depends")
    assert found[3]["audit"] == "DIK" and found[3]["repaired_sha256"] == digest("user:", "assistant:Hello!")
    assert found[4]["audit"] == "RR" and found[4]["gaps"] == 0
    assert found[5]["audit"] == "D" and found[5]["gaps"] == 0 and found[5]["repaired_sha256"] == digest()


@pytest.mark.parametrize("bits", [1, 12])
def test_long_conversation_is_solved_in_segments(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    rng = random.Random(8)
    turns = [(7, i, rng.choice(["user", "user", "assistant", "system"]), f"Turn {i}" + rng.choice("..!,")) for i in range(300)] + [(7, 3, "user", "Again.")] * 50
    row = repaired(spark, turns)[7]
    assert row["duplicate"] == 49 and row["gaps"] == 0
    kinds = []
    for _, _, role, text in sorted(turns):
        seen = text == "Again." and any(k == "again" for k in kinds)
        kinds.append("again" if text == "Again." and not seen else "sua".index(role[0]) + 4 * (2 if seen else 3 * (text[-1] == ",")))
    kinds = [1 if k == "again" else k for k in kinds]
    # The whole conversation at once, without segments.
    tables = [*map(conversations.message, kinds), conversations.END]
    states = [0, *conversations.crossings(tables, 0, 3)[:-1]]
    letters = "".join(conversations.edges(k)[a, b][1] for k, a, b in zip(kinds, states, states[1:])) + conversations.ENDINGS[states[-1]]
    assert row["audit"] == letters


def test_no_conversations(spark):
    assert repaired(spark, []) == {}
