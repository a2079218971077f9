"""Repairs of made-up conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from waybill.llm.conversation_repair import cheapest_edits, repair_conversations

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING, audit STRING, is_report STRING"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _add_inserted(ways: dict) -> dict:
    for _ in range(3):
        for last, (cost, audit, lines) in list(ways.items()):
            role = FOLLOWS[last][-1]
            way = (cost + 2, audit + "I", (*lines, f"{NAMES[role]}:"))
            ways[role] = min(ways.get(role, way), way)
    return ways


def by_search(turns: list[tuple]) -> tuple:
    """The expected row for turns in order: the least (cost, edits) for each role written last, turn by turn."""
    seen, faults, ways = set(), [], _add_inserted({"": (0, "", ())})
    for _, role, text in turns:
        body = text.strip(WHITE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "sound" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        new: dict = {}
        for last, (cost, audit, lines) in ways.items():
            choices = [(last, (cost + 3, audit + "D", lines))]
            if fault in ("sound", "truncated"):
                extra = fault == "truncated"
                if role[:1] and role[:1] in FOLLOWS[last]:
                    choices.append((role[0], (cost + extra, audit + "K", (*lines, f"{role}:{text}"))))
                given = FOLLOWS[last][-1]
                choices.append((given, (cost + 2 + extra, audit + "R", (*lines, f"{NAMES[given]}:{text}"))))
            for state, way in choices:
                new[state] = min(new.get(state, way), way)
        ways = _add_inserted(new)
    cost, audit, lines = min(ways[last] for last in ("", "a") if last in ways)
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_match_a_search(spark):
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Hi.", "Hi", " \t", "So?", None, "é!\n", "one\ntwo."]
    # Some turns have no number or one that others have; a third of all rows is in one conversation.
    rows = [
        (c, rng.choice([None, i, i, i, i + 1]), rng.choice(roles[:3] * 3 + roles), rng.choice(texts), "x", "y")
        for c in [*range(150), None] for i in range(rng.randrange(1, 12))
    ]
    rows += [(1000, i, ["user", "assistant"][i % 2] if i % 7 else "system", f"turn {i}" + "." * (i % 5 > 0), "x", "y") for i in range(500)]
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    own: dict = {}
    for c, turn, role, text, *_ in rows:
        own.setdefault(c, []).append((turn, role or "", text or ""))
    for c, turns in own.items():
        assert got[c] == by_search(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))), c
    assert len(got) == len(own)


@pytest.mark.parametrize("length", range(10))
def test_blocks_of_any_rest(length):
    """Symbols are role * 2 + broken off; system is 1, user 2, assistant 3."""
    assert cheapest_edits(np.array([4, 6] * length, dtype=np.uint8)) == (0, "KK" * length)
    assert cheapest_edits(np.full(length, 8, dtype=np.uint8)) == (3 * length, "D" * length)


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
