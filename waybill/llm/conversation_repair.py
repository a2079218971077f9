"""Repair of conversations: the cheapest edits that give every one a proper structure.

A proper conversation is empty, or an optional system turn and then user and assistant turns in
alternation, from a user turn to an assistant turn.  Turns are kept, given another role, deleted or inserted;
blank turns and repetitions of an earlier turn have to be deleted, and a turn that breaks off costs
extra if it stays.  Of equally cheap repairs the one whose letters come first (D, I, K, R) is taken.

What matters of a turn is one of nine symbols, and what matters of all that follows it is what it
costs to finish from each of four states: nothing written yet, or a system, user or assistant turn
written last.  Less their least, these costs take few values.  So the step from the costs behind a block of
``BLOCK`` symbols to those before it is worked out once for every block and looked up after that (the
method of the Four Russians).  Only the costs between blocks are kept.  To write down
the edits, each block is gone through again, backward for the costs inside it and then forward, where every
choice is known to lead to the least cost, so ties are settled right.

Conversations may be long.  The turns' symbols and the texts are streamed through the tasks in order;
of a conversation a task holds one byte a turn, and its edits, which are one value of the result.

Turns of equal number are taken by role, then text.  Null roles are no proper roles, null texts are blank, null
conversation ids are a conversation of their own.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.text import trimmed

REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
BLOCK = 4
# States: nothing written, or the role written last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = (USER, USER, ASSISTANT, USER)  # the state after a user or assistant turn in its place
FINISHED = (0, 2 * INSERT, INSERT, 0)  # costs to finish when no turn is left
# A turn's code is four times the class of its role (0 for others) plus its fault.
ROLES, (SOUND, BLANK, DUPLICATE, TRUNCATED) = "?sua", range(4)
LEGAL = {(1, 2), (2, 3), (3, 2)}
MUST_GO = 8  # the symbol of turns that have to be deleted; others are role * 2 + broken off
REPORT = "gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, audit STRING"
REPORT_NAMES = [column.split()[0] for column in REPORT.split(", ")]


def _kept(state: int, role: int) -> int | None:
    """The state after a turn of this role is kept, if it can be."""
    if role == SYSTEM:
        return SYSTEM if state == NOTHING else None
    return role if role and FOLLOWS[state] == role else None


def _edits(state: int, symbol: int, after: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """``(cost to finish, letter, next state)`` of each edit that uses up the turn."""
    yield DELETE + after[state], "D", state
    if symbol != MUST_GO:
        role, broken = divmod(symbol, 2)
        kept = _kept(state, role)
        if kept is not None:
            yield broken + after[kept], "K", kept
        yield REROLE + broken + after[FOLLOWS[state]], "R", FOLLOWS[state]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish from each state before a turn, from those after it."""
    least = [min(cost for cost, _, _ in _edits(state, symbol, after)) for state in range(4)]
    for _ in range(2):  # states repeat after two insertions
        least = [min(cost, INSERT + least[FOLLOWS[state]]) for state, cost in enumerate(least)]
    return tuple(least)


def _written(symbol: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The letters of the first cheapest edits up to and including the turn, and the next state."""
    costs, letters = _before(symbol, after), ""
    while True:
        choices = [(letter, following) for cost, letter, following in _edits(state, symbol, after) if cost == costs[state]]
        if INSERT + costs[FOLLOWS[state]] == costs[state]:
            choices.append(("I", FOLLOWS[state]))
        letter, state = min(choices)
        letters += letter
        if letter != "I":
            return letters, state


class Tables(NamedTuple):
    from_nothing: np.ndarray  # each kind of costs -> what it still costs with nothing written
    step: np.ndarray  # costs behind a turn, symbol -> costs before it
    added: np.ndarray  # and what is added to all of them
    block_step: np.ndarray  # the same for blocks of symbols
    block_added: np.ndarray
    letters: dict[tuple[int, int, int], tuple[str, int]]  # costs behind a turn, symbol, state -> edits, next state


@lru_cache(maxsize=1)
def tables() -> Tables:
    """All steps between the costs that can occur, starting from those at the end."""
    known, steps, added = {FINISHED: 0}, [], []
    for costs in _growing(known):
        row = [_before(symbol, costs) for symbol in range(MUST_GO + 1)]
        steps.append([known.setdefault(tuple(c - min(r) for c in r), len(known)) for r in row])
        added.append([min(r) for r in row])
    step, plus = np.array(steps), np.array(added)
    block_step, block_added = step, plus
    for _ in range(BLOCK - 1):  # another symbol in front of the block
        block_added = block_added[:, None, :] + plus[block_step].transpose(0, 2, 1)
        block_step = step[block_step].transpose(0, 2, 1)
        block_step, block_added = block_step.reshape(len(step), -1), block_added.reshape(len(step), -1)
    letters = {(v, s, state): _written(s, costs, state) for (costs, v), s, state in product(known.items(), range(MUST_GO + 1), range(4))}
    return Tables(np.array([costs[NOTHING] for costs in known]), step, plus, block_step, block_added, letters)


def _growing(known: dict) -> Iterator[Any]:
    """The keys of a dict that may grow meanwhile."""
    done = 0
    while done < len(known):
        yield list(known)[done]
        done += 1


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """The least cost of repairing the turns, and the edits' letters in order."""
    t, whole = tables(), len(symbols) // BLOCK
    behind = np.zeros(whole + 1, dtype=np.int32)  # the costs behind each block
    cost, costs = 0, 0
    for symbol in symbols[whole * BLOCK :][::-1]:
        cost, costs = cost + t.added[costs, symbol], t.step[costs, symbol]
    blocks = symbols[: whole * BLOCK].reshape(-1, BLOCK).astype(np.int64) @ (MUST_GO + 1) ** np.arange(BLOCK - 1, -1, -1)
    for i in range(whole - 1, -1, -1):
        behind[i] = costs
        cost, costs = cost + t.block_added[costs, blocks[i]], t.block_step[costs, blocks[i]]
    cost += t.from_nothing[costs]
    written, state = [], NOTHING
    for i in range(whole + 1):
        block = symbols[i * BLOCK : (i + 1) * BLOCK].tolist()
        inside = [int(behind[i])]
        for symbol in block[:0:-1]:
            inside.append(int(t.step[inside[-1], symbol]))
        for symbol, costs in zip(block, reversed(inside)):
            letters, state = t.letters[costs, symbol, state]
            written.append(letters)
    return int(cost), "".join(written) + "I" * (FINISHED[state] // INSERT)


@lru_cache(maxsize=1 << 14)
def _short_edits(symbols: bytes) -> tuple[int, str]:
    return cheapest_edits(np.frombuffer(symbols, dtype=np.uint8))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Consecutive rows with the same first column; a key that goes on in the next batch comes again."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column(0)), 0
        for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield key, batch.slice(start, end - start)
            start = end


def _report(codes: np.ndarray, gaps: int) -> tuple:
    roles, faults = codes >> 2, codes & 3
    symbols = np.where((faults == BLANK) | (faults == DUPLICATE), MUST_GO, roles * 2 + (faults == TRUNCATED)).astype(np.uint8)
    cost, audit = _short_edits(symbols.tobytes()) if len(symbols) <= 32 else cheapest_edits(symbols)
    pairs = roles[:-1] * 4 + roles[1:]
    legal = np.isin(pairs, [a * 4 + b for a, b in LEGAL]).sum()
    return gaps, *(int((faults == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)), len(pairs) - int(legal), cost, audit


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation, from ``(conversation, turn, code)`` in order."""
    kinds = [pa.int64()] * 6 + [pa.string()]
    done, current, codes, first, last, numbers, kind = [], None, bytearray(), None, None, 0, None

    def finished():
        done.append((current, *_report(np.frombuffer(bytes(codes), dtype=np.uint8), last - first + 1 - numbers if numbers else 0)))

    def flush():
        columns = list(zip(*done))
        arrays = [pa.array(columns[0], kind), *(pa.array(c, k) for c, k in zip(columns[1:], kinds))]
        return pa.RecordBatch.from_arrays(arrays, ["conversation", *REPORT_NAMES])

    started = False
    for key, rows in _runs(batches):
        kind = rows.schema.field(0).type
        if not started or key != current:
            if started:
                finished()
                if len(done) == 10_000:
                    yield flush()
                    done = []
            started, current, codes, first, last, numbers = True, key, bytearray(), None, None, 0
        codes += rows.column(2).to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
        turns = rows.column(1).drop_null().to_numpy(zero_copy_only=False)
        if len(turns):
            numbers += int((turns[1:] != turns[:-1]).sum()) + (last is None or int(turns[0]) != last)
            first, last = int(turns[0]) if first is None else first, int(turns[-1])
    if started:
        finished()
        yield flush()


def _repaired(letters: str, at: int, state: int, role: str | None = None, text: str | None = None) -> tuple[list[str], int, int]:
    """The turns written up to and including this one, or to the end without one."""
    written = []
    while at < len(letters):
        letter, at = letters[at], at + 1
        if letter == "I":
            state = FOLLOWS[state]
            written.append(f"{NAMES[state]}:")
            continue
        if letter == "K":
            state = ROLES.find(role[:1])
            written.append(f"{role}:{text}")
        elif letter == "R":
            state = FOLLOWS[state]
            written.append(f"{NAMES[state]}:{text}")
        break
    return written, at, state


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each report with the digest of the repaired turns, from rows in which a
    conversation's report comes before its turns."""
    names = ["conversation", *REPORT_NAMES]
    done, report, digest, letters, at, state, kinds = [], None, None, "", 0, NOTHING, []

    def write(lines: list[str]) -> None:
        nonlocal begun
        if lines:
            digest.update((("\n" if begun else "") + "\n".join(lines)).encode("utf-8", "surrogatepass"))
            begun = True

    def finish() -> None:
        write(_repaired(letters, at, state)[0])
        done.append((*report, digest.hexdigest()))

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], [*names, "repaired_sha256"])

    begun = False
    for _, rows in _runs(batches):
        start = 0
        if rows.column("is_report")[0].as_py():
            if report is not None:
                finish()
                if len(done) == 10_000:
                    yield flush()
                    done = []
            kinds = [*(rows.schema.field(name).type for name in names), pa.string()]
            report, digest, at, state, start, begun = [rows.column(name)[0].as_py() for name in names], hashlib.sha256(), 0, NOTHING, 1, False
            letters = report[-1]
        for role, text in zip(rows.column("role").to_pylist()[start:], rows.column("text").to_pylist()[start:]):
            lines, at, state = _repaired(letters, at, state, role, text)
            write(lines)
    if report is not None:
        finish()
        yield flush()


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: the missing turn numbers between its first and last (``gaps``), the
    number of turns by their first fault, neighbours that do not belong together (``illegal``), the
    least ``cost`` of a repair, its edits (``audit``) and the SHA-256 digest of the repaired turns,
    written as ``role:text`` and joined by newlines."""
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text")
    ).select("*", F.left("text", F.lit(64)).alias("beginning"), F.md5("text").alias("md5"))
    order = [F.col("turn").asc_nulls_first(), "role", "beginning", "md5"]

    # Faults need no text: only its ends and its digest go through the shuffles.
    body = trimmed(F.col("text"))
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "md5").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("ending") == "", BLANK).when(seen, DUPLICATE).when(~F.col("ending").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    kind = F.greatest(F.instr(F.lit(ROLES), F.left("role", F.lit(1))) - 1, F.lit(0))
    coded = rows.select("conversation", "turn", "role", "beginning", "md5", F.right(body, F.lit(1)).alias("ending")).withColumn("code", kind * 4 + fault)
    ordered = coded.repartition("conversation").sortWithinPartitions("conversation", *order).select("conversation", "turn", "code")
    id_type = rows.schema["conversation"].dataType.simpleString()
    reports = ordered.mapInArrow(_reports, f"conversation {id_type}, {REPORT}")

    heads = reports.withColumn("is_report", F.lit(True))
    both = heads.unionByName(rows.withColumn("is_report", F.lit(False)), allowMissingColumns=True)
    streamed = both.repartition("conversation").sortWithinPartitions("conversation", F.desc("is_report"), *order)
    found = streamed.select("conversation", *REPORT_NAMES, "role", "text", "is_report").mapInArrow(_digests, f"conversation {id_type}, {REPORT}, repaired_sha256 STRING")
    return found.withColumnRenamed("conversation", conversation)
