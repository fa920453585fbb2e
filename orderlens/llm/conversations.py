"""Repair of damaged conversations: the cheapest edits that restore their order of roles.

Turns are brought together by conversation, sorted by turn and streamed through one pass.
A sound conversation is an optional system turn and then user and assistant in turn, or
nothing. The costs of the four states that a prefix can end in are carried from turn to
turn and across Arrow batches; each turn leaves a two-byte back pointer, the number of its
cost transition. At the end of a conversation the pointers are read back to find every
cheapest path, and forward again to take the first of them in alphabetical order.

A worker holds one batch. Pointers and texts of a conversation above ``SPILL_BYTES`` go
to temporary files of the task, which vanish with it.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text import SPACES, whole

SPILL_BYTES = 16 << 20
BLOCK = 1 << 16

#: States of a repaired prefix: nothing yet, or the role that came last.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only role that an edit can add in each state.
ADDED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}

#: Costs of the edits, and what a truncated turn costs on top unless it is deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: A state this much dearer than the cheapest one is on no cheapest path: two inserts and
#: one deletion or rerole turn any state into one that can go on in the same way.
HOPELESS = 2 * INSERT + DELETE + TRUNCATED

REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
REPAIRED = "conv_id {id}, position long, turn long, role string, text string, edit string"


def _steps(initial: str, fault: str | None) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and first edits in order, by state before and after one turn: any inserts,
    then the turn kept, given another role or deleted."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for before in STATES:
        state = before
        for inserts in range(3):
            moves = [(DELETE, "D", state)]
            if fault not in ("blank", "duplicate"):
                moves.append((REROLE + extra, "R", NEXT[state, ADDED[state][0]]))
                if (state, initial) in NEXT:
                    moves.append((KEEP + extra, "K", NEXT[state, initial]))
            for cost, edit, after in moves:
                step = (inserts * INSERT + cost, "I" * inserts + edit)
                best[before, after] = min(step, best.get((before, after), step))
            state = NEXT[state, ADDED[state][0]]
    return best


def _endings() -> dict[int, int]:
    """Inserts that complete a conversation, by state after its last turn."""
    missing = {}
    for before in STATES:
        state, missing[before] = before, 0
        while state not in COMPLETE:
            state, missing[before] = NEXT[state, ADDED[state][0]], missing[before] + 1
    return missing


ENDINGS = _endings()


class Transition(NamedTuple):
    """What one kind of turn does to relative costs: the new ones, what all of them rose
    by, and the cheapest edits by state before and after."""
    costs: tuple[int | None, ...]
    rise: int
    edges: dict[tuple[int, int], str]


class Transitions:
    """Every cost transition met so far. Relative costs are bounded, so they are few."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.all: list[Transition] = []
        self.alive: dict[tuple[int, int], int] = {}
        self.choices: dict[tuple[int, int, int], tuple[str, int]] = {}

    def number(self, costs: tuple[int | None, ...], initial: str, fault: str | None) -> int:
        key = (costs, initial if initial in "sua" else "", fault)
        if key not in self.numbers:
            self.numbers[key] = len(self.all)
            self.all.append(self._new(*key))
        return self.numbers[key]

    @staticmethod
    def _new(costs: tuple[int | None, ...], initial: str, fault: str | None) -> Transition:
        reached = {(a, b): (costs[a] + cost, edits) for (a, b), (cost, edits) in _steps(initial, fault).items()
                   if costs[a] is not None}
        least = [min((c for (_, b), (c, _) in reached.items() if b == state), default=None) for state in STATES]
        rise = min(c for c in least if c is not None)
        relative = tuple(None if c is None or c - rise > HOPELESS else c - rise for c in least)
        return Transition(relative, rise, {(a, b): edits for (a, b), (c, edits) in reached.items() if c == least[b]})

    def alive_before(self, number: int, after: int) -> int:
        """States before a turn on a cheapest path to one of the states ``after`` (bit sets)."""
        key = (number, after)
        if key not in self.alive:
            self.alive[key] = sum({1 << a for a, b in self.all[number].edges if after >> b & 1})
        return self.alive[key]

    def choice(self, number: int, state: int, after: int) -> tuple[str, int]:
        """The first edits in order from ``state`` to one of the states ``after``, and that state."""
        key = (number, state, after)
        if key not in self.choices:
            self.choices[key] = min((edits, b) for (a, b), edits in self.all[number].edges.items()
                                    if a == state and after >> b & 1)
        return self.choices[key]


class Conversation:
    """One conversation while its turns stream by, in bounded memory."""

    def __init__(self, conv_id, transitions: Transitions):
        self.conv_id, self.transitions = conv_id, transitions
        self.pointers, self.turns = (SpooledTemporaryFile(SPILL_BYTES) for _ in range(2))
        self.costs: tuple[int | None, ...] = (0, None, None, None)
        self.n = self.cost = self.illegal = self.distinct_turns = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = self.last_initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        number = self.transitions.number(self.costs, initial, fault)
        step = self.transitions.all[number]
        self.costs, self.cost = step.costs, self.cost + step.rise
        self.pointers.write(number.to_bytes(2, "little"))
        pickle.dump((turn, role, text), self.turns)
        if fault:
            self.faults[fault] += 1
        self.illegal += self.n > 0 and self.last_initial + initial not in LEGAL_PAIRS
        self.n, self.last_initial = self.n + 1, initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.distinct_turns, self.last_turn = self.distinct_turns + 1, turn

    def _pointers_from(self, start: int) -> array:
        self.pointers.seek(2 * start)
        return array("H", self.pointers.read(2 * BLOCK))

    def finish(self) -> Iterator[tuple[str, int | None, str, str]]:
        """Closes the conversation: (edit, turn, role, text) in order, with deleted turns."""
        ends = {s: c + INSERT * ENDINGS[s] for s, c in enumerate(self.costs) if c is not None}
        rest = min(ends.values())
        self.cost += rest
        alive = sum(1 << s for s, c in ends.items() if c == rest)
        starts = range(0, self.n, BLOCK)
        with SpooledTemporaryFile(SPILL_BYTES) as live, self.pointers, self.turns:
            # Back: the states after each turn on a cheapest path. The last block is written first.
            for start in reversed(starts):
                block = self._pointers_from(start)
                states = bytearray(len(block))
                for i in range(len(block) - 1, -1, -1):
                    states[i] = alive
                    alive = self.transitions.alive_before(block[i], alive)
                live.write(states)
            # Forward: the first edits in order that stay on such a path.
            state = START
            self.turns.seek(0)
            for start in starts:
                block = self._pointers_from(start)
                live.seek(self.n - start - len(block))
                for number, after in zip(block, live.read(len(block))):
                    edits, target = self.transitions.choice(number, state, after)
                    turn, role, text = pickle.load(self.turns)
                    yield from self._inserts(state, len(edits) - 1)
                    for _ in edits[1:]:
                        state = NEXT[state, ADDED[state][0]]
                    yield edits[-1], turn, ADDED[state] if edits[-1] == "R" else role, text
                    state = target
            yield from self._inserts(state, ENDINGS[state])

    @staticmethod
    def _inserts(state: int, n: int) -> Iterator[tuple[str, int | None, str, str]]:
        for _ in range(n):
            yield "I", None, ADDED[state], ""
            state = NEXT[state, ADDED[state][0]]

    def report(self) -> tuple:
        """The row of this conversation in :func:`repair_report`."""
        audit, digest, first = [], hashlib.sha256(), True
        for edit, _, role, text in self.finish():
            audit.append(edit)
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(audit), digest.hexdigest())

    def repaired(self) -> Iterator[tuple]:
        """The rows of this conversation in :func:`repaired_turns`."""
        kept = (row for row in self.finish() if row[0] != "D")
        for position, (edit, turn, role, text) in enumerate(kept):
            yield self.conv_id, position, turn, role, text, edit


def _streamed(frames: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Complete conversations from frames sorted by conversation and turn."""
    transitions, current = Transitions(), None
    for frame in frames:
        columns = (frame[c].astype(object).where(frame[c].notna(), None) for c in ("conv_id", "turn", "role", "text", "fault"))
        for conv_id, turn, role, text, fault in zip(*columns):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id, transitions)
            current.add(None if turn is None else int(turn), role, text, fault)
    if current is not None:
        yield current


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order within their conversation, with the first ``fault`` of each: blank (no
    word), duplicate (role and text seen earlier) or truncated (no ``.``, ``!`` or ``?`` at
    its end)."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), whole("role").alias("role"), whole("text").alias("text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ending = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(ending == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))
    # The window finds its rows together already, so texts are shuffled once.
    marked = rows.repartition("conv_id").withColumn("nth", F.row_number().over(seen)).withColumn("fault", fault)
    return marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "nth").drop("nth")


def _mapped(turns: DataFrame, schema: str, rows) -> DataFrame:
    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size = [], 0
        for conversation in _streamed(frames):
            for row in rows(conversation):
                out.append(row)
                size += len(row[-2]) + 100
                if size > SPILL_BYTES:
                    yield pd.DataFrame(out, columns=names)
                    out, size = [], 0
        yield pd.DataFrame(out, columns=names)

    schema = schema.format(id=turns.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]
    return with_faults(turns).mapInPandas(repair, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: turn numbers missing between the first and the last
    (``gaps``), turns by first fault, neighbouring roles that may not follow each other
    (``illegal``), and the cheapest repair: its ``cost``, its edits in order (``audit``:
    Keep, Rerole, Delete, Insert) and the SHA-256 of the repaired ``role:text`` lines.

    A repaired conversation is empty, or an optional system turn followed by user and
    assistant in turn. Keeping a turn costs 0, another role 2, deleting 3, an inserted
    empty turn 2, and a truncated turn that stays 1 more; blank and duplicate turns have to
    go. Of equally cheap repairs the alphabetically first audit counts.

    Turns are ordered by ``turn`` with NULL first, equal ones by role and text. NULL roles
    and texts count as empty; a role outside system, user and assistant never stays. Columns
    besides conv_id, turn, role and text are left out. An empty table gives an empty one.
    """
    return _mapped(turns, REPORT, lambda conversation: [conversation.report()])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``position`` from 0, the ``turn`` that it
    was (NULL for inserted ones), role, text and ``edit`` (K, R or I). See
    :func:`repair_report` for the rules; conversations of which nothing stays have no rows."""
    return _mapped(turns, REPAIRED, Conversation.repaired)
