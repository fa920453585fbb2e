"""Conversation repair against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from orderlens.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, audit, repaired lines) of the best repair, by trying every edit. States are
    the roles so far, of which only the last and a leading system turn matter."""
    marks = faults(turns)
    best = {("", ""): (0, "", [])}

    def add(options, state, entry):
        kept = state[0] + state[1]
        if not re.fullmatch(r"s?(ua)*u?", kept):
            return
        key = ("s" if kept.startswith("s") else "", "" if len(kept.lstrip("s")) == 0 else "ua" if len(kept.lstrip("s")) % 2 == 0 else "u")
        if key not in options or entry[:2] < options[key][:2]:
            options[key] = entry

    def with_inserts(options):
        for _ in range(3):
            for (a, b), (cost, audit, lines) in list(options.items()):
                for role in ("user", "assistant"):
                    add(options, (a, b + role[0]), (cost + 2, audit + "I", [*lines, f"{role}:"]))
        return options

    for (_, role, text), fault in zip(turns, marks):
        options = {}
        for (a, b), (cost, audit, lines) in with_inserts(dict(best)).items():
            add(options, (a, b), (cost + 3, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                add(options, (a, b + (role[:1] or "?")), (cost + more, audit + "K", [*lines, f"{role}:{text}"]))
                for other in ("user", "assistant"):
                    add(options, (a, b + other[0]), (cost + 2 + more, audit + "R", [*lines, f"{other}:{text}"]))
        best = options
    return min((v for k, v in with_inserts(dict(best)).items() if SOUND.fullmatch("".join(k))), key=lambda v: v[:2])


def expected(turns):
    numbers = [t for t, _, _ in turns if t is not None]
    roles, marks = [r[:1] for _, r, _ in turns], faults(turns)
    cost, audit, lines = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(marks.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def ordered(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(6)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", " "], ["", " \n", "Yes.", "No", "Why?", "So", "Well!", "a.\n"]
    return {i: ordered([(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 9))])
            for i in range(600)}


def turns_of(spark, talks):
    rows = [(i, *t, "extra", 1) for i, turns in talks.items() for t in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, nth int")


def test_cheapest_repairs(spark, talks):
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns_of(spark, talks)).collect()}
    assert got == {i: expected(t) for i, t in talks.items()}


def test_repaired_turns_are_the_reported_ones(spark, talks):
    turns = turns_of(spark, talks)
    lines = {}
    for r in sorted(conversations.repaired_turns(turns).collect(), key=lambda r: (r["conv_id"], r["position"])):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for r in conversations.repair_report(turns).collect():
        assert hashlib.sha256("\n".join(lines.get(r["conv_id"], [])).encode()).hexdigest() == r["repaired_sha256"]


def test_giant_conversation_spills(spark, monkeypatch):
    """Longer than a block of pointers and than what stays in memory."""
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1000)
    monkeypatch.setattr(conversations, "BLOCK", 64)
    giant = conversations.Conversation(7, conversations.Transitions())
    rng = random.Random(8)
    turns = [(i, rng.choice(["user", "assistant", "system"]), f"Turn {i}{rng.choice(['.', '!', ''])}") for i in range(1000)]
    for turn, fault in zip(turns, faults(turns)):
        giant.add(*turn, fault)
    assert giant.pointers._rolled and giant.turns._rolled
    assert giant.report() == (7, *expected(turns))


def test_nulls_and_empty_tables(spark):
    schema = "conv_id string, turn int, role string, text string"
    none = spark.createDataFrame([], schema)
    assert conversations.repair_report(none).count() == conversations.repaired_turns(none).count() == 0
    rows = conversations.repair_report(spark.createDataFrame([("a", None, None, None), ("a", None, None, "Hi.")], schema)).collect()
    assert [(r["conv_id"], r["gaps"], r["blank"], r["audit"]) for r in rows] == [("a", 0, 1, "DD")]
