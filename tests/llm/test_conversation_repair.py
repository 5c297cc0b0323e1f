"""Conversation repair against a search over all series of edits; every turn is made up for the test."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from lodlens.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place string"
RIGHT = re.compile(r"(s?(ua)+)?")


def _brute(letters):
    """The cheapest (cost, edits, roles) of all series of edits with up to three more turns than given."""
    best = None

    def go(i, cost, edits, roles, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(letters) and RIGHT.fullmatch(roles):
            best = min(best or (cost, edits, roles), (cost, edits, roles))
        if inserts:
            for r in "ua":
                go(i, cost + 2, edits + "I", roles + r, inserts - 1)
        if i < len(letters):
            go(i + 1, cost + 3, edits + "D", roles, inserts)
            if letters[i] != "x":
                late = letters[i].isupper()
                go(i + 1, cost + late, edits + "K", roles + letters[i].lower(), inserts)
                for r in "ua":
                    go(i + 1, cost + late + 2, edits + "R", roles + r, inserts)

    go(0, 0, "", "", 3)
    return best


def test_cheapest_edits():
    r = random.Random(2)
    signatures = {"".join(r.choice("xsuaoSUAO") for _ in range(r.randrange(6))) for _ in range(250)} | {"", "ua", "suaua"}
    for signature, cost, edits in cheapest_edits(sorted(signatures, key=lambda s: s[::-1])):
        assert (cost, edits) == _brute(signature)[:2], signature


def _rows():
    r = random.Random(7)
    rows = []
    for conversation in range(40):
        for turn in range(r.randrange(1, 6)):
            role = r.choice(["user", "assistant", "system", None, "tool"] if turn % 2 else ["user"])
            rows.append((conversation, turn * r.choice([1, 1, 3]), role, r.choice(["Hi.", "Yes!  ", "No", " \n", None, "", f"Turn {turn}?"]), "f", "p"))
    rows += [(90, None, "user", "First.", None, None), (90, None, None, "x", None, None), (91, 0, "user", "y" * 200_000 + ".", None, None)]
    return rows + rows[:5]


def _expected(turns):
    turns = sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] is not None, t[3] or ""))
    seen, faults, letters = set(), [], ""
    for _, _, role, text, *_ in turns:
        shown = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        letter = role[0] if role and role[0] in "sua" else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, edits, roles = _brute(letters)
    initials = [(t[2] or " ")[0] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    lines, left = [], iter(turns)
    roles = iter(roles)
    for e in edits:
        text = "" if e == "I" else next(left)[3]
        if e != "D":
            lines.append({"s": "system", "u": "user", "a": "assistant"}[next(roles)] + ":" + text)
    numbers = {t[1] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_whole_conversations(spark):
    rows = _rows()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    listed = spark.createDataFrame([(i,) for i in (*range(40), 90, 91, 99, 99)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, listed).collect()}
    want = {i: _expected(list(own)) for i, own in groupby(sorted(rows, key=lambda t: t[0]), key=lambda t: t[0])}
    want[99] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == want


def test_turns_of_the_repaired(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "A.", "", ""), (1, 1, "user", "B.", "", ""), (1, 2, "user", "C", "", "")], SCHEMA)
    plans, repaired = repair_conversations(turns)
    assert [r.audit for r in plans.collect()] == ["IKKR"]
    assert [tuple(r)[1:] for r in repaired.collect()] == [
        (1, None, "user", "", "I"), (2, 0, "assistant", "A.", "K"), (3, 1, "user", "B.", "K"), (4, 2, "assistant", "C", "R")]


@pytest.mark.parametrize("text", ["", None])
def test_nothing_to_repair(spark, text):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == 0
    blank = spark.createDataFrame([(5, None, None, text, None, None)], SCHEMA)
    assert [tuple(r)[:8] for r in repair_report(blank, blank).collect()] == [(5, 0, 1, 0, 0, 0, 3, "D")]
