"""Conversation repair against a search through all edits. All turns are made up for the test."""

import hashlib
import itertools
import random

import pytest

from basketlens.llm import conversation_repair
from basketlens.llm.conversation_repair import cheapest_edits, costs_after, costs_before, number_turns, repair_turns, summarise

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost int, place string"


def repaired(turns):
    numbered = number_turns(turns).cache()
    return numbered, repair_turns(numbered).cache()


def all_repairs(codes):
    """(cost, edits) of every way to repair some turns with up to three insertions in one place."""
    cost = {"D": 4, "I": 3, "K": 0, "R": 3}
    for kept in itertools.product("DKR", repeat=len(codes)):
        for gaps in itertools.product(range(4), repeat=len(codes) + 1):
            edits = "".join("I" * n + e for n, e in zip(gaps, (*kept, ""), strict=True))
            roles, total, at = "", 0, iter(codes)
            for e in edits:
                code = "" if e == "I" else next(at)
                total += cost[e] + 3 * (e in "KR" and code in "SUA_")
                if e != "D":
                    roles += "?" if code == "x" else code.lower() if e == "K" else "a" if roles[-1:] == "u" else "u"
            pairs = roles.removeprefix("s")
            if pairs == "ua" * (len(pairs) // 2) and (pairs or not roles):
                yield total, edits


def test_edits_are_cheapest_and_first_in_order():
    draw = random.Random(1)
    for codes in ["", "s", "S", "ss", "sx", "as", "uu", "-", "_a", *("".join(draw.choices("sua-SUA_x", k=3)) for _ in range(99))]:
        edits, state = cheapest_edits(codes, 0, conversation_repair.CLOSED)
        assert edits + conversation_repair.CLOSING[state] == min(all_repairs(codes))[1], codes


def test_costs_meet_anywhere():
    codes = "suauuxa-AUs" * 3
    total = costs_before(codes, conversation_repair.CLOSED)[0]
    for i in range(len(codes) + 1):
        front = costs_after(codes[:i], (0, *[conversation_repair.NEVER] * 3))
        assert min(map(sum, zip(front, costs_before(codes[i:], conversation_repair.CLOSED)))) == total


def test_faults_and_repair(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", 1, ""), (1, 1, "user", "Hello!", 1, ""), (1, 4, "user", "Hello!", 1, ""),
        (1, 5, "assistant", "I was cut", 1, ""), (1, 6, "user", " \n", 1, ""),
        (2, None, None, None, 1, ""), (None, 3, "assistant", "Who asked?", 1, "")], SCHEMA)
    numbered, result = repaired(turns)
    found = {r.conv_id: r for r in summarise(numbered, result).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 1, 11, "KKDKD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello!\nassistant:I was cut").hexdigest()
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert [(r.edit, r.role, r.text, r.turn) for r in result.filter("conv_id is null").orderBy("part").collect()] == [
        ("I", "user", "", None), ("K", "assistant", "Who asked?", 3)]


@pytest.mark.parametrize("size", [1, 3, 7])
def test_blocks_change_nothing(spark, monkeypatch, size):
    draw = random.Random(size)
    turns = spark.createDataFrame([
        (c, t, draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(["Yes.", "No", "", f"Number {t}.", f"{t}"]), 1, "")
        for c in range(6) for t in range(c * 7)], SCHEMA)
    numbered, whole = repaired(turns)
    monkeypatch.setattr(conversation_repair, "BLOCK", size)
    assert sorted(map(str, repair_turns(numbered).collect())) == sorted(map(str, whole.collect()))


def test_no_turns(spark):
    numbered, result = repaired(spark.createDataFrame([], SCHEMA))
    assert not result.collect() and not summarise(numbered, result).collect()
