"""Conversation repair against a search over all edits, on made-up chats."""

from __future__ import annotations

import heapq
import random

import pytest

from glasshouse.llm import chat_repair
from glasshouse.llm.queries import repair_report


def every_cheapest(marks: str, inserts: int = 3) -> tuple[int, str]:
    """Cost and first audit among all edit sequences with few inserts."""
    waiting, best, found = [(0, "", 0, "")], None, []
    while waiting:
        cost, audit, at, last = heapq.heappop(waiting)
        if best is not None and cost > best:
            break
        if at == len(marks) and last in ("", "a"):
            best = cost
            found.append(audit)
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if audit.count("I") < inserts:
            for role in follows.replace("s", ""):
                heapq.heappush(waiting, (cost + 5, audit + "I", at, role))
        if at < len(marks):
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, last))
            broken = 5 * marks[at].isupper()
            for role in follows if marks[at] != "x" else "":
                if role == marks[at].lower():
                    heapq.heappush(waiting, (cost + broken, audit + "K", at + 1, role))
                elif role != "s":
                    heapq.heappush(waiting, (cost + broken + 1, audit + "R", at + 1, role))
    return best, min(found)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(400):
        marks = "".join(rng.choices("suaouuaaSUAOx", k=rng.randint(0, 6)))
        assert chat_repair.cheapest_edits(marks) == every_cheapest(marks), marks


def test_blocks_are_repaired_as_one_conversation(spark, monkeypatch):
    rng = random.Random(6)
    rows = []
    for conv in range(30):
        for turn in range(rng.randint(1, 30)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["", "a.", "b!", f"{turn}.", f"{turn}"])))
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    whole = {r.conv_id: r for r in chat_repair.repair_chats(turns)[0].collect()}
    monkeypatch.setattr(chat_repair, "BLOCK_BITS", 2)
    parts, repaired = chat_repair.repair_chats(turns)
    assert {r.conv_id: r for r in parts.collect()} == whole
    roles = {}
    for row in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        roles[row.conv_id] = roles.get(row.conv_id, "") + row.role[0]
    assert all(r.removeprefix("s") == "ua" * (len(r) // 2) for r in roles.values())


def test_faults_and_edits(spark):
    turns = spark.createDataFrame([
        (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi.", "x"), (1, 1, "assistant", "Hi.", "x"),  # a copy
        (1, 4, "user", " \t", "x"), (1, 5, "user", "Why?", "x"), (1, 6, "user", "So.", "x"),
        (2, None, "user", "No end", "x"), (2, None, None, None, "x"),
        (None, 3, "user", "Lost.", "x"), (None, 4, "assistant", "Found.", "x"),
    ], "conv_id long, turn int, role string, text string, fault string")
    summaries, repaired = chat_repair.repair_chats(turns)
    found = {r.conv_id: tuple(r)[1:] for r in summaries.collect()}
    #           gaps blank duplicate truncated illegal cost audit
    assert found == {1: (2, 1, 1, 0, 3, 5, "KKDDKR"), 2: (0, 1, 0, 1, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = [(r.role, r.text) for r in sorted(repaired.where("conv_id = 1").collect(), key=lambda r: r.position)]
    assert texts == [("user", "Hello."), ("assistant", "Hi."), ("user", "Why?"), ("assistant", "So.")]


@pytest.mark.parametrize("rows", [[], [(7, 0, "user", "")]])
def test_conversations_without_turns_get_zeros(spark, rows):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame(rows, schema)
    all_ids = spark.createDataFrame([(7, 0, "user", ""), (8, 1, "user", "")], schema)
    found = {r.conv_id: r for r in repair_report(turns, all_ids).collect()}
    assert found[8].cost == 0 and found[8].audit == ""
    assert found[8].repaired_sha256 == found[7].repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert found[7].blank == len(rows)
