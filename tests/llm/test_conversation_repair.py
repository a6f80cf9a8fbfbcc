"""Cheapest repairs of conversations against a search over all edits.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from quantfold.llm import conversation_repair
from quantfold.llm.conversation_repair import cheapest_edits, repair_conversations, repair_digests


def brute_force(turns):
    """First (cost, audit) to leave a queue ordered by both, over all edits, with the roles so far as state."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, i, roles = heapq.heappop(queue)
        if i == len(turns) and (roles == "" or roles[-1] == "a"):
            return cost, audit
        expected = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, roles + expected))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles))
            if turns[i] != "x":
                late = 5 if turns[i].isupper() else 0
                if turns[i].lower() == expected or (turns[i].lower() == "s" and not roles):
                    heapq.heappush(queue, (cost + late, audit + "K", i + 1, roles + turns[i].lower()))
                heapq.heappush(queue, (cost + 1 + late, audit + "R", i + 1, roles + expected))


@pytest.mark.parametrize("stretch", [2, 3, 32])
def test_edits_equal_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for n in (0, 1, 2, 3, 4, 5, 6):
        for _ in range(40):
            turns = "".join(rng.choice("suaSUAxo" if rng.random() < 0.4 else "ua") for _ in range(n))
            assert cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversation_is_repaired_in_stretches():
    cost, audit = cheapest_edits("s" + "ua" * 3000 + "u" + "ua" * 3000)
    assert cost == 2 and len(audit) == 12_002 and audit.count("D") == 1


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "assistant", "Hi! "), (1, None, None, " \t"),
        (2, 3, "user", "Why?"), (2, 4, "user", "Because."), (3, None, "user", None), (None, 1, "assistant", "No."), (4, 1, "robot", "Ok."), (4, 2, "assistant", "Well"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'clash' as rows", "1 as cost")
    found = {r.conv_id: r for r in repair_conversations(turns, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")).collect()}
    assert set(found) == {1, 2, 3, 4, 9, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 0, 2, 4, "DKKDK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi! ")]
    assert found[2].audit == "KR" and found[2].repaired[1].role == "assistant"
    assert (found[3].blank, found[3].audit, found[3].repaired, found[None].audit) == (1, "D", [], "D")
    assert (found[4].truncated, found[4].illegal, found[4].cost, found[4].audit) == (1, 1, 4, "DD")
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    digest = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns).collect()}
    assert digest[2] == hashlib.sha256(b"user:Why?\nassistant:Because.").hexdigest() and digest[3] == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(turns.limit(0)).count() == 0
