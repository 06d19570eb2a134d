"""Conversation repair compared with trying all edits, cheapest first."""

from __future__ import annotations

import heapq
import itertools
import random
import re

import pytest

from tallyframe.llm.conversations import apply_edits, cheapest_edits, examine, repair_conversations

IN_ORDER = re.compile(r"(s?(ua)+)?")


def plain(letters):
    """The first edits in order of cost, then alphabet, that leave the roles in order."""
    todo = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(todo)
        if at == len(letters) and IN_ORDER.fullmatch(roles):
            return cost, audit
        for role in "ua":
            heapq.heappush(todo, (cost + 5, audit + "I", at, roles + role))
        if at < len(letters):
            heapq.heappush(todo, (cost + 2, audit + "D", at + 1, roles))
            if letters[at] != "-":
                extra = 5 * letters[at].isupper()
                heapq.heappush(todo, (cost + extra, audit + "K", at + 1, roles + letters[at].lower()))
                for role in "ua":
                    heapq.heappush(todo, (cost + 1 + extra, audit + "R", at + 1, roles + role))


def test_edits_equal_a_full_search():
    for size in range(5):
        for k, letters in enumerate(itertools.product("sua-Ux", repeat=size)):
            if size < 4 or k % 7 == 0:
                assert cheapest_edits("".join(letters)) == plain("".join(letters)), letters


def test_edits_leave_turns_in_order():
    rnd = random.Random(1)
    # Made-up turns: some blank, repeated, cut off or of other roles.
    for size in (7, 40, 3000):
        turns = [(rnd.choice(["user", "assistant", "assistant", "system", " "]), rnd.choice(["Yes.", "No", " ", f"{k}!"])) for k in range(size)]
        letters, found = examine(turns)
        repaired = apply_edits(turns, cheapest_edits(letters)[1])
        assert IN_ORDER.fullmatch("".join(role[0] for role, _ in repaired))
        assert found["blank"] + found["duplicate"] == letters.count("-")


@pytest.mark.parametrize("more", ["", ", audit string, id long"])
def test_conversations_are_repaired_whole(spark, more):
    # Made-up conversations.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (2, 5, "assistant", "Late."), (2, 2, "user", "Early?"), (2, None, "user", "No number."),
        (3, None, None, None), (None, 1, "user", "Cut of"), (4, 1, "user", "x" * 2_000_000 + "."),
    ]
    df = spark.createDataFrame([(*r, "x", 1)[: 6 if more else 4] for r in rows], "conv_id long, turn long, role string, text string" + more)
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    short = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, len(r.turns)) for k, r in found.items()}
    assert short == {
        1: (0, 0, 1, 0, 1, 2, "KKKD", 3), 2: (2, 0, 0, 0, 1, 2, "DKK", 2), 3: (0, 1, 0, 0, 0, 2, "D", 0),
        None: (0, 0, 0, 1, 0, 2, "D", 0), 4: (0, 0, 0, 0, 0, 2, "D", 0),
    }
    assert [tuple(t) for t in found[2].turns] == [("user", "Early?"), ("assistant", "Late.")]
    assert repair_conversations(df.limit(0)).count() == 0
