"""Conversation repair on made-up turns, against trying out all edits."""

import heapq
import random
import re

import pytest

from switchyard.llm.turn_repair import cheapest, examine_conversations, joined, parse, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
OPEN = re.compile("(s?(ua)*u?)?")


def try_all_edits(kinds: str) -> tuple[int, str]:
    """The cheapest edits, then the first in ASCII order, by a search through all edits."""
    heap = [(0, "", "", 0)]
    while heap:
        cost, audit, roles, done = heapq.heappop(heap)
        if done == len(kinds) and SOUND.fullmatch(roles):
            return cost, audit
        steps = [(2, "I", role, 0) for role in "ua"]
        if done < len(kinds):
            kind = kinds[done]
            steps.append((3, "D", "", 1))
            if kind != "-":
                cut = int(kind.isupper())
                steps += [(cut, "K", kind.lower(), 1)] + [(2 + cut, "R", role, 1) for role in "ua"]
        for price, edit, role, used in steps:
            if OPEN.fullmatch(roles + role) and len(roles) < len(kinds) + 2:
                heapq.heappush(heap, (cost + price, audit + edit, roles + role, done + used))


def test_cheapest_edits_match_trying_all():
    pick = random.Random(3)
    for kinds in ["", "s", "-", "aa"] + ["".join(pick.choices("suaUAx-", k=pick.randint(1, 6))) for _ in range(150)]:
        assert cheapest(parse(kinds)) == try_all_edits(kinds), kinds


def test_every_split_of_a_span_gives_the_same_cells():
    pick = random.Random(4)
    for _ in range(50):
        kinds = "".join(pick.choices("suaUAx-", k=9))
        assert all(joined(parse(kinds[:i]), parse(kinds[i:])) == parse(kinds) for i in range(10))


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up chat: nulls, blank and repeated turns, ties, and one conversation longer than a span.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes, and"),
        (2, None, "user", "Why?"), (2, 3, None, "No idea."), (2, 5, "user", " \t"), (2, 6, "user", None),
        (3, None, None, None), (None, 1, "user", "Nobody's."),
    ]
    rows += [(4, n, ("user", "assistant")[n % 2], f"Line {n}.") for n in range(9001)]
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")


def test_faults_and_edits(turns):
    found = {r.conv_id: tuple(r)[1:] for r in examine_conversations(turns).collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (1, 2, 0, 0, 3, 8, "KRDD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "K" * 9001 + "I"),
    }


def test_repaired_turns_are_sound(turns):
    rows = repair_conversations(turns, examine_conversations(turns)).orderBy("conv_id", "position").collect()
    of = lambda conv: [(r.role, r.text, r.edit) for r in rows if r.conv_id == conv]
    assert of(1) == [("system", "Be brief.", "K"), ("user", "Hi.", "K"), ("assistant", "Yes, and", "K")]
    assert of(2) == [("user", "Why?", "K"), ("assistant", "No idea.", "R")]
    assert of(3) == []
    assert of(4)[-2:] == [("user", "Line 9000.", "K"), ("assistant", "", "I")] and len(of(4)) == 9002
    assert [r.position for r in rows if r.conv_id == 4] == list(range(9002))


def test_no_turns_give_no_rows(turns):
    nothing = turns.limit(0)
    assert examine_conversations(nothing).count() == 0
    assert repair_conversations(nothing, examine_conversations(nothing)).count() == 0
