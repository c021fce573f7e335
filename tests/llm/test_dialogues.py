"""Repair of conversations against trying every edit. All turns are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from cinedine.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, cost string, piece string"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def _every_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the best of all edits of a few turns, two letters each."""
    found = []

    def edit(at: int, roles: str, cost: int, audit: str) -> None:
        if not re.fullmatch("s?(ua)*u?", roles) or audit.count("I") > 3:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            edit(at, roles + role, cost + 2, audit + "I")
        if at < len(turns):
            edit(at + 2, roles, cost + 3, audit + "D")
            if turns[at + 1] != "d":
                more = turns[at + 1] == "t"
                edit(at + 2, roles + turns[at], cost + more, audit + "K")
                for role in "ua":
                    edit(at + 2, roles + role, cost + more + 2, audit + "R")

    edit(0, "", 0, "")
    return min(found)


def test_parser_finds_the_best_of_all_edits():
    rng = random.Random(3)
    for _ in range(60):
        turns = "".join(rng.choice("suax") + rng.choice("...td") for _ in range(rng.randrange(5)))
        ways = [(cost, audit) for first, last, cost, audit in dialogues.parse(turns) if first == "start" and last in dialogues.ACCEPTED]
        assert min(ways) == _every_repair(turns), turns
        cut = 2 * rng.randrange(len(turns) // 2 + 1)
        cost, parts = dialogues.join_pieces([dialogues.parse(turns[:cut]), dialogues.parse(turns[cut:])])
        assert (cost, "".join(audit for _, audit in parts)) == min(ways)


def _repaired(spark, rows):
    report, repaired = dialogues.repair(spark.createDataFrame(rows, SCHEMA))
    turns = defaultdict(list)
    for r in repaired.orderBy("piece", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, turns


def test_odd_conversations(spark):
    def rows(i, *turns):
        return [(i, turn, role, text, "clash", "clash") for turn, role, text in turns]

    given = [
        *rows(1, (0, "system", "Hi."), (1, "user", "What?"), (2, "assistant", "That.")),
        *rows(2, (5, "user", "One."), (5, "user", "One."), (5, "user", "One."), (9, "assistant", "cut")),
        *rows(3, (None, None, None), (1, "user", "\t")),
        *rows(None, (None, "user", "Who?"), (None, "tool", "Me!\n")),
    ]
    report, turns = _repaired(spark, given)
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 2, 1, 2, 7, "KDDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 1, 4, "RR"),
    }
    assert turns[1] == [("system", "Hi."), ("user", "What?"), ("assistant", "That.")]
    assert turns[2] == [("user", "One."), ("assistant", "cut")]
    assert turns[3] == []
    report, turns = _repaired(spark, [])
    assert not report and not turns


def test_a_long_conversation_in_pieces_is_repaired_as_in_one(spark):
    rng = random.Random(5)
    turns = [(rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No", f"{i}.", f"{i}!"])) for i in range(90)]
    rows = [(step, i * step, role, text, "", "") for step in (1, 400) for i, (role, text) in enumerate(turns)]
    report, left = _repaired(spark, rows)
    assert report[1][1:] == report[400][1:]
    assert left[1] == left[400]
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in left[1]))
