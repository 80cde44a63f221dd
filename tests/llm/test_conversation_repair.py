"""Repairs of conversations against trying every series of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from starkeep.llm import conversation_repair
from starkeep.llm.conversation_repair import conversation_digests, repair, repair_plans, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def by_trial(marks: str) -> tuple[int, str]:
    """The cheapest edits among all, with at most two insertions at any place."""
    choices = []
    for initial, fault in zip(marks[::2], marks[1::2]):
        more = 5 * (fault == "t")
        kept = [] if fault in "bd" else [(more, "K", initial), (more + 1, "R", "u"), (more + 1, "R", "a")]
        choices += [INSERTIONS, [(2, "D", ""), *kept]]
    found = [
        (sum(c for c, _, _ in edits), "".join(e for _, e, _ in edits))
        for edits in itertools.product(*choices, INSERTIONS) if SOUND.fullmatch("".join(r for _, _, r in edits))
    ]
    return min(found)


INSERTIONS = [(0, "", ""), (5, "I", "u"), (5, "I", "a"), (10, "II", "ua"), (10, "II", "au")]


def test_repair_is_the_cheapest():
    for n in range(4):
        for marks in itertools.product([i + f for i in "suao" for f in "kt"] + ["ub", "ad"], repeat=n):
            if n < 3 or hash(marks) % 25 == 0:
                assert repair("".join(marks)) == by_trial("".join(marks)), marks


@pytest.mark.parametrize("stretch", [1, 3])
def test_stretches_change_nothing(stretch, monkeypatch):
    chosen = random.Random(4)
    made = ["".join(chosen.choice("suuaaao") + chosen.choice("kkkkkbdt") for _ in range(chosen.randint(0, 50))) for _ in range(300)]
    whole = [repair.__wrapped__(marks) for marks in made]
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    assert [repair.__wrapped__(marks) for marks in made] == whole


def test_conversations(spark):
    # Chat turns made up for the test.
    made = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 3, "user", "One."), (2, 5, "user", "Two."), (2, 5, "user", "Two."), (2, 9, "assistant", " \n"), (2, None, "tool", "Zero."),
        (3, 1, "assistant", None), (3, 1, None, ""),
        (None, 4, "user", "What"), (None, 4, "assistant", "That.  "),
        (5, 0, "user", "Again?"), (5, 2000, "assistant", "Yes."), (5, 4000, "user", "Again?"), (5, 4001, "assistant", "No."),
        (6, None, "user", "Unnumbered."), (6, None, "user", "Unnumbered."),
    ]
    turns = spark.createDataFrame([(*row, "extra") for row in made], "conv_id long, turn long, role string, text string, audit string")
    plans = {row.conv_id: tuple(row)[1:] for row in repair_plans(turns).collect()}
    assert plans == {  # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 0, 3, 7, "DKRDD"), 3: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 1, 0, 4, "DD"), 5: (3998, 0, 1, 0, 0, 4, "KDDK"), 6: (0, 0, 1, 0, 1, 4, "DD"),
    }
    repaired = repaired_turns(turns, repair_plans(turns))
    kept = {}
    for row in repaired.collect():
        kept.setdefault(row.conv_id, []).append((row.place, row.role, row.text))
    assert kept[1] == [(1, "system", "Be kind."), (2, "user", "Hi."), (3, "assistant", "Hello!")]
    assert kept[5] == [(1, "user", "Again?"), (2, "assistant", "No.")]
    assert kept[2] == [(1, "user", "One."), (2, "assistant", "Two.")] and set(kept) == {1, 2, 5}
    for rows in kept.values():
        assert SOUND.fullmatch("".join(role[0] for _, role, _ in rows)) and [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
    digests = {row.conv_id: row.repaired_sha256 for row in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in rows).encode()).hexdigest() for k, rows in kept.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_plans(none).isEmpty() and repaired_turns(none, repair_plans(none)).isEmpty()
    assert conversation_digests(repaired_turns(none, repair_plans(none)).where(F.lit(True))).isEmpty()
