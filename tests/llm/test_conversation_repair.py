"""Conversation repairs against all possible edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from vantage.llm import conversation_repair as R

TURNS = "conv_id long, turn long, role string, text string, audit string, cost int"
INSERTS = ["", "u", "a", "ua", "au"]
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    """The first fault of each row, by the rules' wording."""
    out = []
    for i, row in enumerate(rows):
        text = row[1].strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not text else "duplicate" if row in rows[:i] else "" if text[-1] in ".!?" else "truncated")
    return out


def cheapest(rows):
    """Cost, letters and text of the best edits, found by trying all of them."""
    best = None
    options = []
    for (role, text), fault in zip(rows, faults(rows)):
        stay = 3 * (fault == "truncated")
        edits = [(4, "D", None)]
        if fault in ("", "truncated"):
            edits += [(stay, "K", (role, text)), (3 + stay, "R", ("user", text)), (3 + stay, "R", ("assistant", text))]
        options.append(edits)
    for gaps in itertools.product(INSERTS, repeat=len(rows) + 1):
        for edits in itertools.product(*options):
            cost, audit, lines = 0, "", []
            for gap, edit in itertools.zip_longest(gaps, edits):
                cost, audit = cost + 3 * len(gap), audit + "I" * len(gap)
                lines += [(NAMES[x], "") for x in gap]
                if edit:
                    cost, audit = cost + edit[0], audit + edit[1]
                    lines += [edit[2]] if edit[2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                found = (cost, audit, "\n".join(f"{r}:{t}" for r, t in lines))
                best = min(best or found, found)
    return best


def repaired(rows):
    conversation = R.Conversation(1)
    for i, (role, text) in enumerate(rows):
        conversation.add(i, role, text, (role, text) in rows[:i])
    return conversation.report()


def check(rows):
    cost, audit, text = cheapest(rows)
    got = repaired(rows)
    assert (got["cost"], got["audit"]) == (cost, audit), rows
    assert got["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest(), rows


def test_repairs_equal_the_best_of_all_edits():
    rng = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "and so", " \n", "Why?"]
    for _ in range(60):
        check([(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(4))])


def test_folding_letters_changes_nothing(monkeypatch):
    rng = random.Random(6)
    talks = [[(rng.choice(["system", "user", "assistant", "tool"]), f"{i}.") for i in range(80)] for _ in range(20)]
    whole = [repaired(t) for t in talks]
    monkeypatch.setattr(R, "WIDTH", 9)
    monkeypatch.setattr(R, "COST", 1 << 27)
    assert [repaired(t) for t in talks] == whole


def test_odd_rows_have_a_defined_result(spark):
    rows = [
        (1, None, None, None), (1, None, None, None),
        (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (2, 9, "assistant", "Hello."),
        (3, 1, "user", "long " * 50_000 + "."), (3, 0, "system", "Be kind."), (3, 2, "assistant", ""),
        (None, 1, "user", "Who?"),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    got = {r.conv_id: tuple(r)[1:8] for r in R.repair_conversations(turns).collect()}
    assert got == {
        1: (0, 2, 0, 0, 1, 8, "DD"),
        2: (3, 0, 1, 0, 1, 4, "KDK"),
        3: (0, 1, 0, 0, 0, 7, "KKDI"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert R.repair_conversations(turns.where("false")).count() == 0
