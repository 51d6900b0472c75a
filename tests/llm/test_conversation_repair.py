"""Repaired conversations against a search through all edits."""

import hashlib
import re
from itertools import product

import pytest

from slopewise.llm import conversation_repair as module
from slopewise.llm.conversation_repair import Repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
FULL = {"u": "user", "a": "assistant"}


def cheapest(messages, inserts=2):
    """Tries every edit of every message, with up to ``inserts`` messages inserted at each place."""
    found = []

    def go(left, cost, audit, lines):
        roles = "".join(line[0] for line in lines)
        if not re.match(r"(s?(ua)*u?)?\Z", roles):
            return
        if not left and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, audit, lines))
        if len(audit) - len(audit.rstrip("I")) < inserts:
            for role in FULL.values():
                go(left, cost + 3, audit + "I", [*lines, f"{role}:"])
        if left:
            (role, text, fault), *rest = left
            go(rest, cost + 4, audit + "D", lines)
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                go(rest, cost, audit + "K", [*lines, f"{role}:{text}"])
                for new in FULL.values():
                    go(rest, cost + 3, audit + "R", [*lines, f"{new}:{text}"])

    go(messages, 0, "", [])
    cost, audit, lines = min(found)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def repaired(messages):
    repair = Repair()
    for message in messages:
        repair.add(*message)
    return repair.result()


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_cheapest_edits_of_all_short_conversations(size):
    kinds = [("user", "a", ""), ("assistant", "b", "truncated"), ("system", "c", ""), ("tool", "d", "blank")]
    for messages in product(kinds, repeat=size):
        assert repaired(list(messages)) == cheapest(list(messages)), messages


def test_parts_of_a_long_conversation_are_searched_as_one(monkeypatch):
    # Made-up messages: what is cheapest in one part depends on the next one.
    pattern = [("user", "x", ""), ("user", "y", "truncated"), ("system", "z", ""), ("assistant", "w", "")]
    messages = (pattern * module.PART)[: 2 * module.PART + 3]
    in_parts = repaired(messages)
    monkeypatch.setattr(module, "PART", len(messages))
    assert repaired(messages) == in_parts


def test_faults_counts_and_odd_rows(spark):
    # Made-up messages: nulls, repeated rows, a repeated turn, an unknown role, a clashing column name.
    rows = [
        (1, 0, "user", "Hi.", 0),
        (1, 1, "assistant", "Yes", 0),
        (1, 1, "assistant", "Yes", 0),
        (1, 4, "user", " \n", 0),
        (2, None, None, None, 0),
        (None, 3, "user", "Who?", 0),
        (None, 4, "assistant", "Me! ", 0),
        (3, 0, "tool", "a\x1c", 0),
    ]
    result = {r[0]: r[1:-1] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert result == {
        1: (2, 1, 1, 1, 1, 11, "KKDD"),
        2: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        3: (0, 0, 0, 1, 0, 4, "D"),
    }


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
