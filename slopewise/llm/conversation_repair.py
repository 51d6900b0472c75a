"""Cheapest edits that make a damaged conversation alternate between user and assistant."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.llm.batches import in_small_batches

# White space in messages.
_BLANK = r"[\x20\x09-\x0D]"

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

# What the last message was: none yet, a system, user or assistant message.  After each, the
# roles that may follow, by their initials.  A conversation may end where it starts, or after
# an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (
    {"s": SYSTEM, "u": USER},
    {"u": USER},
    {"a": ASSISTANT},
    {"u": USER},
)
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

# Messages searched at once.  Longer conversations are searched part by part.
PART = 8


class Prefix(NamedTuple):
    """The best edits up to a point: their cost, their initials, and where in the part they began."""

    cost: int
    audit: str
    begun: int


def least_cost(role: str, fault: str) -> int:
    """Cost that a message has whatever comes before and after it."""
    if fault in ("blank", "duplicate"):
        return COST[DELETE]
    kept = (TRUNCATED if fault == "truncated" else 0) + (0 if role[0] in "sua" else COST[REROLE])
    return min(kept, COST[DELETE])


def edits(state: int, role: str, fault: str) -> Iterator[tuple[str, int, int, int]]:
    """The ways on from ``state``: edit, its cost, the next state and the number of messages used."""
    for initial in ROLES:
        if initial in NEXT[state]:
            yield INSERT, COST[INSERT], NEXT[state][initial], 0
    if not role:
        return
    yield DELETE, COST[DELETE], state, 1
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if role[0] in NEXT[state]:
        yield KEEP, COST[KEEP] + extra, NEXT[state][role[0]], 1
    for initial in ROLES:
        if initial in NEXT[state]:
            yield REROLE, COST[REROLE] + extra, NEXT[state][initial], 1


def search(
    messages: list[tuple[str, str]], starts: dict[int, Prefix], last: bool
) -> dict[int, Prefix]:
    """The cheapest edits of ``messages`` (role and fault) from each of ``starts`` to each state.

    Of edits that cost the same, those whose initials sort first.  This is a depth-first
    search with an explicit stack.  A node is a number of messages used and a state.  A path
    is given up where the node was reached before by a better one, since all ways on from it
    are the same.  At the end of a conversation (``last``) only its end counts: then a path
    is also given up where its cost, with the least that the other messages can cost, is no
    better than the best whole conversation found.
    """
    size = len(messages)
    bound = [0] * (size + 1)
    for i in range(size - 1, -1, -1):
        bound[i] = bound[i + 1] + least_cost(*messages[i])
    best: dict[tuple[int, int], Prefix] = {}
    found: tuple[float, str] = (float("inf"), "")
    stack = [(0, state, prefix) for state, prefix in starts.items()]
    while stack:
        used, state, prefix = stack.pop()
        if (used, state) in best and best[used, state] <= prefix:
            continue
        if last and (prefix.cost + bound[used], prefix.audit) >= found:
            continue
        best[used, state] = prefix
        if used == size:
            if not last:  # what is inserted here is left to the next part
                continue
            if state in ENDS:
                found = prefix[:2]
        role, fault = messages[used] if used < size else ("", "")
        ways = [
            (used + taken, to, Prefix(prefix.cost + cost, prefix.audit + edit, prefix.begun))
            for edit, cost, to, taken in edits(state, role, fault)
        ]
        # The likeliest way is looked at first: the cheapest, and of equal ones the first in order.
        stack += sorted(ways, key=lambda way: (way[2].cost + bound[way[0]], way[2].audit), reverse=True)
    return {state: best[size, state] for state in range(4) if (size, state) in best}


class Repair:
    """One conversation, read message by message.

    Up to any message, only the best edits to each of four states can become part of the
    answer.  So beside these edits and a running digest of each, no more than ``PART``
    messages are held, however long the conversation is.
    """

    def __init__(self):
        self.part: list[tuple[str, str, str]] = []
        self.audits = {START: ""}
        self.costs = {START: 0}
        self.digests = {START: (hashlib.sha256(), True)}

    def add(self, role: str, text: str, fault: str) -> None:
        if len(self.part) == PART:
            self._search(last=False)
        self.part.append((role, text, fault))

    def _search(self, last: bool) -> None:
        # None of the audits so far is the start of another, so one character can stand for their order.
        order = {audit: chr(i) for i, audit in enumerate(sorted(set(self.audits.values())))}
        starts = {s: Prefix(self.costs[s], order[self.audits[s]], s) for s in self.audits}
        ends = search([(role or " ", fault) for role, _, fault in self.part], starts, last)
        digests = {state: self._digest(end) for state, end in ends.items()}
        self.audits = {state: self.audits[end.begun] + end.audit[1:] for state, end in ends.items()}
        self.costs = {state: end.cost for state, end in ends.items()}
        self.digests, self.part = digests, []

    def _digest(self, end: Prefix) -> tuple:
        """The digest of the conversation as repaired up to the end of this part."""
        digest, first = self.digests[end.begun]
        digest, state, messages = digest.copy(), end.begun, iter(self.part)
        for edit in end.audit[1:]:
            role, text = ("", "") if edit == INSERT else next(messages)[:2]
            if edit == DELETE:
                continue
            initial = (role or " ")[0] if edit == KEEP else next(i for i in ROLES if i in NEXT[state])
            line = f"{role if edit == KEEP else ROLES[initial]}:{text}"
            digest.update((line if first else "\n" + line).encode())
            state, first = NEXT[state][initial], False
        return digest, first

    def result(self) -> tuple[int, str, str]:
        """Cost and initials of the cheapest edits, and the digest of the repaired conversation."""
        self._search(last=True)
        state = min((s for s in ENDS if s in self.audits), key=lambda s: (self.costs[s], self.audits[s]))
        return self.costs[state], self.audits[state], self.digests[state][0].hexdigest()


class Conversation:
    """The counts and the repair of one conversation, whose messages are added in order."""

    def __init__(self, conv_id):
        self.conv_id, self.repair = conv_id, Repair()
        self.counts = dict.fromkeys(COUNTS, 0)
        self.turn, self.initial = None, ""

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and self.turn is not None:
            self.counts["gaps"] += max(0, turn - self.turn - 1)
        if fault:
            self.counts[fault] += 1
        initial = role[:1] or " "
        self.counts["illegal"] += bool(self.initial) and self.initial + initial not in ("su", "ua", "au")
        self.turn, self.initial = turn, initial
        self.repair.add(role, text, fault)

    def row(self) -> tuple:
        return self.conv_id, *self.counts.values(), *self.repair.result()


def with_faults(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) with ``fault``, the first one that a message has.

    - blank: nothing but white space;
    - duplicate: an earlier message of the conversation has the same role and text;
    - truncated: the last character that isn't white space is none of ``.!?``.
    """
    # All of a conversation lies in one partition from here on, so that its texts are shuffled once.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{_BLANK}*\z"), "truncated")
        .otherwise("")
    )
    return messages.repartition("conv_id").withColumn("fault", fault)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``messages`` (conv_id, turn, role, text).

    A repaired conversation is empty, or has an optional system message and then pairs of a
    user's and an assistant's message.  Keeping a message is free (K).  It may get the role
    user or assistant for 3 (R), or be deleted for 4 (D), which blank and duplicate ones must
    be.  An empty message of user or assistant may be inserted anywhere for 3 (I).  A
    truncated message that stays costs 3 more.

    Per conversation: conv_id; ``gaps``, the turns missing between its first and last one; its
    numbers of ``blank``, ``duplicate`` and ``truncated``
    messages (see :func:`with_faults`) and of ``illegal`` neighbours, whose roles can't
    follow each other; the ``cost`` of the cheapest edits, their initials in order as
    ``audit`` (of equally cheap ones, the first in ASCII order), and ``repaired_sha256``, the
    digest of the repaired messages as ``role:text``, joined by newlines.

    Messages are taken by turn, nulls first, and within one turn by role and text.  Null
    roles and texts count as one space.  Repeated rows are duplicates, and a null conv_id
    is a conversation of its own.  Other columns are ignored, and an empty table gives an
    empty result.  A conversation is read as a stream by one task, as its digest needs, and
    never held whole.
    """

    columns = ["conv_id", *COUNTS, "cost", "audit", "repaired_sha256"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for conv_id, *message in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    rows += [current.row()] if current else []
                    current = Conversation(conv_id)
                current.add(*message)
            if rows:
                yield as_batch(rows, batch.schema.field(0).type)
                rows = []
        if current:
            yield as_batch([current.row()], batch.schema.field(0).type)

    def as_batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        first, *others = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(first, key), *map(pa.array, others)], columns)

    filled = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    ordered = with_faults(filled).sortWithinPartitions(
        "conv_id", "turn", "role", "text", F.col("fault") == "duplicate"
    )
    kinds = [messages.schema["conv_id"].dataType.simpleString(), *["long"] * 6, "string", "string"]
    schema = ", ".join(map(" ".join, zip(columns, kinds)))
    return in_small_batches(ordered).select("conv_id", "turn", "role", "text", "fault").mapInArrow(repaired, schema)
