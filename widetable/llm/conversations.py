"""Repair of conversations whose turns are lost, repeated, emptied, cut short or misattributed.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
The cheapest edits that make a conversation sound are found by iterative-deepening A*: a depth-first
search in the alphabetical order of the edits, under a cost bound that grows until a path fits. The
first path found is therefore the cheapest, and the first in the alphabet among equals.

The search needs two letters per turn, not its text. Texts stream past the edits in turn order, so
no conversation is held in memory whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widetable.llm.tables import digest

BLANK, DUPLICATE, TRUNCATED, FINE = "bdt."

# Edits in alphabetical order, and what they cost.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
KEPT_TRUNCATED = 5

# What has been said so far -> the state after a turn of each role that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ENDS = (START, ASSISTANT)
NEXT_ROLE = ["user", "user", "assistant", "user"]  # the role of a turn inserted or reassigned there

LEGAL_PAIRS = {"su", "ua", "au"}
ORDER = ["turn", "role", "text"]
SPACE = " \t\n\x0b\f\r"


def _after(edit: str, state: int, role: str, fault: str) -> tuple[int, int] | None:
    """State and cost after an edit at a turn of this role and fault, or None if it is not allowed."""
    if edit == INSERT:
        return FOLLOWS[state][NEXT_ROLE[state][0]], COST[INSERT]
    if edit == DELETE:
        return state, COST[DELETE]
    said = role if edit == KEEP else NEXT_ROLE[state][0]
    if fault in (BLANK, DUPLICATE) or said not in FOLLOWS[state]:
        return None
    return FOLLOWS[state][said], COST[edit] + (KEPT_TRUNCATED if fault == TRUNCATED else 0)


def _least_costs(roles: str, faults: str) -> list[int]:
    """What the turns from each one on cost at least, whatever was said before them."""
    def with_inserts(costs: list[int]) -> list[int]:
        for _ in FOLLOWS:
            after = [_after(INSERT, state, "", FINE) for state in range(len(costs))]
            costs = [min(c, costs[to] + cost) for c, (to, cost) in zip(costs, after)]
        return costs

    costs = with_inserts([0 if state in ENDS else COST[INSERT] * 2 for state in range(len(FOLLOWS))])
    least = [min(costs)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        steps = [[_after(e, state, role, fault) for e in (DELETE, KEEP, REROLE)] for state in range(len(costs))]
        costs = with_inserts([min(costs[x[0]] + x[1] for x in options if x) for options in steps])
        least.append(min(costs))
    return least[::-1]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of turns with these role initials and faults."""
    n = len(roles)
    least = _least_costs(roles, faults)
    # The highest budget with which each state and position is known to fail.
    failed = [[-1] * (n + 1) for _ in FOLLOWS]
    bound = least[0]
    while True:
        path, stack = [], [(0, START, bound, iter(COST))]
        while stack:
            i, state, budget, edits = stack[-1]
            if i == n and state in ENDS:
                return bound, "".join(path)
            for edit in edits:
                if i == n and edit != INSERT:
                    continue
                step = _after(edit, state, roles[i : i + 1], faults[i : i + 1])
                if step is None:
                    continue
                to, left = i + (edit != INSERT), budget - step[1]
                if left >= least[to] and left > failed[step[0]][to]:
                    path.append(edit)
                    stack.append((to, step[0], left, iter(COST)))
                    break
            else:
                failed[state][i] = max(failed[state][i], budget)
                stack.pop()
                if path:
                    path.pop()
        bound += 1


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Rows of the batches as tuples, each with whether a new conversation (first column) begins."""
    last = object()  # equals no value
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            yield row[0] != last, row
            last = row[0]


def _report(conversation, rows: list[tuple]) -> tuple:
    """The measures of one conversation, whose ``rows`` hold turn number, role initial and fault."""
    turns, roles, faults = (list(x) for x in zip(*rows))
    numbers = {t for t in turns if t is not None}
    gaps = int(max(numbers) - min(numbers) + 1 - len(numbers)) if numbers else 0
    roles = "".join(roles)
    illegal = sum(roles[i : i + 2] not in LEGAL_PAIRS for i in range(len(roles) - 1))
    counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
    return conversation, gaps, *counts, illegal, *cheapest_edits(roles, "".join(faults))


def _turns(turns: DataFrame) -> DataFrame:
    """The columns used here, with null roles and texts as empty ones."""
    return turns.select(
        F.col("conv_id").alias("conversation"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    )


def repair_plans(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for each conversation.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other columns are
    ignored. Turns are taken by number, nulls first; equal numbers by role and text. ``gaps`` counts
    missing numbers, the next three the turns by their first fault, ``illegal`` the neighbours whose
    roles may not follow each other, and ``audit`` lists the initials of the edits: delete, insert,
    keep, reassign the role. A null ``conv_id`` is one conversation. No turns give no rows.
    """
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    whole = end.endswith(".") | end.endswith("!") | end.endswith("?")
    fault = F.when(end == "", BLANK).when(~whole, TRUNCATED).otherwise(FINE)
    rows = _turns(turns).repartition("conversation").sortWithinPartitions("conversation", *ORDER)
    rows = rows.select("conversation", "turn", "role", digest(F.col("text")).alias("text"), fault.alias("fault"))
    schema = StructType(turns.select("conv_id").schema.fields).add("gaps", "long")
    for name in ["blank", "duplicate", "truncated", "illegal", "cost"]:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string")
    names, arrow = schema.names, to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports():
            conversation, kept, seen = None, [], set()
            for new, (key, turn, role, text, fault) in _runs(batches):
                if new:
                    if kept:
                        yield _report(conversation, kept)
                    conversation, kept, seen = key, [], set()
                said = role, text["x"], text["y"]
                if fault != BLANK and said in seen:
                    fault = DUPLICATE
                seen.add(said)
                kept.append((turn, role[:1] or " ", fault))
            if kept:
                yield _report(conversation, kept)

        yield from _batches(reports(), names, arrow)

    return rows.mapInArrow(search, schema)


def _batches(rows: Iterator[tuple], names: list[str], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows gathered into record batches."""
    part = []
    for row in rows:
        part.append(dict(zip(names, row)))
        if len(part) == size:
            yield pa.RecordBatch.from_pylist(part, schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_pylist(part, schema=schema)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns ``(conv_id, position, role, text)`` that are left after the edits of ``plans``.

    Inserted turns have an empty text. A conversation's turns follow one another in one partition, in
    the order of their ``position`` (from 0). A conversation of which nothing is left has no rows.
    """
    audits = plans.select(
        F.col("conv_id").alias("conversation"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        *[F.lit(None).cast("string").alias(c) for c in ("role", "text")], "audit",
    )
    # The row with a conversation's edits sorts before its turns.
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(audits)
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), *ORDER)
    schema = StructType(turns.select("conv_id").schema.fields)
    schema = schema.add("position", "long").add("role", "string").add("text", "string")
    names, arrow = schema.names, to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired():
            for _, (key, _, role, text, edits) in _runs(batches):
                if edits is not None:
                    audit, at, state, position = edits, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        said = role if edit == KEEP else NEXT_ROLE[state]
                        yield key, position, said, text
                        state, position = FOLLOWS[state][said[0]], position + 1
                while audit[at : at + 1] == INSERT:
                    said = NEXT_ROLE[state]
                    yield key, position, said, ""
                    state, position, at = FOLLOWS[state][said[0]], position + 1, at + 1

        yield from _batches(repaired(), names, arrow, 100)

    return rows.mapInArrow(apply, schema)


def text_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)``: digest of the ``role:text`` lines of each conversation, joined by line
    feeds. Takes the result of ``repair_conversations``, whose turns it hashes as they pass."""
    schema = StructType(repaired.select("conv_id").schema.fields).add("sha256", "string")
    names, arrow = schema.names, to_arrow_schema(schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            conversation, sha = None, None
            for new, (key, _, role, text) in _runs(batches):
                if new:
                    if sha:
                        yield conversation, sha.hexdigest()
                    conversation, sha = key, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            if sha:
                yield conversation, sha.hexdigest()

        yield from _batches(digests(), names, arrow)

    return repaired.mapInArrow(hashed, schema)
