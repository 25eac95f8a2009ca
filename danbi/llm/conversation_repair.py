"""Cheapest repair of damaged conversations.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each turn is one letter: its role, and whether it must go or is cut
short. A conversation's letters are its signature.

The distinct signatures of all conversations are read from their ends, in order, so
that signatures with the same end follow each other. An end that several share is one
node of a suffix automaton: what a repair costs from there on, and the edit it starts
with, is found once per node and state of the grammar. A conversation's edits are then
read off along its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danbi.llm.common import map_stream, written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # cost of leaving a turn that is cut short

# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ONWARD = (USER, USER, ASSISTANT, USER)  # the state after the next user or assistant turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = (b"su", b"ua", b"au")

WHITE = " \t\n\x0b\x0c\r"
GONE = "x"  # letter of a turn that must be deleted
OUT_ROWS = 1000

Options = tuple[tuple[float, str], ...]  # cost and first edit per state


class Node(NamedTuple):
    """An end that signatures share. Costs are relative to ``base``, so that few different ones occur."""

    base: int
    options: Options


def with_inserts(options: list[tuple[float, str]]) -> Options:
    """``options`` or, where that is cheaper or as cheap and earlier by letter, an inserted turn before them."""
    for _ in range(3):  # more would lead back to a state already left
        options = [min(own, (COSTS[INSERT] + options[ONWARD[state]][0], INSERT)) for state, own in enumerate(options)]
    return tuple(options)


END = Node(0, with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")]))


@lru_cache(maxsize=100_000)
def before(letter: str, costs: tuple[float, ...]) -> Options:
    """Options per state in front of a turn, given the costs after it.

    An edit leads to one state only, so of equally cheap repairs the one with the
    smaller first letter is the smaller as a whole.
    """
    options = []
    for state in range(4):
        found = [(COSTS[DELETE] + costs[state], DELETE)]
        if letter != GONE:
            left = TRUNCATED if letter.isupper() else 0
            found.append((COSTS[REROLE] + left + costs[ONWARD[state]], REROLE))
            kept = after(state, letter.lower())
            if kept is not None:
                found.append((left + costs[kept], KEEP))
        options.append(min(found))
    return with_inserts(options)


def after(state: int, initial: str) -> int | None:
    """The state after a turn whose role starts with ``initial``; none if it can't stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return ONWARD[state] if initial == NAMES[ONWARD[state]][0] else None


def extend(node: Node, letter: str) -> Node:
    options = before(letter, tuple(cost for cost, _ in node.options))
    least = int(min(cost for cost, _ in options))
    return Node(node.base + least, tuple((cost - least, edit) for cost, edit in options))


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Signature, cost and edits of ``signatures`` given back to front and sorted so.

    Only the nodes along the last signature are held; the next one starts from
    those they share.
    """
    path, last = [END], ""
    for signature in signatures:
        shared = next((i for i, (a, b) in enumerate(zip(signature, last)) if a != b), min(len(signature), len(last)))
        del path[shared + 1:]
        for letter in signature[shared:]:
            path.append(extend(path[-1], letter))
        last, state, edits = signature, START, []
        for at in range(len(signature), -1, -1):
            while (edit := path[at].options[state][1]) == INSERT:
                edits.append(edit)
                state = ONWARD[state]
            if at:
                edits.append(edit)
                if edit != DELETE:
                    state = ONWARD[state] if edit == REROLE else after(state, signature[at - 1].lower())
        yield signature[::-1], path[-1].base + int(path[-1].options[START][0]), "".join(edits)


def replay(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that ``edits`` make of ``turns``."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        state = after(state, role[:1]) if edit == KEEP else ONWARD[state]
        yield (role if edit == KEEP else NAMES[state]), text


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def to_batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, OUT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), types)], names)


def describe(turns: Iterable[tuple]) -> tuple:
    """Signature, gaps, blank, duplicate, truncated and illegal of a conversation's ordered (turn, initial, fault)."""
    initials, faults, numbers, last = bytearray(), bytearray(), 0, None
    lowest = highest = None
    for turn, initial, fault in turns:
        initials += initial.encode()
        faults += fault.encode()
        if turn is not None and turn != last:
            lowest, highest, last, numbers = turn if lowest is None else lowest, turn, turn, numbers + 1
    letters = "".join(GONE if f in b"bd" else chr(i).upper() if f == ord("t") else chr(i) for i, f in zip(initials, faults))
    illegal = len(initials) - 1 - sum(initials.count(pair) for pair in LEGAL)
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return letters, gaps, faults.count(b"b"), faults.count(b"d"), faults.count(b"t"), illegal


STATS = "gaps long, blank long, duplicate long, truncated long, illegal long"
PLAN = f"{STATS}, cost long, audit string"


def placed(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with what puts turns of one number in order: role, then text.

    The start of the text and its digest stand for the text, which needn't move along.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role, text))
    return turns.select(F.col(key).alias("conversation"), F.col(turn).cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.substring(text, 1, 32).alias("start"), F.sha2(text, 256).alias("digest"))


def in_order(*more: str) -> list[Column]:
    return [F.asc_nulls_first(c) for c in ("conversation", *more, "turn", "role", "start", "digest")]


def plan_repairs(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Statistics, cost and edits per conversation of ``placed`` turns."""
    kind = turns.schema["conversation"].dataType.simpleString()
    bare, initial = F.rtrim("text", F.lit(WHITE)), F.substring("role", 1, 1)
    fault = F.when(bare == "", "b").when(~F.right(bare, F.lit(1)).isin(*".!?"), "t").otherwise("-")
    slim = turns.select("conversation", "turn", "role", "start", "digest", fault.alias("fault"),
                        F.when(initial.isin(*"sua"), initial).otherwise("o").alias("initial"))
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "start", "digest").orderBy(F.asc_nulls_first("turn")))
    marked = slim.repartition("conversation").withColumn("seen", seen) \
        .withColumn("fault", F.when((F.col("seen") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))) \
        .sortWithinPartitions(*in_order(), "seen").select("conversation", "turn", "initial", "fault")

    def signatures(batches):
        first = next(batches, None)
        if first is None:
            return
        found = ((conversation, *describe(row[1:] for row in rows))
                 for conversation, rows in groupby(rows_of(chain([first], batches)), key=lambda row: row[0]))
        yield from to_batches(found, names, [first.schema.field(0).type, pa.string(), *[pa.int64()] * 5])

    def edits(batches):
        yield from to_batches(cheapest_edits(signature for signature, in rows_of(batches)), ["signature", "cost", "audit"],
                              [pa.string(), pa.int64(), pa.string()])

    names = ["conversation", "signature", *(c.split()[0] for c in STATS.split(", "))]
    described = written(map_stream(marked, signatures, f"conversation {kind}, signature string, {STATS}"), "signatures")
    ends = described.select(F.reverse("signature").alias("end")).distinct().repartitionByRange("end").sortWithinPartitions("end")
    repairs = described.join(map_stream(ends, edits, "signature string, cost long, audit string"), "signature").drop("signature")
    if ids is None:
        return repairs
    ids = ids.toDF("id").distinct()
    zeros = {name: 0 for name in (*names[2:], "cost")} | {"audit": ""}
    return ids.join(repairs, F.col("id").eqNullSafe(F.col("conversation")), "left").drop("conversation") \
        .withColumnRenamed("id", "conversation").na.fill(zeros)


def replayed(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation's plan and then its turns, in order, for one task to read as a stream."""
    plan = repairs.select("conversation", F.lit(0).alias("kind"), F.struct(*(c.split()[0] for c in PLAN.split(", "))).alias("plan"))
    rows = plan.unionByName(turns.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    return rows.repartition("conversation").sortWithinPartitions(*in_order("kind")).select("conversation", "plan", "role", "text")


def repaired_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation after its cheapest repair: ``key``, ``place`` (from 0), ``role``, ``text``.

    See ``repair_report`` for what is repaired. A conversation of which nothing is left has no row.
    """
    rows = placed(turns, key, turn, role, text)

    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        left = ((conversation, place, *line) for conversation, group in groupby(rows_of(chain([first], batches)), key=lambda row: row[0])
                for place, line in enumerate(replay(next(group)[1]["audit"], (row[2:] for row in group))))
        yield from to_batches(left, [key, "place", "role", "text"], [first.schema.field(0).type, pa.int64(), pa.string(), pa.string()])

    kind = rows.schema["conversation"].dataType.simpleString()
    return map_stream(replayed(rows, plan_repairs(rows, None)), run, f"`{key}` {kind}, place long, role string, text string")


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                  ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    Turns are taken by number, null first, and those of one number by role and text.
    A turn is blank if it holds only white space, else a duplicate if an earlier one has
    its role and text, else truncated if it doesn't end in ``.``, ``!`` or ``?``. Blank
    and duplicate turns are deleted. ``audit`` has one letter per edit: K keeps a
    turn, R gives it the role user or assistant, D deletes it, I inserts an empty one;
    of equally cheap repairs it is the first by letters. ``gaps`` counts the numbers missing
    between the first and last turn, ``illegal`` the neighbours whose roles can't follow each
    other. ``repaired_sha256`` is the digest of the lines ``role:text`` that remain.

    A null role or text is taken as one space; null keys are one conversation. An empty table
    gives no rows, unless ``ids``, one column, names conversations to report; those without turns
    have zeros, no edits and the digest of nothing. A conversation passes through one task as a
    stream, of which only its edits are held.
    """
    rows = placed(turns, key, turn, role, text)
    names = [c.split()[0] for c in PLAN.split(", ")]

    def run(batches):
        first = next(batches, None)
        if first is None:
            return

        def report(conversation, group):
            plan, digest = next(group)[1], hashlib.sha256()
            for place, (role, text) in enumerate(replay(plan["audit"], (row[2:] for row in group))):
                digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
            return conversation, *(plan[name] for name in names), digest.hexdigest()

        reports = (report(*group) for group in groupby(rows_of(chain([first], batches)), key=lambda row: row[0]))
        types = [first.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
        yield from to_batches(reports, [key, *names, "repaired_sha256"], types)

    kind = rows.schema["conversation"].dataType.simpleString()
    return map_stream(replayed(rows, plan_repairs(rows, ids)), run, f"`{key}` {kind}, {PLAN}, repaired_sha256 string")
