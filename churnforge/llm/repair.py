"""Repair of conversations: the cheapest edits that make every one a proper exchange.

Roles must read: perhaps one system turn, then pairs of user and assistant (or
nothing at all).  A first pass over a conversation's rows from the last to the
first finds what each way on costs at least.  Often several repairs cost the
same, and the one whose edits read least in ASCII is taken: the edits that lie
on cheapest paths are ranked by the next 1, 2, 4, ... edits after them, each
length from the one before by pointers twice as long.  The ranks then select the path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Initials of the roles that may follow a role (none at the start), and of those after which a conversation may end.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

#: Roles that edits may give.
GIVEN = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated row costs on top where it stays.
TRUNCATED_COST = 5

_LAST_VISIBLE = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


@dataclass(frozen=True)
class Arc:
    """An edit that leads from one node to another; a node is (rows done, last role)."""

    edit: str
    role: str
    target: tuple[int, str]


def row_faults(rows: list[tuple[str, str]]) -> list[str]:
    """The first fault of every row (role, text): blank, duplicate, truncated or none."""
    faults, seen = [], set()
    for row in rows:
        last = _LAST_VISIBLE.search(row[1])
        if last is None:
            faults.append("blank")
        elif row in seen:
            faults.append("duplicate")
        else:
            faults.append("" if last[0] in ".!?" else "truncated")
        seen.add(row)
    return faults


def _edits(role: str, fault: str) -> list[tuple[str, str, str, int]]:
    """(edit, role before, role after, cost) of every way to deal with a row; a deleted one changes no role."""
    found = [(DELETE, last, last, COST[DELETE]) for last in FOLLOWS]
    if fault in ("blank", "duplicate"):
        return found
    more = TRUNCATED_COST if fault else 0
    for last, allowed in FOLLOWS.items():
        for new in allowed:
            if new == role[:1]:
                found.append((KEEP, last, new, COST[KEEP] + more))
            elif new in GIVEN:
                found.append((REROLE, last, new, COST[REROLE] + more))
    return found


def cheapest_arcs(roles: list[str], faults: list[str]) -> tuple[int, dict[tuple[int, str], list[Arc]]]:
    """The least cost of a repair, and by node all edits on a cheapest path from the start."""
    inserts = [(last, new) for last, allowed in FOLLOWS.items() for new in allowed if new in GIVEN]
    n = len(roles)
    costs: list[dict[str, float]] = [{}] * n + [{last: 0 if last in ENDS else inf for last in FOLLOWS}]
    options = [_edits(role, fault) for role, fault in zip(roles, faults)] + [[]]
    for at in range(n, -1, -1):
        if at < n:
            costs[at] = dict.fromkeys(FOLLOWS, inf)
            for _, last, new, cost in options[at]:
                costs[at][last] = min(costs[at][last], cost + costs[at + 1][new])
        for _ in GIVEN:  # as many inserts in a row as could ever help
            for last, new in inserts:
                costs[at][last] = min(costs[at][last], COST[INSERT] + costs[at][new])
    arcs: dict[tuple[int, str], list[Arc]] = {}
    open_nodes = [(0, "")]
    while open_nodes:
        node = open_nodes.pop()
        if node in arcs:
            continue
        at, last = node
        arcs[node] = [Arc(e, new, (at + 1, new)) for e, before, new, c in options[at] if before == last and c + costs[at + 1][new] == costs[at][last]]
        arcs[node] += [Arc(INSERT, new, (at, new)) for before, new in inserts if before == last and COST[INSERT] + costs[at][new] == costs[at][last]]
        open_nodes += [arc.target for arc in arcs[node]]
    return int(costs[0][""]), arcs


def least_path(arcs: dict[tuple[int, str], list[Arc]], start: tuple[int, str]) -> list[Arc]:
    """The path from ``start`` whose edits read least, by prefix doubling over all arcs.

    Ranks first order arcs by their own edit.  An arc's pointers name the arcs
    that its least continuation may have reached; where they point decides
    between equal ranks, and doubling the pointers doubles the length that ranks cover.
    """
    every = [(node, k) for node, out in arcs.items() for k in range(len(out))]
    if len(every) == len(arcs) - 1:  # one way only
        path = []
        while arcs[start]:
            path.append(arcs[start][0])
            start = path[-1].target
        return path
    number = {arc: i for i, arc in enumerate(every)}
    out = {node: [number[node, k] for k in range(len(ways))] for node, ways in arcs.items()}
    arc = [arcs[node][k] for node, k in every]
    rank = [ord(a.edit) for a in arc]
    after = [out[a.target] for a in arc]
    length = 1
    while True:
        # 0 stands for a path that has ended: it reads before all that go on.
        best = [min((rank[j] for j in ways), default=0) for ways in after]
        pairs = list(zip(rank, best))
        places = {pair: i for i, pair in enumerate(sorted(set(pairs)), 1)}
        reached = [[j for j in ways if rank[j] == b] for ways, b in zip(after, best)]
        after = [sorted({j for i in ways for j in after[i]}) for ways in reached]
        rank, length = [places[pair] for pair in pairs], 2 * length
        if length > len(arc):
            break
    path, node = [], start
    while out[node]:
        path.append(arc[min(out[node], key=rank.__getitem__)])
        node = path[-1].target
    return path


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """What is wrong with the rows (turn, role, text) of one conversation, and its cheapest repair."""
    said = [row[1:] for row in rows]
    faults = row_faults(said)
    cost, arcs = cheapest_arcs([role for role, _ in said], faults)
    path = least_path(arcs, (0, ""))
    turns, left = [], iter(said)
    for arc in path:
        role, text = (GIVEN[arc.role], "") if arc.edit == INSERT else next(left)
        if arc.edit != DELETE:
            turns.append({"role": GIVEN[arc.role] if arc.edit == REROLE else role, "text": text})
    numbers = {row[0] for row in rows} - {None}
    pairs = zip(said, said[1:])
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairs),
        "cost": cost,
        "audit": "".join(arc.edit for arc in path),
        "turns": turns,
    }


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = [pa.field(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), *counts, pa.field("audit", pa.string()), pa.field("turns", turns)])
        rows = batch.to_pylist()
        get = itemgetter("turn", "role", "text")
        found = [{"conv_id": row["conv_id"], **repair([get(r) for r in row["rows"]])} for row in rows]
        yield pa.RecordBatch.from_pylist(found, schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns), one row for each conversation.

    ``messages`` has conv_id, turn, role and text.  ``gaps`` counts missing turn
    numbers, the next three columns rows by their first fault, and ``illegal``
    neighbours whose roles may not follow each other.  ``audit`` has a letter
    for each edit of the cheapest repair (K keeps a row, R gives it another
    role, D deletes it, I inserts an empty turn) and ``turns`` the repaired
    (role, text).  Blank and repeated rows are always deleted.

    Rows stand by turn, nulls first, ties by role and text.  A null role or text
    is empty; rows without conv_id are one conversation.  Other columns are
    ignored.  A conversation is repaired in one piece, as its audit and its
    turns are one row: it must fit into a task's memory.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    row = F.struct(F.col("turn").isNotNull().alias("has_turn"), F.col("turn").cast("long").alias("turn"), empty("role"), empty("text"))
    rows = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    kind = messages.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return rows.mapInArrow(_repair_all, f"conv_id {kind}, {counts}, audit string, turns array<struct<role:string,text:string>>")
