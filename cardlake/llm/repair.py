"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant.  An audit is the edits' initials in order: Delete,
Insert, Keep, Rerole.

Costs first: a dynamic program from the end gives the least cost of finishing from every
node, a node being a place among the turns and the last role so far.  Edits that lie on a
cheapest way are the arcs that count.  Then the order of ties: arcs are ranked by the first
edit of their audit, then by the first two, four, eight and so on, each time from the ranks
of two halves.  The arc of lowest rank starts the least audit, and the same doubled pointers
list its edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows

EDITS = "DIKR"  # in ASCII order
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
NEVER = 1 << 40
# Last role so far.  All but user may be followed by a user turn, user only by the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
BATCH_TURNS = 20_000


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for role, text in turns:
        visible = VISIBLE.findall(text[-200:]) or VISIBLE.findall(text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _kept(state: int, role: str) -> int | None:
    """The state after keeping a turn, if its role may come next."""
    if state == START and role[:1] == "s":
        return SYSTEM
    return NEXT[state] if role[:1] == ROLE_NAMES[NEXT[state]][0] else None


def _arcs(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, list[tuple[int, int, int]]]:
    """Cost of the cheapest repair and its arcs (node, edit, next node); node = 4 * place + state."""
    later, arcs = [0, NEVER, NEVER, 0], []
    for place in range(len(turns), -1, -1):
        edits = []  # (state, edit, cost, next node)
        cost = later if place == len(turns) else [NEVER] * 4
        if place < len(turns):
            role, fault = turns[place][0], faults[place]
            extra = TRUNCATED if fault == "truncated" else 0
            for state in range(4):
                edits.append((state, 0, DELETE + later[state], 4 * place + 4 + state))
                if fault not in ("blank", "duplicate"):
                    kept = _kept(state, role)
                    if kept is not None:
                        edits.append((state, 2, extra + later[kept], 4 * place + 4 + kept))
                    edits.append((state, 3, REROLE + extra + later[NEXT[state]], 4 * place + 4 + NEXT[state]))
            for state, _, total, _ in edits:
                cost[state] = min(cost[state], total)
        cost = list(cost)
        # Two inserted turns in a row lead back to the same state, or from the start to the assistant.
        cost[USER], cost[ASSISTANT] = min(cost[USER], INSERT + cost[ASSISTANT]), min(cost[ASSISTANT], INSERT + cost[USER])
        cost[START], cost[SYSTEM] = min(cost[START], INSERT + cost[USER]), min(cost[SYSTEM], INSERT + cost[USER])
        edits += [(state, 1, INSERT + cost[NEXT[state]], 4 * place + NEXT[state]) for state in range(4)]
        arcs += [(4 * place + state, edit, node) for state, edit, total, node in edits if total == cost[state] < NEVER]
        later = cost
    return later[START], arcs


def least_paths(sources: np.ndarray, edits: np.ndarray, targets: np.ndarray, starts: list[int]) -> list[np.ndarray]:
    """For each start node, the arcs of the path whose audit is least.  ``targets`` without arcs are ends.

    Arcs that leave one node have different edits, so the first edit decides between them.
    """
    order = np.lexsort((edits, sources))
    nodes, first = np.unique(sources[order], return_index=True)
    end = len(edits)

    def least_arc(at: np.ndarray) -> np.ndarray:
        found = np.minimum(np.searchsorted(nodes, at), len(nodes) - 1)
        return np.where(nodes[found] == at, order[first[found]], end)

    jumps = [np.append(least_arc(targets), end)]
    ranks = np.append(edits + 1, 0)  # an audit that has ended comes first
    while (jumps[-1] != end).any():
        _, ranks = np.unique(ranks * (len(ranks) + 5) + ranks[jumps[-1]], return_inverse=True)
        jumps.append(jumps[-1][jumps[-1]])
    by_rank = np.lexsort((ranks[:-1], sources))
    leading = dict(zip(nodes.tolist(), by_rank[np.unique(sources[by_rank], return_index=True)[1]].tolist()))
    paths = []
    for start in starts:
        path = np.array([leading[start]] if start in leading else [], dtype=np.int64)
        for jump in reversed(jumps):
            path = np.stack([path, jump[path]], axis=1).ravel()
            path = path[path != end]
        paths.append(path)
    return paths


def _apply(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    repaired, state, at = [], START, 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else turns[at]
        at += edit != "I"
        if edit == "D":
            continue
        state = _kept(state, role) if edit == "K" else NEXT[state]
        repaired.append((role if edit == "K" else ROLE_NAMES[state], text))
    return repaired


def repair_batch(conversations: list[list[tuple]]) -> Iterator[tuple]:
    """For each list of (turn, role, text): gaps, faults by kind, illegal pairs, cost, audit and repaired turns."""
    found, sources, edits, targets, starts, offset = [], [], [], [], [], 0
    for rows in conversations:
        turns = [(role, text) for _, role, text in rows]
        faults = find_faults(turns)
        cost, arcs = _arcs(turns, faults)
        found.append((turns, faults, cost))
        starts.append(offset)
        for source, edit, target in arcs:
            sources.append(offset + source)
            edits.append(edit)
            targets.append(offset + target)
        offset += 4 * len(turns) + 4
    arcs = [np.array(x, dtype=np.int64) for x in (sources, edits, targets)]
    paths = least_paths(*arcs, starts)
    for rows, (turns, faults, cost), path in zip(conversations, found, paths):
        audit = "".join(EDITS[e] for e in arcs[1][path].tolist())
        known = {turn for turn, _, _ in rows if turn is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a[0][:1] + b[0][:1] not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
        yield (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, _apply(turns, audit))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the repaired turns.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbouring roles that may not follow each other), cost,
    audit and repaired, an array of role and text.  Keeping a turn costs 0, a new role 1,
    deleting 2 and an inserted empty turn 5; truncated turns that stay cost 5 more, blank and
    repeated ones must go.  Of equally cheap repairs, the one with the least audit is taken.

    Turns are ordered by ``turn``, nulls first, then by role and text.  Null roles and texts
    count as empty, rows without conv_id are one conversation and other columns are ignored.
    Conversations that occur only in ``conversations`` (column conv_id) have nothing to
    repair.  A conversation is repaired as a whole, so one task holds it.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def repair(source: Iterator[tuple]) -> Iterator[tuple]:
        ids, held, size = [], [], 0
        for conv_id, found in source:
            ids.append(conv_id)
            held.append([(r["turn"], r["role"], r["text"]) for r in found])
            size += len(found)
            if size >= BATCH_TURNS or len(ids) >= BATCH_TURNS:
                yield from ((i, *row) for i, row in zip(ids, repair_batch(held)))
                ids, held, size = [], [], 0
        yield from ((i, *row) for i, row in zip(ids, repair_batch(held)))

    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return map_rows(grouped, repair,
                    f"conv_id {kind}, {counts}, audit string, repaired array<struct<role: string, text: string>>")


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and edits of each conversation, and the SHA-256 of its repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
