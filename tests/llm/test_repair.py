"""Repairs are the cheapest ones, and the first of equally cheap ones."""

import random
import re
from heapq import heappop, heappush

from cardlake.llm import repair

WELL_FORMED = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")


def search(turns, faults):
    """Cost and audit of the best repair, by trying edits in order of cost and audit."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heappop(heap)
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, audit
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        edits = [(5, "I", at, x) for x in "ua"]
        if at < len(turns):
            edits.append((2, "D", at + 1, ""))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] == "truncated" else 0
                edits += [(extra, "K", at + 1, turns[at][0][:1] or "?")] + [(1 + extra, "R", at + 1, x) for x in "ua"]
        for more, edit, next_at, role in edits:
            if BEGINNING.fullmatch(roles + role):
                heappush(heap, (cost + more, audit + edit, next_at, roles + role))


def test_random_conversations():
    # Made-up turns with blank, repeated and cut-off texts and unknown roles.
    choose = random.Random(13)
    roles, texts = ["user", "assistant", "user", "assistant", "system", " ", ""], ["a.", "b!", "c", "", " \n", "d. ", "e?", "f."]
    cases = [[(choose.choice([None, 0, 1, 5]), choose.choice(roles), choose.choice(texts))
              for _ in range(choose.randint(0, 8))] for _ in range(1500)]
    for rows, found in zip(cases, repair.repair_batch(cases)):
        turns = [row[1:] for row in rows]
        assert found[5:7] == search(turns, repair.find_faults(turns))
        assert WELL_FORMED.fullmatch("".join(role[0] for role, _ in found[7]))


def test_table(spark):
    # Made-up conversations: one in order, one with faults, one without turn numbers, one without id.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (2, 4, "assistant", "Done"), (2, 1, "user", "Go."),
            (2, 1, "user", "Go."), (2, 7, "assistant", "Done."), (3, None, None, None), (None, 0, "user", "Alone.")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(df, ids).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Yes?")])
    assert found[2] == (4, 0, 1, 1, 2, 4, "KDDK", [("user", "Go."), ("assistant", "Done.")])
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", [])
    assert found[None] == (0, 0, 0, 0, 0, 2, "D", [])
    assert found[9] == (0, 0, 0, 0, 0, 0, "", [])
    assert len(found) == 5
    assert repair.repair_digests(df.limit(0)).collect() == []
