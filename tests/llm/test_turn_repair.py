"""Repair of conversations against an exhaustive search for the cheapest edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from faregate.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, edit string"
SOUND = re.compile(r"(s?(ua)+)?")
COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def initials(rows):
    return "".join((role or " ")[0] for role, *_ in rows)


def faults(rows):
    """The first fault of each (role, text) row."""
    found, seen = [], set()
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired rows) of the best repair, by trying edits in order of their cost."""
    found = faults(rows)
    heap = [(0, "", 0, ())]
    best = None
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(rows) and SOUND.fullmatch(initials(out)):
            best = min(best or (cost, audit, out), (cost, audit, out))
            continue
        steps = [("I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            steps.append(("D", at + 1, None))
            if found[at] not in ("blank", "duplicate"):
                steps += [("K", at + 1, (role, text)), ("R", at + 1, ("user", text)), ("R", at + 1, ("assistant", text))]
        for edit, to, row in steps:
            longer = out if row is None else (*out, row)
            # Only beginnings of a sound conversation can become one.
            if re.fullmatch(r"s?(ua)*u?", initials(longer)):
                extra = edit in "KR" and found[at] == "truncated"
                heapq.heappush(heap, (cost + COST[edit] + extra, audit + edit, to, longer))
    return best


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations with every fault, in any order of roles."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "it stops he", "", " \n", "Done. ", "é?"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for i in range(250)}


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(i, t, role, text, "other") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    report = {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame(rows, TURNS).repartition(4)).collect()}
    assert len(report) == len(conversations)
    for i, turns in conversations.items():
        cost, audit, repaired = cheapest(turns)
        found = faults(turns)
        r = report[i]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        firsts = initials(turns)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:])) and r.gaps == 0


def test_edits_give_the_repaired_turns(spark):
    # Made-up chat: the first answer is missing, the second one is logged twice.
    rows = [(1, 0, "user", "Hello."), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes.")]
    got = turn_repair.repaired_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in got] == [
        ("K", "user", "Hello."), ("I", "assistant", ""), ("K", "user", "Still there?"), ("K", "assistant", "Yes."), ("D", "assistant", "Yes.")
    ]


def test_nulls_gaps_long_conversations_and_empty_tables(spark):
    long = [(7, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(30_000)]
    odd = [(1, None, None, None), (1, 5, "user", "A."), (1, 9, "assistant", "B."), (None, None, "user", "C."), (None, None, "assistant", "D."), (2, 1, "user", "x" * 3_000_000)]
    frame = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in turn_repair.repair_report(frame).collect()}
    assert got[7].cost == 0 and got[7].audit == "K" * 30_000
    assert (got[1].gaps, got[1].blank, got[1].illegal, got[1].cost, got[1].audit) == (3, 1, 1, 3, "DKK")
    # Turns without numbers are ordered by role: the assistant comes first here.
    assert got[None].gaps == 0 and got[None].illegal == 0
    assert (got[2].cost, got[2].truncated) == (3, 1)
    assert turn_repair.repair_report(frame.limit(0)).count() == 0


def test_the_graph_stays_small():
    graph, rng = turn_repair.EndingGraph(), random.Random(1)
    for _ in range(300):
        graph.path(bytes(rng.randrange(16) for _ in range(200)))
    assert len(graph.nodes) < 100
