"""Repair of conversations against a search through all edits. All chat turns here are made up for the test."""

import hashlib
import heapq
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from eventide.llm.conversations import audit_repairs, plan_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, step string"


def cheapest(rows):
    """(cost, letters, repaired turns) by trying edits from the cheapest and alphabetically first."""
    queue = [(0, "", 0, ())]
    while True:
        cost, letters, i, kept = heapq.heappop(queue)
        roles = "".join(r[0] for r, _ in kept)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, kept
        if not re.fullmatch("s?(ua)*u?", roles) or len(kept) > 2 * len(rows) + 2:
            continue
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, letters + "I", i, (*kept, (new, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(queue, (cost + 4, letters + "D", i + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] in ("s", "u", "a") and role:
                    heapq.heappush(queue, (cost + extra, letters + "K", i + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, letters + "R", i + 1, (*kept, (new, text))))


def audit(rows):
    """The audit of one conversation, turn by turn."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, judged = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = [t for known, t, _, _ in rows if known]
    initials = [r[:1] for r, _, _ in judged]
    cost, letters, kept = cheapest(judged)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *[sum(f == k for _, _, f in judged) for k in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


def test_plans_are_the_cheapest():
    kinds = [("s", ""), ("u", ""), ("a", ""), ("a", "truncated"), ("u", "truncated"), ("x", ""), ("u", "blank")]
    for rows in [r for n in range(4) for r in product(kinds, repeat=n)] + [
            [k] * n for k in kinds for n in (5, 6)]:
        runs = []
        for kind in rows:
            if runs and runs[-1][0] == kind:
                runs[-1][1] += 1
            else:
                runs.append([kind, 1])
        assert plan_edits(runs) == cheapest([(i, "", f) for i, f in rows])[1], rows


def test_long_runs():
    """A million equal turns take a few steps, and their edits keep the pattern of a short run."""
    assert plan_edits([(("u", "blank"), 1_000_000)]) == "D" * 1_000_000
    assert plan_edits([(("a", ""), 1_000_000)]) == "RK" * 500_000


CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "Because.")],
    2: [(0, "user", "Why?"), (0, "user", "Why?"), (3, "assistant", "It is"), (9, "assistant", "so.\n")],
    3: [(None, None, "Lost."), (None, "user", None), (4, "assistant", ""), (5, "tool", "é ok.")],
    4: [(7, "system", "Only rules.")],
    5: [(1, "user", "b."), (1, "user", "a."), (1, "assistant", "a."), (2, "user", " \t")],
    None: [(1, "assistant", "Hello!"), (-3, "user", "x" * 200_000)],
    6: [(n, "user" if n % 2 else "assistant", f"{n % 5}.") for n in range(12)],
}


@pytest.fixture()
def turns(spark):
    rows = [(c, *row, "other") for c, kept in CONVERSATIONS.items() for row in kept]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_conversations(turns):
    ids = turns.select("conv_id").union(turns.sparkSession.sql("SELECT 99L"))
    got = {r[0]: tuple(r)[1:] for r in audit_repairs(repair_conversations(turns), ids).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: audit(rows) for c, rows in CONVERSATIONS.items()}


def test_repaired_rows(turns):
    edits = repair_conversations(turns).where("conv_id = 2").orderBy("step").drop("conv_id", "step")
    assert [tuple(r) for r in edits.collect()] == [
        ("K", 0, "user", None, 0, "user", "Why?"), ("D", 0, "user", "duplicate", 4, "user", "Why?"),
        ("D", 3, "assistant", "truncated", 4, "assistant", "It is"), ("K", 9, "assistant", None, 0, "assistant", "so.\n")]


def test_empty_table_and_text_ids(turns):
    assert repair_conversations(turns.limit(0)).count() == 0
    named = turns.withColumn("conv_id", F.concat(F.lit("c"), "conv_id"))
    assert repair_conversations(named).where("conv_id = 'c1'").count() == 3
