"""Repair of chat transcripts: the cheapest edits that make the roles take turns.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Blank and repeated turns must go, turns that end in
mid-sentence cost extra to keep, and missing turns can be inserted. The edits
are found by dynamic programming over runs of equal turns: what a turn does to
the four states of a conversation is a min-plus matrix, and a run of n turns
applies the cached powers of that matrix that make up n.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Costs of the edits; a truncated turn that stays adds TRUNCATED.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: What must follow in each state (nothing yet, after system, after user, after assistant): the role, the state after it.
NEXT = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
#: Cheapest way to end in each state by inserting turns.
ENDING = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 30
SPACES = " \t\n\x0b\x0c\r"
#: Rows and text bytes that are handed back at once.
OUT_ROWS, OUT_BYTES = 5_000, 8 << 20

EDIT_COLUMNS = "step long, edit string, turn long, old_role string, fault string, cost long, role string, text string"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
AUDIT_COLUMNS = f"{', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"

#: A turn as the repair sees it: the first letter of its role, and its fault or "".
Symbol = tuple[str, str]


def _turn_edits(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for each way to treat one turn in ``state``, in the order of the letters."""
    initial, fault = symbol
    edits = [("D", DELETE, state)]
    if fault in ("blank", "duplicate"):
        return edits
    extra = TRUNCATED if fault else 0
    role, after = NEXT[state]
    if initial == role[0]:
        edits.append(("K", extra, after))
    elif initial == "s" and state == 0:
        edits.append(("K", extra, 1))
    return [*edits, ("R", REROLE + extra, after)]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product of two matrices."""
    return np.minimum((a[:, :, None] + b[None]).min(axis=1), NEVER)


@lru_cache(maxsize=None)
def _power(symbol: Symbol, k: int) -> np.ndarray:
    """Least cost from state to state over 2**k turns of one kind, with turns inserted before any of them."""
    if k:
        return _product(half := _power(symbol, k - 1), half)
    turn, insert = np.full((4, 4), NEVER), np.full((4, 4), NEVER)
    for state in range(4):
        insert[state, state] = 0
        insert[state, NEXT[state][1]] = INSERT
        for _, cost, after in _turn_edits(symbol, state):
            turn[state, after] = min(turn[state, after], cost)
    return _product(_product(insert, insert), turn)


@lru_cache(maxsize=1 << 16)
def _before(symbol: Symbol, k: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish from each state before 2**k turns, given those after them; the least counts as 0."""
    now = (_power(symbol, k) + np.array(costs)).min(axis=1)
    return tuple((now - now.min()).tolist())


@lru_cache(maxsize=1 << 16)
def _choices(symbol: Symbol, k: int, costs: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits of 2**k equal turns that start in ``state``, and the state after them.

    Of the cheapest edits, those whose letters come first in the alphabet.
    """
    if k:
        middle = _before(symbol, k - 1, costs)
        first, state = _choices(symbol, k - 1, middle, state)
        second, state = _choices(symbol, k - 1, costs, state)
        return first + second, state
    to_go = (_power(symbol, 0) + np.array(costs)).min(axis=1).tolist()
    edits = ""
    while True:
        ways = {edit: after for edit, cost, after in _turn_edits(symbol, state)
                if cost + costs[after] == to_go[state]}
        inserted = NEXT[state][1]
        if "D" not in ways and INSERT + to_go[inserted] == to_go[state]:
            edits, state = edits + "I", inserted
            continue
        edit = min(ways)
        return edits + edit, ways[edit]


def plan_edits(runs: Sequence[tuple[Symbol, int]]) -> str:
    """Cheapest edits for a conversation given as runs of equal turns: Delete, Insert, Keep or Rerole.

    Equal costs are settled by the alphabet.
    """
    costs, pieces = ENDING, []
    for symbol, length in reversed(runs):
        for k in range(length.bit_length()):
            if length >> k & 1:
                pieces.append((symbol, k, costs))
                costs = _before(symbol, k, costs)
    state, edits = 0, []
    for symbol, k, costs in reversed(pieces):
        made, state = _choices(symbol, k, costs, state)
        edits.append(made)
    return "".join(edits) + "I" * (ENDING[state] // INSERT)


def _schema(conv_id: T.StructField, columns: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", conv_id.dataType), *T.StructType.fromDDL(columns)])


def _in_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(conv_id, its rows) from sorted batches whose first column is conv_id."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return groupby(rows, itemgetter(0))


def _edits_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edit rows of one conversation: its outline comes first, then the turns with their texts."""
    runs: list[list] = []
    plan, faults, state, step, first = None, None, 0, 0, False

    def inserted() -> Iterator[tuple]:
        nonlocal state, step
        while step < len(plan) and plan[step] == "I":
            role, state = NEXT[state]
            yield step, "I", None, None, None, INSERT, role, ""
            step += 1

    for _, with_text, known, turn, role, _, _, kind, fault, text in rows:
        if not with_text:
            if kind == 0:  # the row that follows is the first with its role and text
                first = True
                continue
            symbol = (role[:1], fault if first or fault == "blank" else "duplicate")
            first = False
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
            continue
        if plan is None:
            plan, faults = plan_edits(runs), (s[1] for s, n in runs for _ in range(n))
        yield from inserted()
        fault, edit, new = next(faults), plan[step], role
        cost = {"D": DELETE, "K": 0, "R": REROLE}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            wanted, after = NEXT[state]
            new, state = (role, 1) if edit == "K" and role[0] == "s" else (role if edit == "K" else wanted, after)
        yield step, edit, turn if known else None, role, fault or None, cost, new, text
        step += 1
    yield from inserted()


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for conv_id, rows in _in_conversations(batches):
        for edit in _edits_of(rows):
            out.append((conv_id, *edit))
            size += len(edit[-1])
            if len(out) >= OUT_ROWS or size >= OUT_BYTES:
                yield _batch(out, schema)
                out, size = [], 0
    if out:
        yield _batch(out, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per edit of each conversation, deletions and insertions included.

    Columns: conv_id, step (from 0), edit (D, I, K or R), turn, old_role and fault
    (blank, duplicate, truncated or null) of the turn edited, cost, and the role and
    text it has now. The rows whose edit isn't D are the repaired conversation.

    Turns are taken by number, those without a number first; turns that share one
    go by role and text. A null role or text counts as empty, so a null text is
    blank. Repeated rows are duplicates. An empty table gives no rows, and other
    columns of ``turns`` are ignored.

    The rows of a conversation lie in one partition, in the order of the steps. A
    task keeps a conversation's runs and edit letters, never its texts.
    """
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(trimmed == "", "blank")
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    # The first letters and the hash put turns with one number in the order of their texts.
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).isNotNull().alias("known"),
        F.coalesce(F.col(turn).cast("long"), F.lit(0)).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "conv_id", "known", "turn", "role", F.substring("text", 1, 64).alias("start"), F.md5("text").alias("hash"),
        F.lit(1).alias("kind"), fault.alias("fault"), "text")
    outline = rows.withColumn("text", F.lit(None).cast("string"))
    place = F.min(F.struct("known", "turn", "start")).alias("at")
    firsts = outline.groupBy("conv_id", "role", "hash").agg(place).select(
        "conv_id", "at.known", "at.turn", "role", "at.start", "hash", F.lit(0).alias("kind"),
        F.lit("").alias("fault"), F.lit(None).cast("string").alias("text"))
    order = ["conv_id", "with_text", "known", "turn", "role", "start", "hash", "kind"]
    both = firsts.union(outline).withColumn("with_text", F.lit(False)).union(rows.withColumn("with_text", F.lit(True)))
    arranged = both.select(*order, "fault", "text").repartition("conv_id").sortWithinPartitions(*order)
    schema = _schema(arranged.schema["conv_id"], EDIT_COLUMNS)
    return arranged.mapInArrow(partial(_repaired, schema=to_arrow_schema(schema)), schema)


def _audited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for conv_id, rows in _in_conversations(batches):
        counts = dict.fromkeys(COUNTS, 0)
        audit, digest, before, last, kept = [], hashlib.sha256(), None, None, False
        for _, _, edit, turn, old_role, fault, cost, role, text in rows:
            audit.append(edit)
            counts["cost"] += cost
            if fault:
                counts[fault] += 1
            if edit != "I":
                counts["illegal"] += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if turn is not None:
                if last is not None and turn > last:
                    counts["gaps"] += turn - last - 1
                last = turn
            if edit != "D":
                digest.update(f"{chr(10) * kept}{role}:{text}".encode())
                kept = True
        yield _batch([(conv_id, *counts.values(), "".join(audit), digest.hexdigest())], schema)


def audit_repairs(edits: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row per id of ``conv_ids``: faults, cost and letters of the edits, and a hash of the repaired turns.

    ``edits`` comes straight from :func:`repair_conversations`. gaps counts the
    numbers missing between the first and the last turn, illegal the neighbours
    whose roles don't take turns. repaired_sha256 is the hash of the lines
    ``role:text``. A conversation without turns has zeros, no letters and the hash
    of nothing; a null id counts as one conversation.
    """
    schema = _schema(edits.schema["conv_id"], AUDIT_COLUMNS)
    audits = edits.mapInArrow(partial(_audited, schema=to_arrow_schema(schema)), schema)
    ids = conv_ids.select(F.col(conv_ids.columns[0]).alias("id")).distinct()
    return ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
