"""Greedy in-order packing of records into size-limited batches, block by block.

Greedy packing (start a new batch when the next record would overflow the
open one) is sequential: where a batch starts depends on where the previous
one started. It still splits into blocks of a queue:

1. Per block, with prefix sums of sizes, ``next[i]`` (where a batch starting
   at record ``i`` would end) comes from a binary search, and a backward pass
   gives, for every possible first boundary ``b`` in the block, how many
   batches start in the block and how full the last one is at the block end.
   The first boundary depends only on the fill of the batch open when the
   block begins, so the block is summarised as a few intervals of that fill.
2. Per queue, the small table of block summaries is folded in order to find
   the fill and batch count entering every block.
3. Per block again, records are numbered from that entering state.

Each task holds one block of one queue, so a queue of any length is spread
over many tasks; the per-queue fold sees only a few rows per block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([
    T.StructField("_q0", T.StringType()), T.StructField("_q1", T.LongType()),
    T.StructField("_blk", T.LongType()), T.StructField("f_lo", T.LongType()),
    T.StructField("f_hi", T.LongType()), T.StructField("cont", T.BooleanType()),
    T.StructField("cnt", T.LongType()), T.StructField("exit_fill", T.LongType()),
    T.StructField("total", T.LongType())])

ENTRY_SCHEMA = T.StructType([
    T.StructField("_q0", T.StringType()), T.StructField("_q1", T.LongType()),
    T.StructField("_blk", T.LongType()), T.StructField("entry_fill", T.LongType()),
    T.StructField("base", T.LongType())])


def _chains(sizes: np.ndarray, limit: int):
    """Prefix sums, next batch start for a batch starting at each record, and the
    (last batch start, batch starts) reached from each record to the block end."""
    n = len(sizes)
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ends = np.searchsorted(prefix, prefix[:n] + limit, side="right") - 1
    nxt = np.minimum(np.maximum(ends, np.arange(n) + 1), n)
    last = np.empty(n, dtype=np.int64)
    cnt = np.empty(n, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        j = nxt[i]
        if j >= n:
            last[i], cnt[i] = i, 1
        else:
            last[i], cnt[i] = last[j], cnt[j] + 1
    return prefix, nxt, last, cnt


def _first_boundary(prefix: np.ndarray, fill: int, limit: int) -> int:
    """Index of the first record that does not fit in an open batch holding ``fill`` bytes."""
    if fill <= 0:
        return 0
    return int(np.searchsorted(prefix[1:], limit - fill, side="right"))


def _summaries(limit: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        sizes = pdf["_size"].to_numpy(dtype=np.int64)
        n = len(sizes)
        prefix, _, last, cnt = _chains(sizes, limit)
        total = int(prefix[n])
        q0, q1, blk = pdf["_q0"].iloc[0], int(pdf["_q1"].iloc[0]), int(pdf["_blk"].iloc[0])
        rows = [(q0, q1, blk, -1, 0, False, int(cnt[0]), total - int(prefix[last[0]]), total)]
        # Entering fill f > 0 gives first boundary b with prefix[b] <= limit - f < prefix[b+1].
        runs = []
        for b in range(n + 1):
            if prefix[b] >= limit:
                break
            lo = limit - int(prefix[b + 1]) if b < n else -(1 << 62)
            hi = limit - int(prefix[b])
            key = (True, 0, 0) if b == n else (False, int(cnt[b]), total - int(prefix[last[b]]))
            if runs and runs[-1][2] == key and runs[-1][0] == hi:
                runs[-1][0] = lo
            else:
                runs.append([lo, hi, key])
        # Fills above the limit (an oversize record is open) close the batch at once.
        first = (False, int(cnt[0]), total - int(prefix[last[0]]))
        runs.append([limit, 1 << 62, first])
        for lo, hi, (cont, c, ex) in runs:
            rows.append((q0, q1, blk, max(lo, 0), hi, cont, c, ex, total))
        return pd.DataFrame(rows, columns=[f.name for f in SUMMARY_SCHEMA.fields])
    return run


def _entries(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fold block summaries of one queue in order: entering fill and batch count per block."""
    pdf = pdf.sort_values(["_blk", "f_lo"])
    out = []
    fill, base = 0, 0
    for blk, part in pdf.groupby("_blk", sort=True):
        out.append((part["_q0"].iloc[0], int(part["_q1"].iloc[0]), int(blk), fill, base))
        if fill == 0:
            hit = part[part["f_lo"] == -1]
        else:
            hit = part[(part["f_lo"] < fill) & (fill <= part["f_hi"])]
        row = hit.iloc[0]
        if row["cont"]:
            fill = fill + int(row["total"])
        else:
            base, fill = base + int(row["cnt"]), int(row["exit_fill"])
    return pd.DataFrame(out, columns=[f.name for f in ENTRY_SCHEMA.fields])


def _numbering(limit: int, out_schema: T.StructType, keep: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        sizes = pdf["_size"].to_numpy(dtype=np.int64)
        n = len(sizes)
        prefix, nxt, _, _ = _chains(sizes, limit)
        fill, base = int(pdf["entry_fill"].iloc[0]), int(pdf["base"].iloc[0])
        numbers = np.full(n, base, dtype=np.int64)
        i, no = _first_boundary(prefix, fill, limit), base
        while i < n:
            no += 1
            numbers[i:nxt[i]] = no
            i = nxt[i]
        out = pdf[keep].copy()
        out["batch_no"] = numbers.astype(np.int32)
        return out[[f.name for f in out_schema.fields]]
    return run


def greedy_batches(records: DataFrame, queue: list[str], position: str, size: str, limit: int,
                   keep: list[str], block_records: int = 1 << 16) -> DataFrame:
    """Batch numbers from 1 per queue for greedy in-order packing under ``limit`` bytes.

    ``queue`` names two columns (a string and an integer) identifying a queue,
    ``position`` orders records in it (blocks are ranges of ``block_records``
    positions) and ``size`` is each record's size. A record larger than the
    limit forms a batch alone. Returns ``keep`` columns plus ``batch_no``.
    """
    q0, q1 = queue
    tagged = records.select(
        *keep, F.col(q0).alias("_q0"), F.col(q1).cast("long").alias("_q1"),
        F.col(position).alias("_pos"), F.col(size).cast("long").alias("_size"),
        F.floor(F.col(position) / F.lit(block_records)).cast("long").alias("_blk"))
    summaries = tagged.groupBy("_q0", "_q1", "_blk").applyInPandas(_summaries(limit),
                                                                   SUMMARY_SCHEMA)
    entries = summaries.groupBy("_q0", "_q1").applyInPandas(_entries, ENTRY_SCHEMA)
    fields = [records.schema[c] for c in keep] + [T.StructField("batch_no", T.IntegerType())]
    out_schema = T.StructType(fields)
    return (tagged.join(entries, ["_q0", "_q1", "_blk"])
            .groupBy("_q0", "_q1", "_blk")
            .applyInPandas(_numbering(limit, out_schema, keep), out_schema))
