"""Packing documents into training sequences of a fixed number of tokens.

Packing is one-dimensional bin packing. Documents longer than a sequence are
cut first; then shards of bounded size are packed side by side, each by linear
grouping: the large pieces are sorted and split into groups of equal size,
every length is rounded up to the longest of its group, and sequences are
planned for those few sizes. Real pieces then take the planned places, and the
small pieces go where they leave the least room.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import map_texts
from eventide.llm.columns import saved
from eventide.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 0
#: Pieces that one task packs; each shard may leave one sequence partly empty.
SHARD_PIECES = 100_000
GROUPS = 256
#: Pieces above this share of a sequence are large.
LARGE = 1 / 3

#: How the vocabulary splits a text before merging: contractions, words, numbers, signs, white space.
_SPLIT = r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer whose ranks stand in the file ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut(n_tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all are full but the first, which takes what is left over."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((at, capacity) for at in range(first, n_tokens, capacity))]


def best_fill(sizes: np.ndarray, left: np.ndarray, room: int) -> list[int]:
    """Indices of available sizes whose sum comes closest to ``room`` without passing it.

    ``sizes`` falls; index i may be used ``left[i]`` times.
    """
    last = np.full(room + 1, -1)  # the size that first reached a sum
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    for i, size in enumerate(sizes.tolist()):
        for _ in range(min(int(left[i]), room // size)):
            new = np.zeros(room + 1, bool)
            new[size:] = reached[:room + 1 - size]
            new &= ~reached
            if not new.any():
                break
            last[new] = i
            reached |= new
        if reached[room]:
            break
    total, used = int(np.flatnonzero(reached)[-1]), []
    while total:
        used.append(int(last[total]))
        total -= int(sizes[used[-1]])
    return used


def plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """(indices, times): sequences that hold all of ``demand``, most of them full.

    Each round takes the largest size still in demand, fills the rest as well
    as the others can, and repeats that sequence as often as they last.
    """
    left, made = demand.copy(), []
    while left.any():
        largest = int(np.flatnonzero(left)[0])
        left[largest] -= 1
        used = [largest, *best_fill(sizes, left, capacity - int(sizes[largest]))]
        left[largest] += 1
        kinds, counts = np.unique(used, return_counts=True)
        times = int((left[kinds] // counts).min())
        left[kinds] -= counts * times
        made.append((used, times))
    return made


def pack(lengths: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS,
         large_share: float = LARGE) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for every length, by linear grouping and best fit."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths == capacity).sum())
    sequence[order[:full]] = np.arange(full)
    large = order[full:int((lengths > capacity * large_share).sum())]
    used: list[int] = []
    if len(large):
        parts = np.array_split(large, min(groups, len(large)))
        tops = np.array([lengths[p[0]] for p in parts])
        sizes, where = np.unique(-tops, return_inverse=True)
        members = [np.concatenate([p for p, w in zip(parts, where) if w == k]).tolist() for k in range(len(sizes))]
        for kinds, times in plan(-sizes, np.array([len(m) for m in members]), capacity):
            for _ in range(times):
                at = 0
                for kind in kinds:
                    piece = members[kind].pop()
                    sequence[piece], offset[piece] = full + len(used), at
                    at += int(lengths[piece])
                used.append(at)
    rooms = sorted((capacity - at, k) for k, at in enumerate(used))
    for piece in order[full + len(large):].tolist():
        size = int(lengths[piece])
        found = bisect_left(rooms, (size,))
        room, k = rooms.pop(found) if found < len(rooms) else (capacity, len(used))
        if k == len(used):
            used.append(0)
        sequence[piece], offset[piece] = full + k, used[k]
        used[k] += size
        if room > size:
            insort(rooms, (room - size, k))
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every document.

    A document is its token ids followed by one end-of-text id; null counts as
    empty. ids_crc32 is the CRC-32 of a piece's little-endian 32-bit ids.
    """
    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        encode = byte_bpe(tokenizer).encode_ordinary
        made = []
        for raw in texts:
            ids = np.array([*encode((raw or b"").decode("utf-8", "replace")), END_OF_TEXT], "<u4")
            made.append([{"start": start, "length": size, "ids_crc32": zlib.crc32(ids[start:start + size].tobytes())}
                         for start, size in cut(len(ids), capacity)])
        return [pa.array(made, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32")])))]

    entry = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")])
    cut_up = map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), compute,
                       [T.StructField("pieces", T.ArrayType(entry))])
    return cut_up.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   shard_pieces: int = SHARD_PIECES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece with its sequence_id and its offset in that sequence.

    ``tokenizer`` is a rank file, by default byte_bpe_50k.tiktoken in the folder
    TOKENIZER_DIR. Rows that repeat are packed once each. Sequences have no gaps
    before their end; an empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = saved(token_pieces(docs, path, capacity, doc_id, text).withColumn("row", F.monotonically_increasing_id()))
    shards = -(-pieces.count() // shard_pieces) or 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        shard = pd.concat(parts, ignore_index=True)
        sequence, offset = pack(shard["length"].to_numpy(), capacity)
        yield shard[["row"]].assign(sequence=sequence, offset=offset)

    # A shard is one partition, so its number and the sequence's number in it name a sequence.
    places = pieces.select("row", "length").repartition(shards, "row").mapInPandas(
        run, "row long, sequence long, offset long").select(
        "row", "offset", (F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence")).alias("sequence_id"))
    return pieces.join(places, "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of the ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Last corpus stage: the places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs)
