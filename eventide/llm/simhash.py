"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits; linked documents form groups. Equal fingerprints are merged
first, so a text with thousands of copies enters the search once. If two
fingerprints differ in at most k bits, one of k + 1 bit blocks is the same in
both: for each block the fingerprints are dealt out by its value, and each task
joins its share with itself by walking a binary trie over pairs of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import map_texts
from eventide.llm.columns import packed, saved
from eventide.llm.components import components
from eventide.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is set if most of its shingles' XXH64 values have it set.

    Letters A-Z are lower-cased and words split at ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    width = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(plain[a:b - 1], SEED) for a, b in zip(ends, ends[width:])),
                         np.uint64, len(words) - width + 1)
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # 4 MB of bits at a time
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        count += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(hashes)).tobytes(), "big")


class _Groups:
    """Disjoint sets over 0..n-1."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.up[max(x, y)] = min(x, y)
        return x != y

    def labels(self) -> np.ndarray:
        return np.array([self.root(x) for x in range(len(self.up))], np.int64)


def trie_links(values: np.ndarray, max_bits: int, shared: int) -> list[tuple[int, int]]:
    """Links that connect all sorted distinct ``values`` within ``max_bits`` bits, as index pairs.

    Only pairs whose first ``shared`` bits are equal are looked for. A trie
    node is a range of the sorted values. Pairs of nodes are walked level by
    level, adding up differing bits, and dropped beyond the budget. The budget
    grows from 1 to ``max_bits``: subtrees that smaller budgets have already
    joined into one group need no further look, so a dense cluster yields a
    spanning tree instead of all its pairs.
    """
    groups, links = _Groups(len(values)), []
    for budget in range(1, max_bits + 1):
        label = groups.labels()
        changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        cuts = np.flatnonzero(np.diff(values >> np.uint64(64 - shared))) + 1
        low, high = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(values)]])
        some = high - low > 1
        a0, a1 = low[some], high[some]
        b0, b1, off = a0, a1, np.zeros(len(a0), np.int64)
        for depth in range(shared, 64):
            if not len(a0):
                break
            bit = np.uint64(1) << np.uint64(63 - depth)
            above = ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.uint64(0)
            a = np.searchsorted(values, (values[a0] & above) | bit)
            b = np.searchsorted(values, (values[b0] & above) | bit)
            self_pair = a0 == b0
            other = ~self_pair
            parts = [(a0, a, b0, b, off), (a, a1, b, b1, off), (a0, a, b, b1, off + 1),
                     (a[other], a1[other], b0[other], b[other], off[other] + 1)]
            a0, a1, b0, b1, off = (np.concatenate([p[k] for p in parts]) for k in range(5))
            live = (a0 < a1) & (b0 < b1) & (off <= budget) & ~((a0 == b0) & (a1 - a0 == 1))
            a0, a1, b0, b1, off = a0[live], a1[live], b0[live], b1[live], off[live]
            done = ((changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (label[a0] == label[b0]))
            a0, a1, b0, b1, off = a0[~done], a1[~done], b0[~done], b1[~done], off[~done]
            single = (a1 - a0 == 1) & (b1 - b0 == 1)
            x, y = a0[single], b0[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= budget
            links += [(i, j) for i, j in zip(x[near].tolist(), y[near].tolist()) if groups.join(i, j)]
            a0, a1, b0, b1, off = a0[~single], a1[~single], b0[~single], b1[~single], off[~single]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all those within ``max_bits`` bits.

    ``prints`` has one column fp of distinct longs.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    turned = F.explode(F.array(*[F.struct(
        F.lit(k * width).alias("turn"),
        F.shiftleft("fp", k * width).bitwiseOR(F.shiftrightunsigned("fp", 64 - k * width) if k else F.lit(0))
        .alias("value")) for k in range(blocks)]))
    dealt = (prints.select(turned.alias("t")).select("t.turn", "t.value")
             .repartition("turn", F.shiftrightunsigned("value", 64 - width)))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([pd.DataFrame({"turn": [], "value": []}, dtype="int64"), *batches])
        for turn, share in whole.groupby("turn"):
            values = np.sort(share["value"].to_numpy(np.int64).view(np.uint64))
            pairs = np.array(trie_links(values, max_bits, width), np.int64).reshape(-1, 2)
            left, right = np.uint64(turn), np.uint64((64 - turn) % 64)
            back = (values >> left) | (values << right) if turn else values
            yield pd.DataFrame({"a": back[pairs[:, 0]].view(np.int64), "b": back[pairs[:, 1]].view(np.int64)})

    return dealt.mapInPandas(join, "a long, b long")


def _fingerprinted(keyed: DataFrame, shingle_words: int) -> DataFrame:
    """``keyed`` with its column text replaced by the fingerprint fp."""
    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return [pa.array(prints.view(np.int64))]

    return saved(map_texts(keyed, compute, [T.StructField("fp", T.LongType())]))


def _grouped(prints: DataFrame, least: Column, max_bits: int) -> DataFrame:
    """(fp, first): for each fingerprint the smallest value of ``least`` in its group of documents."""
    distinct = saved(prints.groupBy("fp").agg(F.min(least).alias("first")))
    roots = components(fingerprint_links(distinct.select("fp"), max_bits))
    linked = saved(distinct.join(roots, distinct["fp"] == roots["node"]).select("fp", "root", "first"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    moved = linked.join(firsts, "root").select("fp", "group_first")
    return distinct.join(moved, "fp", "left").select("fp", F.coalesce("group_first", "first").alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    fingerprint is in 16 hex digits; component_id is the smallest doc_id of the
    group, null only if no document of the group has an id. A null text counts
    as empty; empty texts share fingerprint zero and so one group.
    """
    prints = _fingerprinted(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words)
    groups = _grouped(prints, F.col("doc_id"), max_bits)
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Ids that are null come last. Of rows that share both id and text one stays.
    """
    key = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    prints = _fingerprinted(docs.select(key.alias("key"), F.col(text).alias("text")), shingle_words)
    winners = _grouped(prints, F.col("key"), max_bits).select(F.col("first").alias("key")).distinct()
    return packed(docs, key=key).join(winners, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Corpus stage: one document of each group of near duplicates."""
    return drop_near_duplicates(docs)
