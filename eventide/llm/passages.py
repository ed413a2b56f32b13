"""Removal of word passages that already occur earlier in the corpus, by fixed-block anchors.

A passage of 20 words holds at least one of the ten-word blocks into which the
text it was copied from can be cut. So only those non-overlapping blocks are
indexed, every ten-word window of the other texts is looked up among them, and
only around hits are whole passages compared and extended to maximal repeats.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.repeats import Units, gram_hashes, ramps, remove_repeats
from eventide.sources.tables import read_table

WINDOW = 20
BLOCK = WINDOW // 2


def _word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive codes, from two overlapping power-of-two grams."""
    gram = 1 << (width.bit_length() - 1)
    h = gram_hashes(codes, gram)
    return h if gram == width else (h[:gram - width] * np.uint64(0x9E3779B97F4A7C15)) ^ h[width - gram:]


def first_holders(stretches: list[bytes], counts: np.ndarray, holders: np.ndarray,
                  window: int = WINDOW) -> np.ndarray:
    """For every ``window``-word passage of every stretch the smallest holder of an equal one."""
    if not stretches:
        return holders
    block = window // 2
    text = _word_codes(b" ".join(stretches).split(b" "))
    sizes = counts + window - 1
    starts = np.cumsum(sizes) - sizes

    rolling = _rolling(text, block)
    blocks = sizes // block
    indexed = np.repeat(starts, blocks) + block * ramps(blocks)
    index = np.sort(rolling[indexed])
    found = np.searchsorted(index, rolling, "right") - np.searchsorted(index, rolling, "left")
    found[indexed] -= 1  # an indexed block finds itself
    hits = np.concatenate([[0], np.cumsum(found > 0)])

    place = np.repeat(starts, counts) + ramps(counts)
    first = holders.copy()
    near = np.flatnonzero(hits[place + window - block + 1] > hits[place])
    if len(near):
        near = near[np.argsort(_rolling(text, window)[place[near]], kind="stable")]
        words = np.lib.stride_tricks.sliding_window_view(text, window)
        fresh = np.ones(len(near), bool)
        for at in range(1, len(near), 1 << 16):
            to = near[at:at + (1 << 16)]
            fresh[at:at + len(to)] = (words[place[to]] != words[place[near[at - 1:at - 1 + len(to)]]]).any(axis=1)
        opens = np.flatnonzero(fresh)
        first[near] = np.repeat(np.minimum.reduceat(first[near], opens), np.diff(np.append(opens, len(near))))
    return first


WORDS = Units(window=WINDOW, gram=4, inside=True, split=bytes.split, codes=_word_codes,
              join=lambda parts: b" ".join(chain.from_iterable(parts)))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the words covered by a 20-word passage that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one.
    See :func:`eventide.llm.repeats.remove_repeats` for the columns and the odd cases.
    """
    return remove_repeats(docs, WORDS, first_holders, doc_id, text)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sizes and digest of every document of the ``documents`` table without its repeated passages."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return drop_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.col("n_units").alias("n_words"), length.alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))
