"""A quality classifier that asks which texts a document resembles when it is compressed.

Two zstandard dictionaries are built, one from labelled good texts and one from
labelled bad texts. A text that compresses better with the good dictionary is
likely good. The difference in size, per byte of text, is turned into a
probability by logistic regression on labelled texts that neither dictionary has
seen; beyond the usual difference, more of it hardly adds to the evidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import map_texts
from eventide.llm.columns import packed, saved
from eventide.sources.tables import read_table

#: Labelled rows that a model learns from, and pieces of their texts in each dictionary's sample.
MOST_LABELS, MOST_PIECES = 20_000, 16_384
#: Bytes that are compressed at once, so that long texts are judged as evenly as short ones.
PIECE_BYTES = 512
DICTIONARY_BYTES = 112 << 10
#: Bytes added to every length, so that a few bytes don't decide over a short text.
SHORT_TEXT = 100
#: A text is good from this probability on.
GOOD_FROM = 0.3
FOLDS, HELD_OUT, CALIBRATING = 5, 0, 4


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad texts, the usual size difference, and the curve from it to a probability."""

    good: bytes
    bad: bytes
    usual: float
    slope: float
    intercept: float


def pieces_of(text: bytes) -> list[bytes]:
    """The whole text in pieces of PIECE_BYTES; an empty text is one empty piece."""
    return [text[at:at + PIECE_BYTES] for at in range(0, max(len(text), 1), PIECE_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what recurs in ``samples``; too few of them are taken as they are."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except (zstandard.ZstdError, ValueError):  # the library needs some variety to choose from
        return b"".join(samples)[:DICTIONARY_BYTES]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=3)
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=known)


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """(size with bad - size with good) per byte of text: above 0 if the text resembles the good ones more."""
    with_good, with_bad = (sum(len(_compressor(d).compress(piece)) for piece in pieces_of(text)) for d in (good, bad))
    return (with_bad - with_good) / (len(text) + SHORT_TEXT)


def _with_differences(docs: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``docs`` with the column text replaced by the size difference."""
    return map_texts(docs, lambda texts: [pa.array([size_difference(t or b"", good, bad) for t in texts], pa.float64())],
                     [T.StructField("difference", T.DoubleType())])


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of the logistic regression of ``y`` on ``x``, slightly drawn towards 0."""
    design, weights, ridge = np.column_stack([x, np.ones_like(x)]), np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-design @ weights))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge,
                               design.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -10, 10)
    return float(weights[0]), float(weights[1])


def fold(doc_id: str = "doc_id") -> F.Column:
    """0 to 4 by the CRC-32 of the id; fold 0 is never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
        most_labels: int = MOST_LABELS, most_pieces: int = MOST_PIECES) -> QualityModel:
    """Learn from at most ``most_labels`` labelled documents outside fold 0, chosen by a hash of their ids.

    Three folds give the dictionaries' samples, of at most ``most_pieces`` pieces
    for each label, and one gives the curve. Null labels, null texts and labels
    without a document are left out. Without any labels every score is 0.5.
    """
    chosen = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where((fold() != HELD_OUT) & F.col("label").isin(0, 1))
              .orderBy(F.xxhash64("doc_id"), "label").limit(most_labels))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    # The limit bounds what is broadcast.
    sample = saved(texts.join(F.broadcast(chosen), "doc_id"))
    pieces = sample.where(fold() != CALIBRATING).select("label", "doc_id", F.posexplode(F.expr(
        f"transform(sequence(0, octet_length(text) div {PIECE_BYTES}), "
        f"i -> substring(encode(text, 'UTF-8'), int(i) * {PIECE_BYTES} + 1, {PIECE_BYTES}))")).alias("at", "piece"))
    good, bad = (build_dictionary([bytes(r.piece) for r in pieces.where(F.col("label") == wanted)
                                   .orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at").limit(most_pieces)
                                   .select("piece").collect()]) for wanted in (1, 0))
    seen = _with_differences(sample.where(fold() == CALIBRATING).select("label", "text"), good, bad).collect()
    differences = np.array([r.difference for r in seen])
    usual = float(np.median(np.abs(differences))) if seen else 0.0
    slope, intercept = logistic(np.tanh(differences / (usual or 1.0)), np.array([float(r.label) for r in seen]))
    return QualityModel(good, bad, usual or 1.0, slope, intercept)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Rows ``row`` (all columns of ``docs``) and ``score``: how likely the text is good, from 0 to 1.

    The whole text counts; null counts as empty, which has a score of its own.
    Repeated rows get equal scores, and an empty table gives no rows.
    """
    judged = _with_differences(packed(docs, text=F.col(text)), model.good, model.bad)
    evidence = F.tanh(F.col("difference") / model.usual) * model.slope + model.intercept
    return judged.select("row", (1 / (1 + F.exp(-evidence))).alias("score"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A score for every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, sf_dir, "labels"))
    return score(docs, model).select("row.doc_id", (fold("row.doc_id") == HELD_OUT).alias("held_out"), "score",
                                     (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
