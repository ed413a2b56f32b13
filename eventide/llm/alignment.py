"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the
same byte, the text can be split; between two such places lies a group of tokens
that stand for each other. Two tokens are linked if their byte ranges overlap:
pandas finds, for the start of every token, the other tokenizer's token that
covers it. How many documents link a pair of ids tells which ids correspond in
the whole corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.batches import map_texts
from eventide.llm.columns import beside, packed, saved
from eventide.llm.packing import byte_bpe
from eventide.session import work_dir
from eventide.sources.tables import read_table

#: Text bytes aligned at once (a longer text is aligned alone), and words that a tokenizer gets as one text.
BATCH_BYTES, LINE_PARTS = 2 << 20, 512
#: Id pairs up to which their counts are broadcast; beyond it, Spark shuffles the join.
MOST_BROADCAST = 1_000_000
#: A space at an end of a text or after white space: there a tokenizer may join what lies on both sides.
_WHITE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]"
_JOINING = rf"^ | \z|{_WHITE} "
_BLANK_END = rf"^\z|^{_WHITE}|{_WHITE}\z"
#: Bits for an id of the second tokenizer in the number of a pair.
PAIR_BITS = 20
FIELDS = [*[T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")],
          T.StructField("groups", T.StringType()),
          *[T.StructField(name, T.ArrayType(T.LongType())) for name in ("pairs", "times")]]


@dataclass(frozen=True)
class Vocabulary:
    """How texts become ids, a leading space included, and the bytes behind each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: pa.Array
    lengths: np.ndarray


def _vocabulary(encode: Callable, pieces: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, pa.array(pieces, pa.binary()), np.array([len(p) for p in pieces]))


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """The byte-level BPE vocabulary of the rank file ``path``."""
    bpe = byte_bpe(path)
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return _vocabulary(lambda texts: [bpe.encode_ordinary(f" {t}") for t in texts],
                       [ranks.get(i, b"") for i in range(max(ranks) + 1)])


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> Vocabulary:
    """The sentencepiece model ``path``, which puts the leading space itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return _vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


def _joined(pieces: pa.Array, ids: np.ndarray) -> memoryview:
    """The bytes of ``ids``, one after another."""
    taken = pieces.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1)
    return memoryview(taken.buffers()[2] or b"").cast("B")[ends[0]:ends[-1]]


def _lines(parts: pa.Array) -> list[np.ndarray]:
    """The parts by number in lines of LINE_PARTS; one that is empty, or has white space at an end, has a line of its own."""
    alone = np.array(pc.match_substring_regex(parts, _BLANK_END), bool)
    together = np.flatnonzero(~alone)
    return [*np.split(together, range(LINE_PARTS, len(together), LINE_PARTS)), *np.flatnonzero(alone)[:, None]]


def _encoded(vocabulary: Vocabulary, parts: list[str], sizes: np.ndarray,
             lines: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each line, the ids of its parts in a row and how many each part has.

    A part whose ids don't give back its bytes after a space has no ids and the count -1.
    """
    ids, counts = [], []
    texts = [" ".join([parts[i] for i in line]) for line in lines]
    for line, text, found in zip(lines, texts, vocabulary.encode(texts)):
        tokens = np.array(found, np.int64)
        if _joined(vocabulary.pieces, tokens) == f" {text}".encode():
            token_ends = np.cumsum(vocabulary.lengths[tokens])
            ids.append(tokens)
            counts.append(np.diff(np.searchsorted(token_ends, np.cumsum(sizes[line]), "right"), prepend=0))
        elif len(line) == 1:
            ids.append(tokens[:0])
            counts.append(np.array([-1]))
        else:
            for made, more in zip((ids, counts), _encoded(vocabulary, parts, sizes, list(line[:, None]))):
                made += more
    return ids, counts


def _tokens(encoded: tuple[list[np.ndarray], list[np.ndarray]], lengths: np.ndarray, codes: np.ndarray,
            docs: np.ndarray) -> pd.DataFrame:
    """(doc, id, start) for every token of the documents whose parts are ``codes``; a part without ids has the id -1."""
    ids, counts = map(np.concatenate, encoded)
    first = np.cumsum(counts.clip(0)) - counts.clip(0)
    ids, first, counts = np.append(ids, -1), np.where(counts < 0, len(ids), first), np.abs(counts)
    n = counts[codes]
    tokens = ids[np.repeat(first[codes] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    lengths = np.where(tokens < 0, 0, lengths[tokens])
    return pd.DataFrame({"doc": np.repeat(docs, n), "id": tokens, "start": np.cumsum(lengths) - lengths})


@lru_cache(maxsize=4)
def _numbers(bits: int) -> pa.Array:
    """Decimal numbers below 2**bits, each followed by a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{i}{mark}" for i in range(1 << bits) for mark in (",", "|", ";", "")])


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """The row of ``others`` whose token covers the start of each of ``tokens``."""
    rows = others[["start", "doc"]].assign(row=np.arange(len(others)))
    return pd.merge_asof(tokens[["start", "doc"]], rows, on="start", by="doc")["row"].to_numpy()


def _written_groups(a: pd.DataFrame, b: pd.DataFrame, n_docs: int) -> pa.Array:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``; a and b have the columns doc, id and opens (a group)."""
    sides = []
    for side, last_mark in ((a, 1), (b, 2)):
        group = np.cumsum(side["opens"].to_numpy()) - 1
        closes = np.append(side["opens"].to_numpy()[1:], True)
        sides.append((group, np.bincount(group), side["id"].to_numpy() * 4 + np.where(closes, last_mark, 0)))
    (group_a, size_a, marks_a), (group_b, size_b, marks_b) = sides
    last_in_doc = np.append(np.diff(b["doc"].to_numpy()) != 0, True)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = marks_a
    order[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = marks_b + last_in_doc
    text = _numbers(int(max(a["id"].max(), b["id"].max())).bit_length()).take(pa.array(order))
    ends = np.cumsum(np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs))
    offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)[np.append(0, ends)]
    return pa.StringArray.from_buffers(n_docs, pa.py_buffer(offsets), text.buffers()[2])


def _spread(columns: dict[str, pa.Array], at: np.ndarray, size: int) -> dict[str, pa.Array]:
    """Arrays of ``size`` rows with the given ones at the rows ``at`` and nulls elsewhere."""
    source = np.full(size, -1)
    source[at] = np.arange(len(at))
    return {name: values.take(pa.array(source, mask=source < 0)) for name, values in columns.items()}


def align(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> dict[str, pa.Array]:
    """For each text: token counts, number of groups and links, the groups, and its linked pairs with their counts.

    A text that is null or empty, or that a tokenizer doesn't give back byte for byte, gets nulls.
    """
    given = np.array([i for i, t in enumerate(texts) if t], np.int64)
    if not len(given):
        return {f.name: pa.nulls(len(texts), to_arrow_type(f.dataType)) for f in FIELDS}
    whole = np.array(pc.match_substring_regex(pa.array([texts[i] for i in given], pa.string()), _JOINING), bool)
    order = np.concatenate([given[~whole], given[whole]])
    split = pc.split_pattern(pa.array([texts[i] for i in given[~whole]], pa.string()), " ")
    parts = pa.concat_arrays([split.flatten(), pa.array([texts[i] for i in given[whole]], pa.string())]).dictionary_encode()
    docs = np.repeat(np.arange(len(order)), np.append(pc.list_value_length(split), np.ones(whole.sum(), np.int64)))
    # Each distinct part is tokenized once; lines may change their order.
    distinct, lines = parts.dictionary.to_pylist(), _lines(parts.dictionary)
    sizes = pc.binary_length(parts.dictionary).to_numpy() + 1
    codes = np.argsort(np.concatenate(lines))[parts.indices.to_numpy()]
    a, b = (_tokens(_encoded(v, distinct, sizes, lines), v.lengths, codes, docs) for v in (first, second))
    lost = np.union1d(a["doc"][a["id"] < 0], b["doc"][b["id"] < 0])
    if len(lost):
        kept = np.setdiff1d(np.arange(len(order)), lost)
        return _spread(align([texts[i] for i in order[kept]], first, second), order[kept], len(texts))
    under_a, under_b = _covering(a, b), _covering(b, a)
    opens_a, opens_b = (x["start"].to_numpy() == y["start"].to_numpy()[at] for x, y, at in ((a, b, under_a), (b, a, under_b)))
    # A pair that starts together is found from both sides and counts once.
    more = np.flatnonzero(~opens_b)
    doc, id_a, id_b = (np.concatenate(x) for x in (
        (a["doc"], b["doc"].to_numpy()[more]), (a["id"], a["id"].to_numpy()[under_b[more]]),
        (b["id"].to_numpy()[under_a], b["id"].to_numpy()[more])))
    n = len(order)
    pairs, times = np.unique((doc << 40) + (id_a << PAIR_BITS) + id_b, return_counts=True)
    lists = pa.array(np.searchsorted(pairs, np.arange(n + 1) << 40), pa.int32())
    count = lambda rows: pa.array(np.bincount(rows, minlength=n))
    return _spread({
        "n_a": count(a["doc"]), "n_b": count(b["doc"]), "n_groups": count(a["doc"][opens_a]), "n_links": count(doc),
        "groups": _written_groups(a.assign(opens=opens_a), b.assign(opens=opens_b), n),
        "pairs": pa.ListArray.from_arrays(lists, pa.array(pairs & ((1 << 40) - 1))),
        "times": pa.ListArray.from_arrays(lists, pa.array(times))}, order, len(texts))


def align_tokenizers(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """Rows ``row`` (all columns of ``docs``) with the alignment of two tokenizers on each whole text.

    ``first`` is a rank file of byte-level BPE, ``second`` a sentencepiece model;
    both see the text after a space. Added: n_a, n_b (tokens), n_groups, n_links,
    groups (``a1,a2|b1;a3|b2``), pairs (linked ids, the first shifted by PAIR_BITS)
    and times (how often each is linked). They are null for texts that are null or
    empty, or that a tokenizer doesn't give back exactly. Repeated rows each count;
    an empty table gives no rows.
    """
    def compute(raw: list[bytes | None]) -> list[pa.Array]:
        made = align([None if t is None else t.decode() for t in raw], byte_level(first), sentence_pieces(second))
        return [made[f.name].cast(to_arrow_type(f.dataType)) for f in FIELDS]

    return map_texts(packed(docs, text=F.col(text)), compute, FIELDS, most_bytes=BATCH_BYTES)


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` without pairs and times, but with n_best and count_sum.

    The count of a pair of ids is the number of rows that link it. count_sum adds
    up the counts over all links of a row; n_best is how many of them have the
    highest count of their first id. Needs the column ``at``, which tells rows apart.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("rows"))
    highest = F.max("rows").over(Window.partitionBy(F.shiftright("pair", PAIR_BITS)))
    counts = saved(counts.select("pair", "rows", (F.col("rows") == highest).alias("best")))
    links = aligned.select("at", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = links.join(beside(counts, MOST_BROADCAST), "pair").groupBy("at").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "at", "left")


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary of the folder TOKENIZER_DIR align on every document."""
    folder, stored = os.environ["TOKENIZER_DIR"], f"{work_dir(spark, 'alignment')}/documents"
    aligned = align_tokenizers(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                               os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    # A row of groups is one text of its own; only its hash is kept.
    (aligned.select("row.doc_id", F.monotonically_increasing_id().alias("at"), "n_a", "n_b", "n_groups", "n_links",
                    F.sha2("groups", 256).alias("groups_sha256"), "pairs", "times").write.parquet(stored))
    counted = with_pair_counts(spark.read.parquet(stored))
    return counted.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
