"""Secrets in documents: assigned passwords, access keys, long hex strings and checksummed tokens.

An Aho-Corasick automaton finds every keyword in one pass over a text. Only
where a keyword starts is the matching pattern tried, anchored there. Long hex
strings have no keyword, so their automaton reads the text with every hex digit
replaced by one letter. Token kinds that carry a checksum count only if it holds.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import map_texts
from eventide.sources.tables import read_table

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _crc_ends_token(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the 30 after the prefix."""
    number = 0
    for c in token[-6:]:
        number = 62 * number + _BASE62.index(c)
    return number == zlib.crc32(token[-36:-6].encode())


def _base58_check(key: str) -> bool:
    """Whether a base-58 extended key of 82 bytes ends in the first four bytes of its double SHA-256."""
    number = 0
    for c in key:
        number = 58 * number + _BASE58.index(c)
    raw = number.to_bytes(max(82, -(-number.bit_length() // 8)), "big")
    return len(raw) == 82 and hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


#: In the order in which spans that start together are listed: keywords (lower-case where letters may
#: have either case), the pattern anchored at a keyword, and the test that a match has to pass.
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": ((), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
               lambda m: _crc_ends_token(m[0])),
    "npm": (("npm_",), re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: _crc_ends_token(m[0])),
    "xprv": (("xprv",), re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), lambda m: _base58_check(m[0])),
}
BASE_KINDS = ("assign", "access", "hex")
_HEX_RUN = "0" * 24
_AS_HEX = bytes.maketrans(b"0123456789abcdef", b"0" * 16)


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KINDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, in code points; matches of one kind do not overlap."""
    raw = text.encode("utf-8", "surrogatepass")
    starts: dict[str, list[int]] = {}
    for last, (kind, length) in _automaton().iter(raw.lower().decode("utf-8", "surrogatepass")):
        starts.setdefault(kind, []).append(last + 1 - length)
    as_hex = raw.translate(_AS_HEX)
    if _HEX_RUN.encode() in as_hex:
        plain, at = as_hex.decode("utf-8", "surrogatepass"), 0
        while (at := plain.find(_HEX_RUN, at)) >= 0:
            starts.setdefault("hex", []).append(at)
            at = KINDS["hex"][1].match(text, at).end()
    spans = []
    for rank, (kind, (_, pattern, holds)) in enumerate(KINDS.items()):
        end = 0
        for start in sorted(starts.get(kind, ())):
            match = pattern.match(text, start) if start >= end else None
            if match:
                end = match.end()
                if holds(match):
                    spans.append((start, rank, kind, end))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, secrets) for every row; secrets is an array of (kind, start, end), empty for a null text."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans((t or b"").decode("utf-8", "replace"))]
                          for t in texts], pa.list_(span))]

    entry = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                          T.StructField("end", T.LongType())])
    return map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), compute,
                     [T.StructField("secrets", T.ArrayType(entry))])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: secrets by kind, all spans as kind:start:end, and a digest of those of the base kinds."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
