"""Alignment of two tokenizers against a walk over all bytes."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventide.llm import alignment

TEXTS = ["Hello world, thonthre ouing!", None, "", "a  b   c \n\n  d\t e ", " starts with a space", "one\n\ntwo \tthree\n",
         "<|endoftext|> <s> </s> <0x0A>", "lower▁bar is no space", "中文🙂 naïve ① \x00 end", "Hello world, thonthre ouing!",
         "▁", " ", "x", "it's we'll 1234 don't", "word " * 3000, "last\xa0 one  \x1c x"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def by_hand(folder, texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, hash) for each text."""
    level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte behind each letter of a byte-level vocabulary entry.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    assert set(byte_of) == set(ByteLevel.alphabet())

    def owners(tokens):
        """Token number of each byte."""
        return [i for i, (_, raw) in enumerate(tokens) for _ in raw]

    found, counts = [], Counter()
    for text in texts:
        want = f" {text}".encode() if text else None
        a = [(i, bytes(byte_of[c] for c in level.id_to_token(i))) for i in level.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in (pieces.encode(text) if text else []) for p in [pieces.id_to_piece(i)]]
        if want is None or b"".join(r for _, r in a) != want or b"".join(r for _, r in b) != want:
            found.append(None)
            continue
        linked = sorted(set(zip(owners(a), owners(b))))
        at_a, at_b, groups = 0, 0, [([], [])]
        left, right = list(a), list(b)
        while left or right:
            if at_a <= at_b:
                token, raw = left.pop(0)
                at_a += len(raw)
                groups[-1][0].append(token)
            else:
                token, raw = right.pop(0)
                at_b += len(raw)
                groups[-1][1].append(token)
            if at_a == at_b and (left or right):
                groups.append(([], []))
        ids = [(a[i][0], b[k][0]) for i, k in linked]
        counts.update(set(ids))
        found.append((len(a), len(b), groups, ids))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == best[p[0]] for p in f[3]), sum(counts[p] for p in f[3]),
        hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in f[2]).encode()).hexdigest())
        for f in found]


def test_documents(spark, folder, tmp_path):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.tokenizer_alignment(spark, str(tmp_path)).collect()}
    want = by_hand(folder, TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == want[i], text


def test_table_rows(spark, sf_dir):
    """The first texts of the table that differ most in kind, aligned as by hand; all rows of the table would take minutes."""
    docs = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id % 25 = 3").select("text").collect()]
    folder = os.environ["TOKENIZER_DIR"]
    made = alignment.align(docs, alignment.byte_level(os.path.join(folder, "byte_bpe_50k.tiktoken")),
                           alignment.sentence_pieces(os.path.join(folder, "piece_bpe_32k.model")))
    hashes = [hashlib.sha256(g.encode()).hexdigest() if g is not None else "" for g in made["groups"].to_pylist()]
    want = by_hand(folder, docs)
    assert hashes == [w[-1] for w in want]
    assert [n or 0 for n in made["n_links"].to_pylist()] == [w[3] for w in want]


def test_empty_table_and_many_pairs(spark, folder, monkeypatch):
    """Without a broadcast of the pair counts, the sums are the same."""
    paths = [os.path.join(folder, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "at long, text string")
    aligned = alignment.align_tokenizers(docs, *paths)
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
    aligned = aligned.select("row.at", "pairs", "times")
    sums = sorted(map(tuple, alignment.with_pair_counts(aligned).collect()), key=str)
    monkeypatch.setattr(alignment, "MOST_BROADCAST", 0)
    assert sorted(map(tuple, alignment.with_pair_counts(aligned).collect()), key=str) == sums
