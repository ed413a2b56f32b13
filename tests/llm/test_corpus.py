"""Quality rules, secrets, shards, mixing, packing, vector search and the pipeline."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import mixing, packing, quality, secrets, sharding, topk

SCHEMA = "doc_id long, text string, source string, row string"
PROSE = "One two three four five six seven eight nine ten eleven twelve."
ROWS = [(1, PROSE, "a", "x"), (2, None, "a", None), (3, "", None, "x"), (4, "short text", "b", "x"),
        (5, "la la la " * 20, "b", "x"), (6, PROSE + "\n" + PROSE + "\n\n" + "é  ü\t# $ |", "c", "x"),
        (7, "a# b$ c| d% e& f< g> h* i# j$ k| l%", "c", "x"), (8, "word " * 9000, "c", "x"), (1, PROSE, "a", "x"),
        (None, PROSE + " thirteen", "b", "x")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_quality_counts(docs):
    for row, got in zip(ROWS, quality.judge(docs).collect()):
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) for k in range(5) if seen[tuple(words[i:i + 5])] > 1}
        lines = [x for x in text.split("\n") if x.strip()]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert tuple(got)[:7] == (row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(again), failed)
        assert got.kept == (row[0] in (1, None))
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1, 1, None]
    assert quality.judge(docs.limit(0)).count() == 0


def test_secrets():
    """All credentials here are invented; the checksummed one is built from its own checksum."""
    alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    body, number, check = "Ab3" * 10, zlib.crc32(b"Ab3" * 10), ""
    for _ in range(6):
        check, number = alphabet[number % 62] + check, number // 62
    token = "ghp_" + body + check
    wrong = "ghp_" + body + ("000000" if check != "000000" else "000001")
    text = f'é PassWord = "hunter22" token:abc api_key:zzzzzz AKIA{"A1" * 8} {"0a" * 12} {token} {wrong}'
    assert [(k, text[a:b]) for k, a, b in secrets.secret_spans(text)] == [
        ("assign", 'PassWord = "hunter22'), ("assign", "api_key:zzzzzz"), ("access", "AKIA" + "A1" * 8),
        ("hex", "0a" * 12), ("github", token)]


def test_secret_rows(spark, docs):
    assert all(r.secrets == [] for r in secrets.find_secrets(docs).collect())
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_shards(spark):
    rows = [(i, "x" * (i * 37 % 400), "s", "x") for i in range(300)] + [(500 + i, "copy" * 30, "s", "x") for i in range(40)]
    rows += [(900, None, "s", "x"), rows[0]]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=5).collect()
    size, slots, texts = Counter(), defaultdict(list), {r[0]: r[1] or "" for r in rows}
    shard_of = defaultdict(set)
    for r in got:
        assert r["size"] == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id]].add(r.shard)
    assert len(got) == len(rows) and max(size.values()) - min(size.values()) <= 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert sharding.shard_by_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix(spark, docs):
    rows = [(i, "w " * (i % 50), f"s{i % 4}" if i % 4 else None, "x") for i in range(2000)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    by_source = defaultdict(list)
    for r in got:
        assert r["size"] == r.doc_id % 50 and 0 <= r.copies <= 2
        by_source[r.source].append(r)
    weights = dict(zip(["s1", "s2", "s3", None], (3, 1, 2, 3)))
    total = sum(i % 50 for i in range(2000))
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(1.5 * total)
    free = {v[0].target / weights[s] for s, v in by_source.items() if v[0].target < 2 * v[0].source_size}
    assert max(free) == pytest.approx(min(free))
    for v in by_source.values():
        assert abs(sum(r["size"] * r.copies for r in v) - v[0].target) <= 25
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_packing(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = Counter()
    for doc_id, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        bounds = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
            want[doc_id, piece, a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))] += 1
    got = packing.pack_documents(docs).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for place in map(sorted, places.values()):
        assert [a for a, _ in place] == [0, *np.cumsum([n for _, n in place])[:-1]] and sum(n for _, n in place) <= 2048
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_sequences_of_many_shards_have_ids_of_their_own(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('word ', int(id) * 7) AS text")
    rows = packing.pack_documents(docs, shard_pieces=20).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    assert len({i >> 32 for i in places}) > 10
    for place in map(sorted, places.values()):
        assert [a for a, _ in place] == [0, *np.cumsum([n for _, n in place])[:-1]] and sum(n for _, n in place) <= 2048


def test_packing_comes_near_the_least_number_of_sequences():
    lengths = np.random.default_rng(2).integers(1, 2048, 5000)
    assert packing.pack(lengths)[0].max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_top_k(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[100:200] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (450, [1.0, None]), (500, [float("nan")] * 6), (None, [1.0] * 6)]
    whole = np.floor(256 * vectors)
    want = []
    for q in range(0, 400, 50):
        best = [i for i in np.lexsort((np.arange(400), -(whole @ whole[q]))) if i != q][:5]
        want += [(q, k + 1, int(i), int(whole[i] @ whole[q])) for k, i in enumerate(best)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_k(table, F.col("vec_id") % 50 == 0, block_rows=90).collect()
    assert sorted(map(tuple, got)) == want
    assert topk.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_pipeline(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 50 < len(ids) < spark.read.parquet(f"{small_dir}/documents.parquet").count()
