"""Repeated strings, passages, near duplicates and shared lines against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from eventide.llm import boilerplate, passages, repeats, simhash

SCHEMA = "doc_id long, text string, source string, row string"


def corpus(seed=1):
    """Made-up texts: shared passages, copies, repeats within a text, nulls, empties, repeated rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(80)]
    passage = [" ".join(rng.choices(words, k=30)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(passage), "Same line.",
                 " ".join(rng.choices(words, k=rng.randint(0, 30)))]
        rng.shuffle(parts)
        rows.append((i, "\n".join(parts), f"s{i % 7}", "x"))
    rows += [(60, rows[3][1], "s1", "x"), (61, passage[0] + " " + passage[0], None, "x"), (62, None, "s2", None),
             (63, "", "s3", None), (64, "ab " * 3000, "s4", "x"), (None, passage[1], "s5", "x"), rows[5]]
    return rows


def covered(size, window, starts):
    mask = np.zeros(size, bool)
    for start in starts:
        mask[start:start + window] = True
    return mask


def removal(rows, window, split, join, inside):
    first = {}
    cuts = [(doc_id, split((text or "").encode())) for doc_id, text, *_ in rows]
    known = sorted((c for c in cuts if c[0] is not None), key=lambda c: c[0])
    for doc_id, units in known:
        for i in range(len(units) - window + 1):
            first.setdefault(tuple(units[i:i + window]), (doc_id, i if inside else 0))
    for doc_id, units in cuts:
        starts = [] if doc_id is None else [
            i for i in range(len(units) - window + 1)
            if first[tuple(units[i:i + window])] < (doc_id, i if inside else 0)]
        mask = covered(len(units), window, starts)
        kept = join([u for u, m in zip(units, mask) if not m])
        yield doc_id, len(units), int(mask.sum()), hashlib.sha256(kept).hexdigest()


def same(got, want):
    assert sorted(map(str, got)) == sorted(map(str, want))


def digest(df):
    return [(r.doc_id, r.n_units, sum(s.end - s.start for s in r.removed), hashlib.sha256(r.kept).hexdigest())
            for r in df.collect()]


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 4000)
    docs = spark.createDataFrame(corpus(), SCHEMA)
    same(digest(passages.drop_repeated_passages(docs)), removal(corpus(), 20, bytes.split, b" ".join, True))
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(values, bits):
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits:
                    root[i] = min(root[i], root[j])
    return root


def test_simhash_groups(spark):
    rows = corpus()[:30] + corpus()[60:] + [(100 + i, corpus()[64][1] + "q" * i, "s", "x") for i in range(12)]
    prints = [fingerprint(r[1]) for r in rows]
    root = groups(prints, 3)
    least = defaultdict(list)
    for r, g in zip(rows, root):
        least[g] += [r[0]] * (r[0] is not None)
    want = [(r[0], f"{p:016x}", min(least[g], default=None)) for r, p, g in zip(rows, prints, root)]
    docs = spark.createDataFrame(rows, SCHEMA)
    same(map(tuple, simhash.near_duplicate_groups(docs).collect()), want)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_trie_links_connect_dense_clusters():
    rng = np.random.default_rng(5)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in rng.integers(0, 1 << 62, 4)
            for a, b in rng.integers(0, 60, (40, 2))]
    values = np.unique(np.array(near, np.uint64))
    links = simhash.trie_links(values, 3, 0)
    assert len(links) == len(values) - len(set(groups(values.tolist(), 3)))


def test_shared_lines(spark):
    rows = corpus()
    sites, keeper = defaultdict(set), {}
    for doc_id, text, site, _ in rows:
        for line in filter(str.strip, (text or "").split("\n")):
            sites[line].add(site)
            keeper[line] = min(keeper.get(line, 999), 999 if doc_id is None else doc_id)
    want = [(doc_id, None if text is None else "\n".join(
        x for x in text.split("\n") if len(sites[x]) < 5 or keeper[x] == doc_id), site, row) for doc_id, text, site, row in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    same(map(tuple, boilerplate.drop_boilerplate(docs).collect()), want)
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0
