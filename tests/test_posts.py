import math

import pytest
import regex
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from eventide.plans import posts as P

TOKEN = regex.compile(r"[\p{L}\p{Nd}--\p{Han}]+|\p{Han}", regex.V1)


def tok(text):
    return TOKEN.findall(text.lower()) if text else []


@pytest.fixture(scope="module")
def corpus(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/posts.parquet").collect()
    return {r.post_id: r for r in rows}


def stats(corpus, field):
    toks = {i: tok(getattr(r, field)) for i, r in corpus.items()}
    nonempty = [t for t in toks.values() if t]
    return toks, len(nonempty), sum(map(len, nonempty)) / max(1, len(nonempty))


_DF = {}


def bm25(toks, n, avg, pid, terms):
    t = toks[pid]
    s = 0.0
    for term in terms:
        tf = t.count(term)
        if tf:
            key = (id(toks), term)
            if key not in _DF:
                _DF[key] = sum(1 for x in toks.values() if term in set(x))
            df = _DF[key]
            s += (math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                  / (tf + 1.2 * (0.25 + 0.75 * len(t) / avg)))
    return s


def phrase_freq(t, terms, slop, prefix=False):
    import bisect
    k, count = len(terms), 0
    lists = [[q for q, x in enumerate(t)
              if (x.startswith(term) if prefix and j == k - 1 else x == term)]
             for j, term in enumerate(terms)]
    for p1 in lists[0]:
        cur, ok = p1, True
        for pl in lists[1:]:
            i = bisect.bisect_right(pl, cur)
            if i == len(pl):
                ok = False
                break
            cur = pl[i]
        if ok and cur - p1 - (k - 1) <= slop:
            count += 1
    return count


def test_build_postings(spark, sf_dir, corpus):
    want = []
    for pid, r in corpus.items():
        for field in ("title", "body"):
            pos = {}
            for i, t in enumerate(tok(getattr(r, field))):
                pos.setdefault(t, []).append(i)
            want += [(field, t, pid, len(p), tuple(p)) for t, p in pos.items()]
    assert_same_rows(rows_of_spark(P.build_postings(spark, sf_dir)), want, key_len=3)


def test_index_search_equals_a_search_through_all_bodies(spark, sf_dir, corpus):
    toks, n, avg = stats(corpus, "body")
    want = []
    for tag in {t for r in corpus.values() for t in r.tags or [] if t is not None}:
        terms = set(tok(tag))
        found = sorted((-round(bm25(toks, n, avg, pid, sorted(terms)), 6), pid) for pid in corpus if terms & set(toks[pid]))
        want += [(tag, rank, pid, -score) for rank, (score, pid) in enumerate(found[:10], 1)]
    assert_same_rows(rows_of_spark(P.search_all_tags(spark, sf_dir)), want, key_len=2, tol=1e-6)


def test_index_search_of_odd_texts(spark, tmp_path):
    posts = spark.createDataFrame([(1, None, "Stream of streams"), (2, "x", None), (3, "stream", "a stream, a STREAM!")],
                                  "post_id long, title string, body string")
    P.store_index(spark, P.S.postings(posts, "post_id", P.INDEX_FIELDS), str(tmp_path))
    queries = spark.createDataFrame([("Stream",), ("stream",), ("stream",), ("!?",), (None,), ("nowhere",), ("of a",)], "q string")
    got = P.search_index(spark, str(tmp_path), queries).collect()
    assert sorted((r.query, r.rank, r.post_id) for r in got) == [
        ("Stream", 1, 3), ("Stream", 2, 1), ("of a", 1, 3), ("of a", 2, 1), ("stream", 1, 3), ("stream", 2, 1)]


def test_one_file_is_analysed_once_by_many_tasks(spark, sf_dir, corpus):
    docs = P._analyzed(spark, sf_dir, "body")
    assert len(spark.read.parquet(f"{sf_dir}/posts.parquet").inputFiles()) == 1 < len(docs.inputFiles())
    assert "regexp" not in docs._jdf.queryExecution().toString()
    assert {r.post_id: r.body_tok for r in docs.collect()} == {i: tok(r.body) for i, r in corpus.items()}


def test_match_and_page(spark, sf_dir, corpus):
    toks, n, avg = stats(corpus, "body")
    want = []
    for qid, text, mode, pct in P.MATCH_QUERIES:
        terms = list(dict.fromkeys(tok(text)))
        need = {"any": 1, "all": len(terms)}.get(mode) or max(1, math.floor(len(terms) * pct / 100))
        for pid in corpus:
            m = sum(1 for t in terms if t in toks[pid])
            if m >= need:
                want.append((qid, pid, bm25(toks, n, avg, pid, terms), m))
    assert_same_rows(rows_of_spark(P.match_search(spark, sf_dir)), want, key_len=2)
    q1 = sorted((w for w in want if w[0] == "q1"), key=lambda w: (-w[2], w[1]))[10:20]
    page = [(11 + i, w[1], w[2], corpus[w[1]].title) for i, w in enumerate(q1)]
    assert_same_rows(rows_of_spark(P.search_page(spark, sf_dir)), page, key_len=1)


def test_phrases(spark, sf_dir, corpus):
    toks, _, _ = stats(corpus, "body")
    want = [(qid, pid, phrase_freq(toks[pid], tok(text), slop))
            for qid, text, slop in P.PHRASE_QUERIES for pid in corpus]
    want = [w for w in want if w[2] >= 1]
    assert any(w[0] == "p1" for w in want)
    assert_same_rows(rows_of_spark(P.phrase_search(spark, sf_dir)), want, key_len=2)
    want = [(qid, pid) for qid, text in P.PREFIX_PHRASES for pid in corpus
            if phrase_freq(toks[pid], tok(text), 0, prefix=True)]
    assert_same_rows(rows_of_spark(P.phrase_prefix_search(spark, sf_dir)), want)


def test_prefix_multi_boolean_intervals(spark, sf_dir, corpus):
    toks, n, avg = stats(corpus, "body")
    want = []
    for pid in corpus:
        s = bm25(toks, n, avg, pid, ["quick", "brown"])
        pre = any(t.startswith("f") for t in toks[pid])
        if pre or "quick" in toks[pid] or "brown" in toks[pid]:
            want.append((pid, s + (1.0 if pre else 0.0)))
    assert_same_rows(rows_of_spark(P.bool_prefix_search(spark, sf_dir)), want, key_len=1)
    ttoks, tn, tavg = stats(corpus, "title")
    want = []
    for pid in corpus:
        terms = ["stream", "cache"]
        if any(t in ttoks[pid] or t in toks[pid] for t in terms):
            ts, bs = 3 * bm25(ttoks, tn, tavg, pid, terms), bm25(toks, n, avg, pid, terms)
            want.append((pid, max(ts, bs), "title" if ts >= bs else "body"))
    assert_same_rows(rows_of_spark(P.multi_field_search(spark, sf_dir)), want, key_len=1)
    want = [(pid, bm25(toks, n, avg, pid, ["spark", "window", "state"])) for pid in corpus
            if "spark" in toks[pid] and ({"window", "state"} & set(toks[pid]))
            and "cache" not in toks[pid] and phrase_freq(toks[pid], ["of", "the"], 0)]
    assert_same_rows(rows_of_spark(P.boolean_text_search(spark, sf_dir)), want, key_len=1)
    want = []
    for pid in corpus:
        t = toks[pid]
        ps = [i for i, x in enumerate(t) if x == "stream"]
        qs = [i for i, x in enumerate(t) if x in ("window", "state")]
        if any(q > p and q - p - 1 <= 5 for p in ps for q in qs):
            want.append(("i1", pid))
        a = [i for i, x in enumerate(t) if x == "spark"]
        c = [i for i, x in enumerate(t) if x == "cache"]
        if any(abs(p - q) - 1 <= 3 for p in a for q in c):
            want.append(("i2", pid))
    assert_same_rows(rows_of_spark(P.intervals_search(spark, sf_dir)), want)


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_and_suggest(spark, sf_dir, corpus):
    toks, _, _ = stats(corpus, "body")
    want = [(qid, pid, t, lev(t, q)) for qid, q, k in P.FUZZY_QUERIES for pid in corpus
            for t in set(toks[pid]) if lev(t, q) <= k]
    assert_same_rows(rows_of_spark(P.fuzzy_search(spark, sf_dir)), want, key_len=3)
    df = {}
    for t in toks.values():
        for term in set(t):
            if any(lev(term[:L], "stre") <= 1 for L in range(1, len(term) + 1)):
                df[term] = df.get(term, 0) + 1
    top = sorted(df.items(), key=lambda x: (-x[1], x[0]))[:5]
    want = [(i + 1, t, c) for i, (t, c) in enumerate(top)]
    assert_same_rows(rows_of_spark(P.suggest_terms(spark, sf_dir)), want, key_len=1)


def test_compound_searches(spark, sf_dir, corpus):
    toks, n, avg = stats(corpus, "body")
    ttoks, tn, tavg = stats(corpus, "title")
    want = []
    for pid, r in corpus.items():
        if not ("spark" in toks[pid] and r.lang == "en" and not (r.tags and "php" in r.tags)):
            continue
        s = (bm25(toks, n, avg, pid, ["spark"]) + bm25(toks, n, avg, pid, ["stream"])
             + 2 * bm25(ttoks, tn, tavg, pid, ["window"]) + (1.5 if r.source == "wiki" else 0))
        m = ["m_spark", "f_en"] + (["s_stream"] if "stream" in toks[pid] else []) + (
            ["s_title"] if "window" in ttoks[pid] else []) + (["s_wiki"] if r.source == "wiki" else [])
        want.append((pid, s, tuple(sorted(m))))
    assert_same_rows(rows_of_spark(P.bool_search(spark, sf_dir)), want, key_len=1)
    want = [(pid, bm25(toks, n, avg, pid, ["spark"]) * (0.5 if "cache" in toks[pid] else 1),
             "cache" in toks[pid]) for pid in corpus if "spark" in toks[pid]]
    assert_same_rows(rows_of_spark(P.demote_search(spark, sf_dir)), want, key_len=1)
    want = []
    for pid in corpus:
        c1 = bm25(ttoks, tn, tavg, pid, ["quick", "brown"])
        c2 = bm25(toks, n, avg, pid, ["quick", "brown"])
        if {"quick", "brown"} & (set(ttoks[pid]) | set(toks[pid])):
            want.append((pid, max(c1, c2) + 0.3 * (c1 + c2 - max(c1, c2))))
    assert_same_rows(rows_of_spark(P.dis_max_search(spark, sf_dir)), want, key_len=1)
    want = [(pid, bm25(toks, n, avg, pid, ["stream"]),
             bm25(toks, n, avg, pid, ["stream"]) * math.log(1 + 1.2 * r.views)
             * (2 if r.source == "news" else 1))
            for pid, r in corpus.items() if "stream" in toks[pid]]
    assert_same_rows(rows_of_spark(P.function_score_search(spark, sf_dir)), want, key_len=1)
    hits = sorted(((bm25(toks, n, avg, pid, ["spark", "stream"]), pid) for pid in corpus
                   if {"spark", "stream"} & set(toks[pid])), key=lambda x: (-x[0], x[1]))[:50]
    fin = sorted(((s + phrase_freq(toks[pid], ["spark", "stream"], 2), pid,
                   phrase_freq(toks[pid], ["spark", "stream"], 2) > 0) for s, pid in hits),
                 key=lambda x: (-x[0], x[1]))
    want = [(i + 1, pid, s, r) for i, (s, pid, r) in enumerate(fin)]
    assert_same_rows(rows_of_spark(P.rescore_search(spark, sf_dir)), want, key_len=1)


def test_structured_filters_and_tags(spark, sf_dir, corpus):
    got = {(r.filter, r.post_id) for r in P.keyword_filters(spark, sf_dir).collect()}
    for pid, r in corpus.items():
        assert (("has_title", pid) in got) == (r.title is not None)
        assert (("tag_java", pid) in got) == bool(r.tags and "java" in r.tags)
        assert (("views_range", pid) in got) == (100 <= r.views < 1000)
        assert (("title_prefix", pid) in got) == any(t.startswith("str") for t in tok(r.title))
        assert (("tag_regexp", pid) in got) == bool(r.tags and any(
            regex.fullmatch("py.*|go", t) for t in r.tags))
    want = []
    for pid, r in corpus.items():
        m = len({"java", "php", "spark"} & set(r.tags or []))
        if r.min_tags is not None and m >= r.min_tags and m >= 1:
            want.append((pid, m))
    assert_same_rows(rows_of_spark(P.tag_terms_set(spark, sf_dir)), want, key_len=1)
    want = []
    for pid, r in corpus.items():
        a = r.authors or []
        flat = any(x.first == "Kalo" for x in a) and any(x.last == "Vesk" for x in a)
        if flat:
            want.append((pid, any(x.first == "Kalo" and x.last == "Vesk" for x in a), True))
    assert_same_rows(rows_of_spark(P.author_nested_match(spark, sf_dir)), want, key_len=1)
    counts = {}
    for r in corpus.values():
        for t in set(r.tags or []):
            counts[t] = counts.get(t, 0) + 1
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]
    want = []
    for t, c in top:
        ps = sorted((r for r in corpus.values() if r.tags and t in r.tags),
                    key=lambda r: (-r.views, r.post_id))[:3]
        want += [(t, c, i + 1, r.post_id, r.title, r.views) for i, r in enumerate(ps)]
    assert_same_rows(rows_of_spark(P.tag_top_hits(spark, sf_dir)), want, key_len=2)
    look = sorted(corpus.values(), key=lambda r: (-r.views, r.post_id))[0]
    want = [(pid,) for pid, r in corpus.items()
            if look.tags and r.tags and set(look.tags) & set(r.tags)]
    assert_same_rows(rows_of_spark(P.tag_lookup_filter(spark, sf_dir)), want)


def test_title_stats_and_rating(spark, sf_dir, corpus):
    titles = [r.title for r in corpus.values() if r.title is not None]
    chars = {}
    for t in titles:
        for ch in t:
            chars[ch] = chars.get(ch, 0) + 1
    total = sum(chars.values())
    ent = -sum(c / total * math.log2(c / total) for c in chars.values())
    want = [(len(titles), min(map(len, titles)), max(map(len, titles)),
             sum(map(len, titles)) / len(titles), ent)]
    assert_same_rows(rows_of_spark(P.title_string_stats(spark, sf_dir)), want)
    assert_same_rows(rows_of_spark(P.weighted_rating(spark, sf_dir)),
                     rows_of_duck(duck(sf_dir), P.WEIGHTED_RATING_DUCKDB), key_len=1)
