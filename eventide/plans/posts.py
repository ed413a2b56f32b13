"""Search and document-statistics jobs over the ``posts`` corpus.

Every search is a job over the whole corpus returning ``(post_id, score, ...)``
rows; compound searches combine per-clause columns computed in the same pass
over the documents. Scores are BM25 (k1 = 1.2, b = 0.75) with corpus-wide
statistics per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.strings import glob_to_regex
from eventide.operators import search as S
from eventide.session import work_dir
from eventide.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _analyzed(spark: SparkSession, data_dir: str, *fields: str, extra=()) -> DataFrame:
    """Posts with the tokens of some fields, stored, as a search passes over them more than once.

    Posts are dealt out before they are analysed: a table may be one file that a single task reads.
    """
    path = f"{work_dir(spark, 'tokens')}/posts"
    posts = _posts(spark, data_dir).select("post_id", *extra, *fields)
    docs = posts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).select(
        "post_id", *extra, *[S.analyze(F.col(f)).alias(f"{f}_tok") for f in fields])
    docs.write.parquet(path)
    return spark.read.schema(docs.schema).parquet(path)


def _scored(spark: SparkSession, docs: DataFrame, field: str, text: str,
            prefix: str) -> tuple[DataFrame, list[str]]:
    terms = S.analyze_query(spark, text)
    stats = S.field_stats(docs, f"{field}_tok", terms, prefix)
    return S.bm25_scores(S.attach(docs, stats), f"{field}_tok", terms, prefix), terms


# --- the inverted index -----------------------------------------------------------------

INDEX_FIELDS = ["title", "body"]


def build_index(posts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Postings, field lengths and term statistics of the title and body fields."""
    index = S.postings(posts, "post_id", INDEX_FIELDS)
    lengths = S.field_lengths(posts, "post_id", INDEX_FIELDS)
    return index, lengths, S.term_stats(index, "post_id")


def store_index(spark: SparkSession, index: DataFrame, root: str,
                partitions: int | None = None) -> DataFrame:
    """Write the postings range-partitioned and sorted by term and post, then the side tables.

    Field lengths (sum of term frequencies) and document frequencies are
    computed from the stored postings, so the documents are analysed once.
    """
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (index.repartitionByRange(parts, "field", "term", "post_id")
     .sortWithinPartitions("field", "term", "post_id").write.mode("overwrite")
     .parquet(f"{root}/postings"))
    stored = spark.read.parquet(f"{root}/postings")
    (stored.groupBy("post_id", "field").agg(F.sum("tf").cast("int").alias("len"))
     .write.mode("overwrite").parquet(f"{root}/field_lengths"))
    S.term_stats(stored, "post_id").write.mode("overwrite").parquet(f"{root}/term_stats")
    return stored


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise titles and bodies and store the inverted index with its side tables."""
    index = S.postings(_posts(spark, data_dir), "post_id", INDEX_FIELDS)
    return store_index(spark, index, work_dir(spark, "postings")).select(
        "field", "term", "post_id", "tf", "positions")


def search_index(spark: SparkSession, root: str, queries: DataFrame, field: str = "body", n: int = 10) -> DataFrame:
    """The ``n`` best posts for each query text, from the index that :func:`store_index` wrote below ``root``."""
    index, lengths, stats = (spark.read.parquet(f"{root}/{t}") for t in ("postings", "field_lengths", "term_stats"))
    return S.best_matches(index, lengths, stats, queries, "post_id", field, n)


def search_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best posts for every tag in use: the index is stored once and answers all searches together."""
    posts, root = _posts(spark, data_dir), work_dir(spark, "postings")
    store_index(spark, S.postings(posts, "post_id", INDEX_FIELDS), root)
    return search_index(spark, root, posts.select(F.explode("tags"))).withColumnRenamed("query", "tag")


def refresh_index(index: DataFrame, lengths: DataFrame, stats: DataFrame, changed: DataFrame,
                  removed_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply added/changed documents (``changed``) and deletions (``removed_ids``) to an index.

    Only the changed documents are analysed. Postings and lengths of every
    touched document are dropped and the new ones added; document
    frequencies are adjusted by -1 for each dropped and +1 for each added
    (field, term, document).
    """
    touched = changed.select("post_id").unionByName(removed_ids.select("post_id")).distinct()
    new_postings = S.postings(changed, "post_id", INDEX_FIELDS)
    dropped = index.join(touched, "post_id", "left_semi")
    out_index = index.join(touched, "post_id", "left_anti").unionByName(new_postings)
    out_lengths = (lengths.join(touched, "post_id", "left_anti")
                   .unionByName(S.field_lengths(changed, "post_id", INDEX_FIELDS)))
    delta = (dropped.select("field", "term", F.lit(-1).alias("d"))
             .unionByName(new_postings.select("field", "term", F.lit(1).alias("d")))
             .groupBy("field", "term").agg(F.sum("d").alias("d")))
    out_stats = (stats.join(delta, ["field", "term"], "full")
                 .select("field", "term", (F.coalesce("df", F.lit(0)) + F.coalesce("d", F.lit(0)))
                         .alias("df"))
                 .where(F.col("df") > 0))
    return out_index, out_lengths, out_stats


# --- matching and scoring ----------------------------------------------------------------

MATCH_QUERIES = [("q1", "Quick brown FOX!", "any", None), ("q2", "Quick brown FOX!", "all", None),
                 ("q3", "stream window state", "min", 75)]


def match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 match of query texts against bodies: any term, all terms, or a minimum share.

    All queries share one statistics pass and one scoring pass: each term's
    BM25 weight is computed once per document, each query sums the weights of
    its own terms, and the per-query rows are produced by one explode.
    """
    docs = _analyzed(spark, data_dir, "body")
    analysed = S.analyze_queries(spark, [text for _, text, _, _ in MATCH_QUERIES])
    queries = [(qid, ts, mode, pct) for (qid, _, mode, pct), ts in zip(MATCH_QUERIES, analysed)]
    terms = list(dict.fromkeys(t for _, ts, _, _ in queries for t in ts))
    # Documents are reduced once to a narrow table of (length, tf per term);
    # its exchange is shared by the statistics and the scoring branch.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_doc = docs.select("post_id", F.size("body_tok").alias("_len"),
                          *[S.term_freq(F.col("body_tok"), t).alias(f"_tf{i}")
                            for i, t in enumerate(terms)]).repartition(parts, "post_id")
    stats = per_doc.agg(F.count_if(F.col("_len") > 0).alias("b_N"),
                        F.avg(F.when(F.col("_len") > 0, F.col("_len"))).alias("b_avg_len"),
                        *[F.count_if(F.col(f"_tf{i}") > 0).alias(f"b_df_{i}")
                          for i in range(len(terms))])
    d = S.attach(per_doc, stats)
    weights = [S.bm25_term(F.col(f"_tf{i}"), F.col(f"b_df_{i}"), F.col("b_N"), F.col("_len"),
                           F.col("b_avg_len")) for i in range(len(terms))]
    d = d.select("post_id", *[w.alias(f"_w{i}") for i, w in enumerate(weights)])
    rows = []
    for qid, ts, mode, pct in queries:
        idx = [terms.index(t) for t in ts]
        score = sum((F.col(f"_w{i}") for i in idx), F.lit(0.0))
        matched = sum((F.when(F.col(f"_w{i}") > 0, 1).otherwise(0) for i in idx), F.lit(0))
        need = {"any": 1, "all": len(ts)}.get(mode) or S.min_should_match(len(ts), pct)
        rows.append(F.when(matched >= need, F.struct(
            F.lit(qid).alias("query_id"), score.alias("score"),
            matched.cast("int").alias("matched"))))
    hits = F.filter(F.array(*rows), lambda r: r.isNotNull())
    return d.select("post_id", F.inline(hits)).select("query_id", "post_id", "score", "matched")


def _body_match_q1(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    docs = _analyzed(spark, data_dir, "body", extra=extra)
    scored, _ = _scored(spark, docs, "body", MATCH_QUERIES[0][1], "b_")
    return scored.where(F.col("b_matched") >= 1)


def search_page(spark: SparkSession, data_dir: str, skip: int = 10, size: int = 10) -> DataFrame:
    """Results 11 to 20 of the first match query, with each hit's title."""
    hits = _body_match_q1(spark, data_dir, extra=("title",))
    order = [F.col("b_score").desc(), F.col("post_id").asc()]
    page = hits.orderBy(*order).limit(skip + size)
    ranked = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > skip).select("rank", "post_id",
                                                     F.col("b_score").alias("score"), "title")


PHRASE_QUERIES = [("p1", "of the", 0), ("p2", "quick brown", 0), ("p3", "stream window", 2),
                  ("p4", "QUICK brown f", 0)]


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose body holds each phrase in order within the allowed total gap."""
    docs = _analyzed(spark, data_dir, "body")
    parts = []
    for qid, text, slop in PHRASE_QUERIES:
        freq = S.phrase_freq(F.col("body_tok"), _tokens(spark, text), slop)
        parts.append(docs.select(F.lit(qid).alias("query_id"), "post_id",
                                 freq.cast("int").alias("freq")).where(F.col("freq") >= 1))
    return _union(parts)


def _tokens(spark: SparkSession, text: str) -> list[str]:
    """All tokens of a text in order (repeats kept), as the documents are analysed."""
    return list(spark.range(1).select(S.analyze(F.lit(text)).alias("t")).first().t)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PREFIX_PHRASES = [("pp1", "quick brown f"), ("pp2", "the qu")]


def phrase_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent phrases whose last term only needs to be a prefix of the body term."""
    docs = _analyzed(spark, data_dir, "body")
    parts = []
    for qid, text in PREFIX_PHRASES:
        freq = S.phrase_freq(F.col("body_tok"), _tokens(spark, text), 0, last_is_prefix=True)
        parts.append(docs.where(freq >= 1).select(F.lit(qid).alias("query_id"), "post_id"))
    return _union(parts)


def bool_prefix_search(spark: SparkSession, data_dir: str, text: str = "quick brown f") -> DataFrame:
    """Any of the terms in any order, the last as a prefix (constant score 1.0)."""
    words = _tokens(spark, text)
    exact, prefix = words[:-1], words[-1]
    docs = _analyzed(spark, data_dir, "body")
    stats = S.field_stats(docs, "body_tok", exact, "b_")
    scored = S.bm25_scores(S.attach(docs, stats), "body_tok", exact, "b_")
    has_prefix = F.exists("body_tok", S.starts_with(prefix))
    return (scored.where((F.col("b_matched") > 0) | has_prefix)
            .select("post_id", (F.col("b_score") + F.when(has_prefix, 1.0).otherwise(0.0))
                    .alias("score")))


def multi_field_search(spark: SparkSession, data_dir: str, text: str = "stream cache",
                       title_weight: float = 3.0) -> DataFrame:
    """Title and body searched together (title weighted 3); the best field gives the score."""
    docs = _analyzed(spark, data_dir, "title", "body")
    terms = S.analyze_query(spark, text)
    stats_t = S.field_stats(docs, "title_tok", terms, "t_")
    stats_b = S.field_stats(docs, "body_tok", terms, "b_")
    scored = S.bm25_scores(S.attach(S.attach(docs, stats_t), stats_b), "title_tok", terms, "t_")
    scored = S.bm25_scores(scored, "body_tok", terms, "b_")
    t = F.col("t_score") * title_weight
    b = F.col("b_score")
    return (scored.where((F.col("t_matched") > 0) | (F.col("b_matched") > 0))
            .select("post_id", F.greatest(t, b).alias("score"),
                    F.when(t >= b, F.lit("title")).otherwise(F.lit("body")).alias("best_field")))


def boolean_text_search(spark: SparkSession, data_dir: str, all_of=("spark",),
                        any_of=("window", "state"), none_of=("cache",),
                        phrase: str = "of the") -> DataFrame:
    """Required, optional and excluded terms plus a required phrase; the terms score."""
    docs = _analyzed(spark, data_dir, "body")
    terms = list(all_of) + list(any_of)
    stats = S.field_stats(docs, "body_tok", terms, "b_")
    scored = S.bm25_scores(S.attach(docs, stats), "body_tok", terms, "b_")
    tok = F.col("body_tok")
    cond = F.lit(True)
    for t in all_of:
        cond = cond & F.array_contains(tok, F.lit(t))
    if any_of:
        cond = cond & F.arrays_overlap(tok, F.array(*[F.lit(t) for t in any_of]))
    for t in none_of:
        cond = cond & ~F.array_contains(tok, F.lit(t))
    cond = cond & (S.phrase_freq(tok, _tokens(spark, phrase), 0) >= 1)
    return scored.where(cond).select("post_id", F.col("b_score").alias("score"))


def intervals_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered and unordered proximity rules with gap limits on bodies."""
    docs = _analyzed(spark, data_dir, "body")
    tok = F.col("body_tok")
    # Only the tokens within the gap limit of an anchor matter, so each anchor
    # looks at a bounded slice instead of every other position.
    stream = S.positions_of(tok, "stream")
    i1 = F.exists(stream, lambda p: F.exists(F.slice(tok, p + 2, F.lit(6)),
                                             lambda x: x.isin("window", "state")))
    spark_pos = S.positions_of(tok, "spark")

    def near_cache(p):
        start = F.greatest(p - 4, F.lit(0))
        return F.exists(F.slice(tok, start + 1, p + 5 - start), lambda x: x == F.lit("cache"))
    i2 = F.exists(spark_pos, near_cache)
    return _union([docs.where(i1).select(F.lit("i1").alias("rule"), "post_id"),
                   docs.where(i2).select(F.lit("i2").alias("rule"), "post_id")])


def keyword_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscored structured filters: existence, ids, terms, prefixes, wildcards, ranges, regexps."""
    p = _posts(spark, data_dir).withColumn("title_tok", S.analyze(F.col("title")))
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    filters = [
        ("has_title", F.col("title").isNotNull()),
        ("has_tags", F.size(tags) > 0),
        ("ids", F.col("post_id").isin(1, 2, 3, 99)),
        ("lang_en", F.col("lang") == "en"),
        ("tag_java", F.array_contains(tags, F.lit("java"))),
        ("source_in", F.col("source").isin("blog", "wiki")),
        ("title_prefix", F.exists("title_tok", S.starts_with("str"))),
        ("tag_wildcard", F.exists(tags, lambda t: t.rlike(glob_to_regex("sp*k")))),
        ("views_range", (F.col("views") >= 100) & (F.col("views") < 1000)),
        ("published_2025", F.col("published").between(F.lit("2025-01-01").cast("date"),
                                                        F.lit("2025-12-31").cast("date"))),
        ("tag_regexp", F.exists(tags, lambda t: t.rlike(r"^(?:py.*|go)\z"))),
    ]
    names = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in filters]),
                     lambda x: x.isNotNull())
    return p.select(F.explode(names).alias("filter"), "post_id")


def tag_terms_set(spark: SparkSession, data_dir: str, values=("java", "php", "spark")) -> DataFrame:
    """Posts holding at least as many of the queried tags as their own ``min_tags`` demands."""
    matched = F.size(F.array_intersect(F.coalesce("tags", F.array().cast("array<string>")),
                                       F.array(*[F.lit(v) for v in values])))
    return (_posts(spark, data_dir).select("post_id", "min_tags", matched.cast("int").alias("matched"))
            .where(F.col("min_tags").isNotNull() & (F.col("matched") >= F.col("min_tags"))
                   & (F.col("matched") >= 1))
            .select("post_id", "matched"))


FUZZY_QUERIES = [("f1", "sparc", 1), ("f2", "qiuck", 2)]


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body terms within a Levenshtein distance of misspelt query terms, per post."""
    docs = _analyzed(spark, data_dir, "body")
    parts = []
    for qid, q, k in FUZZY_QUERIES:
        near = F.filter(F.array_distinct("body_tok"),
                        lambda t: F.levenshtein(t, F.lit(q), k) >= 0)
        parts.append(docs.select(F.lit(qid).alias("query_id"), "post_id",
                                 F.explode(near).alias("term"))
                     .withColumn("distance", F.levenshtein("term", F.lit(q)).cast("int")))
    return _union(parts)


def author_nested_match(spark: SparkSession, data_dir: str, first: str = "Kalo",
                        last: str = "Vesk") -> DataFrame:
    """Nested matching (one author meets both) against flattened matching (any authors)."""
    a = F.coalesce("authors", F.array())
    nested = F.exists(a, lambda x: (x["first"] == first) & (x["last"] == last))
    flat = F.exists(a, lambda x: x["first"] == first) & F.exists(a, lambda x: x["last"] == last)
    return (_posts(spark, data_dir).select("post_id", F.coalesce(nested, F.lit(False)).alias(
        "nested_match"), F.coalesce(flat, F.lit(False)).alias("flat_match"))
        .where("flat_match"))


def suggest_terms(spark: SparkSession, data_dir: str, typed: str = "stre", max_edits: int = 1,
                  n: int = 5) -> DataFrame:
    """Completions: body terms with a prefix within one edit of the typed text, by document count."""
    docs = _analyzed(spark, data_dir, "body")
    lengths = range(max(1, len(typed) - max_edits), len(typed) + max_edits + 1)

    def close(t):
        cond = F.lit(False)
        for L in lengths:
            cond = cond | ((F.length(t) >= L)
                           & (F.levenshtein(F.substring(t, 1, L), F.lit(typed), max_edits) >= 0))
        if len(typed) - max_edits <= 0:
            cond = cond | F.lit(True)
        return cond
    cands = docs.select(F.explode(F.filter(F.array_distinct("body_tok"), close)).alias("term"))
    counts = cands.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    order = [F.col("doc_freq").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "term", "doc_freq")


def bool_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound search with must, should (boosted, constant-score), filter and must_not clauses."""
    docs = _analyzed(spark, data_dir, "title", "body", extra=("source", "lang", "tags"))
    st_b = S.field_stats(docs, "body_tok", ["spark", "stream"], "b_")
    st_t = S.field_stats(docs, "title_tok", ["window"], "t_")
    d = S.attach(S.attach(docs, st_b), st_t)
    length_b, length_t = F.size("body_tok"), F.size("title_tok")

    def term_score(tok, idx, term, length, prefix):
        return S.bm25_term(S.term_freq(F.col(tok), term), F.col(f"{prefix}df_{idx}"),
                           F.col(f"{prefix}N"), length, F.col(f"{prefix}avg_len"))
    m_spark = F.array_contains("body_tok", F.lit("spark"))
    s_stream = F.array_contains("body_tok", F.lit("stream"))
    s_title = F.array_contains("title_tok", F.lit("window"))
    s_wiki = F.coalesce(F.col("source") == "wiki", F.lit(False))
    f_en = F.coalesce(F.col("lang") == "en", F.lit(False))
    n_php = F.coalesce(F.array_contains("tags", F.lit("php")), F.lit(False))
    score = (term_score("body_tok", 0, "spark", length_b, "b_")
             + term_score("body_tok", 1, "stream", length_b, "b_")
             + 2.0 * term_score("title_tok", 0, "window", length_t, "t_")
             + F.when(s_wiki, 1.5).otherwise(0.0))
    matched = F.array_sort(F.filter(F.array(
        F.when(m_spark, F.lit("m_spark")), F.when(s_stream, F.lit("s_stream")),
        F.when(s_title, F.lit("s_title")), F.when(s_wiki, F.lit("s_wiki")),
        F.when(f_en, F.lit("f_en"))), lambda x: x.isNotNull()))
    return d.where(m_spark & f_en & ~n_php).select("post_id", score.alias("score"),
                                                   matched.alias("matched"))


def demote_search(spark: SparkSession, data_dir: str, positive: str = "spark",
                  negative: str = "cache", factor: float = 0.5) -> DataFrame:
    """Hits of the positive term, scaled down when they also hold the negative term."""
    docs = _analyzed(spark, data_dir, "body")
    scored, _ = _scored(spark, docs, "body", positive, "b_")
    neg = F.array_contains("body_tok", F.lit(negative))
    return (scored.where(F.col("b_matched") > 0)
            .select("post_id", F.when(neg, F.col("b_score") * factor).otherwise(F.col("b_score"))
                    .alias("score"), neg.alias("demoted")))


def dis_max_search(spark: SparkSession, data_dir: str, text: str = "quick brown",
                   tie_breaker: float = 0.3) -> DataFrame:
    """Best clause score (title or body match) plus a tie-breaker share of the other."""
    docs = _analyzed(spark, data_dir, "title", "body")
    terms = S.analyze_query(spark, text)
    d = S.attach(S.attach(docs, S.field_stats(docs, "title_tok", terms, "t_")),
                 S.field_stats(docs, "body_tok", terms, "b_"))
    d = S.bm25_scores(S.bm25_scores(d, "title_tok", terms, "t_"), "body_tok", terms, "b_")
    c1 = F.when(F.col("t_matched") > 0, F.col("t_score")).otherwise(0.0)
    c2 = F.when(F.col("b_matched") > 0, F.col("b_score")).otherwise(0.0)
    best = F.greatest(c1, c2)
    return (d.where((F.col("t_matched") > 0) | (F.col("b_matched") > 0))
            .select("post_id", (best + tie_breaker * (c1 + c2 - best)).alias("score")))


def function_score_search(spark: SparkSession, data_dir: str, term: str = "stream") -> DataFrame:
    """BM25 re-weighted by ln(1 + 1.2 * views) and a weight of 2 for news posts."""
    docs = _analyzed(spark, data_dir, "body", extra=("views", "source"))
    scored, _ = _scored(spark, docs, "body", term, "b_")
    factor = F.log(1 + 1.2 * F.col("views"))
    weight = F.when(F.col("source") == "news", 2.0).otherwise(1.0)
    return (scored.where(F.col("b_matched") > 0)
            .select("post_id", F.col("b_score").alias("base_score"),
                    (F.col("b_score") * factor * weight).alias("score")))


def rescore_search(spark: SparkSession, data_dir: str, text: str = "spark stream",
                   window: int = 50, slop: int = 2) -> DataFrame:
    """Rescore the top 50 hits with a phrase query and add the two scores."""
    docs = _analyzed(spark, data_dir, "body")
    scored, _ = _scored(spark, docs, "body", text, "b_")
    order = [F.col("b_score").desc(), F.col("post_id").asc()]
    top = scored.where(F.col("b_matched") > 0).orderBy(*order).limit(window)
    freq = S.phrase_freq(F.col("body_tok"), _tokens(spark, text), slop)
    rescored = top.select("post_id", "b_score", freq.alias("_r")).withColumn(
        "final_score", F.col("b_score") + F.col("_r"))
    final_order = [F.col("final_score").desc(), F.col("post_id").asc()]
    return rescored.select(F.row_number().over(Window.orderBy(*final_order)).cast("int")
                           .alias("rank"), "post_id", "final_score",
                           (F.col("_r") > 0).alias("rescored"))


# --- tags, titles, ratings --------------------------------------------------------------

def tag_top_hits(spark: SparkSession, data_dir: str, tags_n: int = 5, hits_n: int = 3) -> DataFrame:
    """For the five most used tags, the three most viewed posts of each."""
    posts = _posts(spark, data_dir)
    tagged = posts.select("post_id", "title", "views",
                          F.explode(F.array_distinct("tags")).alias("tag"))
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_docs"))
    top_tags = counts.orderBy(F.col("tag_docs").desc(), F.col("tag").asc()).limit(tags_n)
    hits = tagged.join(F.broadcast(top_tags), "tag")
    w = Window.partitionBy("tag").orderBy(F.col("views").desc(), F.col("post_id").asc())
    return (hits.withColumn("hit_rank", F.row_number().over(w).cast("int"))
            .where(F.col("hit_rank") <= hits_n)
            .select("tag", "tag_docs", "hit_rank", "post_id", "title", "views"))


def tag_lookup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts sharing a tag with the most viewed post, whose tags are looked up in the table."""
    posts = _posts(spark, data_dir)
    lookup = (posts.orderBy(F.col("views").desc(), F.col("post_id").asc()).limit(1)
              .select(F.col("tags").alias("_lookup")))
    return (posts.join(F.broadcast(lookup), how="inner")
            .where(F.coalesce(F.arrays_overlap("tags", "_lookup"), F.lit(False)))
            .select("post_id"))


def title_string_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and character-entropy statistics of post titles."""
    titles = _posts(spark, data_dir).where(F.col("title").isNotNull()).select("title")
    lengths = titles.agg(F.count(F.lit(1)).alias("count"),
                         F.min(F.length("title")).alias("min_length"),
                         F.max(F.length("title")).alias("max_length"),
                         F.avg(F.length("title")).alias("avg_length"))
    chars = titles.select(F.explode(F.regexp_extract_all("title", F.lit("(?s)."), 0)).alias("c"))
    freq = chars.groupBy("c").agg(F.count(F.lit(1)).alias("k"))
    total = F.sum("k").over(Window.partitionBy())
    entropy = (freq.withColumn("p", F.col("k") / total)
               .agg((-F.sum(F.col("p") * F.log2("p"))).alias("entropy")))
    return S.attach(lengths, entropy)


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per source weighted by views."""
    p = _posts(spark, data_dir).where(F.col("rating").isNotNull() & F.col("views").isNotNull())
    return p.groupBy("source").agg(
        F.try_divide(F.sum(F.col("rating") * F.col("views")), F.sum("views")).alias(
            "weighted_rating"),
        F.count(F.lit(1)).alias("posts"))


WEIGHTED_RATING_DUCKDB = """
SELECT source, CASE WHEN sum(views) = 0 THEN NULL ELSE sum(rating * views) / sum(views) END,
       count(*) FROM posts WHERE rating IS NOT NULL AND views IS NOT NULL GROUP BY 1
"""
