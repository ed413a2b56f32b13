"""Full-text search as DataFrame jobs: analysis, inverted index, BM25, phrases.

Documents are analysed into an array of tokens per field (lower-cased runs of
letters and digits, one token per Han character). Query-time matching works
on those arrays with higher-order functions — term frequencies and positions
are computed inside each task, with no shuffle of tokens — and the corpus
statistics that scoring needs (document count, mean length, document
frequencies of the query terms) come from one small aggregation. The full
inverted index is built by exploding tokens and grouping by (field, term,
document).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import top_n_per_group

# Runs of Unicode letters and digits other than Han characters, or a single Han character.
TOKEN_PATTERN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+|\p{IsHan}"
K1 = 1.2
B = 0.75


def analyze(text: Column) -> Column:
    """Tokens of a text: lower-cased, letters and digits, each Han character alone; null gives [].

    Every character is lower-cased by itself; ``lower`` would split a dotted
    capital I in two and choose a sigma by its place in the word.
    """
    return F.coalesce(F.regexp_extract_all(F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3")), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def analyze_query(spark: SparkSession, text: str) -> list[str]:
    """Analyse query text with the same analyzer as the documents (distinct terms, in order)."""
    tokens = spark.range(1).select(analyze(F.lit(text)).alias("t")).first().t
    seen: list[str] = []
    for t in tokens:
        if t not in seen:
            seen.append(t)
    return seen


def analyze_queries(spark: SparkSession, texts: Sequence[str]) -> list[list[str]]:
    """Distinct terms of several query texts, analysed together in one small job."""
    row = spark.range(1).select(*[analyze(F.lit(t)).alias(f"q{i}")
                                  for i, t in enumerate(texts)]).first()
    return [list(dict.fromkeys(row[f"q{i}"])) for i in range(len(texts))]


def positions_of(tokens: Column, term: str) -> Column:
    """0-based positions at which ``term`` occurs."""
    return F.filter(F.transform(tokens, lambda x, i: F.when(x == F.lit(term), i)),
                    lambda p: p.isNotNull())


def positions_where(tokens: Column, pred) -> Column:
    """0-based positions whose token satisfies ``pred``."""
    return F.filter(F.transform(tokens, lambda x, i: F.when(pred(x), i)),
                    lambda p: p.isNotNull())


def starts_with(prefix: str):
    """A token predicate: the token begins with ``prefix``."""
    return lambda x: x.startswith(F.lit(prefix))


def term_freq(tokens: Column, term: str) -> Column:
    return F.size(F.filter(tokens, lambda x: x == F.lit(term)))


def field_stats(docs: DataFrame, tokens_col: str, terms: Sequence[str], prefix: str) -> DataFrame:
    """One row of corpus statistics for a field: N, mean length and df of each term.

    N and the mean length count documents with at least one token.
    """
    size = F.size(tokens_col)
    aggs = [F.count_if(size > 0).alias(f"{prefix}N"),
            F.avg(F.when(size > 0, size)).alias(f"{prefix}avg_len")]
    aggs += [F.count_if(F.array_contains(tokens_col, F.lit(t))).alias(f"{prefix}df_{i}")
             for i, t in enumerate(terms)]
    return docs.agg(*aggs)


def attach(docs: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every document (a broadcast join on a constant)."""
    return docs.withColumn("_one", F.lit(1)).join(
        F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")


def bm25_term(tf: Column, df: Column, n: Column, length: Column, avg_len: Column) -> Column:
    """BM25 weight of one term: idf(df) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg))."""
    idf = F.log(1 + (n - df + 0.5) / (df + 0.5))
    norm = tf + K1 * (1 - B + B * length / avg_len)
    return F.when(tf > 0, idf * tf * (K1 + 1) / norm).otherwise(F.lit(0.0))


def bm25_scores(docs: DataFrame, tokens_col: str, terms: Sequence[str], prefix: str) -> DataFrame:
    """Add ``{prefix}score`` (sum of BM25 over matched terms) and ``{prefix}matched``.

    ``docs`` must already carry the statistics of :func:`field_stats` with the same prefix.
    """
    length = F.size(tokens_col)
    score = F.lit(0.0)
    matched = F.lit(0)
    for i, t in enumerate(terms):
        tf = term_freq(F.col(tokens_col), t)
        score = score + bm25_term(tf, F.col(f"{prefix}df_{i}"), F.col(f"{prefix}N"), length,
                                  F.col(f"{prefix}avg_len"))
        matched = matched + F.when(tf > 0, 1).otherwise(0)
    return docs.withColumn(f"{prefix}score", score).withColumn(f"{prefix}matched", matched)


def phrase_freq(tokens: Column, terms: Sequence[str], slop: int,
                last_is_prefix: bool = False) -> Column:
    """Number of start positions where the terms occur in order with total gap <= ``slop``.

    For a start p1 the tightest chain takes, for each next term, its first
    position after the previous one; the phrase matches there when that
    chain ends within ``p1 + slop + k - 1``. So only the ``slop + k - 1``
    tokens after p1 matter: the chain is followed greedily through that
    slice, which keeps the work per start bounded by the slop, not by the
    document length.
    """
    k = len(terms)
    first = (positions_where(tokens, starts_with(terms[0])) if last_is_prefix and k == 1
             else positions_of(tokens, terms[0]))
    if k == 1:
        return F.size(first)
    wanted = F.array(*[F.lit(t) for t in terms])

    def step(acc: Column, x: Column) -> Column:
        nxt = F.element_at(wanted, acc + 1)
        hit = x.startswith(nxt) if last_is_prefix else x == nxt
        if last_is_prefix:
            hit = F.when(acc == k - 1, x.startswith(nxt)).otherwise(x == nxt)
        return F.when((acc < k) & hit, acc + 1).otherwise(acc)

    def count(toks: Column) -> Column:
        def matches(s: Column) -> Column:
            window = F.slice(toks, s + 2, F.lit(slop + k - 1))
            return F.aggregate(window, F.lit(1), step) == k
        firsts = (positions_where(toks, starts_with(terms[0])) if last_is_prefix and k == 1
                  else positions_of(toks, terms[0]))
        return F.size(F.filter(firsts, matches))

    return bind(tokens, count)


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn`` as a lambda variable.

    Expressions referenced inside higher-order-function lambdas can be
    re-evaluated for every element; binding the token array to a variable
    first keeps per-element work independent of the document length.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def postings(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Inverted index rows ``(field, term, id, tf, positions)`` for the given text fields.

    The documents are dealt out by id before they are analysed, so that the terms
    of a document are grouped where it lies and no token is shuffled.
    """
    docs, exploded = docs.select(id_col, *fields).repartition(id_col), None
    for f in fields:
        part = docs.select(F.lit(f).alias("field"), F.col(id_col),
                           F.posexplode(analyze(F.col(f))).alias("pos", "term"))
        exploded = part if exploded is None else exploded.unionByName(part)
    return (exploded.groupBy("field", "term", id_col)
            .agg(F.count(F.lit(1)).cast("int").alias("tf"),
                 F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions")))


def field_lengths(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Token count per (document, field)."""
    parts = [docs.select(F.col(id_col), F.lit(f).alias("field"),
                         F.size(analyze(F.col(f))).alias("len")) for f in fields]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def term_stats(index: DataFrame, id_col: str) -> DataFrame:
    """Document frequency per (field, term) from postings."""
    return index.groupBy("field", "term").agg(F.count(id_col).alias("df"))


def best_matches(index: DataFrame, lengths: DataFrame, stats: DataFrame, queries: DataFrame, id_col: str,
                 field: str, n: int) -> DataFrame:
    """The ``n`` best documents for each of many searches, from a stored index alone.

    ``queries`` has one column of query texts; ``index``, ``lengths`` and ``stats``
    are postings, field lengths and term statistics. A document matches with at
    least one term. Returns ``(query, rank, id, score)`` with the BM25 score rounded
    to six decimals, ties by id. Query texts with the same terms are searched
    once. A text without terms finds nothing.
    """
    wanted = queries.toDF("query").where("query IS NOT NULL").distinct().select(
        "query", F.array_sort(F.array_distinct(analyze(F.col("query")))).alias("terms")).where(F.size("terms") > 0)
    searches = wanted.select("terms").distinct().select("terms", F.explode("terms").alias("term"))
    corpus = lengths.where((F.col("field") == field) & (F.col("len") > 0))
    totals = corpus.agg(F.count("*").alias("n"), F.avg("len").alias("avg_len"))
    # A posting has one weight, whichever searches use it.
    terms = stats.where(F.col("field") == field).select("term", "df").join(searches.select("term").distinct(), "term")
    hits = (index.where(F.col("field") == field).select("term", id_col, "tf").join(terms, "term")
            .join(corpus.select(id_col, "len"), id_col))
    weight = bm25_term(F.col("tf"), F.col("df"), F.col("n"), F.col("len"), F.col("avg_len"))
    weights = attach(hits, totals).select("term", id_col, weight.alias("weight"))
    scores = (weights.join(searches, "term").groupBy("terms", id_col)
              .agg(F.round(F.sum("weight"), 6).alias("score")))
    best = top_n_per_group(scores, ["terms"], [F.col("score").desc(), F.col(id_col).asc()], n)
    return wanted.join(best, "terms").select("query", F.col("rank").cast("int").alias("rank"), id_col, "score")


def min_should_match(n_terms: int, percent: float) -> int:
    """Minimum number of terms for a percentage, rounded down, at least 1."""
    return max(1, math.floor(n_terms * percent / 100.0))
