"""Quality rules for documents as a short-circuit cascade of column expressions.

Each rule says when it rejects a document. Their conjunction does not depend on
the order, but the cost does: a cheap rule that rejects much should run first,
so that the dear ones see fewer documents. :func:`order_rules` times every rule
on a bounded sample and sorts them by rejected documents per second;
:func:`passes` chains them in a ``CASE WHEN``, which stops at the first hit.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import SPACE, let, words_of
from eventide.sources.tables import read_table

#: (counts by name) -> true where the document is rejected.
Rule = Callable[[Mapping[str, Column]], Column]

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def counts_of(text: Column, words: Column) -> dict[str, Column]:
    """What the rules count, each as an expression of its own, so that unused ones cost nothing."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def repeated_words(words: Column) -> Column:
    """Words lying in a five-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hash. Only texts that repeat a window pay
    for sorting them; then equal hashes are neighbours, and the windows found
    that way cover up to five words each, less what the next one covers.
    """
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))

    def starts(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, j: (
            (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])))
        return F.sort_array(F.transform(let(ordered, twice), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return F.coalesce(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), let(starts(h), covered))), F.lit(0)).cast("long")


def too_short(n: Mapping[str, Column]) -> Column:
    return n["n_words"] < MIN_WORDS


def repetitive(n: Mapping[str, Column]) -> Column:
    return 100 * n["n_repeat_words"] > MAX_REPEAT_PERCENT * n["n_words"]


def symbol_heavy(n: Mapping[str, Column]) -> Column:
    """More than one symbol for every ten words."""
    return 10 * n["n_symbols"] > n["n_words"]


def odd_word_length(n: Mapping[str, Column]) -> Column:
    """Words shorter than 2 or longer than 15 characters on average."""
    return (n["word_chars"] < 2 * n["n_words"]) | (n["word_chars"] > 15 * n["n_words"])


def repeated_lines(n: Mapping[str, Column]) -> Column:
    """More than one repeated line for every twenty words."""
    return 20 * n["n_dup_lines"] > n["n_words"]


#: The rules that every kept document has to pass.
BASE_RULES: dict[str, Rule] = {"too_short": too_short, "repetitive": repetitive}
#: Further rules, judged only where the base ones let a document pass.
MORE_RULES: dict[str, Rule] = {
    "symbol_heavy": symbol_heavy, "odd_word_length": odd_word_length, "repeated_lines": repeated_lines}


def order_rules(docs: DataFrame, rules: Mapping[str, Rule], text: str = "text",
                sample_rows: int = 500) -> list[Rule]:
    """The rules by rejected documents per second on a sample of at most ``sample_rows``, best first.

    The sample decides only the order of evaluation, never a verdict.
    """
    sample = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).limit(sample_rows)
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        count = sample.filter(~_passes_all(F.col("text"), [rule])).count()
        gain[name] = (count + 0.5) / (time.perf_counter() - began)
    return [rules[name] for name in sorted(rules, key=gain.get, reverse=True)]


def passes(counts: Mapping[str, Column], rules: Sequence[Rule]) -> Column:
    """True where no rule rejects; rules after the first that does are not evaluated."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule(counts), False)
    return verdict.otherwise(True)


def _passes_all(text: Column, rules: Sequence[Rule]) -> Column:
    return let(words_of(text), lambda words: passes(counts_of(text, words), rules))


def keep_good(docs: DataFrame, rules: Mapping[str, Rule] | None = None, text: str = "text") -> DataFrame:
    """The documents that pass all rules, with all their columns.

    A null text counts as empty and is rejected as too short. Repeated rows are
    judged alike; an empty table stays empty.
    """
    order = order_rules(docs, rules or {**BASE_RULES, **MORE_RULES}, text)
    return docs.filter(_passes_all(F.coalesce(F.col(text), F.lit("")), order))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict for every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 10 words, or over 20 percent of them in
    repeated five-word windows) and kept. A null text has no words and fails.
    """
    order = order_rules(docs, MORE_RULES, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    counts = let(words_of(whole), lambda words: F.struct(
        *[count.alias(name) for name, count in counts_of(whole, words).items()]))
    judged = docs.select(F.col(doc_id).alias("doc_id"), counts.alias("counts")).select("doc_id", "counts.*")
    names = {name: F.col(name) for name in judged.columns[1:]}
    failed = too_short(names) | repetitive(names)
    return judged.withColumns({"base_failed": failed, "kept": ~failed & passes(names, order)})


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict for every document of the ``documents`` table."""
    return judge(read_table(spark, sf_dir, "documents"))


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Corpus stage: the documents that pass every quality rule."""
    return keep_good(docs)
