"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

#: ASCII white space: a word is a run of anything else.
SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """All columns of a row as the struct ``row``, beside new columns.

    Whatever the caller's table calls its columns, none can clash with those an operator adds.
    """
    return docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in columns.items()])


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder.

    Later steps read the copy instead of repeating the work, also when
    executors are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def beside(small: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """``small`` marked for broadcast if a count shows at most ``most_rows`` rows; else Spark shuffles the join."""
    return F.broadcast(small) if small.count() <= most_rows else small
