"""Column expressions for string handling that must match Java programs exactly."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_split(col: Column | str, sep: str) -> Column:
    """Split like Java's ``String.split(sep)`` for a literal one-character separator.

    Leading and inner empty pieces stay; trailing empty pieces are dropped, so a
    string made only of separators gives an empty array and ``""`` gives
    ``[""]``. Spark's own ``split`` keeps trailing pieces, hence the strip.
    """
    c = F.col(col) if isinstance(col, str) else col
    quoted = _regex_quote(sep)
    stripped = F.regexp_replace(c, f"(?:{quoted})+$", "")
    return (F.when(c.isNull(), F.lit(None))
            .when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def split_words(col: Column | str, seps: str = " \n") -> Column:
    """Pieces between any of the single-character separators, empty pieces removed."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, "[" + "".join(_regex_quote(ch) for ch in seps) + "]", -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def plain_long(col: Column | str) -> Column:
    """A string of ASCII digits only that fits in a signed 64-bit integer, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def decimal_long(col: Column | str) -> Column:
    """An optionally signed decimal integer, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long"))


def decimal_double(col: Column | str) -> Column:
    """A decimal number such as ``-3``, ``2.5`` or ``1e3``; NaN, infinity and hex are refused."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                  c.try_cast("double"))


@F.pandas_udf(T.IntegerType())
def java_string_hash_udf(names: pd.Series) -> pd.Series:
    def one(s):
        if s is None:
            return None
        h = 0
        data = s.encode("utf-16-le", "surrogatepass")
        for i in range(0, len(data), 2):
            h = (31 * h + (data[i] | (data[i + 1] << 8))) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h
    return names.map(one).astype("Int32")


def java_string_hash(col: Column | str) -> Column:
    """Java's ``String.hashCode``: 31 * h + code unit over UTF-16, wrapping at 32 bits.

    Spark's ``hash`` is Murmur3 and gives different numbers, so this runs as a
    vectorised pandas function.
    """
    c = F.col(col) if isinstance(col, str) else col
    return java_string_hash_udf(c)


def shortest_double_text(col: Column | str) -> Column:
    """The shortest decimal text that reads back to the same double, with at least one decimal.

    Spark's cast of a double to string already gives the shortest round-trip
    digits; whole numbers get a ``.0`` and exponent forms are left as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(c.isNull(), F.lit(None)).when(
        text.rlike("^-?[0-9]+$"), F.concat(text, F.lit(".0"))).otherwise(text)


def glob_to_regex(pattern: str) -> str:
    """Translate a key-store glob (``*``, ``?``, ``[..]``, backslash escape) to an anchored regex."""
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(_regex_quote(pattern[i + 1]))
            i += 2
            continue
        if ch == "*":
            out.append("(?s:.*)")
        elif ch == "?":
            out.append("(?s:.)")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1:j]
                if body.startswith("^"):
                    body = "^" + body[1:].replace("\\", "\\\\")
                else:
                    body = body.replace("\\", "\\\\")
                out.append("[" + body + "]")
                i = j
        else:
            out.append(_regex_quote(ch))
        i += 1
    out.append(r"\z")
    return "".join(out)
