"""Text helpers built from native Spark expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# A character that is neither a Unicode letter nor a digit; phrases must be
# bounded by one of these (or the text's ends) on both sides.
WORD_CHAR = r"[\p{L}\p{N}]"
LEFT_EDGE = r"(?<![\p{L}\p{N}])"
RIGHT_EDGE = r"(?![\p{L}\p{N}])"

# Sentence boundaries: a line break, or white space after '.', '?' or '!'.
SENTENCE_SPLIT = r"(?<=[.?!])\s+|[\r\n]+"


def regex_literal(text: str) -> str:
    """Escape ``text`` for a Java regular expression, matching it literally.

    Backslash before a character that is not a letter or digit is always a
    literal in Java patterns, so only those characters are escaped.
    """
    out = []
    for ch in text:
        if ch.isalnum() or ch == " ":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "".join(out)


def bounded(pattern: str) -> str:
    """Wrap a pattern so it matches only with no letter or digit on either side."""
    return f"{LEFT_EDGE}(?:{pattern}){RIGHT_EDGE}"


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing white space (Spark's trim removes spaces only)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_ws(col: Column) -> Column:
    """Turn every run of white space, line breaks included, into one space."""
    return F.regexp_replace(col, r"(?U)\s+", " ")


def utc_date(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))


def sentences(col: Column) -> Column:
    """Split text into trimmed, non-empty sentences (array<string>)."""
    pieces = F.split(col, SENTENCE_SPLIT)
    return F.filter(F.transform(pieces, strip_ws), lambda s: s != F.lit(""))


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form; ASCII text is passed through untouched."""
    def one(s):
        if s is None or s.isascii():
            return s
        return unicodedata.normalize("NFC", s)
    return texts.map(one, na_action="ignore")


# Otherwise the pass is repeated wherever its result is read.
nfc = nfc.asNondeterministic()
