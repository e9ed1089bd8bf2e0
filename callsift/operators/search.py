"""Phrase search over transcripts, tolerant of case, Unicode form and spacing."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, functions as F

from ..functions.text import collapse_ws, nfc, regex_literal


def normalize_query(q: str) -> str:
    """NFC, lower-case, white-space runs collapsed, trimmed."""
    return " ".join(unicodedata.normalize("NFC", q).lower().split())


def transcript_search(calls: DataFrame, q: str = "windscreen crack") -> DataFrame:
    """Calls whose normalised transcript contains the normalised phrase, with hit counts."""
    needle = normalize_query(q)
    if not needle:
        raise ValueError("search phrase is empty")
    hay = collapse_ws(F.lower(nfc(F.col("conversation"))))
    hits = F.regexp_count(hay, F.lit(regex_literal(needle)))
    return (calls.select("audiofile", "datetime", hits.cast("int").alias("hits"))
            .where(F.col("hits") > 0))
