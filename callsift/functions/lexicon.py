"""Cue-phrase lexicon: whole-word phrase counting and first-match lookup.

The lexicon is fixed configuration, a phrase per row, that does not grow with the
calls; that is why it may be collected. It is read once and compiled into literal regular expressions
so that every scan of transcript text stays inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from .text import bounded, regex_literal

KINDS = ("positive", "negative", "resolved", "followup", "intent", "channel")


@dataclass
class Lexicon:
    """Phrases by kind (trimmed, lower-cased, distinct) and labels by phrase."""

    phrases: dict[str, list[str]] = field(default_factory=dict)
    labels: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, cue_phrases: DataFrame) -> "Lexicon":
        norm = F.lower(F.trim(F.col("phrase")))
        rows = (
            cue_phrases.select("kind", norm.alias("phrase"), "label", "phrase_id")
            .where(F.col("phrase") != "")
            .groupBy("kind", "phrase")
            .agg(F.min_by("label", "phrase_id").alias("label"))
            .collect()
        )
        lex = cls()
        for r in sorted(rows, key=lambda r: (r["kind"], r["phrase"])):
            lex.phrases.setdefault(r["kind"], []).append(r["phrase"])
            if r["label"] is not None:
                lex.labels.setdefault(r["kind"], {})[r["phrase"]] = r["label"]
        return lex

    @classmethod
    def from_entries(cls, entries: list[tuple[str, str, str | None]]) -> "Lexicon":
        lex = cls()
        seen = set()
        for kind, phrase, label in entries:
            p = phrase.strip().lower()
            if not p or (kind, p) in seen:
                continue
            seen.add((kind, p))
            lex.phrases.setdefault(kind, []).append(p)
            if label is not None:
                lex.labels.setdefault(kind, {})[p] = label
        for kind in lex.phrases:
            lex.phrases[kind].sort()
        return lex

    def kind(self, kind: str) -> list[str]:
        return list(self.phrases.get(kind, []))

    def all_phrases(self) -> list[str]:
        return sorted({p for ps in self.phrases.values() for p in ps})

    # -- counting -----------------------------------------------------------

    def count(self, lowered: Column, kinds: str | tuple[str, ...]) -> Column:
        """Total whole-word occurrences of the phrases of ``kinds`` in lower-cased text.

        Each phrase is counted left to right without overlap; counts of
        different phrases are added. When no two phrases of the set can
        overlap one another, one alternation scan gives the same total as
        one scan per phrase, so that cheaper form is used.
        """
        if isinstance(kinds, str):
            kinds = (kinds,)
        phrases = sorted({p for k in kinds for p in self.phrases.get(k, [])}, key=lambda p: (-len(p), p))
        return count_phrases(lowered, phrases)

    def first_label(self, lowered: Column, kind: str) -> tuple[Column, Column]:
        """(label, phrase) of the phrase whose first occurrence starts leftmost.

        At one start position the longer phrase wins: the alternation lists
        phrases longest first, and Java tries alternatives in order.
        """
        phrases = sorted(self.phrases.get(kind, []), key=lambda p: (-len(p), p))
        if not phrases:
            return F.lit(None).cast("string"), F.lit(None).cast("string")
        pattern = bounded("|".join(regex_literal(p) for p in phrases))
        hit = F.regexp_extract(lowered, f"({pattern})", 1)
        phrase = F.when(hit != "", hit)
        labels = self.labels.get(kind, {})
        mapping = F.create_map(*[x for p in phrases for x in (F.lit(p), F.lit(labels.get(p)))])
        return F.element_at(mapping, phrase), phrase


def _can_overlap(a: str, b: str) -> bool:
    """Whether whole-word matches of ``a`` and ``b`` could share characters."""
    if a == b:
        return False
    def edge(s: str, i: int) -> bool:
        return i <= 0 or i >= len(s) or not (s[i - 1].isalnum() and s[i].isalnum())
    for x, y in ((a, b), (b, a)):
        # y inside x at word edges
        start = x.find(y)
        while start != -1:
            if edge(x, start) and edge(x, start + len(y)):
                return True
            start = x.find(y, start + 1)
        # a suffix of x is a prefix of y
        for k in range(1, min(len(x), len(y))):
            if x[-k:] == y[:k] and edge(x, len(x) - k) and edge(y, k):
                return True
    return False


def count_phrases(lowered: Column, phrases: list[str]) -> Column:
    """Sum of non-overlapping whole-word counts of each phrase in ``lowered``."""
    if not phrases:
        return F.when(lowered.isNotNull(), F.lit(0))
    overlap = any(_can_overlap(a, b) for i, a in enumerate(phrases) for b in phrases[i + 1:])
    if not overlap:
        pattern = bounded("|".join(regex_literal(p) for p in phrases))
        return F.regexp_count(lowered, F.lit(pattern))
    parts = [F.regexp_count(lowered, F.lit(bounded(regex_literal(p)))) for p in phrases]
    return reduce(lambda x, y: x + y, parts)
