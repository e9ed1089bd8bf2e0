"""Quality rules: measure every document once, judge it by any policy afterwards.

The ledger keeps each document's measurements and one failure bit per rule.
Policies are sets of rules, so changing one, or asking what a rule alone costs,
reads the narrow ledger and never the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import compress, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

# A rule's position is its bit in the ledger: append new rules, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 20 * n_words or 2 * word_chars < 3 * n_words",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2026-01": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}
CURRENT_POLICY = "2026-01"

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_SYMBOLS = re.compile(r"[#*$%&|<>]")


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text; NULL counts as empty.

    Words are runs of anything but ASCII white space. Lines count when they hold
    a word; ``n_dup_lines`` are those equal to an earlier line. ``n_repeat_words``
    are the words inside any three-word window that occurs at least twice.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if _SPACE.sub("", line)]
    return (len(words), len(text) - sum(map(len, _SPACE.findall(text))), len(_SYMBOLS.findall(text)),
            len(lines), len(lines) - len(set(lines)), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total = covered_to = 0
    for start in compress(range(len(windows)), (seen[w] > 1 for w in windows)):
        total += start + 3 - max(start, covered_to)
        covered_to = start + 3
    return total


@pandas_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=_MEASURES)


def rule_ledger(docs: DataFrame, text: str = "text", into: str = "rule_ledger") -> DataFrame:
    """Add a struct column: every measurement, and ``failed`` with one bit per failed rule.

    All rows and columns stay (a column already called ``into`` is replaced), so
    repeated rows and NULL ids each keep their own entry.
    """
    bits = [f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(RULES.values())]
    measured = docs.withColumn(into, _measured(F.col(text)))
    names = [F.col(into)[name].alias(name) for name in _MEASURES]
    failed = " | ".join(re.sub(r"\b(n_\w+|word_chars)\b", rf"`{into}`.\1", bit) for bit in bits)
    return measured.withColumn(into, F.struct(*names, F.expr(failed).alias("failed")))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(failed: Column, policy: str = CURRENT_POLICY) -> Column:
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(failures: DataFrame, failed: str = "failed", policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it rejects.

    ``rejected_alone`` is what dropping the rule would let back in. Documents are
    first counted per bitmask, so only a few rows reach the second step.
    """
    masks = failures.groupBy(F.col(failed).bitwiseAND(F.lit(policy_mask(policy))).alias("mask")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(policy_mask(policy) & 1 << bit).alias("bit"))
                                for bit, rule in enumerate(RULES) if rule in POLICIES[policy]]))
    return (masks.select("mask", "count", rules.alias("r"))
            .groupBy("r.rule").agg(
                F.coalesce(F.sum(F.expr("if(mask & r.bit != 0, count, 0L)")), F.lit(0)).alias("failed"),
                F.coalesce(F.sum(F.expr("if(mask = r.bit, count, 0L)")), F.lit(0)).alias("rejected_alone")))
