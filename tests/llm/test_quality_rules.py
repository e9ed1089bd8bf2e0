"""Quality measurements against their plain definitions, and policies against the ledger."""

from __future__ import annotations

import re
from collections import Counter

from corpus_rows import documents, odd_texts
from pyspark.sql import functions as F

from callsift.llm.quality_rules import POLICIES, RULES, ablations, measure, passes, policy_mask, rule_ledger


def _brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_measurements():
    for text in [*odd_texts(), "a b c a b c a b c d", "x x x x # | <b>"]:
        assert measure(text) == _brute(text)


def test_policies_read_the_ledger(spark):
    docs = documents(spark, odd_texts())
    ledger = rule_ledger(docs, into="secrets").select("doc_id", "secrets.*")
    rows = ledger.withColumn("kept", passes(F.col("failed"))).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        failed = {rule for bit, rule in enumerate(RULES) if r["failed"] >> bit & 1}
        assert ("few_words" in failed) == (r["n_words"] < 50)
        assert ("repeated_words" in failed) == (r["n_repeat_words"] * 2 > r["n_words"])
        assert r["kept"] == (not failed & set(POLICIES["2026-01"]))
    mask = policy_mask("2026-01")
    for r in ablations(ledger).collect():
        bit = 1 << list(RULES).index(r["rule"])
        assert r["failed"] == sum(bool(x["failed"] & bit) for x in rows)
        assert r["rejected_alone"] == sum(x["failed"] & mask == bit for x in rows)
    assert rule_ledger(docs.limit(0)).count() == 0
