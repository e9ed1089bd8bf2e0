"""Search: the best documents equal those of scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, words

from callsift.llm import lexical_search
from callsift.llm.lexical_search import build_index, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def _scores(texts: list[str | None], query: str) -> list[tuple[int, int]]:
    """``(-score, document)`` of all documents with a score, best first, the plain way."""
    counts = [Counter(_terms(text)) for text in texts]
    filled = [sum(c.values()) for c in counts if c]
    holders = Counter(term for c in counts for term in c)
    found = []
    for doc, count in enumerate(counts):
        score = 0
        for term in _terms(query):
            if tf := count[term]:
                w = math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holders[term] + 1)))
                m = 100 - 75 + 75 * sum(count.values()) * len(filled) // sum(filled)
                score += w * (1000000000 * tf // (1000 * tf + 8 * m))
        if score > 0:
            found.append((-score, doc))
    return sorted(found)


def _texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    vocabulary = words(9, 300)
    # Frequent and rare words, short and long texts, and copies, which tie.
    texts = [" ".join(vocabulary[i] for i in np.minimum(rng.geometric(0.02, rng.integers(1, 300)), 299)) for _ in range(700)]
    return odd_texts() + texts + texts[:40]


@pytest.mark.parametrize("cut", [True, False])
def test_results_equal_scoring_everything(spark, tmp_path, cut):
    texts = _texts()
    queries = [" ".join(words(9, 300)[i:i + 12]) for i in range(0, 300, 25)]
    queries += [None, "", "?!", "unknownword", texts[30], f"{texts[40]} {texts[40]}", "é ÜNÏCODE Ünïcode spaces", queries[0]]
    docs = documents(spark, texts).repartition(3 if cut else 1)
    build_index(docs).write.parquet(str(tmp_path / "index"))
    items = spark.createDataFrame(list(enumerate(queries)) + [(0, queries[0])], "item_id int, text string")
    got: dict = {}
    for row in search(spark.read.parquet(str(tmp_path / "index")), items, k=10).collect():
        got.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    for item, query in enumerate(queries):
        wanted = [(rank, doc, -score) for rank, (score, doc) in enumerate(_scores(texts, query)[:10], 1)]
        assert sorted(got.get(item, [])) == wanted, query


def test_blocks_are_rejected_before_they_are_decompressed():
    lengths = np.arange(1, 60_001)
    penalty = lexical_search.length_penalty(lengths, len(lengths), int(lengths.sum()))

    def term(docs: np.ndarray, weight: int) -> lexical_search._Term:
        packed, widths = lexical_search._packed(np.concatenate([np.stack([np.diff(b, prepend=0), np.ones(len(b), int)], 1).ravel()
                                                                for b in np.split(docs, range(128, len(docs), 128))]))
        last = np.append(docs[127:-1:128], docs[-1])
        ends = np.cumsum(widths)[np.minimum(np.arange(1, len(last) + 1) * 256, 2 * len(docs)) - 1]
        return lexical_search._Term(last, weight * lexical_search.impact(np.ones(len(last), int), penalty[docs[::128]]), ends, packed, weight, penalty)

    frequent, rare = term(np.arange(60_000), 10), term(np.arange(0, 60_000, 97), 5000)
    best, _ = lexical_search.best_documents([(frequent, 1), (rare, 1)], 60_000, np.arange(60_000), 10)
    assert best.tolist() == list(range(0, 970, 97))
    assert len(frequent.read) < len(frequent.last) / 10


def test_no_documents_and_no_queries(spark, tmp_path):
    docs = documents(spark, [None, "", "?"])
    build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(index, items).collect() == []
    assert search(index, items.limit(0)).collect() == []
