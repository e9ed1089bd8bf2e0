"""Repeated passages against a count of every 200-byte string."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, words

from callsift.llm.repeated_text import cut_repeats, find_repeats, repeated_columns, without


def _brute(texts, span):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + span] for d in data for i in range(len(d) - span + 1))
    out = []
    for d in data:
        covered = np.zeros(len(d) + span, bool)
        for i in range(len(d) - span + 1):
            if seen[d[i:i + span]] > 1:
                covered[i:i + span] = True
        out.append(bytes(b for b, c in zip(d, covered) if not c))
    return out


def _mixed_texts():
    """Made-up documents that share passages of 190 to 320 bytes in changing surroundings."""
    shared = [" ".join(words(100 + i, 60)) for i in range(3)]
    out = []
    for i in range(60):
        part = shared[i % 3].encode()[i % 7:190 + i % 7 + 13 * (i % 11)].decode()
        out.append(" ".join(words(i, 40)) + part + " ".join(words(i // 2, 70)))
    return out


@pytest.mark.parametrize("per_task", [20_000, 5])
def test_only_passages_that_occur_elsewhere_go(spark, per_task):
    texts = odd_texts() + _mixed_texts()
    got = find_repeats(documents(spark, texts), per_task=per_task)
    kept = {r["doc_id"]: without(r["text"], r["repeats"]) for r in got.collect()}
    assert [kept[i] for i in range(len(texts))] == _brute(texts, 200)


def test_columns_of_segments_match_direct_comparison():
    rng = np.random.default_rng(3)
    segments = rng.integers(0, 3, (300, 14)).astype(np.uint16)
    first, last = repeated_columns(segments, 5)
    for i, row in enumerate(segments):
        hits = [c for c in range(10) if row[c:c + 5].all() and (segments[:, c:c + 5] == row[c:c + 5]).all(1).sum() > 1]
        assert (first[i], last[i]) == ((hits[0], hits[-1]) if hits else (14, -1))


def test_a_long_text_is_read_in_overlapping_pieces(spark, monkeypatch):
    from callsift.llm import repeated_text
    texts = [" ".join(words(5, 3000)), " ".join(words(5, 1500)), " ".join(words(6, 900))]
    data = [t.encode() for t in texts]
    whole = {(t, p) for some in repeated_text._pieces(data, 200, 100)
             for t, p in zip(*map(list, repeated_text._anchors(some, 200, 100)[:2]))}
    monkeypatch.setattr(repeated_text, "PIECE", 1000)
    cut = {(t, p) for some in repeated_text._pieces(data, 200, 100)
           for t, p in zip(*map(list, repeated_text._anchors(some, 200, 100)[:2]))}
    assert whole == cut


def test_cutting_keeps_rows_and_columns(spark):
    docs = documents(spark, odd_texts())
    got = cut_repeats(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    assert cut_repeats(docs.limit(0)).count() == 0
