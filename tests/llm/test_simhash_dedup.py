"""SimHash groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from corpus_rows import documents, odd_texts

from callsift.llm.simhash_dedup import close_pairs, fingerprint, keep_one_of_each, near_duplicates


def _brute(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_count_every_shingle():
    for text in odd_texts():
        assert fingerprint(text) == _brute(text)


def test_every_close_pair_is_found(spark):
    rng = random.Random(2)
    prints = {0, 2**64 - 1}
    for _ in range(150):
        base = rng.getrandbits(64)
        prints |= {base, *(base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ rng.getrandbits(1) << 5 for _ in range(6))}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    got = {(r["a"], r["b"]) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= 2}


def test_groups_take_the_smallest_id_in_reach(spark):
    texts = odd_texts()
    prints = [_brute(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    docs = documents(spark, texts)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(group))
    kept = keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "one two three"), (4, "one two three"), (4, "one two three"), (None, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert sorted(r["doc_id"] or 0 for r in keep_one_of_each(docs).collect()) == [0, 0, 4]


def test_different_texts_with_one_id_stay(spark):
    rows = [(4, "one two three"), (4, "quite another text here"), (4, "one two three"), (5, "quite another text here"), (3, "a third of them")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == [(3, "a third of them"), *sorted(rows[:2])]


def test_copies_for_the_anchors_are_not_broadcast(spark, capsys):
    close_pairs(spark.range(2).toDF("fingerprint")).explain()
    assert "Broadcast" not in capsys.readouterr().out
