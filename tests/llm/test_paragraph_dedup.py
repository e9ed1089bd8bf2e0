"""Paragraph clusters against all pairs of paragraphs."""

from __future__ import annotations

import random

from corpus_rows import documents, odd_texts, words

from callsift.llm import paragraph_dedup
from callsift.llm.paragraph_dedup import drop_repeats, near_duplicates, repeats


def _texts():
    """Made-up documents that share lines, some with a word or two changed, besides the odd ones."""
    rng, pool = random.Random(8), [words(200 + i, 40 + i) for i in range(6)]
    out = []
    for i in range(40):
        lines = [words(1000 + i, 25)]
        for line in rng.sample(pool, 2):
            changed = list(line)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(9)}"
            lines.append(changed)
        out.append("\n".join("  ".join(line) for line in lines))
    return [*odd_texts()[:-1], *out]


def _brute(texts):
    places = [(i, n, tuple(line.encode().split())) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))
              if len(line.encode().split()) >= 5]
    sets = [{w[i:i + 5] for i in range(len(w) - 4)} for *_, w in places]
    group = list(range(len(places)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i, n): places[g][:2] for (i, n, _), g in zip(places, group) if group.count(g) > 1}


def test_clusters_match_all_pairs(spark):
    texts = _texts()
    got = near_duplicates(documents(spark, texts)).collect()
    expected = _brute(texts)
    assert {(r["doc_id"], r["paragraph"]): (r["cluster_id"], r["cluster_paragraph"]) for r in got} == expected
    assert {(r["doc_id"], r["paragraph"]) for r in got if r["kept"]} == set(expected.values())


def test_first_paragraphs_stay(spark):
    passage = " ".join(words(1, 30))
    docs = documents(spark, [f"one\n{passage}\nend", passage, None, f"{passage}\n{passage} more"])
    got = drop_repeats(docs)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {0: f"one\n{passage}\nend", 1: "", 2: None, 3: ""}
    assert got.columns == docs.columns and drop_repeats(docs.limit(0)).count() == 0


def test_passages_inside_different_paragraphs(spark):
    passage = words(5, 60)
    line = " ".join([*words(6, 150), *passage, *words(7, 90)])
    texts = [line, "one\n" + " ".join([*words(8, 33), *passage, *words(9, 200)]), line, " ".join(words(10, 80)), None,
             " ".join([*words(11, 50), *words(11, 50)])]
    docs = documents(spark, texts)
    got = repeats(docs).collect()
    assert {(r["doc_id"], r["kept"]) for r in got if r["first_word"] is None} == {(0, True), (2, False)}
    inside = [r for r in got if r["first_word"] is not None]
    covered = {i: {w for r in inside if r["doc_id"] == i for w in range(r["first_word"], r["first_word"] + r["n_words"])} for i in range(6)}
    assert len(covered[0]) >= 25 and covered[0] <= set(range(150, 210))
    assert {w - 150 for w in covered[0]} == {w - 33 for w in covered[1]}
    assert not covered[2] and not covered[3] and len(covered[5]) >= 30
    assert all(r["cluster_id"] == (5 if r["doc_id"] == 5 else 0) for r in inside)
    assert all(r["kept"] == ((r["doc_id"], r["first_word"]) == (r["cluster_id"], r["cluster_word"])) for r in inside)
    assert repeats(docs.limit(0)).count() == 0


def test_shared_phrases_are_no_copied_passages(spark):
    phrase, line = " ".join(words(1, 19)), " ".join(words(2, 20))
    docs = documents(spark, [f"{phrase}\n{line}", f"{line}\n{phrase}", phrase])
    assert {(r["doc_id"], r["paragraph"]) for r in repeats(docs).collect()} == {(0, 1), (1, 0)}


def test_pairs_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    rng, line, texts = random.Random(3), words(1, 60), []
    for _ in range(400):
        # Made-up near copies: some have so many words changed that only a few of the others resemble them.
        copy = list(line)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(60)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    compared, similar = [], paragraph_dedup._similar
    monkeypatch.setattr(paragraph_dedup, "_similar",
                        lambda pairs, *more: compared.append(pairs.count()) or similar(pairs, *more))
    got = near_duplicates(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["paragraph"]): (r["cluster_id"], r["cluster_paragraph"]) for r in got} == _brute(texts)
    assert sum(compared) <= 30 * len(texts)
