"""Packing: every token lies in exactly one piece, and the sequences have no gap."""

from __future__ import annotations

import numpy as np
from corpus_rows import documents, odd_texts
from tokenizers import Tokenizer

from callsift.llm.packing import default_tokenizer, pack, sequences


def test_pieces_hold_each_documents_tokens_once_and_fill_the_sequences(spark):
    texts = odd_texts() + ["it's <|endoftext|> here", "a ̈ Σ ΑΣ", "Été$%, Ã±a ñ a. ... don't. x.y 5."]
    plain = Tokenizer.from_file(default_tokenizer())
    pieces = pack(documents(spark, texts).repartition(5), default_tokenizer(), sequence_tokens=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, text in enumerate(texts):
        expected, own = [*plain.encode(text or "", add_special_tokens=False).ids, 2], [r for r in rows if r["doc_id"] == i]
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == expected
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()
        assert {r["doc_tokens"] for r in own} == {len(expected)}
    at = 0
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert (r["sequence_id"], r["offset"]) == divmod(at, 64)
        at += r["length"]
    whole = sorted(sequences(pieces, 64).collect())
    assert len(whole) == -(-at // 64) and {len(r["tokens"]) for r in whole} == {256}
    flat = np.frombuffer(b"".join(r["tokens"] for r in whole), "<u4")
    assert not flat[at:].any()
    assert pack(documents(spark, texts).limit(0), default_tokenizer()).count() == 0
