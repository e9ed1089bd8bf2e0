"""Ids equal to the sentencepiece library's, and texts that come back whole."""

from __future__ import annotations

import os
import struct

import pytest
import sentencepiece
from corpus_rows import documents, odd_texts

from callsift.llm.sentencepiece_codec import Codec, decode, encode, mismatches

TEXTS = [t or "" for t in odd_texts()] + ["  two  spaces ", "\n\n a\n b", "▁x ▁", "é̈ \U0001F600", "<s> </s>", "a\tb\x00c", "x" * 500, "<0x0A>", "a. b,, c_1. 5. x.y... ,", "\n. a.\n b"]


@pytest.fixture(scope="module")
def bpe_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _field(number, value):
    if isinstance(value, int):
        return bytes([*_number(number << 3), *_number(value)])
    if isinstance(value, float):
        return bytes(_number(number << 3 | 5)) + struct.pack("<f", value)
    return bytes([*_number(number << 3 | 2), *_number(len(value))]) + value


def _number(n):
    return [n] if n < 128 else [n & 127 | 128, *_number(n >> 7)]


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """A made-up unigram model: letters, some pairs of them, and all bytes."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)), ("▁", -2.0, 1)]
    pieces += [(c, -5.0 - i / 7, 1) for i, c in enumerate("aeinorstluw")]
    pieces += [(p, -6.0 - i / 11, 1) for i, p in enumerate(["an", "en", "▁o", "st", "tr", "on", "▁re", "in", "ou", "ses"])]
    data = b"".join(_field(1, _field(1, p.encode()) + _field(2, s) + _field(3, k)) for p, s, k in pieces)
    data += _field(2, _field(3, 1) + _field(35, 1)) + _field(3, _field(1, b"identity") + _field(4, 1))
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(data)
    return str(path)


def test_bpe_ids_equal_the_librarys(bpe_model):
    assert mismatches(TEXTS, bpe_model) == []


def test_unigram_ids_equal_the_librarys(unigram_model):
    assert sentencepiece.SentencePieceProcessor(model_file=unigram_model).encode("onset")
    assert mismatches([" ".join(t.split()) for t in TEXTS if t != "<0x0A>"], unigram_model) == []
    assert not Codec(unigram_model).by_word


def test_texts_come_back(spark, bpe_model):
    docs = documents(spark, odd_texts())
    rows = decode(encode(docs, bpe_model, into="start"), bpe_model, "start", "blob").collect()
    assert all(r["blob"] == (r["text"] or "") for r in rows) and len(rows) == len(odd_texts())
    assert encode(docs.limit(0), bpe_model).count() == 0
