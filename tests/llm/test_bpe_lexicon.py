"""BPE lexicon: ids and decoded texts equal the tokenizers library's, with a lexicon of any size."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pytest
from corpus_rows import documents, odd_texts
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from callsift.llm.bpe_lexicon import Codec, Lexicon, decode, encode, share_lexicon

# Made-up texts in which blanks, marks and special tokens meet.
ODD = ["a  b", "a \n b\n\n", "  ", "x<|endoftext|> y  <|endoftext|>\n", "don't we'll 'S", "a\x1cb \x1c c",
       "".join(f"a{chr(c)}b{chr(c)}{chr(c)} " for c in [0x85, 0xA0, 0x1680, 0x180E, 0x2000, 0x200B, 0x2028, 0x3000, 0xFEFF]),
       "1234 5,6\t\t7", "".join(map(chr, [0x65, 0x301, 0x928, 0x92E, 0x938, 0x94D, 0x20, 0x4F60, 0x1F469, 0x200D, 0x1F4BB, 0xFFFD, 0, 7]))]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_lexicon_finds_exactly_its_words():
    words = [b"", b"a", b"running", b"run", b"jumping", b"jump", b" run", "é".encode(), b"runninG", b"x" * 48]
    ids = {word: np.arange(i, dtype="<u4") for i, word in enumerate(words)}
    data = Lexicon.compile(ids)
    lexicon = Lexicon(data)
    assert lexicon.find(words) == [ids[word].tobytes() for word in words]
    assert lexicon.find([b"r", b"runn", b"runnings", b"b", b"\xff", b"x" * 49, b"jumpinG"]) == [None] * 7
    assert lexicon.find([]) == [] and Lexicon(Lexicon.compile({})).find([b"a"]) == [None]
    # "running" and "jumping" share the states of "ing" and of their end.
    assert len(lexicon.final) < len(set(w[:i] for w in words for i in range(len(w) + 1))) - 3


@pytest.mark.parametrize("one_word_in", [1, 100, 10**9])
def test_ids_and_texts_equal_the_librarys(spark, tokenizer_file, one_word_in):
    texts = odd_texts() + ODD
    docs = documents(spark, texts).repartition(3)
    lexicon = share_lexicon(docs, tokenizer_file, one_word_in=one_word_in)
    coded = decode(encode(docs, tokenizer_file, lexicon, decoded="decoded"), tokenizer_file, into="again")
    plain = Tokenizer.from_file(tokenizer_file)
    rows = coded.collect()
    assert len(rows) == len(texts) and {r["blob"] for r in rows} == {"x"}
    for row in rows:
        ids = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        assert row["decoded"] == row["again"] == plain.decode(ids, skip_special_tokens=False)
    assert encode(docs.limit(0), tokenizer_file, lexicon).collect() == []


_codec = cache(Codec)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t\r\x85\x1c'sdl.,A1" + chr(0x2028)), st.characters(exclude_categories=["Cs"]))))
def test_any_text_is_encoded_like_the_library_does(tokenizer_file, text):
    codec = _codec(tokenizer_file)
    assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids
