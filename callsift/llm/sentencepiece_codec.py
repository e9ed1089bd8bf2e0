"""SentencePiece models run by the tokenizers library.

The model file is read as the protocol buffer it is, and its normaliser, white
space marker, scores or merges, and byte fallback are rebuilt as a tokenizer. ``mismatches`` proves a model's ids equal
those of the sentencepiece library.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE = "▁"
# Piece types and model types as the file format numbers them.
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Words a task remembers the ids of; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    add_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            model = list(_fields(file.read()))
        trainer, normalizer = (dict(_fields(next((v for f, v in model if f == part), b""))) for part in (2, 3))
        pieces = []
        for piece in (dict(_fields(v)) for f, v in model if f == 1):
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
        return cls(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                   bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))

    def tokenizer(self) -> Tokenizer:
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            # Control pieces, such as "<s>", stand for nothing a text can hold; the name of a byte still does here.
            built = Tokenizer(models.Unigram([("\uffff" + p if kind == CONTROL else p, s) for p, s, kind in self.pieces],
                                             unknown, self.byte_fallback))
        elif self.kind == BPE:
            built = Tokenizer(models.BPE(ids, self._merges(ids), unk_token=self.pieces[unknown][0], fuse_unk=True,
                                         byte_fallback=self.byte_fallback))
        else:
            raise ValueError(f"model type {self.kind} is neither unigram nor BPE")
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Replace(Regex(f"^ +|[ {SPACE}]+$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] * self.add_prefix + [normalizers.Replace(" ", SPACE)]
        built.normalizer = normalizers.Sequence(steps)
        built.add_tokens([AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == USER_DEFINED])
        return built

    def _merges(self, ids: dict[str, int]) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, best joined piece first."""
        joined = [(-score, ids[p[:i]], ids[p[i:]], p[:i], p[i:]) for p, score, kind in self.pieces
                  if kind not in (UNKNOWN, CONTROL, BYTE) for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids]
        return [(left, right) for *_, left, right in sorted(joined)]

    def words_apart(self) -> bool:
        """Whether no piece reaches across a word's start or a line break, so that words can be encoded alone."""
        return (self.byte_fallback and self.add_prefix and not self.charsmap and not self.squeeze_spaces
                and not any(kind == USER_DEFINED or "\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p, _, kind in self.pieces))


class Codec:
    """Encodes and decodes batches; remembers the ids of words where a model allows that."""

    def __init__(self, path: str):
        model = PieceModel.read(path)
        self.tokenizer = model.tokenizer()
        self.by_word = model.words_apart()
        self.marks_apart = not any(a.isalpha() and b in punctuation for p, _, kind in model.pieces
                                   if kind not in (UNKNOWN, CONTROL, BYTE) for a, b in pairwise(p))
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.add_prefix = model.add_prefix
        self.shown = [bytes([int(p[3:-1], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() for p, _, kind in model.pieces]
        if self.by_word:
            self.word_tokenizer = model.tokenizer()
            self.word_tokenizer.normalizer = normalizers.Sequence([])
            # No word holds a blank, so blanks keep the words of one text apart, and so does their id.
            self.word_tokenizer.pre_tokenizer = pre_tokenizers.Split(" ", "isolated")
            self.blank, = self.word_tokenizer.encode(" ", add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            # Only SentencePiece itself puts no marker before an empty text.
            return [np.array(e.ids if t else [], np.uint32) for t, e in
                    zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))]
        split = [self._words(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.marks = {}, {}
        stems = {word: self._stem(word) for word in set().union(*split).difference(self.known)}
        self._learn(self.known, set(stems.values()).difference(self.known), SPACE)
        ends = {word: word[len(stem):] for word, stem in stems.items() if word != stem}
        self._learn(self.marks, set(ends.values()).difference(self.marks), "")
        self.known.update({word: self.known[stems[word]] + self.marks[end] for word, end in ends.items()})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]

    def _learn(self, known: dict[str, bytes], words: set[str], before: str) -> None:
        """Encode new words all at once, each with what comes before it unless it starts a line."""
        new = list(words)
        marked = " ".join([word if word.startswith("\n") else before + word for word in new])
        coded, = self.word_tokenizer.encode_batch_fast([marked], add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        blanks, data = 4 * np.flatnonzero(ids == self.blank), ids.tobytes()
        known.update((word, data[a:b]) for word, a, b in zip(new, [0, *(blanks + 4).tolist()], [*blanks.tolist(), len(data)]))

    def _stem(self, word: str) -> str:
        """The word without the marks after its last letter, where the model never joins the two."""
        stem = word.rstrip(punctuation) if self.marks_apart else word
        return stem if stem[-1:].isalpha() else word

    @staticmethod
    def _words(text: str) -> list[str]:
        """The text cut before each run of blanks and each line break; of every run, the first blank is left out."""
        if SPACE in text or text.startswith(" ") or "  " in text:
            runs = re.findall(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*", SPACE + text.replace(" ", SPACE))
            return [run.removeprefix(SPACE) for run in runs]
        return text.replace("\n", " \n").split(" ")

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.shown.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[self.add_prefix and text.startswith(" "):]


@cache
def _codec(path: str) -> Codec:
    return Codec(path)


def _batches(values: pd.Series, size: int = 200) -> Iterator[list]:
    for i in range(0, len(values), size):
        yield values.iloc[i:i + size].tolist()


def encode(docs: DataFrame, model: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add ``into``: the text's ids as little-endian unsigned 32-bit numbers; none for NULL or empty texts. Every row stays."""
    @pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([x.astype("<u4").tobytes() for some in _batches(texts) for x in _codec(model).encode([t or "" for t in some])],
                         dtype=object)

    return docs.withColumn(into, ids(F.col(text)))


def decode(docs: DataFrame, model: str, tokens: str = "tokens", into: str = "text") -> DataFrame:
    """Add ``into``: the text that ids stand for; NULL ids give an empty text. Every row stays."""
    @pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        return pd.Series([_codec(model).decode(np.frombuffer(x or b"", "<u4")) for x in ids], dtype=object)

    return docs.withColumn(into, texts(F.col(tokens)))


def mismatches(texts: list[str], model: str) -> list[str]:
    """The texts whose ids differ from those of the sentencepiece library."""
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=model).encode(texts, num_threads=1)
    return [text for text, ours, theirs in zip(texts, _codec(model).encode(texts), plain) if ours.tolist() != theirs]
