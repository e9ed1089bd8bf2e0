"""Packing documents into token sequences of one length: concatenate everything, then cut.

The first pass tokenises and stores each document with its place in its
partition. One total per partition, summed up, gives every partition its global
offset, and with it every document its own. The second pass cuts at the multiples
of the sequence length; a document that crosses a cut leaves a piece on either
side. Only the last sequence can be short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_numbers

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ..session import stored

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
# Words a Python worker remembers the ids of, across its tasks; it starts afresh beyond that.
REMEMBERED_WORDS = 400_000

# Latin letters, then ASCII marks other than the apostrophe, which tokenizers treat in ways of their own.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
LETTERS = [chr(c) for c in range(256) if chr(c).isalpha() and PLAIN_WORD.fullmatch(chr(c))]


class WordTokens(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, each encoded when first asked for.

    This gives the tokenizer's own ids as long as it neither joins nor changes
    anything across a blank or line break, which holds for tokenizers that drop
    white space.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        # Where plain words are only rewritten letter by letter, the model alone is enough, and much faster.
        self.letters = str.maketrans({letter: self._rewritten(letter) for letter in LETTERS})
        self.lettered: dict[str, bytes] = {}
        self.plain = True
        self.plain = all(self[word] == self._whole(word) for word in
                         ["".join(LETTERS), "Hello,", "WORLD", "unbelievable...", "Été$%", "straße&&&"])
        self.clear()

    def _rewritten(self, letter: str) -> str:
        """A letter as the model gets to see it."""
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        if self.tokenizer.pre_tokenizer:
            letter = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _whole(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return pack_numbers(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if self.plain and (found := PLAIN_WORD.fullmatch(word)):
            letters, marks = found.groups()
            letters = letters.translate(self.letters)
            if not (coded := self.lettered.get(letters)):
                ids = [token.id for token in self.model.tokenize(letters)]
                coded = self.lettered[letters] = pack_numbers(f"<{len(ids)}I", *ids)
            if marks:
                coded += self[marks]
        else:
            coded = self._whole(word)
        self[word] = coded
        return coded

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if len(self) > REMEMBERED_WORDS:
                self.clear()
                self.lettered.clear()
            yield b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def _word_tokens(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def tokenized(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text",
              end_token: int = END_TOKEN) -> DataFrame:
    """``id``, ``tokens`` (binary, four bytes each, the end token last), and its place: ``partition``, ``before``."""
    end = np.array([end_token], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, partition, before = _word_tokens(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.iloc[i:i + 500]
                tokens = [ids + end for ids in words.encode([t or "" for t in some["text"]])]
                ends = before + np.cumsum([len(t) // 4 for t in tokens])
                yield pd.DataFrame({"id": some["id"], "tokens": tokens, "partition": partition,
                                    "before": [before, *ends[:-1]]})
                before = int(ends[-1])

    kind = docs.schema[id].dataType.simpleString()
    return (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
            .mapInPandas(encode, f"id {kind}, tokens binary, partition int, before long"))


def pack(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    Columns: ``id``, ``start`` (the document's tokens before the piece), ``length``,
    ``tokens`` (binary, little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in it. A NULL or empty text is its end token
    alone. Repeated rows and NULL ids are packed like any other.
    """
    docs = stored(tokenized(docs, tokenizer_file, id, text, end_token).withColumn("n", F.expr("length(tokens) div 4")),
                  "tokens")
    # One row of two numbers per task of the first pass, whatever it holds.
    totals = docs.groupBy("partition").agg(F.sum("n").alias("total"))
    offsets = totals.select("partition", (F.sum("total").over(Window.orderBy("partition")) - F.col("total")).alias("base"))
    placed = docs.join(F.broadcast(offsets), "partition").withColumn("at", F.col("base") + F.col("before"))
    size = sequence_tokens
    pieces = F.expr(f"""
        inline(transform(sequence(at div {size}, (at + n - 1) div {size}), s -> named_struct(
            'start', greatest(s * {size} - at, 0L),
            'length', least((s + 1) * {size}, at + n) - greatest(s * {size}, at),
            'tokens', substring(tokens, cast(4 * greatest(s * {size} - at, 0L) + 1 as int),
                                cast(4 * (least((s + 1) * {size}, at + n) - greatest(s * {size}, at)) as int)),
            'sequence_id', s,
            'offset', greatest(at - s * {size}, 0L))))""")
    return (placed.select("id", F.col("n").alias("doc_tokens"), pieces)
            .select(F.col("id").alias(id), "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"))


def sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_token: int = 0) -> DataFrame:
    """``sequence_id, tokens``: each sequence's pieces in order, padded to the full length."""
    pad = f"unhex(repeat(hex(reverse(unhex(lpad(hex({pad_token}), 8, '0')))), {sequence_tokens}))"
    joined = F.expr("array_join(transform(array_sort(collect_list(struct(offset, hex(tokens) as t))), p -> p.t), '')")
    return (pieces.groupBy("sequence_id").agg(joined.alias("hex"))
            .select("sequence_id", F.expr(f"rpad(unhex(hex), {4 * sequence_tokens}, {pad})").alias("tokens")))


def default_tokenizer() -> str:
    """The word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
