"""Byte-pair encoding through a lexicon of the corpus's frequent words.

Words are counted over all texts, and the most frequent ones are compiled, with
their token ids, into a minimal acyclic transducer: an automaton in which words
share their beginnings and their endings. The numbers on a word's arcs add up to
its place in a table of token ids. The automaton is one array in one file, which
every worker of a machine maps into memory instead of loading. Words that it lacks
are merged by the tokenizer itself, so the ids are always those of the tokenizers
library.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from ..session import scratch_path, stored

# A word is frequent if it is at least one in so many words, so there can be no more of them than that.
ONE_WORD_IN = 250_000
# Longer words are rare and always left to the tokenizer, which keeps the lexicon small.
LONGEST_WORD = 48
# Words that a worker remembers the ids of, or counts, before it starts afresh.
REMEMBERED_WORDS = 300_000

# White space as Unicode defines it.
WHITE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Byte-level tokenizers join nothing across these words. Of several blanks, the last belongs to the word after them.
WORD = re.compile(f"[{WHITE}]?[^{WHITE}]+|[{WHITE}]+(?=[{WHITE}][^{WHITE}])|[{WHITE}]+")
# A line break, Latin letters, and ASCII marks after them.
PLAIN_WORD = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class Lexicon:
    """Words and their token ids as a minimal acyclic transducer, over one array of unsigned numbers."""

    def __init__(self, data: np.ndarray):
        arcs, words, self.start = (int(n) for n in data[:3])
        cuts = np.cumsum([3, arcs, arcs, arcs, self.start + 1, words + 1])
        self.keys, self.targets, self.skipped, self.final, self.places = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = data[cuts[-1]:]

    @staticmethod
    def compile(words: dict[bytes, np.ndarray]) -> np.ndarray:
        """The array for these words; each state is stored once, whichever words lead to it."""
        states: dict[tuple, int] = {}
        below: list[int] = []
        path: list[list] = [[False, []]]

        def close(depth: int) -> None:
            """Enter the states of the last word that the next one doesn't share."""
            while len(path) > depth:
                final, arcs = path.pop()
                state = states.setdefault((final, tuple(arcs)), len(states))
                if state == len(below):
                    below.append(final + sum(below[target] for _, target in arcs))
                if path:
                    path[-1][1][-1][1] = state
                    path[-1][1][-1] = tuple(path[-1][1][-1])

        ordered, last = sorted(words), b""
        for word in ordered:
            shared = len(os.path.commonprefix([word, last]))
            close(shared + 1)
            for byte in word[shared:]:
                path[-1][1].append([byte, None])
                path.append([False, []])
            path[-1][0], last = True, word
        close(0)

        arcs = []
        for (final, outgoing), state in states.items():
            skipped = int(final)
            for byte, target in outgoing:
                arcs.append((state * 256 + byte, target, skipped))
                skipped += below[target]
        table = np.array(arcs, np.uint32).reshape(-1, 3)
        ids = [words[word] for word in ordered]
        return np.concatenate([np.array([len(arcs), len(ordered), len(states) - 1], np.uint32), *table.T,
                               np.array([final for final, _ in states], np.uint32),
                               np.cumsum([0, *map(len, ids)]).astype(np.uint32), *ids]).astype(np.uint32)

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's token ids, or None; all words take their next arc together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts, text = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words) + b"\0", np.uint8)
        state, number = np.full(len(words), self.start, np.int64), np.zeros(len(words), np.int64)
        known, at = sizes <= LONGEST_WORD, 0
        if not len(self.keys):
            return [None] * len(words)
        while len(walking := np.flatnonzero(known & (sizes > at))):
            key = state[walking] * 256 + text[starts[walking] + at]
            arc = np.minimum(np.searchsorted(self.keys, key.astype(np.uint32)), len(self.keys) - 1)
            taken = self.keys[arc] == key
            known[walking[~taken]] = False
            walking, arc = walking[taken], arc[taken]
            number[walking] += self.skipped[arc]
            state[walking] = self.targets[arc]
            at += 1
        known &= self.final[state] == 1
        return [self.ids[self.places[n]:self.places[n + 1]].astype("<u4").tobytes() if found else None
                for found, n in zip(known.tolist(), number.tolist())]


class Codec:
    """Encodes and decodes texts as one tokenizer file says; a lexicon makes that faster."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        marks, first = settings["added_tokens"], settings["pre_tokenizer"] or {}
        if (settings["normalizer"] or first.get("type") != "ByteLevel" or first["add_prefix_space"]
                or any(m["lstrip"] or m["rstrip"] or m["single_word"] for m in marks)):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = re.compile("(" + "|".join(re.escape(m["content"]) for m in marks) + ")") if marks else None
        self.lexicon: Lexicon | None = None
        # Ids of words met so far; those of the lexicon are never forgotten.
        self.frequent = {part: _bytes(self.tokenizer.encode(part, add_special_tokens=False).ids) for part in ("", "\n")}
        self.known = dict(self.frequent)
        # Tokens are spelt with one letter per byte: its own if that is visible, else the next one from U+0100.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = iter(range(256, 512))
        self.letters = {b: chr(b if b in visible else next(hidden)) for b in range(256)}
        byte_of = {letter: b for b, letter in self.letters.items()}
        vocabulary = self.tokenizer.get_vocab()
        # The model without the steps that cut texts into words; here a zero byte does so, and its id tells where.
        self.speller = Tokenizer(self.tokenizer.model)
        self.speller.pre_tokenizer = Split(self.letters[0], "isolated")
        self.zero = vocabulary[self.letters[0]]
        self.shown = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.shown[i] = bytes(map(byte_of.__getitem__, token)) if byte_of.keys() >= set(token) else token.encode()

    def words(self, text: str) -> list[str]:
        """The text cut into words; special tokens are words of their own."""
        if self.marks is None or not self.marks.search(text):
            return WORD.findall(text)
        return [w for i, part in enumerate(self.marks.split(text)) for w in ([part] if i % 2 else WORD.findall(part))]

    def learn(self, words: list[str]) -> None:
        """Merge new words by the tokenizer's own rules.

        Tokenizers take line breaks, letters and the marks after them apart. So each part
        is merged once, and all new parts together, by the model alone.
        """
        joined, parts = [], set()
        for word in words:
            if found := PLAIN_WORD.fullmatch(word):
                line, letters, marks = found.groups()
                parts.add(letters)
                if letters != word:
                    parts.add(marks)
                    joined.append((word, line, letters, marks))
            else:
                self.known[word] = _bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        new = list(parts.difference(self.known))
        spelt = "\0".join(new).encode().decode("latin-1").translate(self.letters)
        coded, = self.speller.encode_batch_fast([spelt], add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        zeros, data = 4 * np.flatnonzero(ids == self.zero), ids.tobytes()
        self.known.update((part, data[a:b]) for part, a, b in zip(new, [0, *(zeros + 4).tolist()], [*zeros.tolist(), len(data)]))
        known = self.known
        known.update([(word, known[line] + known[letters] + known[marks]) for word, line, letters, marks in joined])

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.frequent)
        new = list(set().union(*split).difference(self.known))
        if self.lexicon:
            found = zip(new, self.lexicon.find([word.encode() for word in new]))
            self.frequent.update((word, ids) for word, ids in found if ids is not None)
            self.known.update((word, self.frequent[word]) for word in new if word in self.frequent)
            new = [word for word in new if word not in self.known]
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, tokens: bytes) -> str:
        return b"".join(map(self.shown.__getitem__, np.frombuffer(tokens, "<u4").tolist())).decode("utf-8", "replace")


def _bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@cache
def _codec(tokenizer_file: str) -> Codec:
    return Codec(tokenizer_file)


@cache
def _lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), np.uint32, "r").view(np.ndarray))


def _some(values: pd.Series, size: int = 200) -> Iterator[list[str]]:
    for i in range(0, len(values), size):
        yield [value or "" for value in values.iloc[i:i + size]]


def word_counts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all texts; very long words are left out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, counts = _codec(tokenizer_file), Counter()
        for batch in batches:
            for texts in _some(batch["text"]):
                for one in texts:
                    counts.update(codec.words(one))
                if len(counts) > REMEMBERED_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return (counted.where(F.octet_length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n")))


def share_lexicon(docs: DataFrame, tokenizer_file: str, text: str = "text", one_word_in: int = ONE_WORD_IN) -> str:
    """Compile the frequent words of ``docs``, hand the file to all workers, and return its name.

    No more than ``one_word_in`` words of 48 bytes come to the driver, whatever the corpus holds.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(docs, tokenizer_file, text), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    codec = Codec(tokenizer_file)
    words = [row["word"] for row in counts.where(F.col("n") * one_word_in >= total).select("word").collect()]
    codec.learn(words)
    data = Lexicon.compile({word.encode(): np.frombuffer(codec.known[word], "<u4") for word in words})
    path = scratch_path(spark, "lexicon")
    _write(spark, path, data.tobytes())
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _write(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one file to any file system that Spark knows."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def encode(docs: DataFrame, tokenizer_file: str, lexicon: str | None = None, text: str = "text", into: str = "tokens",
           decoded: str | None = None) -> DataFrame:
    """Add ``into``: the text's ids as little-endian unsigned 32-bit numbers, none for NULL or empty texts.

    ``lexicon`` is what :func:`share_lexicon` returned; it changes the speed, never the
    ids. With ``decoded``, a column of that name holds the text that the ids stand for,
    as proof that nothing is lost. All rows and columns stay; those already called like
    the new ones are replaced.
    """
    @F.pandas_udf("tokens binary, decoded string")
    def code(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(tokenizer_file)
        codec.lexicon = _lexicon(lexicon) if lexicon else None
        tokens = [ids for some in _some(texts) for ids in codec.encode(some)]
        return pd.DataFrame({"tokens": tokens, "decoded": [codec.decode(ids) for ids in tokens] if decoded else None})

    coded = code(F.col(f"`{text}`"))
    return docs.withColumns({into: coded["tokens"]} | ({decoded: coded["decoded"]} if decoded else {}))


def decode(docs: DataFrame, tokenizer_file: str, tokens: str = "tokens", into: str = "text") -> DataFrame:
    """Add ``into``: the text that the ids stand for, special tokens included; empty for NULL."""
    @F.pandas_udf("string")
    def texts(values: pd.Series) -> pd.Series:
        codec = _codec(tokenizer_file)
        return pd.Series([codec.decode(value or b"") for value in values], dtype=object)

    return docs.withColumn(into, texts(F.col(f"`{tokens}`")))
