"""SimHash near-duplicates, found by covering the fingerprint space with anchors.

Anchors are the codewords of a perfect code: the 23-bit Golay code, whose
codewords are at least 7 apart while every 23-bit word lies within 3 of exactly
one. Two blocks of it cover 46 of a fingerprint's 64 bits, which makes 2**24
anchors. Of two fingerprints at most ``d`` bits apart, the second lies, block by
block, within the covering radius plus its share of ``d`` from the first one's
home anchor. So each fingerprint is copied to all anchors that close, meets
there the fingerprints at home, and no close pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from ..operators.components import connected_components
from ..session import stored

BLOCK_BITS = 23
RADIUS = 3
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text
    of fewer words than a shingle is one shingle. A bit is set when over half of
    the shingles' hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + 65536, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: equal for words a codeword apart."""
    rest = words.astype(np.int64)
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << bit - 11, rest)
    return rest


@cache
def _steps(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All steps from a word to codewords within the radius plus ``reach``.

    Returns the steps and how far each exceeds the radius, ordered by syndrome and
    excess, then where each syndrome's steps begin and how many exceed by at most t.
    """
    steps = np.array([sum(1 << i for i in bits) for weight in range(RADIUS + reach + 1)
                      for bits in combinations(range(BLOCK_BITS), weight)], np.int64)
    weight = np.array([int(s).bit_count() for s in steps])
    excess, syndrome = np.maximum(weight - RADIUS, 0), _syndromes(steps)
    order = np.lexsort((excess, syndrome))
    steps, excess, syndrome = steps[order], excess[order], syndrome[order]
    begin = np.searchsorted(syndrome, np.arange(2048))
    within = np.stack([np.bincount(syndrome[excess <= t], minlength=2048) for t in range(reach + 1)])
    return steps, excess, begin, within


def _codewords(words: np.ndarray, left: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's codewords at an excess of at most ``left``: its index, the codeword, what is left."""
    steps, excess, begin, within = _steps(reach)
    syndrome = _syndromes(words)
    count = within[left, syndrome]
    of = np.repeat(np.arange(len(words)), count)
    step = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + begin[syndrome][of]
    return of, words[of] ^ steps[step], left[of] - excess[step]


def anchors(fingerprints: DataFrame, reach: int) -> DataFrame:
    """``(anchor, fingerprint)`` for every anchor within the covering radius plus ``reach``; 0: the home anchor."""
    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64)
            low, high = prints & (1 << BLOCK_BITS) - 1, prints >> BLOCK_BITS & (1 << BLOCK_BITS) - 1
            of, first, left = _codewords(low, np.full(len(low), reach), reach)
            again, second, _ = _codewords(high[of], left, reach)
            yield pd.DataFrame({"anchor": second << BLOCK_BITS | first[again], "fingerprint": prints[of[again]]})

    return fingerprints.select("fingerprint").mapInPandas(near, "anchor long, fingerprint long")


def close_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every pair ``a < b`` of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    A fingerprint has only so many others within that distance, so the pairs grow
    with the fingerprints, however large the groups of copies behind them.
    """
    # Visitors outnumber the fingerprints they are made of by far, so their table must not be broadcast for looking small.
    home = anchors(fingerprints, 0).withColumnRenamed("fingerprint", "a")
    visitors = anchors(fingerprints, max_distance).withColumnRenamed("fingerprint", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(visitors.hint("merge"), "anchor").where((F.col("a") < F.col("b")) & (apart <= max_distance)).select("a", "b")


def _groups(docs: DataFrame, id: str, text: str, shingle: int, max_distance: int, *more: Column) -> tuple[DataFrame, DataFrame]:
    """``(id, fingerprint)`` of each row with ``more`` columns, and ``(fingerprint, id, component)`` of each fingerprint."""
    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype=np.uint64).astype(np.int64)

    rows = stored(docs.select(F.col(id).alias("id"), hashed(F.col(text)).alias("fingerprint"), *more), "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-classes")
    groups = connected_components(stored(close_pairs(classes, max_distance), "close-fingerprints"))
    return rows, stored(classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                        .withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """One row per input row: ``id``, its ``fingerprint`` and the ``component_id`` of its group.

    Fingerprints at most ``max_distance`` bits apart link, and groups are all that
    links reach; ``component_id`` is the smallest id there. Texts without words
    share fingerprint 0, linked like any other. Repeated rows each get a row; NULL
    ids are grouped but never name a group (it is NULL where no row has an id).
    Copies share a fingerprint, which is compared once.
    """
    rows, grouped = _groups(docs, id, text, shingle, max_distance)
    first = stored(grouped.groupBy("component").agg(F.min("id").alias("component_id")), "group-ids")
    named = stored(grouped.join(first, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                     max_distance: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: the one with the smallest id.

    Different texts that share an id are told apart by a hash, so only rows of one
    group replace each other. Rows without an id can't be told apart from their
    group, so they all stay.
    """
    key = F.xxhash64(F.col(text))
    rows, grouped = _groups(docs, id, text, shingle, max_distance, key.alias("key"))
    # A fingerprint's first row stands for it, so that a group of copies isn't gathered in one place.
    first = stored(rows.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min(F.struct("id", "key")).alias("first")), "first-rows")
    kept = stored(first.join(grouped.select("fingerprint", "component"), "fingerprint").groupBy("component")
                  .agg(F.min("first").alias("first")).select(F.col("first.id").alias(id), F.col("first.key").alias("_key")), "kept-rows")
    return (docs.withColumn("_key", key).join(kept, [id, "_key"], "left_semi").dropDuplicates([id, "_key"])
            .select(*[F.col(f"`{c}`") for c in docs.columns])
            .unionByName(docs.where(F.col(id).isNull())))
