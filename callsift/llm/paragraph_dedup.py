"""Paragraphs that repeat, exactly or nearly, across a corpus.

A paragraph is a line of five words or more, or of 20 when looking for copied
passages. Equal ones form one class, so only
different texts are compared. MinHash values of five-word shingles, four to a
band, put similar classes into common buckets: 14 bands miss one in 1,600 pairs
of similarity 0.8, and fewer the more alike they are. In each bucket every class
is compared with one of them, by exact Jaccard similarity, and then with those that
have the most links. Classes linked so far need no more comparing among each other;
those still apart in some bucket are compared with all others there whose outline, a
few bits of the shingle set, doesn't rule them out, once for all buckets they share. So clusters come out as if every pair of a bucket
had been compared, without listing the pairs of a large group.

Passages repeated inside otherwise different paragraphs are found by smaller
units. A paragraph is cut between two words wherever their hash is lower than
those near it, so a passage is cut alike wherever it stands, but for its edges.
Units are 7 words or more, 10 on average, and too short to stay similar when a
word changes, so equal ones are looked for; those beside a changed word still match.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.components import connected_components
from ..session import discard, stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 14
ROWS = 4
# Shorter lines are headings, greetings and set phrases, which different texts share without copying each other.
PASSAGE_WORDS = 20
# A passage ends where the hash is lowest among this many places on either side.
REACH = 6
# So many well-linked classes of a bucket are compared with all others there before the rest is compared pair by pair.
HUBS = 8

_FACTORS = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _passages(words: list[bytes], codes: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], ...]:
    """Per paragraph the hashes, first words and sizes of the passages it is cut into."""
    stop = np.cumsum(sizes)
    ranks = (codes * np.uint64(0x9E3779B97F4A7C15) ^ np.roll(codes, -1)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)
    ranks[stop - 1] = 0
    edge = np.zeros(REACH, np.uint64)
    around = np.concatenate([edge, ranks, edge])
    before, after = (np.minimum.reduce([around[i:i + len(ranks)] for i in range(first, first + REACH)]) for first in (0, REACH + 1))
    ends = np.flatnonzero((ranks < before) & (ranks <= after) | (ranks == 0)) + 1
    begins = np.concatenate([[0], ends[:-1]])
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[a:b]), 42) for a, b in zip(begins.tolist(), ends.tolist())],
                      np.uint64).view(np.int64)
    last = np.searchsorted(ends, stop)
    first_words = begins - (stop - sizes)[np.searchsorted(stop, ends)]
    return tuple(np.split(x, last[:-1] + 1) for x in (hashes, first_words, ends - begins))


def _signatures(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of band hashes per paragraph."""
    shingles = np.zeros(len(codes), np.uint64)
    for i in range(SHINGLE):
        # Shingles that run into the next paragraph are dropped below.
        shingles = (shingles ^ np.roll(codes, -i)) * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(31)
    start = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(start, sizes)
    shingles = shingles[place <= np.repeat(sizes, sizes) - SHINGLE]
    start = np.cumsum(sizes - SHINGLE + 1) - (sizes - SHINGLE + 1)
    bands = []
    for band in range(BANDS):
        code = np.full(len(sizes), band, np.uint64)
        for factor in _FACTORS[band * ROWS:(band + 1) * ROWS]:
            mixed = shingles * factor
            code = (code ^ np.minimum.reduceat(mixed ^ mixed >> np.uint64(32), start)) * np.uint64(0xBF58476D1CE4E5B9)
            code ^= code >> np.uint64(29)
        bands.append(code)
    return np.stack(bands, 1).view(np.int64)


def _lines(batch: pd.DataFrame, min_words: int) -> Iterator[tuple[tuple, tuple[int, ...], tuple[list[bytes], ...], np.ndarray]]:
    """Ids, line numbers, words and content hashes of the paragraphs of some documents at a time."""
    for i in range(0, len(batch), 500):
        some = batch.iloc[i:i + 500]
        found = [(id, number, words) for id, text in zip(some["id"], some["text"]) if text
                 for number, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n"))
                 if len(words := line.split()) >= min_words]
        if found:
            ids, numbers, words = zip(*found)
            yield ids, numbers, words, np.array([xxhash.xxh64_intdigest(b" ".join(w), 42) for w in words], np.uint64).view(np.int64)


def _coded(words: tuple[list[bytes], ...]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words in one list, a code for each, and how many each paragraph has."""
    flat = [w for some in words for w in some]
    return flat, np.fromiter(map(zlib.crc32, flat), np.uint64, len(flat)), np.array([len(w) for w in words])


def _banded(docs: DataFrame, text: str, min_words: int) -> DataFrame:
    """``(class, bands)`` of the paragraphs, each text once per batch."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, words, classes in _lines(batch, min_words):
                classes, first = np.unique(classes, return_index=True)
                _, codes, sizes = _coded(tuple(words[i] for i in first))
                yield pd.DataFrame({"class": classes, "bands": list(_signatures(codes, sizes))})

    return docs.select(F.lit(0).alias("id"), F.col(text).alias("text")).mapInPandas(find, "class long, bands array<long>")


def _paragraphs(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """``(id, paragraph, n_words, class)`` of each line with enough words; lines are numbered from 0."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, numbers, words, classes in _lines(batch, min_words):
                yield pd.DataFrame({"id": ids, "paragraph": numbers, "n_words": [len(w) for w in words], "class": classes})

    kind = docs.schema[id].dataType.simpleString()
    return (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
            .mapInPandas(find, f"id {kind}, paragraph int, n_words int, class long"))


def _with_passages(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """The paragraphs with the hashes, first words and lengths of the passages that each is cut into."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, numbers, words, classes in _lines(batch, min_words):
                flat, codes, sizes = _coded(words)
                passages, first_words, lengths = _passages(flat, codes, sizes)
                yield pd.DataFrame({"id": ids, "paragraph": numbers, "n_words": sizes, "class": classes,
                                    "passages": passages, "first_words": first_words, "lengths": lengths})

    kind = docs.schema[id].dataType.simpleString()
    return (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
            .mapInPandas(find, f"id {kind}, paragraph int, n_words int, class long, "
                               f"passages array<long>, first_words array<int>, lengths array<int>"))


def _shingles(docs: DataFrame, text: str, classes: DataFrame) -> DataFrame:
    """``(class, shingles, outline)``: the hashed shingle sets of these classes and their outlines.

    An outline has the set's size and 256 bits, of which each shingle flips one.
    """
    line = F.explode(F.split(F.col(text), "\n")).alias("line")
    words = F.btrim(F.regexp_replace("line", r"[\x20\x09-\x0D]+", " "))
    lines = docs.select(line).select(words.alias("line")).withColumn("class", F.xxhash64("line"))
    found = lines.join(classes, "class", "left_semi").dropDuplicates(["class"]).withColumn("words", F.split("line", " "))
    found = found.select("class", F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size("words") - SHINGLE + 1),
        lambda i: F.xxhash64(F.array_join(F.slice("words", i, SHINGLE), " ")))).alias("shingles"))
    bits = [F.expr(f"aggregate(shingles, 0L, (bits, x) -> if((x & 3) = {i}, bits ^ shiftleft(1L, cast((x >> 2) & 63 as int)), bits))")
            for i in range(4)]
    return found.withColumn("outline", F.struct(F.size("shingles").alias("n"), *[b.alias(f"bits{i}") for i, b in enumerate(bits)]))


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """False only for outlines of sets that can't be similar enough.

    Sets differ in at least as many shingles as their outlines do in bits, and
    similar ones in no more than this share of both sizes.
    """
    apart = sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(1, 4)),
                F.bit_count(F.col(f"{a}.bits0").bitwiseXOR(F.col(f"{b}.bits0"))))
    return apart <= (1 - similarity) / (1 + similarity) * (F.col(f"{a}.n") + F.col(f"{b}.n")) + 1e-6


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of classes whose Jaccard similarity is high enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("class").alias(name), F.col("shingles").alias(f"of_{name}"), F.col("outline").alias(f"like_{name}"))

    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(_may_be_similar("like_a", "like_b", similarity))
            .where(common >= similarity * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def _bucket_members(docs: DataFrame, text: str, min_words: int) -> DataFrame:
    """``(bucket, class, chosen)`` for each bucket of several classes, of which one is chosen.

    Half of the bands at a time are shuffled, which halves the disk that takes.
    """
    signatures, found = stored(_banded(docs, text, min_words), "bands"), []
    for first in (0, BANDS // 2):
        places = signatures.select("class", F.explode(F.slice("bands", first + 1, BANDS // 2)).alias("bucket"))
        buckets = places.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        buckets = stored(buckets.select("bucket", F.when(F.col("bucket") % 2 == 0, F.col("low")).otherwise(F.col("high"))
                                        .alias("chosen")), "buckets")
        found.append(stored(places.join(buckets, "bucket").distinct(), "bucket-members"))
        discard(buckets)
    discard(signatures)
    return found[0].unionByName(found[1])


def _clusters(docs: DataFrame, text: str, similarity: float, min_words: int) -> DataFrame:
    """``(class, component)`` of every paragraph text that is similar to another one."""
    members = _bucket_members(docs, text, min_words)
    compared = stored(members.groupBy("class").agg(F.collect_list("bucket").alias("buckets")), "compared")
    sets = stored(_shingles(docs, text, compared), "shingles")
    links = stored(_similar(members.where("class != chosen").select(F.col("class").alias("a"), F.col("chosen").alias("b")),
                            sets, similarity), "paragraph-links")
    members = members.join(sets.select("class", "outline"), "class")
    known = _still_apart(members, links)
    central = stored(links.unionByName(_similar(_beside_hubs(known, links, similarity), sets, similarity)), "central-links")
    rest = _still_apart(known.select("bucket", "class", "outline", "chosen"), central)
    every = stored(central.unionByName(_similar(_pairs_apart(rest, compared, similarity), sets, similarity)), "all-paragraph-links")
    discard(compared, sets, links, known, central, rest)
    return connected_components(every).withColumnRenamed("node", "class")


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of the buckets that ``links`` leave in several groups, with their ``group`` and that of the chosen class."""
    groups = connected_components(links)

    def grouped(group: str, name: str) -> DataFrame:
        return groups.select(F.col("node").alias(name), F.col("component").alias(group))

    known = stored(members.join(grouped("group", "class"), "class", "left").join(grouped("chosen_group", "chosen"), "chosen", "left")
                   .withColumns({"group": F.coalesce("group", "class"), "chosen_group": F.coalesce("chosen_group", "chosen")}),
                   "grouped-members")
    several = known.where("group != chosen_group").select("bucket").distinct()
    apart = stored(known.join(several, "bucket", "left_semi"), "members-apart")
    discard(known)
    return apart


def _beside_hubs(known: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """Pairs of each bucket's hubs, its classes with the most links so far, and the members of other groups."""
    ends = links.select(F.explode(F.array("a", "b")).alias("class")).groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("n"), "class"))
    hubs = (known.join(ends, "class").withColumn("place", place).where(F.col("place") <= HUBS)
            .select("bucket", F.col("class").alias("b"), F.col("group").alias("b_group"), F.col("outline").alias("like_b")))
    return (known.withColumnsRenamed({"class": "a", "outline": "like_a"}).join(hubs, "bucket")
            .where((F.col("group") != F.col("b_group")) & _may_be_similar("like_a", "like_b", similarity)).select("a", "b"))


def _pairs_apart(known: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """All pairs of a bucket's members in different groups that may be similar, each in one of the buckets they share."""
    placed = known.join(places, "class")
    a, b = (placed.select("bucket", *[F.col(name).alias(f"{name}_{side}") for name in ("class", "group", "buckets")],
                         F.col("outline").alias(f"like_{side}"), (F.col("group") != F.col("chosen_group")).alias(f"apart_{side}"))
            for side in "ab")
    once = ~F.col("apart_b") | (F.col("class_a") < F.col("class_b"))
    first = F.col("bucket") == F.array_min(F.array_intersect("buckets_a", "buckets_b"))
    return (a.where("apart_a").join(b, "bucket")
            .where((F.col("group_a") != F.col("group_b")) & once & _may_be_similar("like_a", "like_b", similarity) & first)
            .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))


def _clustered(paragraphs: DataFrame, clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All paragraphs with their ``cluster``, and the ``first`` place of each cluster of several."""
    rows = stored(paragraphs.join(clusters, "class", "left")
                  .withColumn("cluster", F.coalesce("component", "class")).drop("class", "component"), "clustered")
    first = stored(rows.groupBy("cluster").agg(F.min(F.struct("id", "paragraph")).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1"), "clusters")
    return rows, first


def _is_first(*more: str) -> Column:
    same = F.col("id").eqNullSafe(F.col("first.id"))
    for name in ("paragraph", *more):
        same &= F.col(name) == F.col(f"first.{name}")
    return same


def _paragraph_rows(rows: DataFrame, first: DataFrame, id: str) -> DataFrame:
    return (rows.join(first, "cluster")
            .select(F.col("id").alias(id), "paragraph", "n_words", F.col("first.id").alias("cluster_id"),
                    F.col("first.paragraph").alias("cluster_paragraph"), _is_first().alias("kept")))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    min_words: int = SHINGLE) -> DataFrame:
    """One row per paragraph that has a copy or near-copy anywhere, in its own document too.

    Columns: ``id``, ``paragraph`` (its line, from 0), ``n_words``, ``cluster_id``
    and ``cluster_paragraph`` (the cluster's first paragraph by id and line), and
    ``kept``, true for that first one. Clusters are all that links reach. NULL and
    empty texts have no paragraphs; NULL ids come before all others. Lines of fewer
    than ``min_words`` words (five at least) are no paragraphs.
    """
    return _paragraph_rows(*_clustered(_paragraphs(docs, id, text, min_words), _clusters(docs, text, similarity, min_words)), id)


def repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
            min_words: int = PASSAGE_WORDS) -> DataFrame:
    """The rows of ``near_duplicates``, and one per passage that repeats inside otherwise different paragraphs.

    Two more columns tell where a passage begins: ``first_word``, counted from 0 in
    its paragraph, and ``cluster_word``, the same of the first passage equal to it.
    Both are NULL for whole paragraphs. Paragraphs that aren't kept have no rows for
    their passages, as they repeat as a whole. A long passage has several rows. Lines of fewer than
    ``min_words`` words are neither reported nor searched for passages.
    """
    rows, first = _clustered(_with_passages(docs, id, text, min_words), _clusters(docs, text, similarity, min_words))
    parts = F.explode(F.arrays_zip("passages", "first_words", "lengths")).alias("part")
    passages = stored(rows.join(first, "cluster", "left")
                      .select("cluster", "id", "paragraph", (F.col("first").isNull() | _is_first()).alias("stays"), parts)
                      .select("cluster", "id", "paragraph", "stays", F.col("part.passages").alias("passage"),
                              F.col("part.first_words").alias("first_word"), F.col("part.lengths").alias("n_words")), "passages")
    # Within one cluster only a passage that its paragraph itself repeats is news.
    begin = F.when(F.col("stays"), F.col("first_word"))
    repeated = stored(passages.groupBy("passage").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"),
                                                      F.min(begin).alias("begin"), F.max(begin).alias("end"))
                      .where("low < high or begin < end").select("passage"), "repeated-passages")
    found = stored(passages.where("stays").join(repeated, "passage").drop("cluster", "stays"), "passage-places")
    earliest = stored(found.groupBy("passage").agg(F.min(F.struct("id", "paragraph", "first_word")).alias("first")), "first-passages")
    discard(passages, repeated)
    inside = (found.join(earliest, "passage")
              .select(F.col("id").alias(id), "paragraph", "n_words", F.col("first.id").alias("cluster_id"),
                      F.col("first.paragraph").alias("cluster_paragraph"), _is_first("first_word").alias("kept"),
                      "first_word", F.col("first.first_word").alias("cluster_word")))
    return _paragraph_rows(rows, first, id).unionByName(inside, allowMissingColumns=True)


def drop_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the first paragraph of each cluster left; rows must have distinct ids. Every row stays."""
    gone = (near_duplicates(docs, id, text, similarity).where(~F.col("kept"))
            .groupBy(id).agg(F.collect_set("paragraph").alias("_gone")))
    lines = F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, id, "left").withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n")))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
