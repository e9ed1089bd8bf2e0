"""Removing every passage of ``span`` bytes that occurs anywhere else in the corpus.

Comparing all suffixes of all documents would mean as many rounds over the corpus
as its longest document has bytes. Instead anchors pick out the few places that
need comparing: a passage's anchor is the ``gram`` bytes in it with the lowest
hash, so equal passages have equal anchors at the same place. Anchors that occur
once are dropped. Where an anchor occurs twice in equal surroundings, all passages
around it repeat. The rest, mostly the edges of repeated passages, are cut out as
short segments lined up at the anchor and sorted as a suffix array, column by
column from the right: each round inserts one symbol of every segment and updates
the order of the suffixes and their common prefixes. Passages whose common prefix
with a neighbour reaches ``span`` repeat.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..session import stored

SPAN = 200
GRAM = 100
# Long texts are hashed in pieces of this many bytes.
PIECE = 1 << 20
# Segments that one task sorts, about 300 bytes each.
SEGMENTS_PER_TASK = 20_000

_HASHES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * PIECE + 4 * SPAN, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes ^ hashes >> np.uint64(32)) | np.uint64(1)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return values if size == width else best(values[:size - width], values[width - size:])


def _anchors(pieces: list[tuple[int, int, bytes, int, int]], span: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of all passages that start in ``[first, last)`` of each piece ``(text, offset, bytes, first, last)``.

    Returns text, position in it, hash of the anchor, hash of its surroundings. Of
    equal lowest hashes in a passage all count, so equal passages still agree.
    """
    data = np.frombuffer(b"".join(piece[2] for piece in pieces), np.uint8)
    text, offset, sizes, first, last = (np.array(x) for x in zip(*((t, o, len(b), f, e) for t, o, b, f, e in pieces)))
    stop = np.cumsum(sizes)
    start = stop - sizes
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_HASHES[data] * _powers(_BASE)[:len(data)], out=sums[1:])
    shift = _powers(pow(_BASE, -1, 2**64))
    grams = (sums[gram:] - sums[:-gram]) * shift[:len(data) - gram + 1]
    ranks = _mixed(grams)
    width = span - gram + 1
    lowest = _sliding(ranks, width, np.minimum)
    wanted = np.zeros(len(data) + 1, np.int8)
    np.add.at(wanted, start + first, 1)
    np.add.at(wanted, start + last, -1)
    lowest[np.cumsum(wanted)[:len(lowest)] == 0] = 0
    none = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([none, lowest, none]), width, np.maximum)[:len(ranks)] == ranks)
    piece = np.searchsorted(stop, at, "right")
    left, right = np.maximum(at - span + gram, start[piece]), np.minimum(at + span, stop[piece])
    around = _mixed((sums[right] - sums[left]) * shift[left]) + ((at - left) * 1009 + right - at).astype(np.uint64)
    return text[piece], at - start[piece] + offset[piece], grams[at].view(np.int64), around.view(np.int64)


def _pieces(texts: list[bytes], span: int, gram: int) -> Iterator[list[tuple[int, int, bytes, int, int]]]:
    """The texts in pieces, as many at a time as fit; a piece has the surroundings of all its anchors."""
    some, size = [], 0
    for number, text in enumerate(texts):
        for begin in range(0, len(text) - span + 1, PIECE):
            offset, end = max(0, begin - span), min(len(text), begin + PIECE + 2 * span)
            if some and size + end - offset > PIECE:
                yield some
                some, size = [], 0
            last = min(begin + PIECE, len(text) - span + 1)
            some.append((number, offset, text[offset:end], begin - offset, last - offset))
            size += end - offset
    if some:
        yield some


def find_anchors(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """``(key, pos, gram, around)`` of ``(key, text)``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, last = batch["key"].to_numpy(), (-1, -1)
            for pieces in _pieces([_bytes(t) for t in batch["text"]], span, gram):
                text, pos, grams, around = _anchors(pieces, span, gram)
                found = pd.DataFrame({"text": text, "key": keys[text], "pos": pos, "gram": grams, "around": around})
                # Neighbouring pieces of a long text can both find an anchor at their border.
                found = found.drop_duplicates(["text", "pos"])
                found = found[(found["text"] != last[0]) | (found["pos"] > last[1])]
                last = (text[-1], max(pos[-1], last[1] if text[-1] == last[0] else -1)) if len(text) else last
                yield found.drop(columns="text")

    return texts.mapInPandas(find, "key long, pos int, gram long, around long")


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeated_columns(segments: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each row has ``span`` symbols that another row has at the same column.

    Rows are segments of equal length; symbol 0 equals nothing. First is past last
    for rows without any. The suffixes starting at each column are kept in order
    with the length each shares with the one before it.
    """
    rows, columns = segments.shape
    first, last = np.full(rows, columns), np.full(rows, -1)
    order, shared = np.arange(rows), np.zeros(rows, np.int32)
    for column in range(columns - 1, -1, -1):
        symbols = segments[order, column]
        rank = np.argsort(symbols, kind="stable")
        symbols = symbols[rank]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)) + 1
        updated = np.zeros(rows, np.int32)
        if len(same):
            # The least of what was shared on the way from the suffix before to this one.
            between = np.stack([rank[same - 1] + 1, rank[same] + 1], 1).ravel()
            updated[same] = 1 + np.minimum.reduceat(np.append(shared, 0), between)[::2]
        order, shared = order[rank], updated
        if column <= columns - span:
            long = np.flatnonzero(shared >= span)
            found = order[np.concatenate([long, long - 1])]
            first[found] = column
            last[found] = np.maximum(last[found], column)
    return first, last


def _edges(places: DataFrame, texts: DataFrame, span: int, gram: int, per_task: int) -> DataFrame:
    """``(key, start, end)``: what repeats around anchors that occur in different surroundings.

    ``places`` has one anchor for each of an anchor's surroundings.
    """
    before, width = span - gram, 2 * span - gram
    count = places.count()
    tasks = 1 + 2 * count // per_task
    wanted = places.groupBy("key").agg(F.collect_list("pos").alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, found in zip(batch["key"], batch["text"], batch["places"]):
                text = _bytes(text)
                some = pd.DataFrame({"key": key, "pos": np.asarray(found, np.int32)})
                some["segment"] = [text[max(0, p - before):p + span] for p in some["pos"]]
                some["task"] = [zlib.crc32(text[p:p + gram]) % tasks for p in some["pos"]]
                yield some

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        symbols = np.zeros((len(group), width), np.uint16)
        for row, pos, segment in zip(symbols, group["pos"], group["segment"]):
            begin = before - min(before, pos)
            row[begin:begin + len(segment)] = np.frombuffer(segment, np.uint8)
            row[begin:begin + len(segment)] += 1
        first, last = repeated_columns(symbols, span)
        at = group["pos"].to_numpy() - before
        return pd.DataFrame({"key": group["key"], "start": at + first, "end": at + last + span})[last >= 0]

    segments = (texts.dropDuplicates(["key"]).join(wanted, "key")
                .mapInPandas(cut, "key long, pos int, segment binary, task int"))
    spans = "key long, start int, end int"
    # An anchor found in more surroundings than a task should hold has its passages counted instead.
    segments = stored(segments, "segments")
    crowded = stored(segments.groupBy("task").count().where(F.col("count") > 4 * per_task), "crowded")
    compared = segments.join(crowded, "task", "left_anti").groupBy("task").applyInPandas(compare, spans)
    passages = (segments.join(crowded, "task", "left_semi")
                .select("key", F.greatest(F.col("pos") - before, F.lit(0)).alias("from"), "segment")
                .select("key", "from", "segment", F.explode(F.expr(f"sequence(0, length(segment) - {span})")).alias("at"))
                .select("key", (F.col("from") + F.col("at")).alias("start"),
                        F.md5(F.expr(f"substring(segment, at + 1, {span})")).alias("passage")).distinct())
    passages = stored(passages, "passages")
    repeated = stored(passages.groupBy("passage").count().where("count > 1"), "repeated-passages")
    counted = passages.join(repeated, "passage", "left_semi").select("key", "start", (F.col("start") + span).alias("end"))
    return compared.unionByName(counted)


def find_repeats(docs: DataFrame, text: str = "text", into: str = "repeats", span: int = SPAN, gram: int = GRAM,
                 per_task: int = SEGMENTS_PER_TASK) -> DataFrame:
    """Add ``into``: the byte ranges covered by ``span`` bytes that also start elsewhere in any text.

    The ranges (array of start and exclusive end) are ordered and apart from each
    other, or NULL where nothing repeats. Overlapping occurrences count, and
    repeated rows repeat each other. NULL texts count as empty. All rows and
    columns stay; a column already called ``into`` is replaced. Equal texts are
    known by a 64-bit hash, so they are compared once.
    """
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    texts = docs.select(key.alias("key"), F.col(text).alias("text")).where(F.octet_length(text) >= span)
    anchors = stored(find_anchors(texts, span, gram), "anchors")
    grams = stored(anchors.groupBy("gram").count().where("count > 1").select("gram"), "repeated-grams")
    anchors = stored(anchors.join(grams, "gram", "left_semi"), "repeated-anchors")
    around = stored(anchors.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("pos", "key").alias("pos"), F.min("key").alias("key")), "surroundings")
    several = stored(around.groupBy("gram").count().where("count > 1").select("gram"), "varied-grams")
    edges = _edges(stored(around.join(several, "gram", "left_semi").select("key", "pos"), "edges"), texts, span, gram,
                   per_task)
    whole = anchors.join(around.where("n > 1").select("gram", "around"), ["gram", "around"], "left_semi")
    whole = whole.select("key", F.greatest(F.col("pos") - (span - gram), F.lit(0)).alias("start"),
                         (F.col("pos") + span).alias("end"))
    # Each range starts a new one or lengthens the last.
    joined = F.expr("""aggregate(array_sort(collect_list(struct(start, end))), cast(array() as array<struct<start:int,end:int>>),
        (done, x) -> if(size(done) > 0 and x.start <= element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                                                                greatest(element_at(done, -1).end, x.end) as end))),
            concat(done, array(x))))""")
    ranges = stored(edges.unionByName(whole).distinct().groupBy("key").agg(joined.alias("_ranges"))
                    .withColumnRenamed("key", "_key"), "repeats")
    clipped = F.transform("_ranges", lambda r: F.struct(
        r["start"].alias("start"), F.least(r["end"], F.octet_length(text)).alias("end")))
    return (docs.withColumn("_key", key).join(ranges, "_key", "left").withColumn(into, clipped)
            .drop("_key", "_ranges"))


def without(text: str | None, repeats: list | None) -> bytes:
    """The bytes of ``text`` outside the ranges."""
    data, parts, at = _bytes(text), [], 0
    for r in repeats if repeats is not None else ():
        parts.append(data[at:r["start"]])
        at = r["end"]
    return b"".join([*parts, data[at:]])


def cut_repeats(docs: DataFrame, text: str = "text", span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """``docs`` with all repeated passages cut out of the text; characters cut in half go too.

    All rows stay, also those left with an empty text.
    """
    @F.pandas_udf("string")
    def kept(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([without(t, r).decode("utf-8", "ignore") for t, r in zip(texts, repeats)], dtype=object)

    found = find_repeats(docs, text, "_repeats", span, gram)
    return (found.withColumn(text, F.when(F.col("_repeats").isNull(), F.col(text)).otherwise(kept(text, "_repeats")))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
