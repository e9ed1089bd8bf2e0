"""Ranked search for words: the k best documents of each query, out of an index cut into shards.

The index is cut by documents. A shard holds a few thousand of them, ordered by
length, and per term a list of who holds it how often, compressed in blocks of 128.
Each block states the most occurrences and the shortest document in it, which bound
what any of its documents can score, whatever the rest of the corpus is like.

A shard is searched by Block-Max MaxScore, a window of documents at a time. Terms
whose highest scores together stay below the k-th best score so far cannot lift a
document into the result alone: candidates come from the other, essential terms.
For the remaining terms, the bound of the block in which a candidate would lie
decides whether it can still get there; most blocks are never decompressed. The best
of all shards are merged at the end, so that no task holds more than one shard.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ..session import stored

# Words of a shard's documents; a longer document is a shard of its own.
SHARD_WORDS = 4_000_000
BLOCK = 128
# Documents that are scored together; what they reach raises the bar for the next ones.
WINDOW = 2048
# Queries that a shard answers in one task.
QUERIES_AT_ONCE = 1000

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z lose their case.
_IN_TERM = [chr(b).isalnum() or b > 127 for b in range(256)]
_TERM_BYTES = bytes(b if kept else 32 for b, kept in enumerate(_IN_TERM)).lower()


def terms(text: str | None) -> list[bytes]:
    """The text's terms in order, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class _Numbers(dict):
    """Numbers terms in the order in which they are first met."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all documents with a term: store it, then search it as often as you like.

    One row per shard and term; the row without a term lists the shard's documents.
    """
    kind = docs.schema[id].dataType
    schema = (f"shard long, term string, holders int, last array<int>, most array<int>, shortest array<int>, "
              f"ends array<int>, postings binary, ids array<{kind.simpleString()}>, lengths array<int>")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        numbers, held, lengths, ids = _Numbers(), array("i"), array("i"), []
        for batch in batches:
            kept = []
            for i, one in enumerate(batch.column("text")):
                found = terms(one.as_py())
                if found:
                    held.extend(map(numbers.__getitem__, found))
                    lengths.append(len(found))
                    kept.append(i)
                if len(held) >= SHARD_WORDS:
                    ids.append(batch.column("id").take(pa.array(kept, pa.int32())))
                    yield from _shard(shard, numbers, held, lengths, ids)
                    shard, numbers, held, lengths, ids, kept = shard + 1, _Numbers(), array("i"), array("i"), [], []
            ids.append(batch.column("id").take(pa.array(kept, pa.int32())))
        if held:
            yield from _shard(shard, numbers, held, lengths, ids)

    return docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).mapInArrow(index, schema)


def _shard(shard: int, numbers: dict[bytes, int], held: array, lengths: array, ids: list[pa.Array]) -> Iterator[pa.RecordBatch]:
    """One shard's rows of the index, from the numbers of all terms of its documents in a row."""
    sizes = np.array(lengths, np.int32)
    order = np.argsort(sizes, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    sizes = sizes[order]

    # Sorting by term and document brings the occurrences together that make up a posting.
    found = np.sort(np.array(held, np.int64) << 32 | np.repeat(place, np.array(lengths)))
    first = np.flatnonzero(np.diff(found, prepend=-1))
    term, doc, times = found[first] >> 32, found[first] & 0xFFFFFFFF, np.diff(first, append=len(found))

    lists = np.flatnonzero(np.diff(term, prepend=-1))
    holders = np.diff(lists, append=len(term))
    within = np.arange(len(term)) - np.repeat(lists, holders)
    blocks = np.flatnonzero(within % BLOCK == 0)
    ends = np.append(blocks[1:], len(term))
    steps = np.diff(doc, prepend=0)
    steps[blocks] = doc[blocks]
    packed, widths = _packed(np.stack([steps, times], 1).ravel())
    data_ends = np.cumsum(widths)[2 * ends - 1]

    block_lists = np.append(np.searchsorted(blocks, lists), len(blocks))
    starts = np.append(0, data_ends)[block_lists]
    relative = data_ends - np.repeat(starts[:-1], np.diff(block_lists))

    def per_block(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(block_lists, pa.int32()), pa.array(values, pa.int32()))

    n = len(lists)
    words = pa.array(list(numbers), pa.binary()).cast(pa.string())
    postings = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(starts.astype(np.int32).tobytes()), pa.py_buffer(packed.tobytes())])
    in_order = pa.concat_arrays(ids).take(pa.array(order))
    documents = {"ids": pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), in_order),
                 "lengths": pa.array([sizes], pa.list_(pa.int32()))}
    columns = {"shard": pa.array(np.full(n, shard)), "term": words, "holders": pa.array(holders, pa.int32()),
               "last": per_block(doc[ends - 1]), "most": per_block(np.maximum.reduceat(times, blocks)),
               "shortest": per_block(sizes[doc[blocks]]), "ends": per_block(relative), "postings": postings}
    yield pa.RecordBatch.from_pydict(columns | {name: pa.nulls(n, column.type) for name, column in documents.items()})
    own = {name: pa.nulls(1, column.type) for name, column in columns.items()} | {"shard": pa.array([shard], pa.int64())}
    yield pa.RecordBatch.from_pydict(own | documents)


def _packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values at seven bits a byte, lowest first, with the high bit set where more follow, and each one's bytes."""
    widths = 1 + sum((values >> shift > 0).astype(np.int64) for shift in (7, 14, 21, 28))
    at = np.cumsum(widths) - widths
    packed = np.zeros(int(widths.sum()), np.uint8)
    for i in range(int(widths.max())):
        longer = widths > i
        packed[at[longer] + i] = (values[longer] >> 7 * i & 127) | (widths[longer] > i + 1) * 128
    return packed, widths


def _unpacked(packed: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(packed < 128)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(packed)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, starts)


@dataclass
class _Term:
    """One term's list in a shard, its bounds, and the blocks that had to be decompressed."""

    last: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    postings: np.ndarray
    weight: int
    penalty: np.ndarray = field(repr=False)
    read: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def blocks(self, wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The documents of these blocks, and what one occurrence of the term in a query gives each."""
        for i in wanted:
            if i not in self.read:
                pairs = _unpacked(self.postings[self.ends[i - 1] if i else 0:self.ends[i]]).reshape(-1, 2)
                docs = np.cumsum(pairs[:, 0])
                self.read[i] = docs, self.weight * impact(pairs[:, 1], self.penalty[docs])
        parts = [self.read[i] for i in wanted]
        return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def impact(times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term is worth in a document, but for its weight: more with each occurrence, less the longer the document."""
    return 1_000_000_000 * times // (1000 * times + 8 * penalty)


def length_penalty(lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """100 for a document of average length; three quarters of it change in proportion to the length."""
    return 25 + 75 * lengths.astype(np.int64) * documents // words


def best_documents(query: list[tuple[_Term, int]], size: int, id_rank: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard's ``k`` best documents for the terms and their repeats in the query, equal scores by id."""
    query = sorted(query, key=lambda asked: int(asked[0].bounds.max()) * asked[1])
    # What the terms up to each one can add up to at most.
    reach = np.cumsum([0, *(int(term.bounds.max()) * repeats for term, repeats in query)])
    best, scores, bar = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for low in range(0, size, WINDOW):
        high = min(low + WINDOW, size)
        essential = int(np.searchsorted(reach[1:], bar))
        total = np.zeros(high - low, np.int64)
        for term, repeats in query[essential:]:
            blocks = range(int(np.searchsorted(term.last, low)), min(int(np.searchsorted(term.last, high - 1)) + 1, len(term.last)))
            if len(blocks):
                docs, worth = term.blocks(list(blocks))
                here = slice(*np.searchsorted(docs, [low, high]))
                total[docs[here] - low] += repeats * worth[here]
        found = np.flatnonzero(total)
        for i in range(essential - 1, -1, -1):
            term, repeats = query[i]
            found = found[total[found] + reach[i + 1] >= bar]
            block = np.searchsorted(term.last, found + low)
            inside = block < len(term.last)
            bound = np.where(inside, repeats * term.bounds[np.minimum(block, len(term.last) - 1)], 0)
            hopeful = total[found] + bound + reach[i] >= bar
            found, block = found[hopeful], block[hopeful & inside]
            if len(block):
                docs, worth = term.blocks(np.unique(block).tolist())
                at = np.minimum(np.searchsorted(docs, found + low), len(docs) - 1)
                hit = docs[at] == found + low
                total[found[hit]] += repeats * worth[at[hit]]
        found = found[total[found] >= bar]
        best, scores = np.append(best, found + low), np.append(scores, total[found])
        kept = np.lexsort((id_rank[best], -scores))[:k]
        best, scores = best[kept], scores[kept]
        if len(best) == k:
            bar = max(int(scores[-1]), 1)
    return best, scores


def search(index: DataFrame, queries: DataFrame, k: int = 10, id: str = "item_id", text: str = "text",
           doc_id: str = "doc_id") -> DataFrame:
    """Each query's ``k`` best documents: ``id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores by doc_id.

    Equal rows of ``queries`` are one query. Terms count as often as the query repeats
    them; a query without terms, or whose terms no document holds, finds nothing.
    """
    size = index.where("term IS NULL").agg(F.sum(F.size("ids")).alias("documents"),
                                           F.sum(F.expr("aggregate(lengths, 0L, (n, x) -> n + x)")).alias("words")).first()
    documents, words = size["documents"] or 0, size["words"] or 1

    asked = stored(_query_terms(queries, id, text), "query-terms")
    parts = asked.select("query").distinct().count() // QUERIES_AT_ONCE + 1
    part = F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int").alias("part")
    by_term = asked.groupBy("term", part).agg(F.collect_list(F.struct("query", "repeats")).alias("asked"))
    holders = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("holders").alias("n"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("n") + 1))).cast("long")
    weighted = stored(by_term.join(holders.select("term", weight.alias("weight")), "term"), "weighted-terms")

    lists = index.join(weighted, "term").select(*index.columns, "part", "asked", "weight")
    shards = (index.where("term IS NULL").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    tasks = lists.unionByName(shards, allowMissingColumns=True)
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def answer(shard: pa.Table) -> pa.Table:
        own = shard.filter(pc.is_null(shard["term"]))
        ids = own["ids"][0].values
        penalty = length_penalty(own["lengths"][0].values.to_numpy(), documents, words)
        id_rank = np.empty(len(ids), np.int64)
        id_rank[pc.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        asks: dict[str, list[tuple[_Term, int]]] = {}
        for row in shard.filter(pc.is_valid(shard["term"])).to_batches():
            for i in range(len(row)):
                column = {name: row.column(name)[i] for name in row.schema.names}
                last, most, shortest, ends = (column[c].values.to_numpy() for c in ("last", "most", "shortest", "ends"))
                weight = column["weight"].as_py()
                bounds = weight * impact(most.astype(np.int64), length_penalty(shortest, documents, words))
                term = _Term(last, bounds, ends, np.frombuffer(column["postings"].as_buffer(), np.uint8), weight, penalty)
                for one in column["asked"].as_py():
                    asks.setdefault(one["query"], []).append((term, one["repeats"]))
        found = [(query, *best_documents(parts, len(ids), id_rank, k)) for query, parts in asks.items()]
        return pa.table({"query": pa.array([q for q, best, _ in found for _ in best], pa.string()),
                         "doc": ids.take(pa.array(np.concatenate([best for _, best, _ in found] or [[]]).astype(np.int64))),
                         "score": pa.array(np.concatenate([s for *_, s in found] or [[]]).astype(np.int64))})

    per_shard = tasks.groupBy("shard", "part").applyInArrow(answer, f"query string, doc {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    names = asked.select("query", "id").distinct()
    return (per_shard.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query")
            .select(F.col("id").alias(id), "rank", F.col("doc").alias(doc_id), "score"))


def _query_terms(queries: DataFrame, id: str, text: str) -> DataFrame:
    """``query, id, term, repeats``; a query is known by the digest of its id and text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    name = F.coalesce(F.col(f"`{id}`").cast("string"), F.lit("-"))
    words = F.regexp_extract_all(F.translate(F.col(f"`{text}`"), upper, upper.lower()), F.lit(r"[^\x00-/:-@\[-`{-\x7F]+"), F.lit(0))
    return (queries.select(F.sha2(F.concat(F.octet_length(name).cast("string"), F.lit(":"), name, F.col(f"`{text}`")), 256).alias("query"),
                           F.col(f"`{id}`").alias("id"), words.alias("terms")).dropDuplicates(["query"])
            .select("query", "id", F.explode("terms").alias("term"))
            .groupBy("query", "id", "term").agg(F.count("*").alias("repeats")))
