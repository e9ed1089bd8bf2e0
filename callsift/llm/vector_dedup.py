"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first.
Inverted lists hold the vectors that share three of their nearest pivots, so two
vectors meet when their descriptions have that many in common, and only those
pairs have their cosine computed. The index can miss pairs, never invent them;
``README.md`` has its measured recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.components import connected_components
from ..session import stored

# Vectors looked at for pivots, and pivots taken from them at most.
SAMPLE = 2000
PIVOTS = 256
# Pivots more alike than this would take turns at random in the order of nearness.
PIVOT_COSINE = 0.6
NEAREST = 6
SHARED = 3
COSINE = 0.95


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors as rows, filled with zeros to one width."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector[:width]
    # Dividing by the largest component first keeps the squares from overflowing.
    rows /= np.abs(rows).max(1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, sample: int = SAMPLE) -> np.ndarray:
    """Up to ``pivots`` unit vectors, no two alike, from the ``sample`` vectors whose hash is lowest."""
    found = vectors.select("class", "vector").orderBy("class").limit(sample).toPandas()
    if found.empty:
        return np.zeros((0, 1))
    units = _matrix(found["vector"], max(map(len, found["vector"])))
    kept: list[int] = []
    for i, unit in enumerate(units):
        if len(kept) < pivots and not (units[kept] @ unit > PIVOT_COSINE).any():
            kept.append(i)
    return units[kept]


def inverted_lists(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """``(list, class, vector, near)``: each vector once for every three of its nearest pivots."""
    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                some = batch.iloc[i:i + 1000]
                order = np.argsort(-(_matrix(some["vector"], pivots.shape[1]) @ pivots.T), 1, kind="stable")[:, :nearest]
                near = np.sort(order, 1)
                shared = list(combinations(range(near.shape[1]), min(SHARED, near.shape[1])))
                for places in shared:
                    code = sum(near[:, p].astype(np.int64) << 20 * n for n, p in enumerate(places))
                    yield pd.DataFrame({"list": code, "class": some["class"], "vector": some["vector"], "near": list(near)})

    return vectors.select("class", "vector").mapInPandas(post, "list long, class long, vector array<double>, near array<int>")


def close_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS, nearest: int = NEAREST) -> DataFrame:
    """Pairs ``a < b`` of classes whose vectors meet in the index and have at least this cosine."""
    lists = inverted_lists(vectors, choose_pivots(vectors, pivots), nearest)
    a, b = (lists.select("list", *[F.col(c).alias(f"{side}_{c}") for c in ("class", "vector", "near")]) for side in "ab")
    # A pair that shares more than three pivots meets in several lists; its first one counts.
    first = F.slice(F.array_intersect("a_near", "b_near"), 1, SHARED)
    code = F.aggregate(F.reverse(first), F.lit(0).cast("long"), lambda total, pivot: F.shiftleft(total, 20) + pivot)

    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, product: total + product)

    alike = dot("a_vector", "b_vector") / F.sqrt(dot("a_vector", "a_vector") * dot("b_vector", "b_vector"))
    return (a.join(b, "list").where((F.col("a_class") < F.col("b_class")) & (F.size("a_vector") == F.size("b_vector")))
            .where(code == F.col("list")).where(alike >= cosine).select(F.col("a_class").alias("a"), F.col("b_class").alias("b")))


def near_duplicates(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                    pivots: int = PIVOTS, nearest: int = NEAREST) -> DataFrame:
    """Per input row: ``id``, ``n_links`` to other rows, ``component_id`` and ``kept``.

    Rows link when their cosine, in double precision, is at least ``cosine``;
    ``component_id`` is the smallest id that links reach, and that row is ``kept``.
    Vectors that are NULL, empty, zero or hold a component that is no finite number
    link with nothing. Equal vectors are compared once and count as links of each
    other; they are known by a 64-bit hash. Vectors of different lengths never link.
    """
    value = F.col(vector).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    everything = rows.select(F.col(id).alias("id"), value.alias("vector"))
    everything = stored(everything.withColumn("class", F.when(usable, F.xxhash64("vector"))), "vectors")
    classes = stored(everything.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.first("vector").alias("vector"), F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    links = stored(close_vectors(classes, cosine, pivots, nearest), "vector-links")
    copies = classes.select(F.col("class").alias("b"), "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(copies, "b").groupBy(F.col("a").alias("class")).agg(F.sum("copies").alias("others"))
    groups = connected_components(links).withColumnRenamed("node", "class")
    named = stored(classes.select("class", "id", "copies").join(linked, "class", "left").join(groups, "class", "left")
                   .select("class", "id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "class").alias("component")), "linked-vectors")
    first = stored(named.groupBy("component").agg(F.min("id").alias("component_id")), "vector-groups")
    named = stored(named.join(first, "component").select("class", "n_links", "component_id"), "named-vectors")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (everything.select("id", "class").join(named, "class", "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
