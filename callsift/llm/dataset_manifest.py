"""Merkle trees over a dataset: one digest that vouches for every row, and a proof of each row's place in it.

The rows of one source are the leaves of a tree whose runs of 16 nodes become one
parent each; the roots of all sources are in turn the leaves of the dataset's tree.

The trees are computed by time-forward processing. Nodes are labelled by level and
place, so that a parent always comes after its children. A priority queue ordered
by label holds the digests on their way to parents; what is due within a subtree of
4,096 leaves is queued in the task that holds it, and what is due later goes to a
stored table from which the next sweep takes its nodes. A sweep in reverse then hands each
node's path to the root down to its children, until every leaf has its own. A
source of any size is thus the work of many tasks, none of which holds more than
one subtree.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import stored

FANOUT = 16
# Nodes that one task sweeps at a time: a power of FANOUT.
SUBTREE = FANOUT ** 3

NODES = "tree string, place long, size long, digest string"


def row_digest(*fields: str) -> Column:
    """SHA-256, in hex, of the fields in order: each ``-`` if NULL, else its UTF-8 length, a colon and its text."""
    def text(field: str) -> Column:
        value = F.col(field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(text, fields)), 256)


def manifest(rows: DataFrame, digest: str = "leaf", tree: str = "source", order: str = "doc_id",
             subtree: int = SUBTREE) -> DataFrame:
    """``rows`` with ``subroot``, ``root``, and the proof that leads from ``digest`` to the root.

    The proof is two arrays, ``before`` and ``after``, with an entry per level from
    the leaf up: the digests, joined, of the siblings on either side; :func:`folded`
    follows it. Leaves ascend by ``order`` within their ``tree``, and trees by name,
    NULL first in both. Rows with equal ``order`` are placed by digest, and every
    repeated row is a leaf of its own. A lone leaf is its tree's root and has an
    empty proof. Columns already called like the new ones are replaced; no rows give
    no rows. ``subtree``, a power of 16, is how many nodes one task holds at a time.
    """
    added = ("subroot", "root", "before", "after")
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in added]).alias("row"),
                         _tree_name(F.col(f"`{tree}`")).alias("tree"), F.col(f"`{order}`").alias("order"),
                         F.col(f"`{digest}`").alias("digest"))
    leaves = _placed(packed, "order", "digest").drop("order")
    rounds = _climb(leaves, subtree)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))

    upper = _climb(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                           F.col("subroot").alias("digest")), "name"), subtree)
    no_siblings = F.array().cast("array<string>")
    root = upper[-1].select("tree", "place", F.col("digest").alias("root"),
                            no_siblings.alias("before"), no_siblings.alias("after"))
    above = _descend(upper, root, subtree).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after")
    proofs = _descend(rounds, above, subtree)
    roots = subroots.withColumn("of", F.lit("")).join(root.select(F.col("tree").alias("of"), "root"), "of").drop("of")
    return proofs.join(roots, "tree").select("row.*", *added)


def folded(digest: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), digest,
                       lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def siblings(before: Column, after: Column) -> Column:
    """All digests of a proof as one text, level by level and left to right."""
    return F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), "")


def _tree_name(name: Column) -> Column:
    """The name as a text that is never NULL and keeps the order, NULL first."""
    return F.when(name.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), name.cast("string")))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``size``.

    Rows are sorted over all tasks; each task's share of a tree then starts where the
    shares before it end. Only one number per task and tree is summed up in order.
    """
    row = F.monotonically_increasing_id()
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("share"), row.alias("nth")), "manifest-leaves")
    shares = ranged.groupBy("tree", "share").agg(F.count("nth").alias("n"), F.min("nth").alias("first"))
    in_tree = Window.partitionBy("tree")
    shares = shares.select("tree", "share", (F.sum("n").over(in_tree.orderBy("share")) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(in_tree).alias("size"))
    return (ranged.join(shares, ["tree", "share"])
            .withColumn("place", F.col("nth") + F.col("shift")).drop("share", "nth", "shift"))


def _climb(leaves: DataFrame, subtree: int) -> list[DataFrame]:
    """The nodes that each sweep starts from, leaves first; the last table holds the root of every tree."""
    def sweep(nodes: pd.DataFrame) -> pd.DataFrame:
        ordered = nodes.sort_values("place")
        size = int(ordered["size"].iloc[0])
        top = _forward(ordered["digest"].tolist(), min(size, subtree))[-1][0]
        return pd.DataFrame({"tree": [ordered["tree"].iloc[0]], "place": [int(ordered["place"].iloc[0]) // subtree],
                             "size": [-(-size // subtree)], "digest": [top]})

    rounds = [leaves]
    while True:
        nodes = rounds[-1].select("tree", "place", "size", "digest", F.expr(f"place div {subtree}").alias("subtree"))
        rounds.append(stored(nodes.groupBy("tree", "subtree").applyInPandas(sweep, NODES), "manifest-nodes"))
        if rounds[-1].where("size > 1").isEmpty():
            return rounds


def _descend(rounds: list[DataFrame], paths: DataFrame, subtree: int) -> DataFrame:
    """The leaves with ``before`` and ``after``, given both for the root of every tree."""
    def sweep(nodes: pa.Table, path: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        top = [path[side][0].as_py() for side in ("before", "after")]
        size = min(nodes["size"][0].as_py(), subtree)
        found = _backward(_forward(nodes["digest"].to_pylist(), size), *top)
        for name, side in zip(("before", "after"), zip(*found)):
            nodes = nodes.append_column(name, pa.array(side, pa.list_(pa.string())))
        return nodes.drop_columns(["subtree"])

    for nodes in reversed(rounds[:-1]):
        keyed = nodes.withColumn("subtree", F.expr(f"place div {subtree}"))
        result = nodes.withColumns({side: F.array().cast("array<string>") for side in ("before", "after")}).schema
        above = paths.select("tree", F.col("place").alias("subtree"), "before", "after")
        paths = (keyed.groupBy("tree", "subtree").cogroup(above.groupBy("tree", "subtree"))
                 .applyInArrow(sweep, result))
    return paths


def _forward(digests: list[str], size: int) -> list[list[str]]:
    """The digests of a subtree level by level, from those given up to its single top node.

    ``size`` is that of a whole subtree even where the last of a larger tree has
    fewer nodes: as others lie beside it, even a lone node gets its parents.
    """
    height, left = 0, size
    while left > 1:
        height, left = height + 1, -(-left // FANOUT)
    levels: list[list[str]] = [digests, *([] for _ in range(height))]
    # In order of their labels, the leaves' messages already form a heap.
    queue = [(1, i // FANOUT, i, digest) for i, digest in enumerate(digests)] if height else []
    while queue:
        level, place = label = queue[0][:2]
        due = []
        while queue and queue[0][:2] == label:
            due.append(heappop(queue)[3])
        digest = sha256("".join(due).encode()).hexdigest()
        levels[level].append(digest)
        if level < height:
            heappush(queue, (level + 1, place // FANOUT, place, digest))
    return levels


def _backward(levels: list[list[str]], before: list[str], after: list[str]) -> list[tuple[list[str], list[str]]]:
    """The path of each lowest node to the root, given that of the subtree's top node."""
    paths = [(before, after)]
    for nodes in reversed(levels[:-1]):
        below = []
        for i in range(len(nodes)):
            run, (before, after) = i - i % FANOUT, paths[i // FANOUT]
            below.append((["".join(nodes[run:i]), *before], ["".join(nodes[i + 1:run + FANOUT]), *after]))
        paths = below
    return paths
