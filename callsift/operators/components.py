"""Connected components of an edge list of any size and shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import discard, stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable. Edges with a NULL end or two
    equal ends join nothing; repeated edges count once.

    Each round every node takes the name of whichever of itself and its
    neighbours hashes lowest, with a new hash each round, and the edges are
    rewritten between names. Even on a chain that leaves about half of the
    names, so the rounds grow with the logarithm of the longest chain; they run
    until no edge is left. Names are then resolved from the last round back.
    Minima are partial aggregates and every join reads stored tables, so a node
    with millions of neighbours is reduced before the shuffle or split after it.
    """
    left, right = F.col(a), F.col(b)
    current = stored(edges.where(left != right)
                     .select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
                     .distinct(), "edges")
    rounds: list[DataFrame] = []
    while not current.isEmpty():
        names = stored(_names(current, len(rounds)), "names")
        rounds.append(names)
        end = lambda side: names.select(F.col("node").alias(side), F.col("name").alias(f"{side}_name"))
        renamed = current.join(end("a"), "a").join(end("b"), "b").where("a_name != b_name")
        fewer = stored(renamed.select(F.least("a_name", "b_name").alias("a"),
                                      F.greatest("a_name", "b_name").alias("b")).distinct(), "edges")
        discard(current)
        current = fewer
    if not rounds:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    resolved = rounds[-1]
    for names in reversed(rounds[:-1]):
        later = resolved.select(F.col("node").alias("name"), F.col("name").alias("last"))
        resolved = names.join(later, "name", "left").select("node", F.coalesce("last", "name").alias("name"))
    resolved = stored(resolved, "resolved")
    discard(current, *rounds)
    smallest = stored(resolved.groupBy("name").agg(F.min("node").alias("component")), "smallest")
    return resolved.join(smallest, "name").select("node", "component")


def _names(edges: DataFrame, salt: int) -> DataFrame:
    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(salt), F.col(node))

    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    lowest = ends.groupBy("node").agg(F.min_by("other", rank("other")).alias("other"),
                                      F.min(rank("other")).alias("other_rank"))
    return lowest.select("node", F.when(F.col("other_rank") < rank("node"), F.col("other"))
                         .otherwise(F.col("node")).alias("name"))
