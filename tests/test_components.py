"""Connected components against union-find, on the shapes that slow label passing down."""

from __future__ import annotations

import random

import pytest

from callsift.operators.components import connected_components


def _union_find(edges):
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def _chain(order):
    return list(zip(order, order[1:]))


SHAPES = {
    "ascending chain": _chain(range(1000)),
    "chain with its smallest node last": _chain([*range(1, 1000), 0]),
    "shuffled chain": _chain(random.Random(5).sample(range(1000), 1000)),
    "hub": [(500, i) for i in range(1000)],
    "random pairs, repeats, loops and nulls": [
        *((random.Random(i).randrange(400), random.Random(-i).randrange(400)) for i in range(1, 200)),
        (1, 2), (2, 1), (1, 2), (7, 7), (None, 3), (3, None)],
    "no edge": [],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_components_match_union_find(spark, shape):
    edges = spark.createDataFrame(SHAPES[shape], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == _union_find(SHAPES[shape])
