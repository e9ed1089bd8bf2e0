"""Manifest: digests and proofs equal those of a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from callsift.llm.dataset_manifest import folded, manifest, row_digest, siblings

SCHEMA = "doc_id long, source string, text string, before string, place int, tree string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings, the plain way."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % 16
            proofs[leaf] += [d for i, d in enumerate(nodes[run:run + 16], run) if i != place]
        nodes = [_hash("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], proofs


@pytest.mark.parametrize("subtree", [16, 4096])
def test_manifest_equals_a_tree_built_node_by_node(spark, subtree):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "ä": 300}
    sizes |= {f"s{i}": 1 for i in range(20)}
    rows = [(1000 * j + i, source, [None, "", "Text", "é\n"][i % 4], "x", 1, "y")
            for j, (source, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    out = manifest(docs.withColumn("leaf", row_digest("doc_id", "source", "text")), subtree=subtree)
    out = out.select("*", siblings(F.col("before"), F.col("after")).alias("proof"),
                     folded(F.col("leaf"), F.col("before"), F.col("after")).alias("folded"),
                     folded(F.lit("0" * 64), F.col("before"), F.col("after")).alias("forged"))
    got = {r["doc_id"]: r for r in out.collect()}
    assert len(got) == len(rows)

    trees: dict = {}
    for doc_id, source, text, *_ in rows:
        fields = [str(doc_id), source, text]
        leaf = _hash("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))
        trees.setdefault(source, []).append((doc_id, leaf))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: _tree([leaf for _, leaf in sorted(trees[s])]) for s in order}
    root, upper = _tree([subroots[s][0] for s in order])
    for above, source in zip(upper, order):
        subroot, proofs = subroots[source]
        for (doc_id, leaf), proof in zip(sorted(trees[source]), proofs):
            row = got[doc_id]
            assert (row["leaf"], row["subroot"], row["root"]) == (leaf, subroot, root)
            assert row["proof"] == "".join(proof + above)
            assert row["folded"] == root != row["forged"]
            assert (row["place"], row["tree"]) == (1, "y")


def test_repeated_rows_are_leaves_of_their_own_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "a", "t", "", 0, "")] * 3 + [(None, None, None, None, None, None)], SCHEMA)
    leaves = docs.withColumn("leaf", row_digest("text"))
    rows = manifest(leaves).collect()
    leaf = _hash("1:t")
    assert sorted(r["subroot"] for r in rows) == sorted([_hash(leaf * 3)] * 3 + [_hash("-")])
    assert len({r["root"] for r in rows}) == 1
    assert manifest(leaves.limit(0)).collect() == []
