"""Vector groups against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from callsift.llm.vector_dedup import near_duplicates


def _vectors():
    """Made-up vectors: clusters of different tightness, copies, and rows that can't have a cosine."""
    rng = np.random.default_rng(4)
    rows = [(c + rng.normal(0, s, 32)).tolist() for c in rng.normal(0, 1, (40, 32)) for s in (0, 0, .05, .1, .15, .2)]
    return [*rows, [2 * x for x in rows[0]], None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32,
            [None] * 32, [1.0, 2.0], [1.0, 2.0], [1e300] * 32, [1.0] * 32]


def test_links_and_groups(spark):
    vectors = _vectors()
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, copies int")
    got = {r["vec_id"]: r for r in near_duplicates(docs).collect()}
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i]) / max(map(abs, vectors[i])) for i in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = {i: {j for j in usable if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95} for i in usable}
    found = sum(r["n_links"] for r in got.values())
    assert all(r["n_links"] <= len(links.get(i, ())) for i, r in got.items())
    assert found >= 0.9 * sum(map(len, links.values()))
    for i, r in got.items():
        assert r["component_id"] <= i and r["kept"] == (r["component_id"] == i)
        assert r["n_links"] or r["component_id"] == i
    assert near_duplicates(docs.limit(0)).count() == 0


def test_recall_on_the_embeddings_table(spark, small_dir, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = rows.unionByName(rows.selectExpr("vec_id + 1000000 as vec_id", "transform(embedding, (x, i) -> cast(x + 0.03 * sin(i * vec_id) as float)) as embedding", "label"))
    table = rows.toPandas()
    units = np.stack(table["embedding"]).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = int((units @ units.T >= 0.95).sum()) - len(units)
    found = near_duplicates(rows).agg({"n_links": "sum"}).first()[0]
    assert linked > 1000 and 0.9 * linked <= found <= linked
