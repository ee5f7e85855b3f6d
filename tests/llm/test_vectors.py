"""Links between embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from frisk.llm import vectors
from frisk.llm.vectors import fit_index, link_vectors, unit_rows

SCHEMA = "vec_id long, embedding array<float>, row string"


def clustered(n: int, dims: int, spread: float, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 5, dims))
    return (centres[rng.integers(0, len(centres), n)] + spread * rng.normal(size=(n, dims))).astype(np.float32)


def all_pairs(x: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    low = np.arange(len(x))
    for _ in range(len(x)):
        new = np.minimum(low, np.where(linked, low, len(x)).min(axis=1))
        if (new == low).all():
            break
        low = new
    return linked.sum(axis=1), low


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 60)
    x = clustered(700, 16, 0.22, 1)
    x[300:420] = x[5]
    x[420:430] = x[6]
    count, low = all_pairs(x, 0.9)
    assert count.max() > 3
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], SCHEMA)
    got = link_vectors(df, recall=1.0).toPandas().sort_values("vec_id")
    assert (got["n_links"].to_numpy() == count).all() and (got["component_id"].to_numpy() == low).all()
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()


def test_links_count_at_both_ends(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 5)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 24))
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(1)[:, None] * x / (x ** 2).sum(1)[:, None]
    aside *= (np.linalg.norm(x, axis=1) / np.linalg.norm(aside, axis=1))[:, None]
    pairs = np.concatenate([x, 0.92 * x + (1 - 0.92 ** 2) ** 0.5 * aside])
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(pairs)], SCHEMA)
    n = link_vectors(df, recall=0.6).toPandas().sort_values("vec_id")["n_links"].to_numpy()
    assert (n[:1500] == n[1500:]).all() and 1000 < n[:1500].sum() < 1500


def test_recall_of_the_visited_cells():
    x = clustered(6000, 32, 0.25, 2)
    unit, _ = unit_rows(pd.Series(list(x)), 32)
    vectors_per_cell, vectors.CELL_VECTORS = vectors.CELL_VECTORS, 30
    index = fit_index(unit, len(unit), 0.9, 0.95)
    vectors.CELL_VECTORS = vectors_per_cell
    assert index.visits < len(index.halves[0]) ** 2 / 2
    linked = np.argwhere(unit[:1000] @ unit.T >= 0.9)
    homes, visited = index.traverse(unit, 1)[:, 0], index.traverse(unit[:1000], index.visits)
    found = (visited[linked[:, 0]] == homes[linked[:, 1], None]).any(axis=1)
    assert found[linked[:, 0] != linked[:, 1]].mean() >= 0.95


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(3, [1.0, 0.0]), (2, [2.0, 0.1]), (2, [2.0, 0.1]), (None, [0.0, 1.0]), (5, None), (12, None), (6, [0.0, 0.0]), (13, [0.0, 0.0]),
            (7, [nan, 1.0]), (8, [1.0]), (9, [None, 1.0]), (10, []), (11, [-1e30, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in link_vectors(df).collect())
    assert got == [(0, 0, 0), (2, 2, 2), (2, 2, 2), (3, 2, 2), *[(i, 0, i) for i in range(5, 14)]]
    assert link_vectors(df.limit(0)).count() == 0
    assert link_vectors(df.where("vec_id = 5")).first()["kept"]
