"""Near copies among embeddings, searched with an inverted multi-index.

Each vector is split into halves, and each half has its own codebook of centroids.  A pair of centroids is a cell of
the product grid, so two small codebooks make a very fine grid.  Every vector is indexed in the cell nearest to it and
then visits the cells around it in order of distance, as many as the target recall needs.  Vectors that meet in a cell
are compared exactly, so nothing below the threshold is ever linked.

How many cells to visit is measured on the index itself: sample vectors are turned by exactly the threshold angle in
random directions, the hardest partners to find, and the count is the smallest that reaches enough of their cells.

Exact copies are merged before the search and counted again after it, so a vector that repeats a million times is
compared once.  Full cells are split into blocks of bounded size.  A block reports for each vector how many partners
it has there and one link to the smallest vector that it reaches within the block, so the output never holds all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.operators.components import connected_components
from frisk.session import stored
from frisk.sources.tables import read_table

MIN_COSINE = 0.9
TARGET_RECALL = 0.99
SAMPLE_VECTORS = 20_000
CELL_VECTORS = 400
MAX_CENTROIDS = 512
BLOCK_VECTORS = 2000


def unit_rows(vectors: pd.Series, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one in double precision, and which of the rows are usable.

    Null and zero vectors, those with null or non-finite components, and those of another length are not.
    """
    usable = np.array([v is not None and len(v) == dims for v in vectors], bool)
    x = np.zeros((len(vectors), dims))
    if usable.any():
        x[usable] = np.array([np.asarray(v, float) for v in vectors[usable]])
    usable &= np.isfinite(x).all(axis=1)
    x[~usable] = 0
    x /= np.maximum(np.abs(x).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    norms = np.linalg.norm(x, axis=1)
    usable &= norms > 0
    return x / np.where(usable, norms, 1)[:, None], usable


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids ** 2).sum(1)


def codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centroids by k-means from random starts; empty clusters keep their place."""
    centroids = x[rng.choice(len(x), size, replace=False)].copy()
    for _ in range(rounds):
        nearest = squared_distances(x, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=size)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the number of cells that each vector visits."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int

    @property
    def dims(self) -> int:
        return sum(h.shape[1] for h in self.halves)

    def traverse(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each row, nearest first.

        The pair of the i-th and j-th nearest centroids has at least ``i * j`` pairs before it or level with it, so
        only pairs with ``i * j <= visits`` can be among the nearest.
        """
        size, cut = len(self.halves[0]), self.halves[0].shape[1]
        distances = [squared_distances(part, h) for part, h in zip((x[:, :cut], x[:, cut:]), self.halves)]
        order = [d.argsort(axis=1, kind="stable") for d in distances]
        ranked = [np.take_along_axis(d, o, 1) for d, o in zip(distances, order)]
        i, j = np.array([(i, j) for i in range(size) for j in range(size) if (i + 1) * (j + 1) <= visits]).T
        near = (ranked[0][:, i] + ranked[1][:, j]).argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(order[0], i[near], 1) * size + np.take_along_axis(order[1], j[near], 1)


def fit_index(sample: np.ndarray, rows: int, min_cosine: float, recall: float, seed: int = 1) -> MultiIndex:
    """Fit codebooks for ``rows`` vectors on unit vectors, and the visits that reach ``recall`` at ``min_cosine``."""
    rng = np.random.default_rng(seed)
    size = int(np.clip(np.sqrt(rows / CELL_VECTORS), 1, min(MAX_CENTROIDS, len(sample))))
    cut = sample.shape[1] // 2
    index = MultiIndex((codebook(sample[:, :cut], size, rng), codebook(sample[:, cut:], size, rng)), 1)
    tried = sample[:2000]
    aside = rng.normal(size=tried.shape)
    aside -= (aside * tried).sum(1)[:, None] * tried
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = min_cosine * tried + np.sqrt(1 - min_cosine ** 2) * aside
    homes = index.traverse(partners, 1)
    visits = 1
    while visits < size ** 2 and (index.traverse(tried, visits) == homes).any(axis=1).mean() < recall:
        visits = min(size ** 2, visits + max(1, visits // 4))
    return MultiIndex(index.halves, visits)


@dataclass(frozen=True)
class Side:
    """Vectors of a block: their rows, for how many partners each counts, and the cells it visits, its own first."""

    units: np.ndarray
    rows: np.ndarray
    copies: np.ndarray
    cells: list[np.ndarray]


def compare_block(probes: Side, members: Side, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, partners found for it in the block, smallest row it reaches in the block) for linked rows.

    Probes count the members that they find.  A member counts a probe only where it does not visit the probe's own
    cell itself, so each link counts once at either end, whichever of the two found it.
    """
    p_rows, m_rows = probes.rows, members.rows
    linked = (probes.units @ members.units.T >= min_cosine) & (p_rows[:, None] != m_rows)
    partners, others = linked @ members.copies, np.zeros(len(m_rows), np.int64)
    if linked.any():
        homes, met = np.array([c[0] for c in probes.cells]), np.flatnonzero(linked.any(axis=0))
        visited = np.array([members.cells[m] for m in met])
        for home in np.unique(homes[linked.any(axis=1)]):
            unseen = met[~(visited == home).any(axis=1)]
            at = np.flatnonzero(homes == home)
            others[unseen] += probes.copies[at] @ linked[np.ix_(at, unseen)]
    p, m = np.flatnonzero(partners), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(p, m)]
    p_low, m_low, top = p_rows[p].copy(), m_rows[m].copy(), np.iinfo(np.int64).max
    while len(p):
        new_p = np.minimum(p_low, np.where(linked, m_low, top).min(axis=1))
        new_m = np.minimum(m_low, np.where(linked, new_p[:, None], top).min(axis=0))
        if (new_p == p_low).all() and (new_m == m_low).all():
            break
        p_low, m_low = new_p, new_m
    return (np.concatenate([p_rows[p], m_rows[m]]), np.concatenate([partners[p], others[m]]),
            np.concatenate([p_low, m_low]))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows at ``min_cosine`` or more, ``component_id`` is the smallest ``vec_id`` reachable
    over links, and ``kept`` marks the row that carries it.  Unusable vectors link with nothing.  Repeated rows link
    with each other.
    """
    hashes = {"hash": F.xxhash64("embedding"), "hash2": F.xxhash64(F.lit(2), "embedding")}
    rows = stored(vectors.select("vec_id", "embedding").withColumns(
        {"row": F.monotonically_increasing_id(), **hashes}), "vectors")
    groups = rows.groupBy(*hashes).agg(F.min("row").alias("leader"), F.count("*").alias("copies"))
    copied = stored(rows.join(groups, [*hashes]).select("vec_id", "row", "leader", "copies"), "copies")
    distinct = stored(rows.select("row", "embedding").join(
        copied.where("row = leader").select("row", "copies"), "row"), "distinct")
    chosen = distinct.where("embedding is not null").orderBy(F.xxhash64("row")).limit(
        SAMPLE_VECTORS).toPandas()["embedding"]
    dims = int(chosen.map(len).mode().max()) if len(chosen) else 0
    sample, usable = unit_rows(chosen, dims)
    if not usable.any():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    index = fit_index(sample[usable], distinct.count(), min_cosine, recall)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000].reset_index(drop=True)
                x, usable = unit_rows(part["embedding"], dims)
                if usable.any():
                    yield part[usable].assign(cells=list(index.traverse(x[usable], index.visits)))

    kind = rows.schema["embedding"].dataType.simpleString()
    found = stored(distinct.select("row", "embedding", "copies").mapInPandas(
        visit, f"row long, embedding {kind}, copies long, cells array<long>"), "visits")
    members = found.select("row", "embedding", "copies", "cells", F.get("cells", F.lit(0)).alias("cell"))
    probes = found.select("row", "embedding", "copies", F.slice("cells", 1, 1).alias("cells"), F.explode("cells").alias("cell"))
    blocks = lambda side, name: side.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias(name))
    splits = blocks(members, "m_blocks").join(blocks(probes, "p_blocks"), "cell")

    def dealt(side: DataFrame, own: str, other: str, probe: bool) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        own_block = F.pmod(F.xxhash64("row"), F.col(f"{own}_blocks")).alias(f"{own}_block")
        return side.join(splits, "cell").select(
            "cell", own_block, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(
                f"{other}_block"), "row", "embedding", "copies", "cells", F.lit(probe).alias("probe"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        side = lambda rows: Side(unit_rows(rows["embedding"], dims)[0], rows["row"].to_numpy(), rows["copies"].to_numpy(),
                                 rows["cells"].tolist())
        return pd.DataFrame(dict(zip(("row", "partners", "lowest"), compare_block(
            side(group[group["probe"]]), side(group[~group["probe"]]), min_cosine))))

    met = stored(dealt(members, "m", "p", False).unionByName(dealt(probes, "p", "m", True)).groupBy(
        "cell", "m_block", "p_block").applyInPandas(compare, "row long, partners long, lowest long"), "links")
    partners = met.groupBy("row").agg(F.sum("partners").alias("partners"))
    components = connected_components(met, "row", "lowest").withColumnRenamed("node", "row")
    linked = found.select("row").join(partners, "row", "left").join(components, "row", "left").select(
        F.col("row").alias("leader"), F.coalesce("partners", F.lit(0)).alias("partners"),
        F.coalesce("component", "row").alias("component"))
    # Unusable vectors have no row in ``linked``: they do not link with their copies either.
    named = copied.join(linked, "leader", "left").select(
        "vec_id", F.coalesce(F.col("partners") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "row").alias("component"))
    lowest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(lowest, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
