"""Embedding near duplicates: cells of the E8 lattice, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table, settle
from logpulse.llm.components import connected_components
from logpulse.llm.overlap import mix

#: Vectors in one block of a tile.
BLOCK_VECTORS = 1024


def e8_roots() -> np.ndarray:
    """The 240 shortest vectors of E8: steps from a lattice point to its neighbours."""
    pairs = []
    for (i, j), signs in product(combinations(range(8), 2), product((-1.0, 1.0), repeat=2)):
        root = np.zeros(8)
        root[[i, j]] = signs
        pairs.append(root)
    halves = [np.array(signs) for signs in product((-0.5, 0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(pairs + halves)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row.

    E8 is the integer points with an even sum, and the same shifted by a half.  In
    either half, an odd sum is mended at the coordinate that was rounded furthest.
    """
    found = []
    for shift in (0.0, 0.5):
        rounded = np.round(points - shift)
        error = points - shift - rounded
        worst = np.abs(error).argmax(1)
        rows = np.arange(len(points))
        odd = rounded.sum(1) % 2 != 0
        rounded[rows, worst] += odd * np.where(error[rows, worst] >= 0, 1.0, -1.0)
        found.append(rounded + shift)
    far = [((points - f) ** 2).sum(1) for f in found]
    return np.where((far[0] <= far[1])[:, None], found[0], found[1])


class LatticeCells:
    """Cells of unit vectors: in each table, the own one and the nearest neighbours."""

    def __init__(self, tables: int, probes: int, scale: float, seed: int):
        self.tables, self.probes, self.scale, self.seed = tables, probes, scale, seed
        self.roots = e8_roots()
        self.projections: dict[int, np.ndarray] = {}

    def __call__(self, units: np.ndarray) -> np.ndarray:
        size = units.shape[1]
        if size not in self.projections:
            rng = np.random.default_rng([self.seed, size])
            self.projections[size] = rng.standard_normal((self.tables, size, 8)) * self.scale
        keys = []
        for table, projection in enumerate(self.projections[size]):
            points = units @ projection
            own = nearest_e8(points)
            steps = np.argsort(-((points - own) @ self.roots.T), axis=1, kind="stable")[:, :self.probes]
            cells = np.concatenate([own[:, None], own[:, None] + self.roots[steps]], axis=1)
            key = mix(np.full(cells.shape[:2], size * self.tables + table + 1, np.uint64))
            for coordinate in np.moveaxis((2 * cells).astype(np.int64).astype(np.uint64), 2, 0):
                key = mix(key + coordinate)
            keys.append(key)
        return np.concatenate(keys, axis=1).astype(np.int64)


def _with_cells(cells_of: LatticeCells):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["vector"].map(len)
            for _, rows in batch.groupby(sizes):
                vectors = np.stack(rows["vector"]).astype(float)
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                yield rows.assign(cells=list(cells_of(units)))

    return run


def similar_vectors(units: np.ndarray, cells: np.ndarray, copies: np.ndarray, cell: int, cosine: float,
                    blocks: np.ndarray | None) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For the vectors of one cell: links counted here, and links that connect all similar ones.

    A pair that meets in several cells is counted in the smallest of them.  With
    `blocks`, only vectors of different blocks are compared.
    """
    counts, links, root = np.zeros(len(units), np.int64), [], np.arange(len(units))
    for i in range(len(units) - 1):
        near = units[i + 1:] @ units[i] >= cosine
        if blocks is not None:
            near &= blocks[i + 1:] != blocks[i]
        others = np.flatnonzero(near) + i + 1
        if not len(others):
            continue
        common = np.isin(cells[others], cells[i])
        here = others[np.where(common, cells[others], np.iinfo(np.int64).max).min(1) == cell]
        counts[i] += copies[here].sum()
        counts[here] += copies[i]
        for j in others:
            if root[i] != root[j]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return counts, links


def _compare(cosine: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for cell, members in rows.groupby("cell"):
            vectors = np.stack(members["vector"]).astype(float)
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            blocks = members["block"].to_numpy() if key[1] != key[2] else None
            nodes = members["node"].to_numpy()
            counts, links = similar_vectors(units, np.stack(members["cells"]), members["copies"].to_numpy(), cell,
                                            cosine, blocks)
            found += [(nodes[i], nodes[i], counts[i]) for i in np.flatnonzero(counts)]
            found += [(nodes[i], nodes[j], 0) for i, j in links]
        return pd.DataFrame(found, columns=["a", "b", "links"])

    return run


def similar_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9,
                       tables: int = 8, probes: int = 3, scale: float = 0.9, seed: int = 3) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`, and group what the links connect.

    Returns (vec_id, n_links, component_id, kept): a row for each row of `vectors`.

    Equal vectors are compared once and count as often as they stand there.  In each of
    `tables` tables a random projection to eight dimensions, times `scale`, is
    decoded to the E8 lattice; a vector joins the cell of its nearest point and of
    `probes` points around it.  Vectors that share a cell are compared in double
    precision, large cells in tiles.  No link is wrong; a link is missed if
    the two vectors share no cell in any table.

    Vectors that are null, empty or zero, or hold a null or non-finite component, and
    vectors of different lengths, link with nothing.  Repeated rows link with
    each other.
    """
    values = F.col(embedding).cast("array<double>")
    sound = (F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(values, lambda x: x != 0))
    hashed = F.when(F.coalesce(sound, F.lit(False)), F.xxhash64(F.col(embedding)))
    rows = settle(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"),
                                 hashed.alias("node")), "vectors")
    distinct = (rows.where(F.col("node").isNotNull()).groupBy("node")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    kind = rows.schema["vector"].dataType.simpleString()
    placed = settle(distinct.mapInPandas(_with_cells(LatticeCells(tables, probes, scale, seed)),
                                         f"node long, copies long, vector {kind}, cells array<long>"), "vector-cells")
    members = placed.select("*", F.explode(F.array_distinct("cells")).alias("cell"))
    sizes = settle(placed.select(F.explode(F.array_distinct("cells")).alias("of_cell")).groupBy("of_cell")
                   .agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"), F.count(F.lit(1)).alias("size"))
                   .where(F.col("size") > 1), "cell-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    groups = F.lit(max(1, total // (4 * BLOCK_VECTORS)))
    tiles = (members.join(sizes, F.col("cell") == F.col("of_cell"))
             .withColumn("block", F.pmod("node", "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.when(F.col("blocks") == 1, F.pmod("cell", groups)).otherwise(F.col("cell")).alias("tile"),
                     F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     "cell", "block", "node", "copies", "vector", "cells"))
    found = settle(tiles.groupBy("tile", "low", "high").applyInPandas(_compare(cosine), "a long, b long, links long"),
                   "vector-links")
    counts = found.groupBy(F.col("a").alias("of_node")).agg(F.sum("links").alias("links"))
    labels = connected_components(found.select("a", "b")).withColumnRenamed("node", "of_label")
    known = settle(
        placed.select("node", "copies")
        .join(counts, F.col("node") == F.col("of_node"), "left")
        .join(labels, F.col("node") == F.col("of_label"), "left")
        .select(F.col("node").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("group")), "vector-groups")
    linked = rows.select("vec_id", "node").join(known, F.col("node") == F.col("of"), "left")
    smallest = settle(linked.where(F.col("group").isNotNull()).groupBy(F.col("group").alias("of_group"))
                      .agg(F.min("vec_id").alias("first_id")), "vector-heads")
    component = F.coalesce("first_id", "vec_id")
    return (linked.join(smallest, F.col("group") == F.col("of_group"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9."""
    python_ready(spark)
    return similar_embeddings(read_table(spark, tables_dir, "embeddings"))
