"""Near-duplicate embedding detection using locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table randomly projects a unit vector onto several 8-dimensional spaces and decodes each
projection to its nearest E8 point (Conway and Sloane, 1982). Together, those points identify the
vector's cell (hash bucket). The vector also probes the neighbouring cells with the closest
boundaries. Vectors that collide in any cell are verified by exact cosine similarity.

Identical vectors are deduplicated before comparison, and only cell keys are shuffled until a cell
is known to contain multiple vectors. Each pair is counted only in the shared cell with the smallest
key, so the full list of pairs is never materialized.
"""

from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.batches import (
    Batches,
    to_list_array,
    get_values_and_offsets,
    rebatch_by_group,
)
from tierline.llm.tiles import BLOCK_ROWS, TILE_KEYS, with_tiles
from tierline.runtime import map_batches, materialize
from tierline.scale.components import UnionFind, connected_components
from tierline.scale.joins import join_dimension

MIN_COSINE = 0.98

_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class LatticeHash:
    """Parameters of the LSH index.

    More ``tables`` and ``probes`` improve recall. More ``lattices`` per table give smaller cells,
    which larger datasets need. ``spread`` is the typical distance, along one lattice axis, between
    the projections of two vectors at the cosine threshold.
    """

    tables: int = 12
    lattices: int = 3
    probes: int = 3
    spread: float = 0.12
    seed: int = 0

    def cells(self, vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return the keys of each unit vector's base cells and probed neighbouring cells."""
        projection, shifts, multipliers, salts = _generate_hash_tables(
            self, vectors.shape[1]
        )
        scale = self.spread / np.sqrt(max(2 - 2 * min_cosine, 1e-12))
        projected = (scale * vectors @ projection).reshape(-1, *shifts.shape) + shifts
        points = nearest_e8_point(projected)
        # Keys are linear in the coordinates, so a neighbour's key is the base key plus the root's key.
        base_keys = ((2 * points).astype(np.int64) * multipliers).sum(
            axis=(2, 3)
        ) + salts
        root_keys = (multipliers @ (2 * e8_roots()).astype(np.int64).T).reshape(
            self.tables, -1
        )
        probe_scores = ((projected - points).reshape(-1, 8) @ e8_roots().T).reshape(
            -1, *root_keys.shape
        )
        keys = [base_keys]
        for _ in range(self.probes):
            best_root = probe_scores.argmax(axis=2)
            np.put_along_axis(probe_scores, best_root[..., None], -np.inf, axis=2)
            keys.append(base_keys + root_keys[np.arange(self.tables), best_root])
        return np.concatenate(keys, axis=1)


def group_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    index: LatticeHash = LatticeHash(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``min_cosine``.

    Each output row has ``n_links`` (the number of other vectors linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). There are no
    false positives. The default index misses about 1 in 100,000 links at exactly ``min_cosine``,
    and fewer above it.

    Vectors are compared only if they have the same length and the same value in the ``within``
    column. A row has no links if that value or its id is null, or if its vector is null, empty, all
    zeros, or contains a null or non-finite element. Rows are deduplicated by id, keeping the
    smallest valid vector. Other columns are ignored, and empty input produces empty output.
    """
    vectors = materialize(_deduplicate_vectors(embeddings, within), "vectors")
    distinct_vectors = (
        vectors.where("digest IS NOT NULL")
        .groupBy("digest", "space", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    nodes = materialize(distinct_vectors, "distinct-vectors")
    tiles = _build_candidate_tiles(nodes, index, min_cosine, block_rows)
    verify_candidates = partial(_link_within_tiles, min_cosine)
    edges = materialize(
        map_batches(tiles, verify_candidates, "a bigint, b bigint, links bigint"),
        "links",
    )

    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(edges)
    representatives = components.groupBy("component").agg(F.min("node").alias("leader"))
    node_results = (
        nodes.select("digest", "node", "copies")
        .join(degrees, "node", "left")
        .join(join_dimension(components, representatives, "component"), "node", "left")
    )
    component_id = F.coalesce("leader", "node", "vec_id")
    return join_dimension(
        vectors.select("vec_id", "digest"), node_results, "digest"
    ).select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row.

    E8 is the union of D8 (integer points with an even sum) and D8 shifted by 0.5 on every axis.
    """
    integer = _nearest_even_point(points)
    half_integer = _nearest_even_point(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(use_integer[..., None], integer, half_integer)


@cache
def e8_roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets to adjacent Voronoi cells."""
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def _nearest_even_point(points: np.ndarray) -> np.ndarray:
    """Round to D8. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1)[..., None] == np.arange(8)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + parity * is_max_error * np.where(error < 0, -1, 1)


@lru_cache(maxsize=8)
def _generate_hash_tables(
    index: LatticeHash, dimensions: int
) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng([index.seed, dimensions])
    shape = (index.tables, index.lattices, 8)
    return (
        rng.standard_normal((dimensions, np.prod(shape))),
        rng.uniform(0, 2, shape),
        rng.integers(-(2**63), 2**63, shape),
        rng.integers(-(2**63), 2**63, index.tables),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _deduplicate_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return one row per ``vec_id`` with its ``vector``, blocking key (``space``) and ``digest``.

    The digest covers the vector and its space, and is null for invalid rows, which are never linked.
    """
    scope = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    is_valid = is_finite & is_nonzero & scope.isNotNull() & F.col("vec_id").isNotNull()
    content = F.when(
        is_valid, F.struct(F.col("embedding").alias("vector"), scope.alias("scope"))
    )
    grouped = embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return grouped.agg(F.min(content).alias("content")).select(
        "vec_id",
        "content.vector",
        F.xxhash64("content.scope", F.size("content.vector")).alias("space"),
        F.unhex(F.sha2(F.to_json("content"), 256)).alias("digest"),
    )


def _build_candidate_tiles(
    nodes: DataFrame, index: LatticeHash, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the vectors of non-singleton tiles, each with the lower-keyed cells it collides in."""
    hashed = map_batches(
        nodes.select("node", "space", "vector"),
        partial(_hash_vectors, index, min_cosine),
        "node bigint, cells array<bigint>",
    )
    cell_members = materialize(hashed, "cells").select(
        "node", F.explode("cells").alias("cell")
    )
    tile_assignments = (
        with_tiles(cell_members, block_rows)
        .withColumn("company", F.count("*").over(Window.partitionBy(*TILE_KEYS)))
        .where("company > 1")
        .groupBy("node")
        .agg(F.collect_list(F.struct(*TILE_KEYS, "side")).alias("visits"))
        .withColumn("cells", F.array_distinct("visits.cell"))
    )
    return (
        nodes.join(tile_assignments, "node")
        .select("node", "space", "copies", "vector", "cells", F.inline("visits"))
        .withColumn(
            "cells", F.filter("cells", lambda other_cell: other_cell < F.col("cell"))
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "space")
    )


def _hash_vectors(index: LatticeHash, min_cosine: float, batches: Batches) -> Batches:
    for batch in batches:
        values, offsets = get_values_and_offsets(batch["vector"])
        lengths = np.diff(offsets)
        spaces = batch["space"].to_numpy()
        for length in np.unique(lengths).tolist():
            matching_rows = np.flatnonzero(lengths == length)
            for rows in np.split(
                matching_rows,
                range(_VECTOR_BATCH_SIZE, len(matching_rows), _VECTOR_BATCH_SIZE),
            ):
                vectors = _l2_normalize(values[offsets[rows, None] + np.arange(length)])
                keys = index.cells(vectors, min_cosine) + spaces[rows, None]
                cells = to_list_array(
                    keys.ravel(), keys.shape[1] * np.arange(len(rows) + 1)
                )
                yield pa.record_batch(
                    {"node": batch["node"].take(rows), "cells": cells}
                )


def _link_within_tiles(min_cosine: float, batches: Batches) -> Batches:
    """Yield each linked node ``a`` with its union-find root ``b`` and its number of ``links``."""
    for batch, tile_offsets in rebatch_by_group(batches, (*TILE_KEYS, "space")):
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        sides = batch["side"].to_numpy()
        copies = batch["copies"].to_numpy()
        values, value_offsets = get_values_and_offsets(batch["vector"])
        cells, cell_offsets = get_values_and_offsets(batch["cells"])
        union_find = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for start, stop in pairwise(tile_offsets):
            vectors = values[value_offsets[start] : value_offsets[stop]].reshape(
                stop - start, -1
            )
            left, right = _find_similar_pairs(
                _l2_normalize(vectors), sides[start:stop], min_cosine
            )
            if not len(left):
                continue
            is_new = ~_cell_overlap_matrix(cells, cell_offsets[start : stop + 1])[
                left, right
            ]
            left = start + left[is_new]
            right = start + right[is_new]
            np.add.at(link_counts, node_indices[left], copies[right])
            np.add.at(link_counts, node_indices[right], copies[left])
            union_find.link(node_indices[left], node_indices[right])
        is_linked = link_counts > 0
        roots = nodes[union_find.roots]
        yield pa.record_batch(
            {
                "a": nodes[is_linked],
                "b": roots[is_linked],
                "links": link_counts[is_linked],
            }
        )


def _find_similar_pairs(
    vectors: np.ndarray, sides: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's candidate pairs that meet the cosine threshold."""
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    left, right = np.nonzero(vectors[left_rows] @ vectors[right_rows].T >= min_cosine)
    is_unique_pair = (left < right) | (sides[0] != 0)
    return left_rows[left[is_unique_pair]], right_rows[right[is_unique_pair]]


def _cell_overlap_matrix(cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which ``cells`` lists, delimited by ``offsets``, intersect."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    flat_cells = cells[offsets[0] : offsets[-1]]
    _, columns, cell_counts = np.unique(
        flat_cells, return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(offsets) - 1, len(cell_counts)), bool)
    membership[rows, columns] = True
    shared_membership = membership[:, cell_counts > 1].astype(np.float32)
    return shared_membership @ shared_membership.T > 0
