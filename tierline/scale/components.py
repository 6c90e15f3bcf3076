"""Connected components of a graph with integer node IDs.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020) until no edges remain. In each iteration, every task computes the components
of its local edges, and each node is merged into the lowest-hash node that any task connects it to.
This removes at least a constant fraction of the nodes, so even a long chain spread across all
tasks converges in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.runtime import map_batches, materialize, materialize_with_metric
from tierline.scale.joins import join_dimension


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``'s representative.

    Nodes that only have self-loops are excluded.
    """
    mappings = []
    edges, edge_count = _normalize_edges(edges)
    while edge_count:
        mapping = _choose_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        edges, edge_count = _normalize_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping, edges)
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels), "components")
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_metric(
        undirected.where("a != b").distinct(), "edges", F.count("*")
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = map_batches(
        ranked, _propose_representatives, "node bigint, leader bigint, rank bigint"
    )
    representatives = candidates.groupBy("node").agg(
        F.min_by("leader", "rank").alias("component")
    )
    return materialize(representatives, "representatives")


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within the same batch of edges."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"], batch["b"]], dtype=np.int64)
        nodes, first_idx, inverse_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        ranks = np.concatenate([batch["rank_a"], batch["rank_b"]])[first_idx]
        rank_order = np.argsort(ranks)
        union_find = UnionFind(len(nodes))
        union_find.link(*np.argsort(rank_order)[inverse_idx].reshape(2, -1))
        root_idx = rank_order[union_find.roots]
        candidates = {
            "node": nodes[rank_order],
            "leader": nodes[root_idx],
            "rank": ranks[root_idx],
        }
        yield pa.record_batch(candidates)


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = join_dimension(df, lookup, column, profile=profile)
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
