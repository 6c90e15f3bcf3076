"""Detect near-duplicate texts with SimHash, using a range join on per-segment bit counts.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are the
segments' bit counts. Flipping a bit changes one count by at most one, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints.

The axes are divided into groups, and each pair of groups defines a unit grid. The number of groups
is just large enough that any two points in range are within two steps on at least one grid. On
each grid, a point probes its own cell and the cells one step away, so such points always share a
cell. Within a cell, the Manhattan bound over all axes prunes most candidate pairs, and the rest are
verified by Hamming distance.

There are no false negatives. For a distance of 4, there are three grids, each point probes about
100 cells, and about two in a million unrelated pairs are compared.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierline.llm.batches import (
    Batches,
    select_id_and_text,
    map_texts,
    rebatch_by_group,
)
from tierline.llm.tiles import BLOCK_ROWS, TILE_KEYS, with_tiles
from tierline.runtime import map_batches, materialize
from tierline.scale.components import UnionFind, connected_components
from tierline.scale.joins import join_dimension
from tierline.scale.profile import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint from the XXH64 hashes of a text's word shingles.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A-Z is lowercased. A text with fewer than ``shingle_words`` words forms one shingle.
    Null text and text without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(data, shingle_words) for data in encoded], pa.int64()
        )

    return map_texts(compute_fingerprints, "bigint", text)


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``.

    See ``group_fingerprints``. Fingerprints cover the full text. Texts without words all have
    fingerprint 0 and therefore share a component. Every input row produces an output row, including
    duplicates. Other columns are ignored.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = select_id_and_text(documents).select("doc_id", fingerprint)
    return group_fingerprints(
        materialize(fingerprints_df, "fingerprints"), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Label each (``doc_id``, ``fingerprint``) row with the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with null
    ids are connected normally, and ``component_id`` is null only if all ids in the component are
    null. The input is read twice, so it should be materialized.
    """
    components_df = _find_components(fingerprints, "doc_id", max_distance, block_rows)
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    lookup_df = join_dimension(components_df, min_ids_df, "component").selectExpr(
        "node AS fingerprint", "component_id"
    )
    input_df = fingerprints.select("doc_id", "fingerprint")
    return join_dimension(input_df, lookup_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping only the row with the minimum id in each component.

    All columns are preserved. Null ids sort last, and ties are broken by a hash of the row. Null,
    empty and blank texts share a component. Texts are shuffled once, and never by component.
    """
    rank_cols = {
        "lacks_id": F.isnull("row.doc_id"),
        "id": F.coalesce("row.doc_id", F.lit(0)),
        "content": F.xxhash64(F.col("row").cast("string")),
    }
    keyed_df = documents.select(F.struct("*").alias("row")).withColumns(rank_cols)
    fingerprint = simhash(F.col("row.text"), shingle_words).alias("fingerprint")
    fingerprints_df = keyed_df.select(F.struct(*rank_cols).alias("rank"), fingerprint)
    components_df = _find_components(fingerprints_df, "rank", max_distance, BLOCK_ROWS)
    min_ranks_df = (
        components_df.groupBy("component")
        .agg(F.min("first").alias("rank"))
        .select("rank.*")
    )
    return (
        keyed_df.dropDuplicates([*rank_cols])
        .join(min_ranks_df, [*rank_cols])
        .select("row.*")
    )


def _find_components(
    fingerprints: DataFrame, order_col: str, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each distinct fingerprint as a ``node`` with its connected ``component``.

    The ``first`` column holds the minimum ``order_col`` value among rows with that fingerprint.
    """
    if not 0 <= max_distance < _NUM_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {_NUM_SEGMENTS - 1}.")
    grouped = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes_df = materialize(
        grouped.agg(F.min(order_col).alias("first")), "distinct-fingerprints"
    )
    # Repartition before exploding: node rows are so small that a task would read far too many.
    repartitioned_df = nodes_df.select("node").repartition(
        get_shuffle_partitions(nodes_df.sparkSession), "node"
    )
    tiles_df = (
        with_tiles(_probe_cells(repartitioned_df, max_distance), block_rows)
        .drop("side")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .withColumn("point", _segment_bit_counts(F.col("node")))
    )
    edges_df = map_batches(
        tiles_df, partial(_link_within_tiles, max_distance), "a bigint, b bigint"
    )
    components_df = nodes_df.join(connected_components(edges_df), "node", "left")
    return materialize(
        components_df.withColumn("component", F.coalesce("component", "node")), "linked"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*[islice(words, start, None) for start in starts]))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _segment_bit_counts(fingerprint: Column) -> Column:
    """Encode segment bit counts in unary (00, 01, 11) so Manhattan distance is an XOR popcount."""
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _probe_cells(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each node into its own cell and the neighbouring cells on every grid."""
    # If points are three or more steps apart on every grid, their total distance is at least
    # 2 * n_groups - 1, which exceeds max_distance.
    n_groups = max((max_distance + 3) // 2, 2)
    steps = []
    for grid in combinations(range(n_groups), 2):
        bits = [
            1 << bit
            for bit in range(2 * _NUM_SEGMENTS)
            if bit // 2 * n_groups // _NUM_SEGMENTS in grid
        ]
        steps += [
            (_to_signed_int64(sum(bits)), _to_signed_int64(step)) for step in (0, *bits)
        ]
    steps_sql = ", ".join(
        f"struct({axes}L AS axes, {step}L AS step)" for axes, step in steps
    )
    probes_df = nodes.select("node", F.expr(f"inline(array({steps_sql}))"))
    cell = (
        _segment_bit_counts(F.col("node"))
        .bitwiseXOR(F.col("step"))
        .bitwiseAND(F.col("axes"))
    )
    # The bit pattern 10 is not a valid unary count. Steps that produce it are filtered out, and it
    # serves as a sentinel for axes that are not part of the grid.
    invalid = (
        F.shiftrightunsigned(cell, 1)
        .bitwiseAND(F.bitwise_not(cell))
        .bitwiseAND(_LOW_BITS_MASK)
    )
    absent_axes = F.bitwise_not(F.col("axes").bitwiseOR(_LOW_BITS_MASK))
    return probes_df.where(invalid == 0).select(
        cell.bitwiseOR(absent_axes).alias("cell"), "node"
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _link_within_tiles(max_distance: int, batches: Batches) -> Batches:
    """Union near-duplicate nodes within each tile and yield (root, node) edges.

    Each row is compared with the row 1, 2, ... positions ahead, vectorized across a batch's tiles.
    """
    for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        hashes = batch["node"].to_numpy().view(np.uint64)
        points = batch["point"].to_numpy().view(np.uint64)
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        union_find = UnionFind(len(nodes))
        rows = np.arange(len(batch))
        gap = 1
        while len(rows := rows[rows + gap < tile_ends[rows]]):
            matches = rows[
                np.bitwise_count(points[rows] ^ points[rows + gap]) <= max_distance
            ]
            matches = matches[
                np.bitwise_count(hashes[matches] ^ hashes[matches + gap])
                <= max_distance
            ]
            union_find.link(node_idx[matches], node_idx[matches + gap])
            gap += 1
        roots = nodes[union_find.roots]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
