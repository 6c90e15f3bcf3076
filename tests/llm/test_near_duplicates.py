"""Test SimHash and lattice hashing against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.brute_force import brute_force_components, reference_simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, values
from tierline.llm.lattice_dedup import (
    LatticeHash,
    e8_roots,
    group_embeddings,
    nearest_e8_point,
)
from tierline.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_by_simhash,
)
from tierline.llm.tables import read_corpus
from tierline.llm.tiles import with_tiles
from tierline.sources.inputs import create_literal_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_tiling_bounds_tile_size_and_covers_each_pair_once_under_skew(strained_spark):
    members = strained_spark.range(120).selectExpr(
        "if(id < 90, 7, id % 10) AS cell", "id AS node"
    )
    tiles = defaultdict(list)
    for row in with_tiles(members, block_rows=10).sort("node").collect():
        tiles[row.cell, row.tile].append(row)
    pairs = [pair for tile in tiles.values() for pair in combinations(tile, 2)]
    pair_counts = Counter((a.node, b.node) for a, b in pairs if a.side + b.side == 0)
    all_pairs = combinations(members.collect(), 2)
    assert pair_counts == {
        (a.node, b.node): 1 for a, b in all_pairs if a.cell == b.cell
    }
    assert max(map(len, tiles.values())) < 40


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a B c"),
        (21, "A b\tC"),
        (22, "É b c d e"),
        (23, "la " * 50 + "end"),
    ]
    groups = group_by_simhash(documents(spark, rows)).collect()
    actual = Counter((row.doc_id, row.fingerprint % 2**64) for row in groups)
    assert actual == Counter((doc_id, reference_simhash(text)) for doc_id, text in rows)
    duplicates = {
        row.doc_id: row.component_id for row in groups if row.doc_id != row.component_id
    }
    assert duplicates == {3: 2, 9: 2, 21: 20}


@pytest.mark.parametrize(("max_distance", "block_rows"), [(2, 512), (4, 6), (5, 512)])
def test_range_join_finds_all_pairs_within_hamming_distance(
    spark, max_distance, block_rows
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1]
    for _ in range(500):
        base = rng.choice(
            [rng.getrandbits(64), rng.choice(fingerprints), fingerprints[-1], 0]
        )
        flips = rng.sample(
            range(64), rng.choice([0, 1, *[max_distance, max_distance + 1] * 2])
        )
        fingerprints.append(base ^ sum(1 << bit for bit in flips))
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_literal_df(
        spark, enumerate(signed), "doc_id bigint, fingerprint bigint"
    )
    groups = group_fingerprints(df, max_distance, block_rows)
    assert collect_by_key(groups, "doc_id", "component_id") == brute_force_components(
        range(len(fingerprints)), edges
    )


def test_deduplication_keeps_one_full_row_per_group(strained_spark):
    text = generate_text(1, 3000)
    rows = [
        *[(5, text)] * 3,
        *[(n, f"{text} {n}") for n in range(6, 30)],
        (40, generate_text(2, 50)),
    ]
    edge_cases = [
        (40, "Another text."),
        (41, None),
        (42, ""),
        (None, text),
        *[(None, "No id.")] * 2,
    ]
    df = documents(strained_spark, [*rows, *edge_cases])
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and values(deduped_df, "doc_id") == [
        None,
        5,
        40,
        40,
        41,
    ]


def test_document_text_is_shuffled_once(strained_spark, sample_dir):
    deduped_df = drop_near_duplicates(
        read_corpus(strained_spark, sample_dir, "documents")
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("documents.parquet")[0].count("Exchange") == 1


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_e8_point(points)
    assert len(e8_roots()) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert (nearest % 1 == nearest[:, :1] % 1).all() and not (2 * nearest % 1).any()
    assert ((points - nearest) @ e8_roots().T <= 1 + 1e-9).all()


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_multiprobe_finds_borderline_pairs_and_excludes_unrelated_vectors():
    rng = np.random.default_rng(1)
    vectors = make_vectors_at_cosine(rng, np.zeros((1000, 64)), 0)
    neighbours = make_vectors_at_cosine(rng, vectors, 0.98)

    def recall(index: LatticeHash, queries: np.ndarray) -> float:
        cells = index.cells(vectors, 0.98), index.cells(queries, 0.98)
        return np.mean([not set(a).isdisjoint(b) for a, b in zip(*cells)])

    assert (
        recall(LatticeHash(), neighbours) == 1
        and recall(LatticeHash(), neighbours[::-1]) == 0
    )
    assert recall(LatticeHash(tables=1), neighbours) > 2 * recall(
        LatticeHash(tables=1, probes=0), neighbours
    )


def test_embedding_neighbour_counts_and_groups_match_brute_force(strained_spark):
    rng = np.random.default_rng(2)
    centres = make_vectors_at_cosine(rng, np.zeros((60, 32)), 0)
    dense_cluster = make_vectors_at_cosine(rng, centres[[0] * 100], 0.989)
    near = make_vectors_at_cosine(rng, centres, 0.9801)
    far = make_vectors_at_cosine(rng, centres, 0.9799)
    vectors = np.concatenate(
        [centres, near, far, dense_cluster, centres[[1] * 20], 3 * centres[:5]]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    df = create_literal_df(strained_spark, rows, EMBEDDING_SCHEMA)
    groups = group_embeddings(df, within="label", block_rows=16)
    assert collect_by_key(groups, *groups.columns) == {
        n: (adjacency[n].sum() - 1, component_id, component_id == n)
        for n, component_id in components.items()
    }


def test_invalid_embeddings_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *[(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)],
        *[(vec_id, [1.0, 1.0], None) for vec_id in (30, 31)],
        *[(vec_id, [1.0, 1.0], 1) for vec_id in (1, 1, None)],
        *[
            (vec_id, [scale, scale], 1)
            for vec_id, scale in ((2, 1e300), (3, 1e-300), (4, -1.0))
        ],
        (5, [1.0, 1.0, 0.0], 1),
    ]
    df = with_conflicting_columns(create_literal_df(spark, rows, EMBEDDING_SCHEMA))
    groups = group_embeddings(df, within="label")
    singletons = {vec_id: (0, vec_id, True) for vec_id, *_ in rows}
    duplicates = {vec_id: (2, 1, vec_id == 1) for vec_id in (1, 2, 3)}
    assert collect_by_key(groups, *groups.columns) == singletons | duplicates


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert group_embeddings(
        create_literal_df(spark, [], EMBEDDING_SCHEMA).drop("label")
    ).isEmpty()
