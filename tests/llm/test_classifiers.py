"""Tests for the quality and toxicity models, using synthetic texts, toxic words and labels."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import collect_by_key, values
from tierline.llm.batches import lengths_to_offsets
from tierline.llm.block_max import BlockMaxIndex
from tierline.llm.full_scan import FullScanIndex
from tierline.llm.labelled import sample_labelled
from tierline.llm.quality import (
    FactorisationMachine,
    QualitySettings,
    SparseRows,
    fit_quality_model,
    score_quality,
)
from tierline.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity

TOXIC_WORDS = [
    stem + suffix for stem in ("grobb", "skwib") for suffix in ("er", "ish", "le", "o")
]


def test_sample_is_capped_per_class_and_ignores_invalid_labels(spark):
    label_rows = [
        *[(n, int(n < 3)) for n in range(50)],
        (1, 0),
        (60, None),
        (61, 7),
        (99, 1),
        (None, 1),
    ]
    docs = documents(spark, [(n, None) for n in range(70)] * 2)
    sample = sample_labelled(docs, labels(spark, label_rows), per_class=5)
    sampled_labels = np.array(values(sample.rows, "label"))
    assert sampled_labels.tolist() == [0] * 5 + [1] * 3
    assert np.average(
        sampled_labels, weights=sample.weights(sampled_labels)
    ) == pytest.approx(3 / 50)


def test_factorisation_machine_score_and_gradient_match_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 9))
    features = [7, 2, 3, 5]
    x = rng.normal(size=4)
    rows = SparseRows(np.array(features), x, np.array([0, 4]))

    def pairwise_score(params: np.ndarray) -> float:
        weights = params[0, features]
        factors = params[1:, features].T
        pairs = combinations(range(4), 2)
        return weights @ x + sum(
            factors[i] @ factors[j] * x[i] * x[j] for i, j in pairs
        )

    model = FactorisationMachine(parameters)
    assert model.margins(rows) == pytest.approx([pairwise_score(parameters)])
    active_features, gradients = model.gradient(rows, np.zeros(1), np.ones(1))
    delta = 1e-6 * rng.normal(size=parameters.shape)
    losses = [
        np.logaddexp(0, pairwise_score(parameters + sign * delta)) for sign in (1, -1)
    ]
    assert losses[0] - losses[1] == pytest.approx(
        2 * (gradients * delta[:, active_features]).sum(), rel=1e-4
    )


def test_quality_model_scores_held_out_and_edge_case_rows(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:12] * 20,
    ]
    texts = [generate_text(n, 30 + n % 50) for n in range(300)]
    rows = [
        (100 + n, text if n % 4 else corruptions[n % 3](text))
        for n, text in enumerate(texts)
    ]
    true_labels = {doc_id: int(doc_id % 4 > 0) for doc_id, _ in rows}
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    settings = QualitySettings(max_values=6000, steps=200)
    model = fit_quality_model(
        docs, labels(spark, list(true_labels.items())[:200]), settings=settings
    )
    scored = score_quality(docs, model).collect()
    scores = dict(scored)
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.3) == true_labels[doc_id]
                for doc_id in range(300, 400)
            ]
        )
        >= 0.97
    )
    assert scores[9] == scores[2]


def test_quality_model_learns_feature_interactions(spark):
    docs = documents(spark, [(n, "same") for n in range(120)]).withColumns(
        {"site": F.expr("nullif(doc_id % 2, 0)"), "genre": F.expr("doc_id % 4 < 2")}
    )
    true_labels = {n: int(n % 4 in (1, 2)) for n in range(120)}
    model = fit_quality_model(
        docs, labels(spark, list(true_labels.items())[:80]), ["site", "genre"]
    )
    scores = collect_by_key(score_quality(docs, model), "doc_id", "score")
    assert scores == pytest.approx(true_labels, abs=0.1)


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_index_matches_brute_force_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.08) / 4
    rows, terms = np.nonzero(vectors)
    offsets = lengths_to_offsets(np.count_nonzero(vectors, axis=1))
    index = BlockMaxIndex(terms, vectors[rows, terms], offsets, 30, block_size)
    for query in vectors[:100]:
        dot_products = vectors @ query
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[n] > 0
        ]
        neighbours, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (
            neighbours.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


@pytest.mark.parametrize("n_pieces", [1, 7])
def test_full_scan_matches_brute_force_regardless_of_postings_chunking(n_pieces):
    rng = np.random.default_rng(n_pieces)
    vectors = (
        rng.integers(1, 4, (500, 60))
        * (rng.random((500, 60)) < np.arange(60) / 400)
        / 4
    )
    postings = np.array_split(rng.permutation(np.argwhere(vectors)), n_pieces)
    chunks = [(*chunk.T, vectors[tuple(chunk.T)]) for chunk in postings]
    index = FullScanIndex(lambda: iter(chunks), *vectors.shape)
    rows, terms = np.nonzero(vectors)
    offsets = lengths_to_offsets(np.count_nonzero(vectors, axis=1))
    results = index.nearest(terms, vectors[rows, terms], offsets, 7)
    for dot_products, (neighbours, scores) in zip(
        vectors @ vectors.T, results, strict=True
    ):
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[n] > 0
        ]
        assert (
            neighbours.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_serialized_toxicity_model_excludes_per_example_words(spark):
    # The numbered words are synthetic.
    rng = random.Random(0)
    words = [f"w{n}" for n in range(2000)]
    docs = documents(
        spark, [(n, " ".join(rng.sample(words, 1000))) for n in range(300)]
    )
    model = fit_toxicity_model(docs, labels(spark, [(n, n % 2) for n in range(300)]))
    assert len(cloudpickle.dumps(model)) < 200_000
    nearest = score_toxicity(docs, model).withColumn(
        "nearest", F.col("evidence")[0]["doc_id"]
    )
    assert collect_by_key(nearest, "doc_id", "nearest") == {n: n for n in range(300)}


def test_toxicity_model_scores_held_out_texts_with_exact_neighbours(spark):
    rng = random.Random(0)
    duplicated_text = generate_text(999, 60) + " quorx vindle grobber skwibo"
    rows = [(100 + n, generate_text(n, 20 + n % 200)) for n in range(400)]
    true_labels = {doc_id: int(doc_id % 5 == 0) for doc_id, _ in rows}
    rows = [
        (n, text + true_labels[n] * f" {'!'.join(rng.sample(TOXIC_WORDS, 3))}")
        for n, text in rows
    ]
    near_duplicates = [(1000 + n, f"{duplicated_text} {n}") for n in range(60)]
    long_toxic_text = f"{generate_text(12, 20_000)} {' '.join(TOXIC_WORDS[::3])}"
    unlabelled = [
        (10, "quorx vindle"),
        (11, "GROBBS, skwibs"),
        (12, long_toxic_text),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, [*rows, *near_duplicates, *unlabelled])
    train_labels = [
        *list(true_labels.items())[:300],
        *[(doc_id, 1) for doc_id, _ in near_duplicates],
    ]
    model = fit_toxicity_model(docs, labels(spark, train_labels))
    scored = score_toxicity(docs, model).collect()

    toxic_ids = {
        doc_id
        for doc_id, label in [*true_labels.items(), *train_labels, (11, 1), (12, 1)]
        if label
    }
    assert len(scored) == docs.count()
    assert {row.doc_id for row in scored if row.score >= 0.5} == toxic_ids
    held_out = [row for row in scored if row.doc_id in range(400, 500)]
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out]) < 0.01
    )
    assert drop_toxic(docs, model).select(*docs.columns).count() == len(scored) - len(
        toxic_ids
    )

    texts = dict([*rows, *near_duplicates])
    term_vectors = {}
    for doc_id, vector in zip(
        texts, model.space.vectors(pa.array(texts.values())).to_pylist()
    ):
        term_vectors[doc_id] = np.zeros(len(model.space.terms) + 1)
        term_vectors[doc_id][vector["terms"]] = vector["weights"]
    word_vectors = {doc_id: np.zeros(len(model.word_space.words)) for doc_id in texts}
    for doc_id, vector in zip(
        texts, model.word_space.vectors(pa.array(texts.values())).to_pylist()
    ):
        word_vectors[doc_id][vector["terms"]] = vector["weights"]
    for row in held_out:
        vectors = term_vectors if term_vectors[row.doc_id][:-1].any() else word_vectors
        cosines = {
            doc_id: vectors[doc_id] @ vectors[row.doc_id] for doc_id in model.doc_ids
        }
        top_cosines = sorted(filter(None, cosines.values()), reverse=True)[
            : model.neighbours
        ]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbour.doc_id] for neighbour in row.evidence
        ] == pytest.approx(top_cosines)


def test_toxicity_model_keeps_all_discriminative_terms_and_falls_back_for_rare_words(
    spark,
):
    # The numbered toxic words are synthetic. Each rare word appears in only two examples.
    rng = random.Random(0)
    word_lists = [[f"{prefix}{n:03}" for n in range(700)] for prefix in "abcd"]
    toxic_texts = [" ".join(rng.sample(words, 700)) for words in word_lists * 15]
    toxic_texts += [
        f"{letter}orx {letter}{n}" for letter in "fghijklmno" for n in range(2)
    ]
    texts = [*toxic_texts, *[generate_text(n, 30) for n in range(100)]]
    unlabelled = [
        (-1, " ".join(word_lists[-1])),
        (-2, "gorx"),
        (-3, generate_text(200, 30)),
    ]
    docs = documents(spark, [*enumerate(texts), *unlabelled])
    train_labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity_model(docs, labels(spark, train_labels))
    assert set(model.space.terms.to_pylist()) == set().union(*word_lists)
    flagged = score_toxicity(docs, model).where("doc_id < 0 AND score >= 0.5")
    assert values(flagged, "doc_id") == [-2, -1]


@pytest.mark.parametrize(
    ("rows", "marks"),
    [([], [(1, 1)]), ([(1, "a"), (2, None)], []), ([(1, "a")], [(1, 0)])],
)
def test_models_handle_empty_input_and_missing_classes(spark, rows, marks):
    docs = documents(spark, rows)
    train_labels = labels(spark, marks)
    toxicity = values(
        score_toxicity(docs, fit_toxicity_model(docs, train_labels)), "score"
    )
    quality = values(
        score_quality(docs, fit_quality_model(docs, train_labels)), "score"
    )
    assert len(toxicity) == len(quality) == len(rows)
    assert all(0 < score < 0.5 for score in toxicity)
    assert all(score < 0.3 if marks else score == 0.5 for score in quality)
