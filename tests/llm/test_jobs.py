"""Tests for the jobs and the pipeline, using the sample corpus plus injected and edge-case rows."""

import hashlib
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.brute_force import brute_force_components, reference_simhash
from tests.llm.corpus import EDGE_CASE_ROWS, documents, encoded, generate_text
from tests.support import collect_by_key, values
from tierline.llm import jobs
from tierline.llm.__main__ import main
from tierline.llm.labelled import is_held_out
from tierline.llm.tables import TABLE_COLUMNS, read_corpus
from tierline.llm.token_shards import TokenShards
from tierline.runtime import materialize


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def with_all_columns(df):
    return df.withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.lit("web"),
            "n_chars": F.length("text"),
        }
    )


def test_token_job_checksums_match_reference_token_ids(spark, small_dir):
    texts = collect_by_key(read_corpus(spark, small_dir, "documents"), "doc_id", "text")
    token_ids = {doc_id: [*encoded(text), 0] for doc_id, text in texts.items()}
    stored = collect_by_key(
        jobs.wavelet_shards(spark, small_dir), "doc_id", "n_tokens", "ids_crc32"
    )
    assert stored == {
        doc_id: (len(ids), checksum(ids)) for doc_id, ids in token_ids.items()
    }
    pieces = jobs.packed_sequences(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == checksum(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )


def test_secret_scan_reports_spans_counts_and_digest(spark, tmp_path):
    # The token is a fake test value.
    docs = documents(spark, [(1, "token: 0123456789abcdef"), (2, None)])
    with_all_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:0:23,hex:7:23"
    scanned = jobs.secret_spans(spark, str(tmp_path))
    assert values(scanned.where("top_bits IS NOT NULL"), "doc_id") == [1]
    assert values(scanned.drop("top_bits")) == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    ]


def test_secret_spans_cover_full_matches_sorted_by_start_offset(spark, tmp_path):
    # The keys are fake test values. The end of the first one overlaps the assignment's key name.
    docs = documents(spark, [(1, f"😀 AKIA{'Z' * 14}TOKEN = 'AKIA{'0' * 16}'")])
    with_all_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "access:2:25,assign:20:49,access:29:49,hex:33:49"
    assert values(jobs.secret_spans(spark, str(tmp_path)).drop("top_bits")) == [
        (1, 1, 2, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
    ]


@pytest.mark.parametrize(
    ("scores", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, sample_dir, tmp_path, scores, label
):
    true_labels = read_corpus(spark, sample_dir, "labels")
    flipped_label = F.when(is_held_out(F.col("doc_id")), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    true_labels.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    masked_docs = with_all_columns(read_corpus(spark, sample_dir, "documents"))
    masked_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    baseline = scores(spark, sample_dir)
    perturbed = scores(spark, str(tmp_path))
    assert collect_by_key(baseline, "doc_id", "score") == pytest.approx(
        collect_by_key(perturbed, "doc_id", "score")
    )
    held_out = baseline.where("held_out").join(true_labels, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert np.mean([row.predicted == row[label] for row in held_out]) >= 0.95


def test_secret_counts_match_reference_regexes_without_format_false_positives(
    spark, sample_dir
):
    patterns = [
        (
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            12,
        ),
        (r"AKIA[A-Z0-9]+", 18),
        (r"[0-9a-f]+", 16),
    ]

    def count_secrets(text: str) -> list[int]:
        matches = [
            (re.findall(pattern, text, re.ASCII), min_length)
            for pattern, min_length in patterns
        ]
        return [
            sum(len(secret) >= min_length for secret in secrets)
            for secrets, min_length in matches
        ]

    texts = collect_by_key(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    scanned = jobs.secret_spans(spark, sample_dir)
    reported = collect_by_key(
        scanned, "doc_id", "n_assign", "n_access", "n_hex", "n_format"
    )
    assert reported == {
        doc_id: (*count_secrets(text), 0) for doc_id, text in texts.items()
    }


def test_simhash_duplicate_groups_match_brute_force(spark, sample_dir):
    texts = collect_by_key(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = brute_force_components(fingerprints, edges)
    groups = jobs.simhash_duplicates(spark, sample_dir)
    assert edges and values(groups) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in sorted(fingerprints)
    ]


def test_embedding_duplicate_groups_match_brute_force(spark, sample_dir):
    rows = read_corpus(spark, sample_dir, "embeddings").collect()
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = brute_force_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    groups = collect_by_key(
        jobs.lattice_duplicates(spark, sample_dir), "vec_id", "n_links", "component_id"
    )
    assert groups == {
        vec_id: (row.sum() - 1, component_ids[vec_id])
        for vec_id, row in zip(ids.tolist(), adjacency)
    }


def test_mixture_matches_target_source_language_and_topic_shares(spark, sample_dir):
    mixture = jobs.raked_mixture(spark, sample_dir).toPandas()
    for dimension, exponent in {"source": 0.5, "lang": 0.8, "topic": 0.9}.items():
        target = mixture.groupby(dimension).n_tokens.sum() ** exponent
        expected_tokens = (
            (mixture.probability * mixture.n_tokens).groupby(mixture[dimension]).sum()
        )
        assert np.allclose(
            expected_tokens / expected_tokens.sum(), target / target.sum(), rtol=0.005
        )
    assert mixture.probability.max() == 1
    assert mixture.sampled.mean() == pytest.approx(mixture.probability.mean(), abs=0.05)


@pytest.mark.parametrize("source", ["tiny", None])
def test_tiny_source_has_little_effect_on_sampling_fraction(
    spark, sample_dir, tmp_path, source
):
    tiny_source_df = with_all_columns(documents(spark, [(5001, generate_text(1, 20))]))
    tiny_source_df = tiny_source_df.withColumns(
        {"lang": F.lit("en"), "source": F.lit(source).cast("string")}
    )
    docs = read_corpus(spark, sample_dir, "documents")
    docs = docs.unionByName(tiny_source_df.select(*docs.columns))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixture = jobs.raked_mixture(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert np.average(mixture.probability, weights=mixture.n_tokens) == pytest.approx(
        0.5, abs=0.02
    )
    assert mixture.probability[5001] == mixture.probability.max() == 1
    mixed = corpus_pipeline.mix_sources(spark, docs, sample_dir)
    assert values(mixed, "doc_id") == sorted(mixture.index[mixture.sampled])


@pytest.mark.parametrize(
    "job", ["chat_trees", "paragraph_fingerprints", "wavelet_shards"]
)
def test_cli_writes_results_and_shards(spark, small_dir, tmp_path, job):
    output_dir = str(tmp_path / "output")
    shards_dir = str(tmp_path / "shards")
    main([job, small_dir, "--output", output_dir, "--shards", shards_dir])
    output_df = spark.read.parquet(output_dir)
    assert not output_df.isEmpty()
    if job == "wavelet_shards":
        assert TokenShards(spark, shards_dir).n_tokens == sum(
            values(output_df, "n_tokens")
        )


def test_each_stage_filters_or_redacts_injected_rows(spark, sample_dir):
    # The toxic text and the token are fake test values.
    injected_rows = [
        (5001, generate_text(1, 300) + " you stupid, worthless idiot"),
        (5002, generate_text(2, 3000)),
        (5003, generate_text(2, 3000) + " again"),
        (5004, generate_text(4, 30) + " token = 0123456789abcdef0123"),
    ]
    docs = with_all_columns(documents(spark, injected_rows))
    docs = docs.unionByName(
        read_corpus(spark, sample_dir, "documents"), allowMissingColumns=True
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), "stage")
        assert docs.columns == list(TABLE_COLUMNS["documents"])
        assert docs.where("n_chars != length(text)").isEmpty()
        stage_outputs.append(collect_by_key(docs, "doc_id", "text"))
    non_toxic, deduplicated, redacted, mixed = stage_outputs
    assert [doc_id for doc_id in non_toxic if doc_id > 5000] == [5002, 5003, 5004]
    assert [doc_id for doc_id in deduplicated if doc_id > 5000] == [5002, 5004]
    assert redacted.keys() == deduplicated.keys() and redacted[5004].endswith(
        "token = [REDACTED]"
    )
    assert mixed.items() < redacted.items() and len(mixed) > len(redacted) / 4


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_packs_all_retained_documents(spark, small_dir, tmp_path, rows):
    with_all_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    read_corpus(spark, small_dir, "labels").limit(0).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_lengths = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    retained_texts = {doc_id: text for doc_id, text in rows if doc_id not in (3, 9)}
    assert dict(packed_lengths) == {
        doc_id: len(encoded(text)) + 1 for doc_id, text in retained_texts.items()
    }
