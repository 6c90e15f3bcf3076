"""Tests that check sketch-based paragraph diffs against a direct set comparison."""

import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tierline.llm.fingerprints import SKETCH_WIDTH, compare_versions
from tierline.sources.inputs import create_literal_df


def compare_text_pairs(spark, pairs, **options):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    versions = create_literal_df(
        spark, rows, "doc_id bigint, text string, new_text string"
    )
    return compare_versions(
        with_conflicting_columns(versions).repartition(4), **options
    )


def numbered_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    edge_case_texts = [text for _, text in EDGE_CASE_ROWS]
    random_texts = [
        numbered_paragraphs(rng.choices(range(80), k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    pairs = [
        *zip(edge_case_texts, edge_case_texts),
        *zip(edge_case_texts, edge_case_texts[1:]),
        *zip(random_texts, random_texts[1:]),
        ("a\nb\na", " b\r\n\na"),
    ]
    rows = compare_text_pairs(spark, pairs).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = (
            {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
            for text in pairs[row.doc_id]
        )
        assert sorted(row.removed_paragraphs) == sorted(old - new)
        assert sorted(row.added_paragraphs) == sorted(new - old)
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (
            numbered_paragraphs(range(5000)),
            numbered_paragraphs(range(shift, 5000 + shift)),
        )
        for shift in (2, 1000)
    ]
    small_diff, large_diff = compare_text_pairs(spark, pairs).sort("doc_id").collect()
    assert small_diff.width == SKETCH_WIDTH and len(small_diff.old_fingerprint) < 2200
    assert (
        large_diff.width == 1024
        and len(large_diff.added) == len(large_diff.removed) == 1000
    )


def test_supports_custom_delimiter_and_empty_input_without_python_udfs(spark):
    result = compare_text_pairs(
        spark, [("a\nb\n\nc", "c\n\na\nd")], paragraph_break="\n\n", width=1
    )
    assert result.first().added_paragraphs == ["a\nd"]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert compare_text_pairs(spark, []).isEmpty()
