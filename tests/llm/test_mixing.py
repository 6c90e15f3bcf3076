"""Test mixture fitting against reference raking, and sampling against the target shares."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import values
from tierline.llm.mixing import Target, fit_mixture, keyword_topic, word_count
from tierline.sources.inputs import create_literal_df

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


def token_shares(pdf, dimension: str, weight_col: str) -> dict:
    tokens = (pdf[weight_col] * pdf.n_tokens).groupby(pdf[dimension]).sum()
    return (tokens / tokens.sum()).to_dict()


def test_rates_match_reference_raking_and_sample_meets_marginals(any_spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 6 + ["books", None, "spam"])
        lang = rng.choice(["en"] * (3 if source == "web" else 1) + ["fr"])
        rows.append(
            (doc_id, source, lang, min(rng.randrange(5), 2), rng.randint(1, 50))
        )
    df = with_conflicting_columns(create_literal_df(any_spark, rows, SCHEMA))
    targets = [
        Target(F.col("source"), {"web": 2, "books": 1, None: 1, "absent": 5}),
        Target(F.col("lang"), exponent=0),
        Target(F.col("topic"), {0: 0.3, 1: 0.3, 2: 0.4}),
    ]
    result = fit_mixture(df, targets, F.col("n_tokens")).draw(df)
    pdf = result.toPandas().fillna({"source": "none"})
    expected = {
        "source": {"web": 0.5, "books": 0.25, "none": 0.25, "spam": 0},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": targets[2].weights,
    }
    pdf["raked"] = 1.0
    for dimension in [*expected] * 30:
        current_shares = pdf[dimension].map(token_shares(pdf, dimension, "raked"))
        pdf["raked"] *= pdf[dimension].map(expected[dimension]) / np.maximum(
            current_shares, 1e-12
        )
    assert np.allclose(pdf.rate, pdf.raked / pdf.raked.max(), rtol=0.005)
    for dimension, target in expected.items():
        assert token_shares(pdf, dimension, "copies") == pytest.approx(
            target, abs=0.025
        )
    assert set(pdf.copies) == {0, 1} and sorted(result.columns) == sorted(df.columns)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_budget_upsamples_rare_documents_and_logs_conflicting_targets(spark, caplog):
    rows = [
        (n, *(("big", "en") if n % 10 else ("small", "fr")), 0, 10) for n in range(1000)
    ]
    df = create_literal_df(spark, rows, SCHEMA)
    targets = [Target(F.col("lang")), Target(F.col("source"), exponent=0)]
    pdf = fit_mixture(df, targets, F.col("n_tokens"), budget=9000).draw(df).toPandas()
    rates = pdf.groupby("source").rate.mean().to_dict()
    assert rates == pytest.approx({"big": 0.5, "small": 4.5})
    assert set(pdf.copies) == {0, 1, 4, 5} and "met only to within" in caplog.text


def test_rare_strata_are_fully_sampled_and_other_strata_compensate(spark):
    sizes = {("a", "en"): 6000, ("a", "fr"): 2000, ("b", "en"): 1900, ("b", "fr"): 100}
    rows = [(n, *stratum, 0, size) for n, (stratum, size) in enumerate(sizes.items())]
    df = create_literal_df(spark, rows, SCHEMA)
    targets = [Target(F.col("lang"), exponent=0), Target(F.col("source"), exponent=0)]
    mixture = fit_mixture(df, targets, F.col("n_tokens"), tolerance=0.01, min_share=0.1)
    tokens_df = mixture.draw(df).select("doc_id", F.expr("rate * n_tokens"))
    assert dict(values(tokens_df)) == pytest.approx(
        {0: 100, 1: 400, 2: 400, 3: 100}, rel=0.05
    )


def test_tiny_source_does_not_downsample_balanced_corpus(spark):
    rows = [(0, "a", "en", 0, 10**7), (1, "b", "en", 0, 10**7), (2, None, "en", 0, 20)]
    df = create_literal_df(spark, rows, SCHEMA)
    targets = [Target(F.col("source"), exponent=0.5)]
    sampled_df = fit_mixture(df, targets, F.col("n_tokens"), min_share=0.5).draw(df)
    assert values(sampled_df, "rate") == pytest.approx([1, 1, 1])


def test_handles_edge_case_documents_and_empty_input(spark):
    targets = [Target(keyword_topic(F.col("text")))]
    tokens = word_count(F.col("text"))
    for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []):
        df = documents(spark, rows)
        assert values(fit_mixture(df, targets, tokens).draw(df), "copies") == [1] * len(
            rows
        )


def test_topics_and_word_counts(spark):
    df = documents(spark, enumerate(["LICENSE at http://x", " see\thttp://x\n", None]))
    result = df.select(
        "doc_id", keyword_topic(F.col("text")), word_count(F.col("text"))
    )
    assert values(result) == [(0, "legal", 3), (1, "technical", 2), (2, "general", 0)]
