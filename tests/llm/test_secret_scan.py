"""Test secret detection and redaction. All credentials in this module are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_by_key
from tierline.llm.automata import infer_automaton
from tierline.llm.secret_scan import fit_secret_scanner, scan_secrets
from tierline.sources.inputs import create_literal_df


def generate_credentials(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    keys = [
        ("key", "zzk_" + random_string(string.ascii_letters + string.digits, 30))
        for _ in range(count)
    ]
    serials = [
        "-".join(random_string("0123456789ABCDEF", 6) for _ in range(4))
        for _ in range(count)
    ]
    return keys + [("serial", serial) for serial in serials]


def scan_spans_by_doc(df, scanner) -> dict:
    rows = scan_secrets(df, scanner).collect()
    assert len(rows) == df.count()
    return {row.doc_id: [span[:4] for span in row.spans] for row in rows if row.spans}


def test_state_merging_preserves_prefix_and_collapses_suffix_into_loop():
    rng = random.Random(0)
    samples = ["id-" + "".join(rng.choices("01", k=20)) for _ in range(200)]
    automaton = infer_automaton(samples)
    assert 4 <= len(automaton.moves) <= 6
    assert all(sum(2**p for p, _ in state.values()) <= 1 for state in automaton.moves)
    match_score = automaton.log_likelihood("id-" + "01" * 10)
    assert match_score == pytest.approx(-26, abs=2)
    assert automaton.log_likelihood("di-" + "01" * 10) < match_score - 20
    assert automaton.log_likelihood("id-" + "0x" * 10) < match_score - 20


def test_builtin_rules_detect_and_redact_expected_spans(spark):
    rows = [
        (1, '😀 Token = "0123456789abcdef"'),
        (2, "AKIA" + "Z" * 13 + " AKIA" + "Z" * 14),
        (3, "token=secret: hidden-behind-a-failed-match"),
        (4, "to\u212aen=only.ascii.case f" + "0" * 14),
        (5, "'API_KEY':'twelve.chars' passwd=eleven.char"),
    ]
    df = documents(spark, rows)
    scanner = fit_secret_scanner(
        df, create_literal_df(spark, [], "kind string, secret string")
    )
    assert scan_spans_by_doc(df, scanner) == {
        1: [("assign", 11, 27, None), ("hex", 11, 27, None)],
        2: [("access", 18, 36, None)],
        5: [("assign", 11, 23, None)],
    }
    redacted = collect_by_key(
        df.withColumn("text", scanner.redacted(F.col("text"), "#")), "doc_id", "text"
    )
    assert (redacted[1], redacted[3]) == ('😀 Token = "#"', rows[2][1])


def test_inferred_formats_detect_unseen_credentials_without_false_positives(spark):
    unseen = generate_credentials(2, 15)
    secret_rows = [
        (100 + n, f"é {secret}. {generate_text(n, 20)}")
        for n, (_, secret) in enumerate(unseen)
    ]
    benign_text = (
        "internationalization docs.example.com/getting-started well-known-fact-of-life"
    )
    df = documents(
        spark,
        [*EDGE_CASE_ROWS, *secret_rows, *[(200 + n, benign_text) for n in range(50)]],
    )
    labelled = [*generate_credentials(1, 200), (None, "x"), ("key", None), ("key", "")]
    scanner = fit_secret_scanner(
        df, create_literal_df(spark, labelled, "kind string, secret string")
    )
    assert scan_spans_by_doc(df, scanner) == {
        100 + n: [("format", 2, 2 + len(secret), kind)]
        for n, (kind, secret) in enumerate(unseen)
    }


def test_infers_formats_from_unlabelled_corpus(spark):
    keys = [secret for kind, secret in generate_credentials(3, 120) if kind == "key"]
    assignment_rows = [(n, f"secret: {key}") for n, key in enumerate(keys[1:], start=1)]
    df = documents(spark, [(0, f"{keys[0]} leaked"), (-1, None), *assignment_rows])
    redacted_df = df.withColumn("text", fit_secret_scanner(df).redacted(F.col("text")))
    expected = {-1: None, 0: "[REDACTED] leaked"} | {
        n: "secret: [REDACTED]" for n, _ in assignment_rows
    }
    assert collect_by_key(redacted_df, "doc_id", "text") == expected


@pytest.mark.parametrize("length", [12, 400])
def test_infers_and_redacts_short_and_long_formats(spark, length):
    # These keys are synthetic test data.
    rng = random.Random(length)
    alphabet = string.ascii_uppercase + string.digits
    keys = ["zzk_" + "".join(rng.choices(alphabet, k=length - 4)) for _ in range(400)]
    assignment_rows = [(n, f"secret: {key}") for n, key in enumerate(keys[1:], start=1)]
    df = documents(spark, [(0, f"{keys[0]} leaked unexpectedly"), *assignment_rows])
    redacted_df = df.withColumn("text", fit_secret_scanner(df).redacted(F.col("text")))
    assert (
        collect_by_key(redacted_df, "doc_id", "text")[0]
        == "[REDACTED] leaked unexpectedly"
    )


def test_placeholder_is_reported_with_lower_score_than_key(spark):
    rows = [
        (1, f"token = {generate_credentials(5, 1)[0][1]}"),
        (2, "token = put-your-token-here"),
    ]
    df = documents(spark, rows)
    labelled = create_literal_df(
        spark, generate_credentials(1, 200), "kind string, secret string"
    )
    spans = dict(scan_secrets(df, fit_secret_scanner(df, labelled)).collect())
    (key,), (placeholder,) = spans[1], spans[2]
    assert key.kind == placeholder.kind == "assign" and key.format == "key"
    assert key.bits > 20 > placeholder.bits


def test_empty_corpus_returns_no_spans(spark):
    assert not scan_spans_by_doc(
        documents(spark, []), fit_secret_scanner(documents(spark, []))
    )
