"""Boundary tests for anomaly detection, risk scoring, incidents and alerts."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.rows import make_audit_rows, report, sample
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    collect_records,
    table,
    values,
)
from tierline.operators import alerts, check_history, health, row_counts
from tierline.plans import monitoring, stages
from tierline.sources import tables
from tierline.sources.inputs import create_literal_df, read_input

# The last value is exactly two sample standard deviations from the mean.
COUNTS_WITH_Z_SCORE_TWO = [0, 0, 0, 0, 1, 5]


def make_count_history(spark, **series: list[int]):
    return table(
        spark,
        "count_history",
        [
            row
            for name, counts in series.items()
            for row in make_audit_rows(counts, name)
        ],
    )


def test_z_score_boundary_cases(spark):
    anomalies_df = row_counts.row_count_anomalies(
        make_count_history(
            spark,
            single=[7],
            constant=[2**62] * 8,
            too_short=[100] * 4 + [1000],
            spike=[100] * 5 + [1000],
            unreadable=[100] * 5 + [-1],
            tiny_step=[2**58] * 5 + [2**58 + 1],
            vast=[0] * 5 + [2**63 - 1],
            exactly_two=[10**12 + 7 * step for step in COUNTS_WITH_Z_SCORE_TWO],
        )
    )
    expected_anomaly = (pytest.approx(5 / 6**0.5), True)
    assert collect_by_key(anomalies_df, "table_name", "z_score", "is_anomaly") == {
        **dict.fromkeys(["single", "constant"], (0, False)),
        **dict.fromkeys(["spike", "unreadable", "tiny_step", "vast"], expected_anomaly),
        "too_short": (pytest.approx(4 / 5**0.5), False),
        "exactly_two": (pytest.approx(2), False),
    }


def reference_clip(rows: list[dict]) -> dict:
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["audit_ts"]):
        if row["row_count"] >= 0:
            series[row["catalog_name"], row["table_name"]].append(
                Fraction(row["row_count"])
            )
    results = {}
    for key, counts in series.items():
        retained, iterations = counts, 0
        while len(retained) > 1:
            mean, variance = statistics.mean(retained), statistics.variance(retained)
            inliers = [
                count for count in retained if (count - mean) ** 2 <= 4 * variance
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        stddev = (
            pytest.approx(statistics.stdev(retained)) if len(retained) > 1 else None
        )
        mean = pytest.approx(float(statistics.mean(retained)))
        outlier_count = len(counts) - len(retained)
        results[key] = (
            iterations,
            len(retained),
            outlier_count,
            mean,
            stddev,
            counts[-1] not in retained,
        )
    return results


def assert_clip_matches_reference(counts_df):
    actual = {
        row[:2]: row[2:]
        for row in values(row_counts.compute_clipped_baseline(counts_df))
    }
    assert actual == reference_clip(collect_records(counts_df))


def test_sigma_clipping_matches_reference_on_sample_data(spark, sample_dir):
    assert_clip_matches_reference(read_input(spark, sample_dir, "count_history"))


def test_sigma_clipping_matches_reference_on_edge_cases(any_spark):
    counts_df = make_count_history(
        any_spark,
        never_readable=[-1, -1],
        single=[5, -1],
        pair=[1, 2**62],
        exactly_two=COUNTS_WITH_Z_SCORE_TWO,
        staircase=[50, 51] * 5 + [0, 10**4, 10**6],
    )
    assert_clip_matches_reference(counts_df)


def test_linear_growth_is_not_anomalous_even_for_large_counts(any_spark):
    linear_counts = [10**13 + 987_654_321 * day for day in range(20)]
    counts_df = make_count_history(
        any_spark,
        on_the_line=[*linear_counts[:7], -1, *linear_counts[8:]],
        one_off=[*linear_counts[:-1], linear_counts[-1] + 1],
        two_off=[*linear_counts[:-1], linear_counts[-1] + 2],
        shrinking=[20, 10, 0, -1],
        too_short=[1, -1, 2, 3],
    )
    assert collect_by_key(
        row_counts.detect_trend_anomalies(counts_df), "table_name", "is_anomaly"
    ) == {
        "on_the_line": False,
        "one_off": False,
        "two_off": True,
        "shrinking": True,
    }


def test_risk_levels(spark):
    findings = [
        (1, 0, None),
        (0, 2, None),
        (1, 2, None),
        (4, 0, None),
        (None, None, None),
    ]
    findings_df = create_literal_df(
        spark, findings, "anomaly_count int, dq_fail_count int, dq_pass_rate double"
    )
    assert collect_by_key(
        health.DEFAULT_RISK_SCORING.score(findings_df), "risk_score", "risk_level"
    ) == {
        0: "LOW",
        30: "LOW",
        40: "MEDIUM",
        70: "HIGH",
        100: "HIGH",
    }


def test_recommendations(spark):
    counts_df = make_count_history(spark, b=[1] * 5 + [9], a=[1] * 5 + [-1])
    checks_df = table(
        spark,
        "check_history",
        [*report(1, 0, catalog="z"), *report(2, 1, 1, 1, 1, catalog="z")],
    )
    predictions_df = health.predict_health(counts_df, checks_df)
    assert collect_by_key(
        predictions_df, "catalog_name", "dq_pass_rate", "recommendation"
    ) == {
        "a": (
            100,
            "Monitor closely. Anomalies: a: count=-1 z=2.04; b: count=9 z=2.04. ",
        ),
        "z": (0, "Immediate attention required. 4 DQ check(s) failing."),
    }
    assert values(check_history.count_checks_by_status(checks_df)) == [
        ("FAIL", 4, 1),
        ("PASS", 1, 1),
    ]


def test_backfill_is_point_in_time_correct(spark):
    rng = random.Random(3)
    counts_df = make_count_history(
        spark, **{name: rng.choices([5, 900], [9, 1], k=20) for name in "abc"}
    )
    checks_df = table(
        spark,
        "check_history",
        [row for n in range(1, 21) for row in report(n, n % 3, n % 2)],
    )
    partial_backfill_df = health.backfill_health(
        counts_df.where(counts_df.audit_ts < at(12)),
        checks_df.where(checks_df.run_ts < at(12)),
    )
    full_backfill_df = health.backfill_health(counts_df, checks_df)
    assert_same_rows(
        full_backfill_df.where(full_backfill_df.audit_ts < at(12)), partial_backfill_df
    )


def test_missing_tables_report_healthy(spark, warehouse, tmp_path):
    assert str(stages.log_incidents(warehouse, at(1))) == "HEALTHY"
    assert warehouse.read(tables.INCIDENTS).inputFiles() == []
    assert monitoring.health_prediction(spark, str(tmp_path)).isEmpty()


def test_value_at_threshold_does_not_alert_and_one_normal_window_ends_episode(spark):
    samples = [
        *[sample("Availability", 0, value) for value in ("98.90", "99.10", "99.00")],
        sample("connection_failed", 0, "6"),
        sample("connection_failed", 20, "7"),
        sample("connection_failed", 60, "5"),
    ]
    episodes_df = alerts.alert_episodes(table(spark, "metric_samples", samples))
    assert values(episodes_df, "started_at", "ended_at", "window_count", "worst") == [
        (at(1, 20, -10), at(1, 20, 15), 3, 6),
        (at(1, 20, 10), at(1, 20, 35), 3, 7),
    ]
