"""Alert rules over sliding windows of infrastructure metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import epoch_period
from tierline.operators.check_history import RUN_KEY, failed_check_count
from tierline.scale.joins import join_dimension
from tierline.scale.series import Series

WINDOW_SECONDS = 15 * 60
SLIDE_SECONDS = 5 * 60

METRIC_KEY = ("catalog_name", "metric")


@dataclass(frozen=True)
class AlertRule:
    """Fires when a metric's mean or sum over a window is strictly above or below a threshold."""

    metric: str
    statistic: Literal["mean", "sum"]
    side: Literal["above", "below"]
    limit: int | Decimal
    severity: int

    def observed(self, total: Column, sample_count: Column) -> Column:
        """Return the window's mean or sum."""
        return total.cast("double") / (sample_count if self.statistic == "mean" else 1)

    def fires(self, total: Column, sample_count: Column) -> Column:
        """Check for a breach using exact sums, so a mean at the limit is never rounded past it."""
        threshold = F.lit(self.limit) * (
            sample_count if self.statistic == "mean" else 1
        )
        return total > threshold if self.side == "above" else total < threshold

    def worst(self, observed_col: str) -> Column:
        """Aggregate windows to the observed value that is furthest beyond the limit."""
        return F.max(observed_col) if self.side == "above" else F.min(observed_col)


# Database load, failed database connections and storage availability.
STANDARD_RULES = (
    AlertRule("dtu_consumption_percent", "mean", "above", 80, severity=2),
    AlertRule("connection_failed", "sum", "above", 5, severity=1),
    AlertRule("Availability", "mean", "below", 99, severity=1),
)


def alert_window(timestamp_col: str) -> Column:
    """Return the epoch-aligned sliding windows over ``timestamp_col``."""
    return F.window(
        timestamp_col, f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )


def evaluate_windows(
    samples: DataFrame, rules: Sequence[AlertRule] = STANDARD_RULES
) -> DataFrame:
    """Return every window with samples of a monitored metric, and whether it is ``firing``.

    This is a single aggregation, so it runs unchanged on a stream.
    """
    is_monitored = F.col("metric").isin([rule.metric for rule in rules])
    total, count = F.col("total"), F.col("samples")
    return (
        samples.where(is_monitored & F.isnotnull("value"))
        .groupBy(*METRIC_KEY, alert_window("ts"))
        .agg(F.sum("value").alias("total"), F.count("*").alias("samples"))
        .select(
            *METRIC_KEY,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            _rule_value_for_metric(
                rules, lambda rule: rule.observed(total, count)
            ).alias("observed"),
            _rule_value_for_metric(rules, lambda rule: F.lit(rule.severity)).alias(
                "severity"
            ),
            _rule_value_for_metric(rules, lambda rule: rule.fires(total, count)).alias(
                "firing"
            ),
        )
    )


def metric_alerts(
    samples: DataFrame, rules: Sequence[AlertRule] = STANDARD_RULES
) -> DataFrame:
    """Return the windows that breach their metric's threshold."""
    return evaluate_windows(samples, rules).where("firing").drop("firing")


def alert_episodes(
    samples: DataFrame, rules: Sequence[AlertRule] = STANDARD_RULES
) -> DataFrame:
    """Merge consecutive firing windows into episodes, so that each outage produces one row."""
    series = Series.of(
        samples.withColumnRenamed("ts", "window_start"), METRIC_KEY, "window_start"
    )
    numbered = series.up_to(metric_alerts(samples, rules), totals={"number": F.lit(1)})
    # Gaps and islands: slide index minus row number is constant across consecutive windows.
    episode = epoch_period("window_start", SLIDE_SECONDS) - F.col("number")
    return (
        numbered.groupBy(*METRIC_KEY, episode.alias("episode"))
        .agg(
            F.min("window_start").alias("started_at"),
            F.max("window_end").alias("ended_at"),
            F.count("*").alias("window_count"),
            _rule_value_for_metric(rules, lambda rule: rule.worst("observed")).alias(
                "worst"
            ),
            F.max("severity").alias("severity"),
        )
        .drop("episode")
    )


def alerts_during_runs(checks: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the alerts that were active at the time of each run, per metric.

    A window covers a fixed number of whole slides, which turns the range join into an equi-join.
    """
    first_slot = epoch_period("window_start", SLIDE_SECONDS)
    slots = F.sequence(first_slot, first_slot + WINDOW_SECONDS // SLIDE_SECONDS - 1)
    active_alerts = (
        alerts.withColumn("slot", F.explode(slots))
        .groupBy(*METRIC_KEY, "severity", "slot")
        .agg(F.count("*").cast("int").alias("alert_windows"))
    )
    slotted = checks.withColumn("slot", epoch_period("run_ts", SLIDE_SECONDS))
    runs = slotted.groupBy(*RUN_KEY, "slot").agg(failed_check_count())
    return join_dimension(
        runs, active_alerts, ["catalog_name", "slot"], "inner", profile=slotted
    ).select(*RUN_KEY, "metric", "alert_windows", "severity", "dq_fail_count")


def _rule_value_for_metric(
    rules: Sequence[AlertRule], value_fn: Callable[[AlertRule], Column]
) -> Column:
    """Return ``value_fn`` applied to the rule that matches the row's metric."""
    if len({rule.metric for rule in rules}) < len(rules):
        raise ValueError("A metric can have only one alert rule")
    return F.coalesce(
        *[F.when(F.col("metric") == rule.metric, value_fn(rule)) for rule in rules]
    )
