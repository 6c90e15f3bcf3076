"""Queries over the data quality report history. Runs are keyed by ``catalog_name`` and ``run_ts``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.times import utc_date
from tierline.functions.totals import percentage
from tierline.operators.quality import has_failed, has_passed, is_blocking
from tierline.scale.series import Series

RUN_KEY = ("catalog_name", "run_ts")


def failed_check_count() -> Column:
    """Aggregate a report to its number of failed checks."""
    return F.count_if(has_failed()).cast("int").alias("dq_fail_count")


def pass_rate() -> Column:
    """Aggregate a report to its percentage of passed checks."""
    return percentage(has_passed()).alias("dq_pass_rate")


def failure_messages() -> Column:
    """Aggregate a report to one message per failed check, sorted by check name."""
    message = F.format_string("%s failed (%d records)", "check_name", "failed_records")
    failures = F.collect_list(
        F.when(has_failed(), F.struct("check_name", message.alias("text")))
    )
    return F.sort_array(failures)["text"]


def get_latest_reports(checks: DataFrame) -> DataFrame:
    """Return the rows of each deployment's latest run. Older runs are dropped before the shuffle."""
    recency_rank = F.rank().over(
        Window.partitionBy("catalog_name").orderBy(F.desc("run_ts"))
    )
    return checks.withColumn("_age", recency_rank).where("_age = 1").drop("_age")


def build_quality_listing(checks: DataFrame) -> DataFrame:
    """List each latest report with passed checks ranked first and a check count per status."""
    report_window = Window.partitionBy("catalog_name")
    status_window = report_window.orderBy(F.desc("status")).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return get_latest_reports(checks).select(
        "catalog_name",
        F.row_number()
        .over(report_window.orderBy(F.desc("status"), "check_name"))
        .alias("position"),
        *("check_name", "entity", "status", "failed_records", "severity", "run_ts"),
        F.count("*").over(status_window).alias("status_count"),
    )


def count_checks_by_status(reports: DataFrame) -> DataFrame:
    """Count the checks and distinct deployments for each status."""
    return reports.groupBy("status").agg(
        F.count("*").alias("checks"), F.count_distinct("catalog_name").alias("catalogs")
    )


def compute_gate_decisions(checks: DataFrame) -> DataFrame:
    """Return whether each run is blocked by critical failures, and which checks failed."""
    blocking_checks = F.sort_array(
        F.collect_list(F.when(is_blocking(), F.col("check_name")))
    )
    return checks.groupBy(*RUN_KEY).agg(
        F.bool_or(is_blocking()).alias("blocked"),
        blocking_checks.alias("blocking_checks"),
        failure_messages().alias("messages"),
        pass_rate().alias("pass_rate"),
    )


def compute_daily_pass_trend(checks: DataFrame) -> DataFrame:
    """Aggregate each check's results per UTC day, across all deployments."""
    metrics = {
        "results": F.count("*"),
        "pass_count": F.count_if(has_passed()),
        "fail_count": F.count_if(has_failed()),
        "pass_rate": percentage(has_passed()),
        "failing_catalogs": F.count_distinct(
            F.when(has_failed(), F.col("catalog_name"))
        ),
        "failed_records": F.sum("failed_records"),
    }
    grouped = checks.groupBy(utc_date("run_ts").alias("run_date"), "check_name")
    return grouped.agg(*[value.alias(name) for name, value in metrics.items()])


def find_failure_streaks(checks: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per check, each keyed by the run that ends it."""
    keys = "catalog_name", "check_name"
    results = checks.select(
        *keys, "run_ts", "failed_records", has_failed().alias("failed")
    )
    recovery_ts = F.when(~F.col("failed"), F.col("run_ts"))
    return (
        Series.of(checks, keys, "run_ts")
        .after(results, earliest={"recovered_at": recovery_ts})
        .where("failed")
        .groupBy(*keys, "recovered_at")
        .agg(
            F.min("run_ts").alias("first_failed_at"),
            F.max("run_ts").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
            F.max("failed_records").alias("peak_failed_records"),
        )
        .selectExpr("* EXCEPT (recovered_at)", "recovered_at")
    )
