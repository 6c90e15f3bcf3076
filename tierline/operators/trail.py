"""Reports and checks on the service's audit log of logins and writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import utc_date
from tierline.operators.alerts import alert_window
from tierline.operators.requests import OK, UNAUTHORIZED
from tierline.scale.joins import join_dimension, union_by_name
from tierline.scale.ranking import top_n
from tierline.scale.series import Series

LOGIN = "LOGIN"
CREATE = "CREATE"
UPDATE = "UPDATE"
TOKEN_LIFETIME_MINUTES = 480
FAILED_LOGIN_LIMIT = 5


def _is_login(status: int) -> Column:
    return (F.col("action") == LOGIN) & (F.col("status_code") == status)


def get_recent_events(audit_log: DataFrame, limit: int = 200) -> DataFrame:
    """Return the audit events with the highest ids."""
    return top_n(audit_log, [F.desc("id")], limit)


def aggregate_daily_activity(audit_log: DataFrame) -> DataFrame:
    """Count logins, failed logins and writes per username and UTC day."""
    return audit_log.groupBy(
        "username", utc_date("created_at").alias("activity_date")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(_is_login(OK)).alias("logins"),
        F.count_if(_is_login(UNAUTHORIZED)).alias("failed_logins"),
        F.count_if(F.col("action") == CREATE).alias("creates"),
        F.count_if(F.col("action") == UPDATE).alias("updates"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def detect_failed_login_bursts(
    audit_log: DataFrame, limit: int = FAILED_LOGIN_LIMIT
) -> DataFrame:
    """Find sliding windows where a username exceeds ``limit`` failed logins. Supports streaming."""
    return (
        audit_log.where(_is_login(UNAUTHORIZED))
        .groupBy("username", alert_window("created_at"))
        .agg(
            F.count("*").alias("failures"), F.max("created_at").alias("last_failure_at")
        )
        .where(F.col("failures") > limit)
        .select(
            "username",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "failures",
            "last_failure_at",
        )
    )


def find_order_logging_gaps(audit_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile orders with the audit log, reporting duplicate, missing and orphaned events.

    Orders created before the first audit event are not reported as missing from the log.
    """
    logged_id = F.regexp_extract("detail", r"^order_id=([0-9]{1,18})\z", 1)
    create_events = audit_log.where(
        (F.col("action") == CREATE) & (F.col("resource") == "orders")
    )
    event_counts = (
        create_events.where(logged_id != "")
        .groupBy(logged_id.try_cast("long").alias("order_id"))
        .agg(F.count("*").alias("event_count"), F.min("id").alias("first_event_id"))
    )
    log_start = audit_log.agg(F.min("created_at")).scalar()
    finding = (
        F.when(F.isnull("is_known"), "unknown_order")
        .when(F.col("event_count") > 1, "logged_repeatedly")
        .when(
            F.isnull("event_count") & (F.col("created_at") >= log_start), "not_logged"
        )
    )
    known_orders = orders.select(
        "order_id", "created_at", F.lit(True).alias("is_known")
    )
    return (
        known_orders.join(event_counts, "order_id", "full")
        .select("order_id", finding.alias("finding"), "event_count", "first_event_id")
        .where(F.isnotnull("finding"))
        .fillna({"event_count": 0})
    )


def find_writes_without_login(
    audit_log: DataFrame, lifetime_minutes: int = TOKEN_LIFETIME_MINUTES
) -> DataFrame:
    """Return writes whose user had no successful login within the preceding token lifetime.

    The last login time is forward-filled per user, which avoids joining writes to logins.
    """
    is_write = F.col("action").isin(CREATE, UPDATE)
    is_login = _is_login(OK)
    events = audit_log.where((is_write | is_login) & F.isnotnull("username")).select(
        "username",
        "created_at",
        F.when(is_login, F.col("created_at")).alias("login_at"),
    )
    series = Series.of(events, ["username"], "created_at")
    time_points = series.points(events, F.max("login_at").alias("login_at"))
    login_age_micros = F.unix_micros("created_at") - F.unix_micros("last_login_at")
    unauthenticated = series.up_to(
        time_points, latest={"last_login_at": F.col("login_at")}
    ).where(
        login_age_micros.isNull() | (login_age_micros > lifetime_minutes * 60_000_000)
    )

    writes = audit_log.where(is_write).select(
        "id", "username", "action", "resource", "created_at"
    )
    flagged_writes = join_dimension(
        writes, unauthenticated, ["username", "created_at"], "inner"
    )
    return union_by_name(flagged_writes, writes.where(F.isnull("username"))).select(
        *writes.columns, "last_login_at"
    )
